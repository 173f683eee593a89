"""Byte-pair encoding and decoding of texts with a public tokenizer's merge table.

A text is cut into pieces (a word with the space before it, a number, a run of
signs), and the bytes of a piece are merged pair by pair, the pair of the lowest
rank first.  A priority queue holds the pairs that can be merged, and the symbols
form a doubly linked list, so a piece of ``n`` bytes takes ``n log n`` steps even
where it is one endless word.  Pairs whose symbols have been merged otherwise
since they were queued are passed over when their turn comes.

Decoding joins the vocabulary's strings.  Encoding and decoding need only the text
at hand, so Spark runs them where the rows are, without a shuffle.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.llm.tables import table

#: How byte-level vocabularies of this family cut a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer pieces are rarely seen twice and are not remembered.
LONGEST_REMEMBERED = 64


class Memory(dict):
    """Results of ``make`` for the keys asked for, forgetting those long unused.

    It holds at most twice ``size`` results: once ``size`` new ones have come in, all
    that were not asked for since the last such time are dropped.
    """

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary's strings.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class BytePairCodec:
    """Encodes and decodes texts with a byte-level tokenizer file.

    Gives the ids that the ``tokenizers`` library gives without adding special
    tokens.  A special token's string in a text becomes that token.
    """

    def __init__(self, path: str, remembered: int = 300_000):
        import regex

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        self.first_ids = [vocabulary[letter] for letter in letters]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        strings = {i: bytes(map(byte_of.__getitem__, string)) for string, i in vocabulary.items()}
        strings |= {i: string.encode() for string, i in self.special.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.cut = regex.compile(PIECES).findall
        longest_first = sorted(self.special, key=len, reverse=True)
        self.between = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.path = path
        self.gap = re.compile(r"[\0]|\s ").search
        self.known = Memory(self._code, remembered)
        self.unassigned = Memory(lambda letter: unicodedata.category(letter) == "Cn", 1 << 16)
        self.library = None

    def _code(self, word: str) -> bytes:
        """Ids of a word, as bytes; what it shares with other words is looked up."""
        pieces = self.pieces(word)
        if len(pieces) > 1:
            return b"".join(map(self.known.__getitem__, pieces))
        return np.array(self.merge(word.encode()), "<i4").tobytes()

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        symbols = [self.first_ids[byte] for byte in piece]
        end, rank_of, merged = len(symbols), self.ranks.get, self.merged
        after, before = list(range(1, end + 1)), list(range(-1, end))
        pairs = map(rank_of, zip(symbols, symbols[1:]))
        queue = [(rank, at) for at, rank in enumerate(pairs) if rank is not None]
        heapify(queue)
        while queue:
            rank, at = heappop(queue)
            right = after[at]
            if right == end or rank_of((symbols[at], symbols[right])) != rank:
                continue  # one of the two has been merged with another neighbour
            symbols[at] = symbol = merged[rank]
            symbols[right] = -1
            after[at] = right = after[right]
            before[right] = at
            if right < end and (rank := rank_of((symbol, symbols[right]))) is not None:
                heappush(queue, (rank, at))
            left = before[at]
            if left >= 0 and (rank := rank_of((symbols[left], symbol))) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol >= 0]

    def pieces(self, text: str) -> list[str]:
        """Cut a text without special tokens.

        Whether a character is a letter can depend on the Unicode version, if it is newer
        than Python's own tables; the tokenizer library itself then says where to cut.
        """
        if text.isascii() or not any(map(self.unassigned.__getitem__, set(text))):
            return self.cut(text)
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(self.path).pre_tokenizer
        return [text[start:end] for _, (start, end) in self.library.pre_tokenize_str(text)]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; a null or empty text has none."""
        parts = self.between.split(text or "") if self.between else [text or ""]
        code = []
        for number, part in enumerate(parts):
            if number % 2:
                code.append(np.array([self.special[part]], "<i4").tobytes())
            elif self.gap(part):
                code.extend(map(self.known.__getitem__, self.pieces(part)))
            else:  # no piece goes on over a space that follows a word
                code.extend(map(self.known.__getitem__, part.replace(" ", "\0 ").split("\0")))
        return np.frombuffer(b"".join(code), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


_codecs: dict[str, BytePairCodec] = {}


def _codec(path: str) -> BytePairCodec:
    """The codec of a tokenizer file, read once in each Python worker."""
    return _codecs.get(path) or _codecs.setdefault(path, BytePairCodec(path))


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Put token ids (``array<int>``) in the place of the texts.

    Other columns stay as they are.  A null or empty text has no ids.  ``tokenizer``
    is a byte-level BPE file of the ``tokenizers`` library that every executor has.
    """
    return _replaced(docs, text_col, ids_col, T.ArrayType(T.IntegerType(), False), lambda column: _encoded(column, tokenizer))


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the texts that the token ids stand for; null or empty ids give an empty text."""
    with_text = encoded.withColumn(text_col, F.col(ids_col))
    return _replaced(with_text, text_col, text_col, T.StringType(), lambda column: _decoded(column, tokenizer))


def _encoded(texts: pa.Array, tokenizer: str) -> pa.Array:
    codes = [_codec(tokenizer).encode(text) for text in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, codes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(codes), pa.int32()))


def _decoded(ids: pa.Array, tokenizer: str) -> pa.Array:
    return pa.array([_codec(tokenizer).decode(np.asarray(code.values)) if code.is_valid else "" for code in ids], pa.string())


def _replaced(rows: DataFrame, old: str, new: str, kind: T.DataType, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Put ``convert(column old)`` in its place, under the name ``new``, a few rows at a time."""
    place = rows.columns.index(old)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                columns = [*batch.columns]
                columns[place] = convert(columns[place])
                yield pa.RecordBatch.from_arrays(columns, names)

    fields = [*rows.schema.fields]
    fields[place] = T.StructField(new, kind)
    names = [field.name for field in fields]
    return rows.mapInArrow(run, T.StructType(fields))


def round_trips(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again, to compare both with another system.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text).  A null or empty text has no
    tokens; rows that share an id stay apart; an empty table gives no rows.
    ``tokenizer`` is by default the byte-level vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
