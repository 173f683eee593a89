"""Pack tokenised documents into training sequences of a fixed length.

How documents fill sequences depends only on how many pieces there are of each
length, and a piece is never longer than a sequence.  So Spark counts pieces by
length, a plan is made from those few counts, and every piece finds its place
in the plan by its number among the pieces of its length.  The plan's size is
bounded by the sequence length, whatever the size of the corpus.

The plan first matches large pieces, above a third of a sequence.  At most two
of them fit together: each, from the longest down, is paired with the longest
one that still fits.  Smaller pieces then go, again from the longest down, to
the sequence whose gap they fill best.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.llm.byte_pairs import Memory, byte_letters
from clickpath.llm.tables import table
from clickpath.sources.store import checkpointed

#: New words whose token ids a Python worker remembers before it forgets those long unused.
REMEMBERED_WORDS = 600_000

_PUNCTUATION = ".,;:!?*#$%&|"

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts, encoding every distinct word once.

    Words are cut at spaces and line ends, and punctuation behind a word is
    looked up by itself; the ids of a text are those of the parts, one after
    another.  So the tokenizer must drop white space and case, and none of its
    tokens may hold both letters and the punctuation after them.  It has to be a
    byte-level one.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merged = self.tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_letters()))
        self.known = Memory(self._code, REMEMBERED_WORDS)

    def _code(self, word: str) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        if stem != word and stem[-1:].isalnum():
            return self.known[stem] + self.known[word[len(stem) :]]
        if not word.isalpha() or max(word) > "ÿ":
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        lower = word.lower()  # one piece, of which the tokenizer changes only the case
        if lower != word:
            return self.known[lower]
        tokens = self.merged(word.encode().decode("latin-1").translate(self.letters))
        return array("I", [token.id for token in tokens]).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of every text."""
        for text in texts:
            yield b"".join(map(self.known.__getitem__, (text or "").replace("\n", " ").split(" ")))


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Cut every document's tokens, with ``end_id`` after them, into pieces of ``capacity`` tokens.

    Returns one row for each piece: the document's id, ``piece`` from 0,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` of
    the little-endian 32-bit ids and, on request, the ``ids``.  Only documents
    longer than a sequence are cut.  A null or empty text has just ``end_id``.
    """
    import os

    name = os.path.basename(tokenizer)
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    end = np.array([end_id], "<u4").tobytes()
    names = [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.get(name) or _encoders.setdefault(name, WordEncoder(tokenizer))
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                owners, numbers, starts, lengths, sums, ids = [], [], [], [], [], []
                for owner, codes in enumerate(encoder.encode(batch.column(1).to_pylist())):
                    codes += end
                    for number, start in enumerate(range(0, len(codes), 4 * capacity)):
                        piece = codes[start : start + 4 * capacity]
                        owners.append(owner)
                        numbers.append(number)
                        starts.append(start // 4)
                        lengths.append(len(piece) // 4)
                        sums.append(zlib.crc32(piece))
                        if with_ids:
                            ids.append(np.frombuffer(piece, "<i4"))
                columns = [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(numbers, pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in (starts, lengths, sums)]
                columns += [pa.array(ids, pa.list_(pa.int32()))] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType())])
    for column in ("start", "length", "ids_crc32"):
        schema.add(column, T.LongType())
    if with_ids:
        schema.add("ids", T.ArrayType(T.IntegerType()))
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of every length in as few sequences as the method finds.

    Rows: length, number of the first piece of that length, first sequence,
    offset there, and how many such pieces each sequence takes.  Sequences that
    get the same lengths are planned together, as a range.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    placed = dict.fromkeys(counts, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges of sequences (first, number)
    order: list[int] = []  # gaps in use, in ascending order
    sequences = 0

    def put(length: int, first: int, offset: int, each: int, number: int) -> None:
        plan.append((length, placed[length], first, offset, each))
        placed[length] += each * number

    def free(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                order.insert(int(np.searchsorted(order, gap)), gap)
            gaps.setdefault(gap, []).append((first, number))

    left = {length: n for length, n in counts.items() if n and 3 * length > capacity}
    lengths = sorted(left)
    for large in reversed(lengths):
        while left[large]:
            fits = [x for x in lengths[: int(np.searchsorted(lengths, capacity - large, "right"))] if left[x]]
            partner = fits[-1] if fits else 0
            if partner == large and left[large] == 1:
                partner = fits[-2] if len(fits) > 1 else 0
            number = left[large] if not partner else left[large] // 2 if partner == large else min(left[large], left[partner])
            if partner == large:
                put(large, sequences, 0, 2, number)
            else:
                put(large, sequences, 0, 1, number)
                if partner:
                    put(partner, sequences, large, 1, number)
                    left[partner] -= number
            left[large] -= number * (2 if partner == large else 1)
            free(capacity - large - partner, sequences, number)
            sequences += number
    for small in sorted((x for x, n in counts.items() if n and 3 * x <= capacity), reverse=True):
        rest = counts[small]
        while rest:
            at = int(np.searchsorted(order, small))
            if at == len(order):
                each = capacity // small
                number = max(1, rest // each)
                free(capacity, sequences, number)
                sequences += number
                continue
            gap = order[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], order[at]
            each = min(gap // small, rest)
            used = min(number, rest // each)
            put(small, first, capacity - gap, each, used)
            rest -= each * used
            free(gap, first + used, number - used)
            free(gap - each * small, first, used)
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096, order_by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps.  ``order_by`` says which of
    several pieces of one length comes first.  An empty table stays empty.
    """
    pieces = checkpointed(pieces)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    # Pieces of one length are numbered in groups, so that a common length is shared by many tasks.
    groups = isqrt(sum(counts.values())) + 1
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(*order_by), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("pack_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "pack_group").count().select(
        "length", "pack_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("pack_before")
    )
    within = Window.partitionBy("length", "pack_group").orderBy(*order_by)
    numbered = (
        dealt.withColumn("pack_number", F.row_number().over(within))
        .join(offsets, ["length", "pack_group"])
        .withColumn("pack_number", F.col("pack_number") + F.col("pack_before") - 1)
        .select(*pieces.columns, "pack_number")
    )
    top = max(counts.values(), default=0) + 1
    keys = plan[:, 0] * top + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            number = batch.column("pack_number").to_numpy(zero_copy_only=False)
            row = plan[np.searchsorted(keys, length * top + number, "right") - 1]
            turn, slot = np.divmod(number - row[:, 1], row[:, 4])
            columns = [*batch.columns[:-1], pa.array(row[:, 2] + turn), pa.array(row[:, 3] + slot * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = T.StructType([*numbered.schema.fields[:-1], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """Token ids of every sequence, from packed pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens.

    ``tokenizer`` is a tokenizer file, by default the word-level BPE vocabulary
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    return pack_texts(table(spark, base_dir, "documents"), tokenizer)


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of 4,096 tokens."""
    import os

    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenized_pieces(docs, tokenizer))
