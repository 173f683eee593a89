"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from clickpath.llm import byte_pairs

#: Made up for these tests.
TEXTS = [
    None, "", " ", "\n\n  a\t b", "it's we'll 'S don't", "<|endoftext|>", "a <|endoftext|><|endoftext|> b", "z" * 50_000,
    "nul \0 byte", "É à ü " * 5_000, "Ᲊ\U0002ebf0 new letters ՘", "👩‍👩‍👧 ١٢٣ 漢字かな", "same", "same",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_equal_the_library(path):
    library, codec = Tokenizer.from_file(path), byte_pairs.BytePairCodec(path, remembered=50)
    rng = random.Random(2)
    ranges = [(32, 127), (9, 14), (32, 33), (0x80, 0x3000), (0x3000, 0xD800), (0xE000, 0x32000)]
    made = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(rng.randrange(60))) for _ in range(3_000)]
    for text in [*TEXTS[1:], *made]:
        ids = library.encode(text, add_special_tokens=False).ids
        got = codec.encode(text)
        assert got.tolist() == ids, text[:80]
        assert codec.decode(got) == library.decode(ids, skip_special_tokens=False) == text
        broken = got[1::2]
        assert codec.decode(broken) == library.decode(broken.tolist(), skip_special_tokens=False)


def test_columns_are_encoded_and_decoded(spark, path):
    rows = [(text, k) for k, text in enumerate(TEXTS)]
    encoded = byte_pairs.encode_texts(spark.createDataFrame(rows, "text STRING, ids_before INT"), path)
    assert encoded.columns == ["ids", "ids_before"]
    found = byte_pairs.decode_ids(encoded, path).orderBy("ids_before").collect()
    assert [row["text"] for row in found] == [text or "" for text in TEXTS]


def test_round_trips(spark, path, mid_dir):
    texts = {row["doc_id"]: row["text"] or "" for row in byte_pairs.table(spark, mid_dir, "documents").collect()}
    library = Tokenizer.from_file(path)
    found = byte_pairs.round_trips(spark, mid_dir, path).collect()
    assert len(found) == len(texts)
    for doc_id, n_tokens, ids_sha256, decoded_sha256 in found:
        ids = library.encode(texts[doc_id], add_special_tokens=False).ids
        assert (n_tokens, ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert decoded_sha256 == hashlib.sha256(texts[doc_id].encode()).hexdigest()
