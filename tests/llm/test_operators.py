"""The corpus operators against plain versions, on whole test tables and on odd rows made up here."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.llm import (
    decontamination, html_extraction, language_id, line_dedup, near_duplicates, packing,
    quality_classifier, quality_rules, url_filter,
)

from . import brute

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, kept STRING"
PROSE = " ".join(f"word{k} and more" for k in range(60))

#: Made up for these tests: nulls, empty and white-space texts, repeats, a very long text and one long word.
ODD = [
    (1, None, None, None, None, "x"), (2, "", "en", "a", 0, None), (3, " \n\t\n ", "en", "a", 5, None),
    (4, "One", "en", "a", 3, None), (5, "one", "en", "a", 3, None), (6, PROSE, "en", "b", 9, None),
    (7, PROSE + " end", "fr", None, 9, None), (8, "É à ü " * 30_000, "fr", "b", 9, None), (9, "z" * 100_000, None, "b", 9, None),
    *[(20 + k, f"Shared LINE \nown {k}\n\nshared line", "en", "c", 9, None) for k in range(12)],
    (40, PROSE, None, None, None, None),
]
TEXTS = {row[0]: row[1] for row in ODD}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def documents(spark, mid_dir):
    return spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))


@pytest.fixture(scope="module")
def texts(documents):
    return {row["doc_id"]: row["text"] for row in documents.select("doc_id", "text").collect()}


def test_rule_statistics(odd, documents, texts):
    for docs, want in ((odd, TEXTS), (documents, texts)):
        for row in quality_rules.text_statistics(docs).collect():
            if len(want[row["doc_id"]] or "") < 50_000:
                got = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
                assert got == brute.rule_statistics(want[row["doc_id"]]), row["doc_id"]


def test_thresholds_reject_noise_and_keep_their_promise(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choice("abcdefgh") + str(rng.random()) + ("***" if k % 4 == 0 else "") for _ in range(60)), "en")
            for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(2000)], "doc_id LONG, quality INT")
    kept = {r["doc_id"] for r in quality_rules.apply_rules(docs, labels).filter("kept").collect()}
    good = {k for k in range(2000) if k % 4}
    assert len(good - kept) <= quality_rules.FALSE_REJECTIONS * len(good)
    assert not kept - good


def test_binomial_tail():
    assert quality_rules.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    assert quality_rules.binomial_tail(3, 3, 0.2) == pytest.approx(1.0)


def test_line_dedup(odd, documents, texts):
    for docs, want in ((odd, TEXTS), (documents, texts)):
        out = line_dedup.drop_shared_lines(docs)
        expected = brute.kept_lines(want, 10)
        rows = out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256)).collect()
        assert {r[0]: tuple(r)[1:] for r in rows} == expected
    assert line_dedup.drop_shared_lines(odd.limit(0)).count() == 0


def test_near_duplicates(odd, documents, texts):
    for docs, want in ((odd, TEXTS), (documents, texts)):
        rows = near_duplicates.near_duplicates(docs, width=2).collect()
        expected = brute.components(want, 2, 80)
        assert {r["doc_id"]: r["component_id"] for r in rows} == expected
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_a_large_group_of_near_copies_is_one_component(spark):
    """More copies than a node holds, each with its own changes."""
    rng = random.Random(2)
    base = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(w if rng.random() > 0.02 else f"x{rng.random()}" for w in base)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    want = brute.components(dict(rows), 2, 80)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, width=2).collect()}
    assert got == want


def _changed(rng: random.Random, words: list[str], share: float) -> list[str]:
    """Made-up edits: ``share`` of the words, at random places, are replaced by new ones."""
    places = set(rng.sample(range(len(words)), round(share * len(words))))
    return [f"x{rng.random()}" if k in places else w for k, w in enumerate(words)]


def test_versions_with_few_links_between_their_copies_are_joined(spark):
    """Pairs of versions whose copies are about 80% alike: some pairs of copies are linked, most are not."""
    rng = random.Random(3)
    rows = []
    for family in range(40):
        base = [f"f{family}w{k}" for k in range(200)]
        for version in (base, _changed(rng, base, 0.045)):
            rows += [" ".join(_changed(rng, version, rng.choice([0.005, 0.01, 0.015]))) for _ in range(20)]
    texts = dict(enumerate(rows))
    docs = spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, width=2).collect()}
    assert got == brute.components(texts, 2, 80)


@pytest.mark.parametrize("block", [40, 4096])
def test_links_within_a_family_are_exact(spark, monkeypatch, block):
    """Copies of three versions, most of them about 80% alike: what is linked is connected, and nothing else."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "TOGETHER", 50)
    rng = random.Random(6)
    texts = {}
    for version in range(3):
        base = _changed(rng, [f"w{k}" for k in range(120)], 0.03 * version)
        for _ in range(120):
            texts[len(texts)] = " ".join(_changed(rng, base, rng.choice([0.01, 0.04, 0.06, 0.08])))
    docs = spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")
    sets = near_duplicates._shingles(docs, docs.selectExpr("doc_id AS wanted"), 2, "doc_id", "text")
    links = near_duplicates._family_links(sets.selectExpr("7L AS family", "doc", "shingles"), 80)
    want = brute.components(texts, 2, 80)
    got = {r["doc"]: r["component"] for r in near_duplicates.components(links).collect()}
    assert {doc: got.get(doc, doc) for doc in texts} == want
    assert 3 < len(set(want.values())) < 300 and (block == 40 or links.count() < 2 * len(texts))


def test_decontamination(spark, odd, documents, texts, mid_dir):
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(os.path.join(mid_dir, "benchmark.parquet")).collect()}
    own = {1: None, 2: "", 3: "ONE", 4: "word7 and more word8 and more word9 and more word10, and", 5: "own 3"}
    for docs, want, asked in ((odd, TEXTS, own), (documents, texts, items), (odd, TEXTS, {})):
        table = spark.createDataFrame(list(asked.items()), "item_id LONG, text STRING")
        rows = decontamination.contamination(docs, table).collect()
        expected = brute.benchmark_hits(want, asked, 10)
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected


def test_close_matches(spark):
    docs = spark.createDataFrame([(1, "x a b c d e f g h i rare y")], "doc_id LONG, text STRING")
    items = spark.createDataFrame([(1, "a b c d e f CHANGED h i rare")], "item_id LONG, text STRING")
    assert decontamination.passage_matches(docs, items)[1].count() == 0
    [row] = decontamination.passage_matches(docs, items, close=0.9)[1].collect()
    assert (row["start"], row["length"], row["n_equal"]) == (1, 10, 9)


def test_packing_keeps_every_token(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(packing.tokenized_pieces(odd, path, capacity=512, with_ids=True), 512)
    pieces = sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"]))
    for doc, text in TEXTS.items():
        ids = [x for r in pieces if r["doc_id"] == doc for x in r["ids"]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    for r in pieces:
        assert whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["ids"]
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    assert sum(map(len, whole.values())) == sum(r["length"] for r in pieces)
    assert max(map(len, whole.values())) <= 512


@pytest.mark.parametrize("seed", range(20))
def test_packing_plans_place_each_piece_once(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.randint(1, 30) for _ in range(rng.randint(1, 40))}
    plan = packing.packing_plan(counts, 100)
    filled: dict[int, list[tuple[int, int]]] = {}
    for length, n in counts.items():
        rows = sorted(r for r in plan.tolist() if r[0] == length)
        for number in range(n):
            row = max((r for r in rows if r[1] <= number), key=lambda r: r[1])
            turn, slot = divmod(number - row[1], row[4])
            filled.setdefault(row[2] + turn, []).append((row[3] + slot * length, length))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    assert len(filled) <= 1.25 * sum(x * n for x, n in counts.items()) / 100 + max(1, sum(n for x, n in counts.items() if x > 50))


def test_languages_on_held_out_documents(documents, odd):
    held = F.col("doc_id") % 4 == 2
    found = language_id.identify_languages(documents, ~held)
    right = found.filter(held).join(documents.select("doc_id", "lang"), "doc_id").filter("lang IS NOT NULL")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd_rows = {r["doc_id"]: r for r in language_id.identify_languages(odd, F.lit(True)).collect()}
    assert [odd_rows[k]["lang_pred"] for k in (1, 2, 3)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in odd_rows.values())


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<main><article><header><h1>Caf&eacute; &amp; more</h1></header><p>First  long
paragraph with <b>bold</b> text, and enough words to be the content.<p>Second<br>one.
<div class="comments"><p>Great post!</p></div></article></main><aside>Ads</aside><footer>&copy; us</footer>"""


def test_main_text():
    want = "Café & more\nFirst long paragraph with bold text, and enough words to be the content.\nSecond one."
    assert html_extraction.main_text(PAGE) == want
    assert [html_extraction.main_text(x) for x in (None, "", "<p></p>", "<nav>x</nav>")] == [""] * 4
    assert html_extraction.main_text("plain &lt; text") == "plain < text"


@pytest.mark.parametrize("tag", ["div", "section", "article"])
def test_main_text_in_several_parts(tag):
    parts = [[f"Part {part}, paragraph {k}, has enough words to count as text." for k in range(n)] for part, n in enumerate((9, 11))]
    inner = "".join(f"<{tag}>{''.join(f'<p>{x}</p>' for x in part)}</{tag}>" for part in parts)
    page = f"<body><div><a href=/>Home</a> <a href=/a>About</a></div><div>{inner}</div></body>"
    assert html_extraction.main_text(page) == "\n".join(parts[0] + parts[1])


def test_urls(spark):
    rows = [
        (1, "http://www.Example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (2, "https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        (3, "http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (4, "http://a.net/fr/2", "a.net", "/fr/2", "net/fr/", "block"),
        (5, "no scheme", "", "", None, "allow"), (6, None, "", "", None, "allow"), (7, "http://a.com", "a.com", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(r[0], r[1], "x") for r in rows], "page_id LONG, url STRING, score STRING")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.SITE_RULES).collect()}
    assert len(found) == len(rows)
    for page, _, *want in rows:
        got = [found[page][c] for c in ("host", "path", "rule", "verdict")]
        assert got[:3] == want[:3]
        assert want[2] is None or got[3] == want[3]


def test_quality_classifier_on_held_out_documents(spark, mid_dir, odd):
    docs, labels = (spark.read.parquet(os.path.join(mid_dir, f"{x}.parquet")) for x in ("documents", "labels"))
    taught = labels.filter("doc_id % 4 <> 1")
    scored = quality_classifier.classify_quality(docs, taught, rounds=1)
    assert scored.count() == docs.count()
    held = scored.join(labels.filter("doc_id % 4 = 1"), "doc_id").filter("toxic = 0")
    right = held.agg(F.avg((F.col("quality_kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    assert quality_classifier.classify_quality(odd, labels.limit(0)).filter("quality_kept").count() == len(ODD)
