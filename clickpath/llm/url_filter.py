"""Judge URLs by host and path rules, and by character language models beyond them.

The URLs that rules decide train two models, one of accepted and one of
rejected URLs.  Each predicts a character from the two before it, smoothed with
shorter contexts (Witten-Bell).  An undecided URL is blocked if its mean
log-likelihood ratio for each character lies above what all but a small share
of accepted URLs reach, and above that of the typical rejected URL, both held
out from training.

Everything is DataFrame operations.  Characters fall into 40 kinds, so the
models' joint table has 64,000 rows at any scale and can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.tables import table
from clickpath.sources.store import checkpointed

#: (host, path, verdict)
Rule = tuple[str, str, str]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: One character for each kind: digits are 0, anything unusual is *, and ^ and $ stand for the ends.
KINDS = "^$*0" + _LOWER + "./-_?=&%:#"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty if it has no ``://`` or is null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; null if none does.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def _trigrams(url: Column) -> Column:
    """Every character's kind after those of the two before it."""
    plain = F.regexp_replace(F.translate(F.lower(F.coalesce(url, F.lit(""))), "123456789^$", "000000000**"),
                             r"[^a-z0./\-_?=&%:#]", "*")
    padded = F.concat(F.lit("^^"), plain, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, F.lit(3)))


def likelihood_ratios(labelled: DataFrame) -> DataFrame:
    """Rows (gram, ratio): log-likelihood of the third character when blocked, less that when allowed.

    ``labelled`` has ``url`` and ``verdict``.  All possible trigrams are there.
    """
    counts = labelled.select("verdict", F.explode(_trigrams(F.col("url"))).alias("gram")).groupBy("verdict", "gram").agg(
        F.count(F.lit(1)).alias("n3"))
    kinds, size = F.array(*map(F.lit, KINDS)), len(KINDS)
    number = F.col("id").cast("int")
    grid = labelled.sparkSession.range(size**3).select(
        F.concat(*(F.get(kinds, F.pmod(F.floor(number / size**k), F.lit(size)).cast("int")) for k in (2, 1, 0))).alias("gram"),
        F.explode(F.array(F.lit("allow"), F.lit("block"))).alias("verdict"),
    )
    joined = grid.join(counts, ["verdict", "gram"], "left")
    chance: Column = F.lit(1.0 / size)
    for length in (1, 2, 3):  # the whole context, from none to two characters
        ends = F.expr(f"right(gram, {length})")
        found = counts.groupBy("verdict", ends.alias("end")).agg(F.sum("n3").alias(f"seen{length}"))
        context = found.groupBy("verdict", F.expr(f"left(end, {length - 1})").alias("context")).agg(
            F.sum(f"seen{length}").alias(f"total{length}"), F.count(F.lit(1)).alias(f"types{length}"))
        joined = joined.withColumns({"end": ends, "context": F.expr(f"left(right(gram, {length}), {length - 1})")})
        joined = joined.join(found, ["verdict", "end"], "left").join(context, ["verdict", "context"], "left").drop("end", "context")
        seen, total, types = (F.coalesce(f"{x}{length}", F.lit(0)) for x in ("seen", "total", "types"))
        chance = F.when(total > 0, (seen + types * chance) / (total + types)).otherwise(chance)
    sign = F.when(F.col("verdict") == "block", 1).otherwise(-1)
    return joined.groupBy("gram").agg(F.sum(sign * F.log(chance)).alias("ratio"))


def judge_urls(
    pages: DataFrame, rules: list[Rule], false_blocks: float = 0.01, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Return id, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each row of ``pages``.

    ``false_blocks`` is the share of held-out accepted URLs that the models may
    block.  Without accepted or rejected URLs to learn from, and for null or
    empty URLs that no rule fits, the verdict is allow.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    name, decided = rule_for(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": name, "decided": decided})
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    ratios = checkpointed(likelihood_ratios(parts.filter(F.col("decided").isNotNull() & ~held_out)
                                            .select("url", F.col("decided").alias("verdict"))))
    columns = [id_col, "url", "host", "path", "rule", "decided"]
    scored = checkpointed(
        parts.withColumn("row", F.monotonically_increasing_id())
        .select("row", *columns, F.explode(_trigrams(F.col("url"))).alias("gram"))
        .join(F.broadcast(ratios), "gram")
        .groupBy("row", *columns).agg(F.avg("ratio").alias("score")).drop("row")
    )
    apart = F.when(held_out, F.col("score"))
    accepted, rejected = scored.agg(
        F.percentile(F.when(F.col("decided") == "allow", apart), F.lit(1 - false_blocks)),
        F.median(F.when(F.col("decided") == "block", apart)),
    ).first()
    border = max(accepted, rejected, 0.0) if accepted is not None and rejected is not None else float("inf")
    by_model = F.when((F.col("score") > border) & (F.coalesce("url", F.lit("")) != ""), "block").otherwise("allow")
    return scored.select(id_col, "host", "path", "rule", F.coalesce("decided", by_model).alias("verdict"), "score")


#: Sites and languages that are wanted or not, the longest fitting rule first in force.
SITE_RULES: list[Rule] = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every web page's URL."""
    return judge_urls(table(spark, base_dir, "pages"), SITE_RULES)
