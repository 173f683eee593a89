"""Global row numbers and running totals without a single-task window.

``Window.orderBy`` with no partition moves every row into one task.  These
operators instead range-partition the rows (Spark samples the key to pick the
bounds), number rows inside each range partition, total each partition, and add
the totals of the partitions before it.  Only one row per (range partition,
group) reaches the offset step, so the work stays spread over the cluster
whatever the size of the largest group.

The sorted, numbered rows are checkpointed to the reliable checkpoint folder
before their partition ids are reused: range bounds come from sampling, so a
recomputation after a lost executor could otherwise move rows between
partitions.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.sources.store import checkpointed

_PID, _MID, _FIRST = "__pid", "__mid", "__first"


def join_groups(left: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of ``totals``, one row for each group; without keys it has a single row."""
    if keys:
        return _null_safe_join(left, totals, keys)
    return left.withColumn("__all", F.lit(1)).join(F.broadcast(totals.withColumn("__all", F.lit(1))), "__all").drop("__all")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    out = left.join(renamed, cond, "inner")
    return out.drop(*[f"__r_{k}" for k in keys])


def _sorted_and_tagged(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    tagged = (
        df.orderBy(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    return checkpointed(tagged)


def row_numbers(
    df: DataFrame,
    order_by: list[Column],
    partition_by: list[str] | None = None,
    name: str = "row_number",
) -> DataFrame:
    """Add a 1-based row number per ``partition_by`` group in ``order_by`` order.

    Equivalent to ``row_number() OVER (PARTITION BY ... ORDER BY ...)``; the
    order must be total (add a unique tie-breaker) for the numbers to be
    deterministic.
    """
    partition_by = list(partition_by or [])
    tagged = _sorted_and_tagged(df, partition_by, order_by)
    parts = tagged.groupBy(_PID, *partition_by).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_MID).alias(_FIRST)
    )
    before = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = checkpointed(
        parts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
        .select(_PID, *partition_by, "__offset", _FIRST)
    )
    joined = _null_safe_join(tagged, offsets, [_PID, *partition_by])
    numbered = joined.withColumn(name, F.col("__offset") + (F.col(_MID) - F.col(_FIRST)) + 1)
    return numbered.drop(_PID, _MID, _FIRST, "__offset")


def running_sums(
    df: DataFrame,
    order_by: list[Column],
    sums: dict[str, Column],
    partition_by: list[str] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add cumulative sums of ``sums`` per group in ``order_by`` order.

    ``inclusive=False`` gives the total of the rows strictly before each row.
    """
    partition_by = list(partition_by or [])
    values = {f"__v_{k}": v for k, v in sums.items()}
    tagged = _sorted_and_tagged(df.select("*", *[v.alias(k) for k, v in values.items()]),
                                partition_by, order_by)
    parts = tagged.groupBy(_PID, *partition_by).agg(
        *[F.coalesce(F.sum(k), F.lit(0)).alias(f"{k}__tot") for k in values]
    )
    before = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = checkpointed(
        parts.select(
            _PID, *partition_by,
            *[F.coalesce(F.sum(f"{k}__tot").over(before), F.lit(0)).alias(f"{k}__off") for k in values],
        )
    )
    joined = _null_safe_join(tagged, offsets, [_PID, *partition_by])
    end = Window.currentRow if inclusive else -1
    local = Window.partitionBy(_PID, *partition_by).orderBy(_MID).rowsBetween(Window.unboundedPreceding, end)
    out = joined
    for k, target in zip(values, sums):
        out = out.withColumn(target, F.col(f"{k}__off") + F.coalesce(F.sum(k).over(local), F.lit(0)))
    return out.drop(_PID, _MID, *values, *[f"{k}__off" for k in values])


#: How exactly quantiles bracket the cut-off of ``top_fraction``: to one in so many rows.
BRACKET = 5_000


def top_fraction(df: DataFrame, fraction: float, score: str, tie_breaker: str, partition_by: list[str] | None = None) -> DataFrame:
    """The ``ceil(fraction * n)`` rows of the highest score in each group of ``n`` rows.

    Rows of one score are taken in ascending order of ``tie_breaker``; rows without a score
    come last.  Only rows near the cut-off are sorted: two approximate quantiles bracket it,
    rows above them are counted, and the bracket has to fill up the rest.  ``df`` is read
    several times, so it should be materialised.
    """
    keys = list(partition_by or [])
    scored = df.withColumn("__score", F.coalesce(F.col(score).cast("double"), F.lit(float("-inf"))))
    share = F.lit(Decimal(str(fraction))).cast("decimal(20,10)")  # exact, unlike a double
    around = [min(max(1 - fraction + step / BRACKET, 0.0), 1.0) for step in (-1, 1)]
    bounds = scored.groupBy(*keys).agg(
        F.ceil(share * F.count(F.lit(1))).cast("bigint").alias("__wanted"),
        F.percentile_approx("__score", around, 4 * BRACKET).alias("__bracket"))
    marked = join_groups(scored, checkpointed(bounds), keys)
    low, high = F.col("__bracket")[0], F.col("__bracket")[1]
    above = marked.groupBy(*keys).agg(F.count_if(F.col("__score") > high).alias("__above"))
    near = marked.filter(F.col("__score").between(low, high))
    ranked = row_numbers(near, [F.col("__score").desc(), F.col(tie_breaker).asc()], keys, "__place")
    filled = join_groups(ranked, above, keys).filter(F.col("__place") <= F.col("__wanted") - F.col("__above"))
    return marked.filter(F.col("__score") > high).select(df.columns).unionAll(filled.select(df.columns))
