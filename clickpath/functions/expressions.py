"""Column expressions shared by the jobs.  All are built-in Spark SQL, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ecommerce action codes as the shop defines them: 0 none, 1 list click,
# 2 detail view, 3 add to cart, 4 remove from cart, 5 checkout,
# 6 completed purchase, 7 refund, 8 checkout option.
PURCHASE_CODE = 6
# Checkout funnel steps, in order: list click, detail view, add to cart,
# checkout, completed purchase.
FUNNEL_STEPS = (1, 2, 3, 5, 6)

# An action code is ASCII digits, optionally surrounded by white space.
ACTION_CODE_PATTERN = r"^\s*([0-9]+)\s*$"

MICROS = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def action_code(c: str | Column) -> Column:
    """Integer value of an action_type string, or NULL when it is malformed."""
    c = col(c)
    digits = F.regexp_extract(c, ACTION_CODE_PATTERN, 1)
    return F.when(c.rlike(ACTION_CODE_PATTERN), digits.try_cast("bigint"))


def is_bad_action(c: str | Column) -> Column:
    """True for a non-NULL action_type that is not a well-formed code."""
    c = col(c)
    return c.isNotNull() & ~c.rlike(ACTION_CODE_PATTERN)


def micros_to_units(c: str | Column, scale: int = 6) -> Column:
    """Millionths of a currency unit as an exact decimal(38, scale)."""
    value = col(c).cast("decimal(38,0)") / F.lit(MICROS)
    return value.cast(f"decimal(38,{scale})")


def sum_micros(c: str | Column) -> Column:
    """Exact sum of micro amounts (no bigint overflow), NULL when all inputs are NULL."""
    return F.sum(col(c).cast("decimal(38,0)"))


def micros_sum_to_units(c: str | Column, scale: int = 6) -> Column:
    """Divide an exact micro-amount sum by one million and round half up once."""
    value = col(c) / F.lit(MICROS)
    return F.round(value, scale).cast(f"decimal(38,{scale})")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def model_quality(auc: str | Column) -> Column:
    """Grade an ROC AUC with strict bounds; an undefined AUC grades as poor."""
    auc = col(auc)
    return (
        F.when(auc > 0.9, "good")
        .when(auc > 0.8, "fair")
        .when(auc > 0.7, "not great")
        .otherwise("poor")
    )


def prob_of_label(probs: str | Column, label: int = 1) -> Column:
    """Probability of ``label`` from an array<struct<label, prob>>, NULL when absent."""
    matching = F.filter(col(probs), lambda x: x["label"] == F.lit(label))
    return F.get(matching, 0)["prob"]


def is_return_purchase() -> Column:
    """Row-level test behind the return-visit label: a purchase on a non-first visit."""
    return (F.col("totals.transactions") > 0) & F.col("totals.newVisits").isNull()


@F.pandas_udf(StringType())
def _nfc_casefold(names: pd.Series) -> pd.Series:
    # Spark SQL has no Unicode normalisation, so this one step runs in Arrow
    # batches; collapsing white space and trimming happen in Spark before it.
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).casefold())


def normalised_name(c: str | Column) -> Column:
    """Product name in Unicode NFC, white space runs collapsed, trimmed, case-folded."""
    collapsed = F.trim(F.regexp_replace(col(c), r"\s+", " "))
    return _nfc_casefold(collapsed)


def yyyymmdd_to_date(c: str | Column) -> Column:
    """Parse yyyyMMdd text into a date; NULL when malformed or not a real day."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
