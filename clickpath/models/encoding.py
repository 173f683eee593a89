"""Feature encoding as MLlib stages, fitted inside the model pipeline.

Numbers become doubles and take the training mean when NULL; text is one-hot
encoded with NULL as its own value, and values unseen in training fall into a
reserved slot instead of failing.  Text values are prefixed before indexing so
that the empty string (a real country value) and NULL stay distinct.
"""

from __future__ import annotations

from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler

NULL_TOKEN = "null"
VALUE_PREFIX = "="


def _tokens_sql(numeric: list[str], categorical: list[str]) -> str:
    nums = [f"CAST(`{c}` AS DOUBLE) AS `{c}__num`" for c in numeric]
    cats = [f"CASE WHEN `{c}` IS NULL THEN '{NULL_TOKEN}' ELSE concat('{VALUE_PREFIX}', `{c}`) END AS `{c}__tok`"
            for c in categorical]
    return "SELECT *, " + ", ".join(nums + cats) + " FROM __THIS__"


def encoding_stages(numeric: list[str], categorical: list[str], scale_numeric: bool = False,
                    features_col: str = "features") -> list:
    """Unfitted stages turning raw feature columns into one ``features`` vector."""
    stages = [SQLTransformer(statement=_tokens_sql(numeric, categorical))]
    num_in = [f"{c}__num" for c in numeric]
    num_out = [f"{c}__imp" for c in numeric]
    if numeric:
        stages.append(Imputer(inputCols=num_in, outputCols=num_out, strategy="mean"))
    assembled = list(num_out)
    if numeric and scale_numeric:
        stages.append(VectorAssembler(inputCols=num_out, outputCol="__num_vec"))
        stages.append(StandardScaler(inputCol="__num_vec", outputCol="__num_scaled", withMean=True, withStd=True))
        assembled = ["__num_scaled"]
    if categorical:
        tok = [f"{c}__tok" for c in categorical]
        idx = [f"{c}__idx" for c in categorical]
        vec = [f"{c}__vec" for c in categorical]
        stages.append(StringIndexer(inputCols=tok, outputCols=idx, handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep", dropLast=True))
        assembled += vec
    stages.append(VectorAssembler(inputCols=assembled, outputCol=features_col))
    return stages
