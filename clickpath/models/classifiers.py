"""The three model families behind one interface: fit on a labelled DataFrame,
store under a name, load, and score a DataFrame into ``p`` (probability of 1).

* logistic regression: MLlib ``LogisticRegression`` with an intercept and no
  penalty, after the shared encoding stages;
* boosted trees: ``clickpath.models.boosting`` (L2 leaf penalty, parallel
  trees, depth limit);
* neural network: MLlib ``MultilayerPerceptronClassifier`` on standardised
  numbers and one-hot text.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.models.boosting import BoostedTreesModel, BoostOptions, BoostSettings, fit_many
from clickpath.models.encoding import encoding_stages
from clickpath.sources import store

LOGISTIC, BOOSTED, NEURAL = "logistic", "boosted_trees", "neural_net"
LABEL_COL = "__label"


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.filter(F.col(label).isNotNull()).withColumn(LABEL_COL, F.col(label).cast("double"))


def fit_logistic(df: DataFrame, label: str, numeric: list[str], categorical: list[str]) -> PipelineModel:
    """Binary logistic regression with an intercept and no penalty."""
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL_COL, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, maxIter=100, tol=1e-8)
    pipeline = Pipeline(stages=[*encoding_stages(numeric, categorical), lr])
    return pipeline.fit(_labelled(df, label))


def fit_neural(df: DataFrame, label: str, numeric: list[str], categorical: list[str],
               hidden: tuple[int, ...] = (32, 16), seed: int = 11, max_iter: int = 200) -> PipelineModel:
    """Feed-forward network on standardised numbers and one-hot text."""
    train = _labelled(df, label)
    encoder = Pipeline(stages=encoding_stages(numeric, categorical, scale_numeric=True)).fit(train)
    encoded = encoder.transform(train)
    width = encoded.select("features").first()["features"].size
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol=LABEL_COL,
                                         layers=[width, *hidden, 2], seed=seed, maxIter=max_iter)
    return PipelineModel(stages=[*encoder.stages, mlp.fit(encoded)])


def fit_boosted(df: DataFrame, label: str, numeric: list[str], categorical: list[str], id_cols: list[str],
                options: BoostOptions | None = None, settings: BoostSettings | None = None,
                **unknown) -> BoostedTreesModel:
    """Boosted trees; options it cannot honour are rejected, never ignored."""
    if unknown:
        raise ValueError(f"unsupported boosted-tree options: {sorted(unknown)}")
    settings = settings or BoostSettings()
    settings.numeric, settings.categorical = list(numeric), list(categorical)
    return fit_many(_labelled(df, label), LABEL_COL, id_cols, [options or BoostOptions()], settings)[0]


def score(model, df: DataFrame, output: str = "p") -> DataFrame:
    """Append the probability of label 1 to ``df`` as ``output``; other columns pass through."""
    if isinstance(model, BoostedTreesModel):
        return model.transform(df, output)
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.select(*df.columns, p.alias(output))


def load(spark, name: str):
    """Newest stored model called ``name``, or None when none is stored."""
    commit = store.latest_commit(spark, name)
    if commit is None:
        return None, None
    if commit["kind"] == BOOSTED:
        return BoostedTreesModel.load(commit["path"]), commit
    return PipelineModel.load(commit["path"]), commit
