"""clickpath: clickstream analytics and purchase-propensity modelling on Spark.

The package turns a nested web-session log into conversion and product reports,
labels visitors who buy on a return visit, builds first-visit feature sets,
trains and evaluates logistic, boosted-tree and neural classifiers, and scores
new visitors.  Every job is a DataFrame plan or an MLlib pipeline; only model
parameters and bounded summaries reach the Spark driver.

Layout:
    sources    table schemas, readers, model and table store
    functions  column expressions shared by the jobs
    operators  reusable distributed building blocks (ranking, AUC, quantiles)
    plans      the jobs themselves, one function per report or training step
    models     feature encoding and the classifiers
    streaming  Structured Streaming versions of the hit-feed jobs
"""

__version__ = "0.1.0"
