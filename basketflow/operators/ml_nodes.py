"""The model node's modes: regression, classification and clustering.

Each mode fits a Spark ML estimator on a feature table and returns one
prediction per row: regression the predicted value, classification the
predicted class, clustering the cluster index.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODES = ("regression", "classification", "clustering")


def model_node(df: DataFrame, mode: str, features: list[str], label: str | None = None,
               key: str = "id", params: dict | None = None) -> DataFrame:
    """(key, prediction) for every row of ``df``."""
    params = params or {}
    assemble = VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep")
    if mode == "regression":
        est = GBTRegressor(featuresCol="raw_features", labelCol=label, seed=42,
                           maxIter=params.get("iterations", 20), maxDepth=params.get("depth", 5))
        stages = [assemble, est]
    elif mode == "classification":
        est = LogisticRegression(featuresCol="raw_features", labelCol=label,
                                 maxIter=params.get("iterations", 50), regParam=params.get("reg", 0.01))
        stages = [assemble, est]
    elif mode == "clustering":
        scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
        est = KMeans(featuresCol="features", k=params.get("k", 4), seed=42, maxIter=params.get("iterations", 20))
        stages = [assemble, scale, est]
    else:
        raise ValueError(f"unknown model mode '{mode}'; known: {list(MODES)}")
    model = Pipeline(stages=stages).fit(df)
    return model.transform(df).select(key, F.col("prediction").cast("double").alias("prediction"))
