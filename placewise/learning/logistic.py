"""Train, save and apply a logistic regression model whose features are column expressions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, exp, lit

from placewise.storage.scratch import materialize

_REGULARISATION = 1e-4
_TOLERANCE = 1e-4


def train(examples: DataFrame, features: Sequence[Column], path: str) -> None:
    """Fit a model to the boolean `label` column, weighted by `weight`, and save it to `path`.

    One all-zero example per class is added so that training succeeds on small or empty input.
    """
    feature_df = examples.select(
        array(*(feature.cast("double") for feature in features)).alias("features"),
        col("label").cast("double"),
        col("weight").cast("double"),
    )
    dummy_df = examples.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), len(features)), "id", lit(0.5)
    )
    train_df = materialize(feature_df.union(dummy_df)).withColumn(
        "features", array_to_vector("features")
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REGULARISATION, tol=_TOLERANCE
    )
    estimator.fit(train_df).write().overwrite().save(path)


def predict_probability(features: Sequence[Column], path: str) -> Column:
    """Return the saved model's probability as a native expression that Spark can compile inline."""
    model = LogisticRegressionModel.load(path)
    # Round to keep scores deterministic: the last digits depend on task completion order.
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients.toArray()], 6
    ).tolist()
    terms = (
        w * feature.cast("double") for w, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(intercept))))
