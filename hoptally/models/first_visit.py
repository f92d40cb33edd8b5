"""A classifier that predicts whether a click comes from a first-time visitor.

The model is a logistic regression on the hashed referrer, destination, country, device class and
link age. Feature hashing keeps the model size fixed and handles unseen values safely.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log

from hoptally.functions.epoch import HOUR_MS
from hoptally.functions.headers import classify_device
from hoptally.models.convergence import warn_if_not_converged
from hoptally.operators.clicks import is_logged_before
from hoptally.session import materialize

_PROBABILITY_EPSILON = 1e-6


def _feature_columns() -> dict[str, Column]:
    age_hours = greatest((col("ts_ms") - col("created_ms")) / HOUR_MS, lit(0))
    return {
        "source_host": col("source_host"),
        "dest_host": col("dest_host"),
        "country_code": col("country_code"),
        "device": classify_device("user_agent"),
        "link_age": floor(log(5.0, age_hours + 1)).cast("string"),
    }


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_feature_columns()),
        outputCol="features",
        numFeatures=num_features,
    )
    return hasher.transform(df)


def train(
    clicks: DataFrame,
    model_path: str,
    l2_penalty: float = 4.0,
    num_features: int = 2**16,
    tolerance: float = 1e-4,
    max_iterations: int = 500,
) -> int:
    """Fit the model, save it to a new directory and return the number of training clicks.

    ``l2_penalty`` is relative to the summed loss, not the mean, so it shrinks the weights of rare
    values and has less effect as the data grows. Training stops when the loss converges to within
    ``tolerance``, or with a warning at ``max_iterations``. If there are no clicks, no model is
    saved.
    """
    features = _feature_columns()
    examples = materialize(
        clicks.withColumns(features).groupBy("first_visit", *features).count()
    )
    training_clicks = examples.agg(F.sum("count")).first()[0]
    if not training_clicks:
        return 0
    model = LogisticRegression(
        labelCol="first_visit",
        weightCol="count",
        family="binomial",
        regParam=l2_penalty / training_clicks,
        standardization=False,
        maxIter=max_iterations,
        tol=tolerance,
    ).fit(_hash_features(examples, num_features))
    warn_if_not_converged(
        "the first-visit model", model.summary.totalIterations, max_iterations
    )
    model.save(model_path)
    return training_clicks


def score(clicks: DataFrame, model_path: str) -> DataFrame:
    """Score each click with the saved model, adding a ``probability`` strictly between 0 and 1."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        _hash_features(clicks.withColumns(_feature_columns()), model.numFeatures)
    )
    probability = (
        vector_to_array("probability")[1] * (1 - 2 * _PROBABILITY_EPSILON)
        + _PROBABILITY_EPSILON
    )
    return scored.select(*clicks.columns, probability.alias("probability"))


def train_and_score(clicks: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on clicks before ``cutoff`` and score the rest (0.5 if there is no training data)."""
    is_training = is_logged_before(cutoff)
    if train(clicks.filter(is_training), model_path):
        return score(clicks.filter(~is_training), model_path)
    return clicks.filter(~is_training).withColumn("probability", lit(0.5))
