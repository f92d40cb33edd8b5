"""Prediction of a new link's first-day clicks from its first hour of traffic."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
    pmod,
    sin,
)

from hoptally.functions.epoch import DAY_MS, HOUR_MS, date_to_epoch_ms
from hoptally.operators.groups import skew_safe_join
from hoptally.session import materialize


def count_early_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks in the first half hour, hour and day for each link clicked in its first hour."""
    link_clicks = clicks.filter(col("link").isNotNull())
    creation_times = link_clicks.groupBy("link").agg(
        F.min("created_ms").alias("created_ms")
    )
    age_ms = col("ts_ms") - col("created_ms")
    # Each record gives a lower bound on the link's age, so most clicks are dropped before the join.
    candidates = link_clicks.filter(age_ms.isNull() | (age_ms < DAY_MS)).select(
        "link", "ts_ms"
    )
    return (
        skew_safe_join(candidates, creation_times, ["link"])
        .filter(age_ms.between(0, DAY_MS - 1))
        .groupBy("link", "created_ms")
        .agg(
            count_if(age_ms < HOUR_MS).alias("first_hour_clicks"),
            count_if(age_ms < HOUR_MS // 2).alias("first_half_hour_clicks"),
            count("*").alias("first_day_clicks"),
        )
        .filter("first_hour_clicks > 0")
    )


def predict_first_day_clicks(clicks: DataFrame, start: date, end: date) -> DataFrame:
    """Predict the first-day clicks of the links created from ``start`` to ``end``, inclusive.

    The model is a linear regression of log growth after the first hour on that hour's click count,
    the share of those clicks in the first half hour, and the time of day. It is trained on links
    whose first day ended before ``start``. If there are none, it predicts no growth.
    """
    created = col("created_ms")
    hour_clicks = col("first_hour_clicks")
    angle = 2 * math.pi * pmod(created, lit(DAY_MS)) / DAY_MS
    features = {
        "size": log1p(hour_clicks),
        "scarcity": 1 / hour_clicks,
        "earliness": (col("first_half_hour_clicks") + 2) / (hour_clicks + 4),
        "sine": sin(angle),
        "cosine": cos(angle),
    }
    links = materialize(count_early_clicks(clicks)).withColumns(
        {**features, "label": log1p("first_day_clicks") - log1p(hour_clicks)}
    )
    links = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        links
    )
    examples = links.filter(created < date_to_epoch_ms(start) - DAY_MS)
    new_links = links.filter(
        created.between(date_to_epoch_ms(start), date_to_epoch_ms(end) + DAY_MS - 1)
    )

    if examples.filter("label > 0").isEmpty():
        scored = new_links.withColumn("prediction", lit(0.0))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=0.05)
            .fit(examples)
            .transform(new_links)
        )
    predicted = greatest(
        expm1(col("size") + col("prediction")), hour_clicks.cast("double")
    )
    return scored.select(
        "link", "first_hour_clicks", "first_day_clicks", predicted.alias("predicted")
    )
