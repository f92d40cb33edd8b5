"""A classifier for crawlers and click inflaters, trained on analysts' spot-check labels.

Visitors are identified by user agent. No single feature indicates automation, since real users
reload pages and office machines are active all day, so a random forest combines the features.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, nullifzero, pmod, when, xxhash64

from hoptally.functions.columns import explode_labelled_values
from hoptally.functions.epoch import HOUR_MS, MINUTE_MS, floor_to, hour_of_day
from hoptally.functions.headers import classify_device
from hoptally.operators.clicks import extract_visits
from hoptally.operators.traffic import click_count_aggs
from hoptally.session import materialize


def _build_visitor_features(visits: DataFrame) -> DataFrame:
    """Return each visitor's ``clicks`` and its feature array, ``habits``.

    The features describe how clicks are distributed over pages, hosts and time. Clicks are
    pre-aggregated per value before the shuffle, so a high-volume visitor doesn't cause skew.
    """
    facets = {
        "page": col("dest_url"),
        "site": col("dest_host"),
        "referrer": col("source_host"),
        "minute": floor_to("ts_ms", MINUTE_MS),
        "hour": floor_to("ts_ms", HOUR_MS),
        "time_of_day": hour_of_day("ts_ms"),
        "day": col("day"),
    }

    def when_facet(facet: str, value: Column) -> Column:
        return when(col("facet") == facet, value)

    count = col("clicks").cast("double")
    clicks = F.sum(when_facet("day", count))
    features = [clicks, F.sum(when_facet("day", col("first_visits"))) / clicks]
    features.append((classify_device("user_agent") == "robot").cast("double"))
    for facet in facets:
        features += [
            F.count(when_facet(facet, count)) / clicks,
            F.sum(when_facet(facet, count**2)) / clicks**2,
        ]
    hashed = {name: xxhash64(value) for name, value in facets.items()}
    return (
        visits.select(
            "user_agent",
            "first_visit",
            explode_labelled_values("facet", "value", hashed),
        )
        .groupBy("user_agent", "facet", "value")
        .agg(*click_count_aggs())
        .groupBy("user_agent")
        .agg(clicks.cast("bigint").alias("clicks"), array(*features).alias("habits"))
    )


def _get_majority_labels(log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the majority-vote label per reviewed visitor; null on a tie or with no votes."""
    net_votes = F.sum(col("automated").cast("int") * 2 - 1)
    return (
        reviews.groupBy("line_id")
        .agg(net_votes.alias("balance"))
        .join(log.select("line_id", col("a").alias("user_agent")), "line_id")
        .groupBy("user_agent")
        .agg((nullifzero(F.sum("balance")) > 0).alias("verdict"))
    )


def classify_visitors(
    log: DataFrame, reviews: DataFrame, num_folds: int = 4, num_trees: int = 60
) -> DataFrame:
    """Predict the ``probability`` that each visitor with a valid visit is automated.

    ``reviews`` reference rows of ``log``, which need not be valid visits. The ``verdict`` of one in
    ``num_folds`` visitors is ``held_out`` for evaluation. All probabilities are null unless the
    training set contains both classes.
    """
    is_held_out = pmod(xxhash64("user_agent"), lit(num_folds)) == 0
    visitors = materialize(
        _build_visitor_features(
            extract_visits(log).filter(col("user_agent").isNotNull())
        )
        .join(_get_majority_labels(log, reviews), "user_agent", "left")
        .withColumns({"held_out": is_held_out, "features": array_to_vector("habits")})
    )
    examples = visitors.filter("NOT held_out AND verdict IS NOT NULL")
    probability = lit(None).cast("double")
    if examples.select("verdict").distinct().count() == 2:
        rf = RandomForestClassifier(
            numTrees=num_trees, maxDepth=8, minInstancesPerNode=2, seed=0
        )
        model = rf.fit(examples.withColumn("label", col("verdict").cast("int")))
        visitors = model.transform(visitors)
        probability = vector_to_array("probability")[1]
    return visitors.select(
        "user_agent", "clicks", "verdict", "held_out", probability.alias("probability")
    )
