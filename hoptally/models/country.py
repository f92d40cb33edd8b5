"""Imputation of missing countries from the browser's Accept-Language header."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    posexplode,
    product,
    regexp_extract,
    when,
    zeroifnull,
)

from hoptally.functions.columns import most_frequent
from hoptally.functions.epoch import date_to_epoch_ms
from hoptally.operators.groups import materialize_for_join, grand_total, skew_safe_join
from hoptally.session import materialize


def _explode_backoff_features() -> Column:
    """Explode a header into increasingly general features: full header, first tag, language."""
    tag = lower(regexp_extract("header", r"^\s*([A-Za-z0-9_-]*)", 1))
    features = array("header", tag, regexp_extract(tag, "^[a-z]*", 0))
    return posexplode(features).alias("level", "clue")


def predict_countries(
    visits: DataFrame, cutoff: date, smoothing: float = 2.0
) -> DataFrame:
    """Train on labelled visits before ``cutoff`` and return a ``predicted_code`` for all others.

    A header's country probabilities are interpolated across its backoff features. A feature seen
    ``n`` times takes ``n / (n + smoothing)`` of the remaining weight, so a frequent header relies
    on its own counts and an unseen one backs off to its language. Each distinct header is scored
    once. Later labelled visits keep their ``country_code`` so that accuracy can be measured.

    Any remaining weight goes to the country priors. Among countries never seen with any of a
    header's features, only the most frequent overall can rank first, so the others aren't scored.
    """
    rows = visits.select(
        "line_id",
        (col("ts_ms") < date_to_epoch_ms(cutoff)).alias("is_earlier"),
        coalesce("accept_language", lit("")).alias("header"),
        nullif("country_code", lit("")).alias("country_code"),
    )
    is_training = col("is_earlier") & col("country_code").isNotNull()
    headers = materialize(
        rows.groupBy(
            "header", when(is_training, col("country_code")).alias("code")
        ).count()
    )

    keys = ["level", "clue"]
    examples = headers.filter(col("code").isNotNull())
    feature_country_counts = materialize(
        examples.select("*", _explode_backoff_features())
        .groupBy(*keys, "code")
        .agg(F.sum("count").alias("visits"))
    )
    share = (F.sum("count") / grand_total(examples, "count")).alias("share")
    priors = examples.groupBy("code").agg(share)
    top_country = priors.agg(most_frequent("code", "share")).scalar().alias("code")

    feature_totals = feature_country_counts.groupBy(*keys).agg(
        F.sum("visits").alias("seen")
    )
    header_window = Window.partitionBy("header")
    backoff_weight = product(smoothing / (zeroifnull("seen") + smoothing))
    to_score = headers.filter(col("code").isNull()).select(
        "header", _explode_backoff_features()
    )
    weighted = skew_safe_join(to_score, feature_totals, keys, "left").withColumns(
        {
            "weight": backoff_weight.over(header_window.orderBy("level")) / smoothing,
            "left_over": backoff_weight.over(header_window),
        }
    )
    fallbacks = weighted.filter("level = 0").select("header", "left_over", top_country)
    candidates = (
        skew_safe_join(weighted, feature_country_counts, keys)
        .unionByName(fallbacks, allowMissingColumns=True)
        .groupBy("header", "code", "left_over")
        .agg(zeroifnull(F.sum(col("weight") * col("visits"))).alias("chance"))
    )
    probability = F.round(col("chance") + col("left_over") * col("share"), 12)
    predictions = materialize_for_join(
        skew_safe_join(candidates, priors, ["code"])
        .groupBy("header")
        .agg(most_frequent("code", probability).alias("predicted_code"))
    )
    scored = skew_safe_join(rows.filter(~is_training), predictions, ["header"], "left")
    return scored.select("line_id", "country_code", "predicted_code")
