"""Short link reports: lifecycles, creator reach and campaign clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, unix_date, when

from hoptally.functions.columns import explode_labelled_values, most_frequent, sum_where
from hoptally.functions.epoch import DAY_MS
from hoptally.functions.urls import form_decoded, query_parameter
from hoptally.operators.groups import (
    group_min,
    group_sum,
    add_window_measures,
    preceding_sum,
)
from hoptally.operators.traffic import click_count_aggs, count_rollup_aggs


def compute_link_lifecycles(clicks: DataFrame) -> DataFrame:
    """Compute each link's creation time and its first, last and median click times.

    The median is exact. It comes from a running sum of the link's per-second click counts, which
    is spread over many tasks for popular links.
    """
    link_clicks = clicks.filter(col("link").isNotNull())
    per_second_counts = add_window_measures(
        link_clicks.groupBy("link", "ts_ms").agg(
            count("*").alias("clicks"), F.min("created_ms").alias("claimed_ms")
        ),
        ["link"],
        ["ts_ms"],
        earlier_clicks=preceding_sum("clicks"),
        link_clicks=group_sum("clicks"),
        created_ms=group_min("claimed_ms"),
    )
    has_reached_median = 2 * (col("earlier_clicks") + col("clicks")) >= col(
        "link_clicks"
    )
    is_first_day = (col("ts_ms") - col("created_ms")).between(0, DAY_MS - 1)
    lifecycles = per_second_counts.groupBy("link").agg(
        F.sum("clicks").alias("clicks"),
        F.min("created_ms").alias("created_ms"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.min(when(has_reached_median, col("ts_ms"))).alias("half_ms"),
        F.sum(is_first_day.cast("int") * col("clicks")).alias("first_day_clicks"),
    )
    short_links = link_clicks.groupBy("link").agg(
        count_distinct("short_link").alias("short_links")
    )
    columns = ["link", "clicks", "short_links", *lifecycles.columns[2:]]
    return lifecycles.join(short_links, "link").select(columns)


def compute_creator_reach(clicks: DataFrame) -> DataFrame:
    """Compute each creator's clicks, top link and distinct links, hosts, countries and days.

    The four dimensions are unpivoted into facet/value rows, which needs one scan and no join.
    """
    facets = {
        "short_links": "short_link",
        "dest_hosts": "dest_host",
        "countries": "country_code",
        "active_days": unix_date("day").cast("string"),
    }
    facet = col("facet")
    is_link = facet == "short_links"
    is_day = facet == "active_days"
    return (
        clicks.fillna("", ["creator"])
        .select(
            "creator", "first_visit", explode_labelled_values("facet", "value", facets)
        )
        .filter(col("value").isNotNull())
        .groupBy("creator", "facet", "value")
        .agg(*click_count_aggs())
        .groupBy("creator")
        .agg(
            sum_where(is_day, "clicks").alias("clicks"),
            sum_where(is_day, "first_visits").alias("first_visits"),
            *[count_if(facet == name).alias(name) for name in facets],
            most_frequent(when(is_link, col("value")), "clicks").alias("best_link"),
            F.max(when(is_link, col("clicks"))).alias("best_link_clicks"),
        )
    )


def count_campaign_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks by destination host and the URL's ``utm_campaign`` and ``utm_source``.

    Clicks are pre-aggregated by raw tag value before URL decoding, so each variant is decoded once.
    """
    url = col("dest_url")
    tags = {"campaign": "utm_campaign", "campaign_source": "utm_source"}
    return (
        clicks.filter(url.contains("utm_campaign="))
        .withColumns(
            {name: query_parameter(url, parameter) for name, parameter in tags.items()}
        )
        .filter(col("campaign") != "")
        .groupBy("dest_host", *tags)
        .agg(
            *click_count_aggs(),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .withColumns({name: form_decoded(name) for name in tags})
        .groupBy("dest_host", *tags)
        .agg(
            *count_rollup_aggs(),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
