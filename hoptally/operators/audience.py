"""Audience reports: clicks by location, local time, language and device."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    get,
    lit,
    size,
    weekday,
    when,
)

from hoptally.functions.columns import most_frequent
from hoptally.functions.epoch import (
    floor_to,
    hour_of_day,
    is_region,
    utc_day,
    to_local_time_ms,
)
from hoptally.functions.headers import (
    extract_browser,
    classify_device,
    preferred_language,
)
from hoptally.operators.groups import with_total
from hoptally.operators.traffic import click_count_aggs, click_share, count_rollup_aggs


def count_by_grid_cell(
    clicks: DataFrame, cell_degrees: Sequence[int] = (1, 10)
) -> DataFrame:
    """Count clicks per latitude/longitude grid cell and find each cell's top destination.

    Positions that are incomplete, out of range or exactly (0, 0) are skipped as unknown.
    """
    latitude = get("position", 0)
    longitude = get("position", 1)
    has_valid_position = (
        (size("position") == 2)
        & latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    cell_size = col("cell_degrees")
    return (
        clicks.filter(has_valid_position)
        .groupBy(
            floor(latitude).cast("int").alias("south"),
            floor(longitude).cast("int").alias("west"),
            "dest_host",
        )
        .agg(*click_count_aggs())
        .withColumn("cell_degrees", explode(lit(list(cell_degrees))))
        .withColumns(
            {"south": floor_to("south", cell_size), "west": floor_to("west", cell_size)}
        )
        .groupBy("cell_degrees", "south", "west", "dest_host")
        .agg(*count_rollup_aggs())
        .groupBy("cell_degrees", "south", "west")
        .agg(
            *count_rollup_aggs(), most_frequent("dest_host", "clicks").alias("top_host")
        )
    )


def count_by_local_hour(clicks: DataFrame) -> DataFrame:
    """Count each country's clicks by the visitor's local weekday (1 is Monday) and hour."""
    return (
        clicks.filter(is_region("time_zone"))
        .withColumn("local_ms", to_local_time_ms("ts_ms", "time_zone"))
        .groupBy(
            "country_code",
            (weekday(utc_day("local_ms")) + 1).alias("local_weekday"),
            hour_of_day("local_ms").alias("local_hour"),
        )
        .agg(count("*").alias("clicks"))
        .withColumn(
            "country_clicks", F.sum("clicks").over(Window.partitionBy("country_code"))
        )
        .withColumn("share", click_share("country_clicks"))
        .drop("country_clicks")
    )


def language_shares(clicks: DataFrame) -> DataFrame:
    """Compute each destination's click count and share by preferred language.

    Clicks are pre-aggregated by raw header before the headers are parsed.
    """
    counts = (
        clicks.groupBy("dest_host", "accept_language")
        .agg(count("*").alias("clicks"))
        .groupBy("dest_host", preferred_language("accept_language").alias("lang"))
        .agg(F.sum("clicks").alias("clicks"))
    )
    return with_total(counts, ["dest_host"], "clicks", "host_clicks").select(
        *counts.columns, click_share("host_clicks").alias("share")
    )


def agent_breakdown(clicks: DataFrame) -> DataFrame:
    """Count daily clicks by device and browser, with subtotals per device and per day."""
    detail = when(col("device").isNull(), "day").when(col("browser").isNull(), "device")
    levels = ["day", "device", "browser"]
    agent_cols = {
        "device": classify_device("user_agent"),
        "browser": extract_browser("user_agent"),
    }
    return (
        clicks.withColumns(agent_cols)
        .groupBy(levels)
        .agg(*click_count_aggs())
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(*count_rollup_aggs())
        .withColumn("detail", detail.otherwise("browser"))
        .fillna("", ["device", "browser"])
        .select("day", "detail", "device", "browser", "clicks", "first_visits")
    )
