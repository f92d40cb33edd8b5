"""Traffic reports on click sources, destination hosts and pages.

Each report aggregates the clicks once, using map-side partial aggregation, and derives everything
else from those counts.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    unix_date,
    when,
    zeroifnull,
)

from hoptally.functions.columns import (
    ONE_PERCENT,
    evaluated_once,
    reaches_share,
    sum_where,
)
from hoptally.functions.epoch import HOUR_MS, floor_to, week_start
from hoptally.functions.urls import (
    DIRECT,
    INVALID,
    is_ip_address,
    is_real_host,
    strip_query_and_fragment,
)
from hoptally.operators.clicks import explode_by_direction
from hoptally.operators.groups import (
    grand_total,
    group_sum,
    skew_safe_join,
    group_row_number,
    add_window_measures,
    top_k_per_group,
    with_total,
)
from hoptally.session import materialize


def click_count_aggs() -> list[Column]:
    """Return aggregate expressions that count ``clicks`` and ``first_visits``."""
    return [count("*").alias("clicks"), F.sum("first_visit").alias("first_visits")]


def count_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the results of ``click_count_aggs``."""
    return [
        F.sum("clicks").alias("clicks"),
        F.sum("first_visits").alias("first_visits"),
    ]


def click_share(total_col: str) -> Column:
    """Return a row's clicks as a fraction of ``total_col``."""
    return col("clicks") / col(total_col)


def _filter_real_hosts(clicks: DataFrame, host_col: str) -> DataFrame:
    return clicks.withColumn(host_col, evaluated_once(host_col)).filter(
        is_real_host(host_col)
    )


def compute_daily_host_stats(clicks: DataFrame) -> DataFrame:
    """Compute clicks, countries, share, rank and running total per day, direction and host."""
    counts = (
        explode_by_direction(clicks)
        .groupBy("day", "direction", "hostname")
        .agg(*click_count_aggs(), count_distinct("country_code").alias("countries"))
    )
    cumulative_window = Window.partitionBy("direction", "hostname").orderBy("day")
    ranked = add_window_measures(
        counts.withColumn("running_clicks", F.sum("clicks").over(cumulative_window)),
        ["day", "direction"],
        [desc("clicks"), "hostname"],
        rank=group_row_number(),
        day_clicks=group_sum("clicks"),
    )
    return ranked.select(
        *counts.columns,
        click_share("day_clicks").alias("share"),
        col("rank").cast("int"),
        "running_clicks",
    )


def compute_referral_flows(clicks: DataFrame) -> DataFrame:
    """Compute traffic per referrer and destination, its share of each, and rank per destination."""
    flows = clicks.groupBy("source_host", "dest_host").agg(
        *click_count_aggs(),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
    )
    ranked = add_window_measures(
        with_total(materialize(flows), ["source_host"], "clicks", "source_clicks"),
        ["dest_host"],
        [desc("clicks"), "source_host"],
        rank=group_row_number(),
        dest_clicks=group_sum("clicks"),
    )
    return ranked.select(
        *flows.columns,
        click_share("source_clicks").alias("share_of_source"),
        click_share("dest_clicks").alias("share_of_dest"),
        col("rank").cast("int"),
    )


def compute_source_mix(clicks: DataFrame) -> DataFrame:
    """Break down each destination's daily clicks by referrer type.

    The types are direct, invalid, own (self-referral), sister (a host that also appears as a click
    destination) and external.
    """
    source = col("source_host")
    counts = materialize(
        clicks.groupBy("day", "dest_host", "source_host").agg(
            count("*").alias("clicks")
        )
    )
    sister_hosts = counts.select(
        col("dest_host").alias("source_host"), lit(True).alias("sister")
    )
    referrer_type = (
        when(source == DIRECT, "direct")
        .when(source == INVALID, "invalid")
        .when(source == col("dest_host"), "own")
        .when(col("sister"), "sister")
        .otherwise("external")
    )
    return (
        skew_safe_join(counts, sister_hosts.distinct(), ["source_host"], "left")
        .groupBy("day", "dest_host")
        .agg(
            F.sum("clicks").alias("clicks"),
            *[
                sum_where(referrer_type == name, "clicks").alias(f"{name}_clicks")
                for name in ("direct", "invalid", "own", "sister", "external")
            ],
        )
    )


def rank_destinations_by_country(
    clicks: DataFrame, k: int = 10, min_share: Fraction = ONE_PERCENT
) -> DataFrame:
    """Rank each country's top destinations. ``lift`` is country share divided by overall share."""
    counts = materialize(
        clicks.groupBy("country_code", "dest_host").agg(count("*").alias("clicks"))
    )
    country_totals = counts.groupBy("country_code").agg(
        F.sum("clicks").alias("country_clicks")
    )
    host_totals = counts.groupBy("dest_host").agg(F.sum("clicks").alias("host_clicks"))
    overall_share = col("host_clicks") / grand_total(counts, "clicks")
    return (
        top_k_per_group(counts, ["country_code"], [desc("clicks"), "dest_host"], k)
        .join(country_totals, "country_code")
        .filter(reaches_share("clicks", "country_clicks", min_share))
        .join(host_totals, "dest_host")
        .select(
            "country_code",
            "rank",
            "dest_host",
            "clicks",
            click_share("country_clicks").alias("share"),
            (click_share("country_clicks") / overall_share).alias("lift"),
        )
    )


def compute_domain_totals(clicks: DataFrame) -> DataFrame:
    """Roll up destination traffic to every level of the domain hierarchy, ignoring case."""
    site_counts = (
        _filter_real_hosts(clicks, "dest_host")
        .filter(~is_ip_address("dest_host"))
        .groupBy(regexp_replace(lower("dest_host"), r"\.\z", "").alias("site"))
        .agg(*click_count_aggs())
    )
    label_count = size(split("site", r"\."))
    return (
        site_counts.withColumn("depth", explode(sequence(lit(1), label_count)))
        .withColumn("domain_name", expr("substring_index(site, '.', -depth)"))
        .groupBy("domain_name", "depth")
        .agg(
            *count_rollup_aggs(),
            sum_where(col("site") == col("domain_name"), "clicks").alias("own_clicks"),
            count("*").alias("sites"),
        )
    )


def find_trending_hosts(clicks: DataFrame, k: int = 10) -> DataFrame:
    """Find the top hosts per day and direction by click gain over the previous calendar day."""
    previous_day_window = (
        Window.partitionBy("direction", "hostname")
        .orderBy(unix_date("day"))
        .rangeBetween(-1, -1)
    )
    gains = (
        explode_by_direction(clicks)
        .groupBy("day", "direction", "hostname")
        .agg(count("*").alias("clicks"))
        .withColumn(
            "previous_clicks",
            coalesce(F.sum("clicks").over(previous_day_window), lit(0)),
        )
        .withColumn("gain", col("clicks") - col("previous_clicks"))
        .filter("gain > 0")
    )
    return top_k_per_group(
        gains, ["day", "direction"], [desc("gain"), "hostname"], k
    ).select(
        "day", "direction", "rank", "hostname", "clicks", "previous_clicks", "gain"
    )


def detect_hourly_spikes(
    clicks: DataFrame,
    baseline_hours: int = 24,
    z_threshold: int = 3,
    min_clicks: int = 10,
) -> DataFrame:
    """Find hours where a destination's z-score over its trailing baseline exceeds ``z_threshold``.

    Hours without clicks count as 0 and need no rows, since they add nothing to either sum. The
    comparison uses integers, scaled by the number of hours, to avoid rounding errors.
    """
    baseline_window = (
        Window.partitionBy("dest_host")
        .orderBy("hour_ms")
        .rangeBetween(-baseline_hours * HOUR_MS, -1)
    )
    decimal_clicks = col("clicks").cast("decimal(15,0)")
    total = zeroifnull("total")
    sum_squares = zeroifnull("squares")
    scaled_deviation = decimal_clicks * baseline_hours - total
    scaled_variance = sum_squares * baseline_hours - total * total
    return (
        clicks.groupBy("dest_host", floor_to("ts_ms", HOUR_MS).alias("hour_ms"))
        .agg(count("*").alias("clicks"))
        .withColumn("total", F.sum(decimal_clicks).over(baseline_window))
        .withColumn(
            "squares", F.sum(decimal_clicks * decimal_clicks).over(baseline_window)
        )
        .filter(col("clicks") >= min_clicks)
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            "dest_host",
            "hour_ms",
            "clicks",
            (total.cast("double") / baseline_hours).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_hours).alias("baseline_sd"),
        )
    )


def compute_referrer_retention(clicks: DataFrame) -> DataFrame:
    """Compute weekly referrer retention, with cohorts defined by the week first seen."""
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    # Every member is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_hosts").over(Window.partitionBy("cohort_week"))
    return (
        _filter_real_hosts(clicks, "source_host")
        .groupBy("source_host", week_start("day").alias("week"))
        .agg(count("*").alias("clicks"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("source_host"))
        )
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_hosts"), F.sum("clicks").alias("clicks"))
        .withColumn("cohort_hosts", cohort_size)
        .withColumn("retention", col("active_hosts") / col("cohort_hosts"))
    )


def get_top_pages(clicks: DataFrame, k: int = 10) -> DataFrame:
    """Return each destination's ``k`` most clicked pages, with their share of its total clicks."""
    page_counts = materialize(
        _filter_real_hosts(clicks, "dest_host")
        .groupBy("dest_host", strip_query_and_fragment("dest_url").alias("page"))
        .agg(*click_count_aggs())
    )
    host_totals = page_counts.groupBy("dest_host").agg(
        F.sum("clicks").alias("host_clicks")
    )
    return (
        top_k_per_group(page_counts, ["dest_host"], [desc("clicks"), "page"], k)
        .join(host_totals, "dest_host")
        .withColumn("share", click_share("host_clicks"))
        .select("dest_host", "rank", "page", "clicks", "first_visits", "share")
    )
