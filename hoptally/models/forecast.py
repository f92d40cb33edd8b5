"""Week-ahead forecasts of hourly clicks for each regularly visited destination."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expm1,
    floor,
    lit,
    log1p,
    pmod,
    zeroifnull,
)

from hoptally.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    WEEK_MS,
    floor_to,
    hour_of_day,
    date_to_epoch_ms,
    explode_periods,
)
from hoptally.operators.clicks import is_logged_before
from hoptally.operators.groups import grand_total
from hoptally.session import materialize

HISTORY_WEEKS = 4

# Exponential decay: the weight of each week of history relative to the following week.
_WEEKLY_DECAY = 0.7


def forecast_week(
    clicks: DataFrame,
    start: date,
    min_active_days: int = 14,
    prior_strength: float = 40.0,
) -> DataFrame:
    """Forecast the 168 hours from ``start`` using the previous four weeks, alongside ``actual``.

    The model works on ``ln(1 + clicks)``, which keeps traffic spikes from dominating. A host's
    forecast is its recent level times seasonal factors for hour of day and day of week. Each
    factor is shrunk towards the global one, more strongly for low-traffic hosts;
    ``prior_strength`` is the activity at which both have equal weight. Fitting needs only a few
    sums per host, so all hosts are fitted at once.
    """
    start_ms = date_to_epoch_ms(start)
    hour_ms = col("hour_ms")
    history_start = start - timedelta(weeks=HISTORY_WEEKS)
    end = start + timedelta(weeks=1)
    end_ms = date_to_epoch_ms(end)
    hourly = materialize(
        clicks.filter(~is_logged_before(history_start) & is_logged_before(end))
        .groupBy("dest_host", floor_to("ts_ms", HOUR_MS).alias("hour_ms"))
        .agg(count("*").alias("actual"))
    )
    day = floor(hour_ms / DAY_MS)
    seasonalities = {
        "hour": (hour_of_day(hour_ms), 24),
        "weekday": (pmod(day, lit(7)), 7),
    }
    phases = {name: phase for name, (phase, _) in seasonalities.items()}

    weeks_ago = floor((start_ms - 1 - hour_ms) / WEEK_MS)
    activity = log1p("actual") * F.pow(_WEEKLY_DECAY, weeks_ago)
    history = hourly.filter(hour_ms < start_ms).withColumns(
        {**phases, "activity": activity}
    )
    weighted_hours = 168 * sum(_WEEKLY_DECAY**week for week in range(HISTORY_WEEKS))
    forecast = (
        history.groupBy("dest_host")
        .agg(
            F.sum("activity").alias("host_activity"),
            count_distinct(day).alias("active_days"),
        )
        .filter(col("active_days") >= min_active_days)
        .withColumn("hour_ms", explode_periods(lit(start_ms), lit(end_ms - 1), HOUR_MS))
        .withColumns({**phases, "expected": col("host_activity") / weighted_hours})
    )
    for name, (_, period) in seasonalities.items():
        host_profiles = history.groupBy("dest_host", name).agg(
            F.sum("activity").alias("own")
        )
        global_share = F.sum("activity") / grand_total(history, "activity")
        global_profile = history.groupBy(name).agg(global_share.alias("usual"))
        smoothed_share = (zeroifnull("own") + prior_strength * zeroifnull("usual")) / (
            col("host_activity") + prior_strength
        )
        forecast = (
            forecast.join(host_profiles, ["dest_host", name], "left")
            .join(broadcast(global_profile), name, "left")
            .withColumn("expected", col("expected") * smoothed_share * period)
            .drop("own", "usual")
        )
    return forecast.join(hourly, ["dest_host", "hour_ms"], "left").select(
        "dest_host",
        "hour_ms",
        zeroifnull("actual").alias("actual"),
        expm1("expected").alias("forecast"),
    )
