"""Alerts on destinations whose per-minute traffic share surges above their recent baseline."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from hoptally.functions.columns import ONE_PERCENT, reaches_share, sum_where
from hoptally.functions.epoch import MINUTE_MS, floor_to, explode_periods, utc_day
from hoptally.operators.groups import skew_safe_join
from hoptally.session import in_background
from hoptally.sources.tables import Batch, UpsertTable
from hoptally.streaming.runner import StreamRun, cached, collect_batch_periods
from hoptally.streaming.state import PeriodState

_PERIOD_MS = 10 * MINUTE_MS
_COUNT_KEYS = ("period", "minute_ms", "dest_host")


@dataclass(frozen=True)
class SurgeRule:
    """Thresholds for detecting a surge in a destination's per-minute traffic.

    A destination needs at least ``min_clicks``, ``min_share`` of the minute's clicks, and more than
    ``factor`` times its share over the preceding ``prior_minutes``. No alert is raised if that
    baseline window had no traffic at all.
    """

    prior_minutes: int = 30
    factor: int = 3
    min_clicks: int = 3
    min_share: Fraction = ONE_PERCENT

    @property
    def prior_ms(self) -> int:
        """The length of the baseline window, in milliseconds."""
        return self.prior_minutes * MINUTE_MS


def detect_surges(counts: DataFrame, minutes: DataFrame, rule: SurgeRule) -> DataFrame:
    """Return click totals and an ``alerts`` array for each of ``minutes`` that has clicks.

    ``counts`` holds clicks per ``minute_ms`` and ``dest_host``. History is joined only for hosts
    that reach the minimum share, which is at most ``1 / min_share`` hosts per minute.
    """
    minute = col("minute_ms")
    counted_ms = col("counted_ms")
    totals = (
        counts.groupBy(minute.alias("counted_ms"))
        .agg(F.sum("clicks").alias("clicks"))
        .withColumn(
            "minute_ms",
            explode_periods(counted_ms, counted_ms + rule.prior_ms, MINUTE_MS),
        )
        .groupBy("minute_ms")
        .agg(
            sum_where(counted_ms == minute, "clicks").alias("all_clicks"),
            sum_where(counted_ms < minute, "clicks").alias("prior_all_clicks"),
        )
        .filter("all_clicks > 0")
        .join(minutes, "minute_ms", "left_semi")
    )
    history = counts.select(
        "dest_host", minute.alias("counted_ms"), col("clicks").alias("then")
    )
    scaled_share = col("clicks").cast("decimal(18,0)") * col("prior_all_clicks")
    scaled_prior_share = col("prior_clicks").cast("decimal(18,0)") * col("all_clicks")
    alerts = (
        skew_safe_join(
            counts.filter(col("clicks") >= rule.min_clicks), totals, ["minute_ms"]
        )
        .filter(reaches_share("clicks", "all_clicks", rule.min_share))
        .withColumn(
            "counted_ms", explode_periods(minute - rule.prior_ms, minute - 1, MINUTE_MS)
        )
        .join(history, ["dest_host", "counted_ms"], "left")
        .groupBy("minute_ms", "dest_host", "clicks", "all_clicks", "prior_all_clicks")
        .agg(F.sum(zeroifnull("then")).alias("prior_clicks"))
        .filter(scaled_share > scaled_prior_share * rule.factor)
        .groupBy("minute_ms")
        .agg(
            collect_list(struct("dest_host", "clicks", "prior_clicks")).alias("alerts")
        )
    )
    return totals.join(alerts, "minute_ms", "left")


class SurgeAlerts:
    """Maintains the surge alert table from a stream of clicks.

    All alerts for a minute are stored in one row and replaced together, so an alert invalidated
    by late clicks is retracted.
    """

    def __init__(self, spark: SparkSession, root: str, rule: SurgeRule = SurgeRule()):
        self._rule = rule
        self._counts = PeriodState(
            spark,
            f"{root}/counts",
            "minute_ms bigint, dest_host string, clicks bigint",
            lambda partials: partials.groupBy(*_COUNT_KEYS).agg(
                F.sum("clicks").alias("clicks")
            ),
        )
        self._alerts = UpsertTable(
            spark,
            f"{root}/alerts",
            key="day date, minute_ms bigint",
            values=(
                "all_clicks bigint, prior_all_clicks bigint, "
                "alerts array<struct<dest_host:string,clicks:bigint,prior_clicks:bigint>>"
            ),
        )

    def start(self, clicks: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start surge detection on a stream of clicks."""
        self._alerts.create()
        return run.for_each_batch(clicks.select("ts_ms", "dest_host"), self.apply)

    def apply(self, clicks: DataFrame, batch: Batch) -> None:
        """Aggregate one batch and re-evaluate the minutes whose counts or baseline it changes."""
        minute = col("minute_ms")
        prior_ms = self._rule.prior_ms
        increments = (
            clicks.withColumn("minute_ms", floor_to("ts_ms", MINUTE_MS))
            .withColumn("period", floor_to(minute, _PERIOD_MS))
            .groupBy(*_COUNT_KEYS)
            .agg(count("*").alias("clicks"))
        )
        with cached(increments) as new_counts, in_background(
            clicks.sparkSession
        ) as submit:
            batch_minutes = new_counts.select("minute_ms").distinct()
            nearby_periods = explode_periods(
                minute - prior_ms, minute + prior_ms, _PERIOD_MS
            ).alias("period")
            stored_counts = self._counts.before(
                batch,
                collect_batch_periods(batch_minutes.select(nearby_periods), "period"),
            )
            submit(
                lambda: self._counts.add(
                    new_counts, batch, collect_batch_periods(new_counts, "period")
                )
            )
            affected_minutes = batch_minutes.select(
                explode_periods(minute, minute + prior_ms, MINUTE_MS).alias("minute_ms")
            )
            with cached(
                self._counts.merged(stored_counts.unionByName(new_counts))
            ) as counts:
                version = array(col("all_clicks") + col("prior_all_clicks"))
                updates = detect_surges(
                    counts, affected_minutes, self._rule
                ).withColumn("version", version)
                self._alerts.upsert(updates.withColumn("day", utc_day(minute)))

    def read(self) -> DataFrame:
        """Return one row per alert, excluding retracted alerts."""
        alerts = self._alerts.read().select("*", inline("alerts"))
        return alerts.select(
            "dest_host",
            "minute_ms",
            "clicks",
            "all_clicks",
            "prior_clicks",
            "prior_all_clicks",
        )
