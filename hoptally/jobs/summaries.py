"""Stores of compact, mergeable sketches that answer queries without rescanning the clicks."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoptally.operators.cardinality import (
    HOURLY_DISTINCT_COLUMNS,
    build_hourly_sketches,
    roll_up_sketches,
)
from hoptally.operators.clicks import explode_by_direction
from hoptally.operators.frequency import CountMin
from hoptally.operators.groups import broadcast_if_small
from hoptally.session import materialize, run_concurrently
from hoptally.sources.tables import PartitionedTable


class HostFrequencyStore:
    """Stores one Count-Min sketch of host frequencies per day and direction.

    A sketch cannot enumerate its keys, so each day's distinct hostnames are stored alongside it.
    """

    def __init__(self, spark: SparkSession, root: str, sketch: CountMin = CountMin()):
        self._sketch = sketch
        self.cells = PartitionedTable(
            spark, f"{root}/cells", "day date, direction string, cell int, tally bigint"
        )
        self.names = PartitionedTable(
            spark, f"{root}/names", "day date, direction string, hostname string"
        )

    def summarize(self, clicks: DataFrame) -> None:
        """Build sketches for the days in ``clicks``, overwriting those partitions."""
        keys = ["day", "direction"]
        counts = materialize(
            explode_by_direction(clicks).groupBy(*keys, "hostname").count()
        )
        cells = self._sketch.build(counts, keys, "hostname", col("count"))
        run_concurrently(
            clicks.sparkSession,
            partial(self.cells.replace, cells),
            partial(self.names.replace, counts),
        )

    def estimates(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Merge the sketches in a date range (all days by default) and estimate clicks per host."""
        sketch, keys = self._sketch, ["direction"]
        merged = sketch.with_total(
            sketch.merge(self.cells.read(start_date, end_date), keys), keys
        )
        hosts = (
            self.names.read(start_date, end_date)
            .select("direction", "hostname")
            .distinct()
        )
        cells = broadcast_if_small(merged, 2 * sketch.depth * sketch.width)
        estimates = sketch.estimate(hosts, cells, keys, "hostname")
        return estimates.withColumnRenamed("total", "all_clicks")


class DistinctCountStore:
    """Stores hourly HyperLogLog sketches of destination hosts, countries and destination URLs."""

    def __init__(self, spark: SparkSession, path: str):
        sketch_schema = ", ".join(f"{name} binary" for name in HOURLY_DISTINCT_COLUMNS)
        self.hours = PartitionedTable(
            spark,
            path,
            f"day date, hour_ms bigint, clicks bigint, ts_ms bigint, {sketch_schema}",
        )

    def summarize(self, clicks: DataFrame) -> None:
        """Build sketches for the days in ``clicks``, overwriting those partitions."""
        self.hours.replace(build_hourly_sketches(clicks))

    def rollup(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Estimate distinct counts in a date range by hour, day and week, and overall."""
        return roll_up_sketches(self.hours.read(start_date, end_date))
