"""A registry of previously unseen hosts that appear in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from hoptally.functions.urls import is_real_host
from hoptally.operators.clicks import INBOUND, OUTBOUND, explode_by_direction
from hoptally.session import materialize_as_table
from hoptally.sources.tables import Batch, UpsertTable
from hoptally.streaming.runner import StreamRun

# A late click can change a host's first-seen date, so the registry is partitioned by hostname hash.
_NUM_BUCKETS = 4


class NewHostRegistry:
    """Tracks each new host's earliest click and its click counts as referrer and as destination."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark,
            path,
            key="bucket int, hostname string",
            values=(
                "first_ms bigint, first_message_id bigint, "
                "inbound_clicks bigint, outbound_clicks bigint"
            ),
        )

    def start(
        self, clicks: DataFrame, known_df: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Register the hosts in ``clicks`` that match no ``hostname`` in the static ``known_df``.

        Running aggregates are kept in Spark's state store. Each batch emits only the hosts it
        updated, one row each, so the cost of the anti join is independent of a host's click volume.
        """
        known_hosts = materialize_as_table(known_df.select("hostname").distinct())
        first_click = F.min(struct("ts_ms", "message_id"))
        host_stats = (
            explode_by_direction(clicks)
            .filter(is_real_host("hostname"))
            .groupBy("hostname")
            .agg(
                first_click["ts_ms"].alias("first_ms"),
                first_click["message_id"].alias("first_message_id"),
                count_if(col("direction") == INBOUND).alias("inbound_clicks"),
                count_if(col("direction") == OUTBOUND).alias("outbound_clicks"),
                array(count("*")).alias("version"),
            )
            .withColumn("bucket", pmod(F.hash("hostname"), lit(_NUM_BUCKETS)))
        )

        def upsert_new_hosts(updated_hosts: DataFrame, _: Batch) -> None:
            self._table.upsert(updated_hosts.join(known_hosts, "hostname", "left_anti"))

        self._table.create()
        return run.for_each_batch(host_stats, upsert_new_hosts, output_mode="update")

    def read(self) -> DataFrame:
        """Return the current contents of the registry."""
        return self._table.read().drop("bucket")
