"""Queries over the referral graph of the click history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptally.graph import communities, ranking, reach, similarity
from hoptally.graph.edges import build_referral_edges
from hoptally.plans.inputs import HISTORY_CLICKS_CTE, read_history_clicks

_GRAPH = f"""{HISTORY_CLICKS_CTE},
edges AS (
    SELECT source_host AS source, dest_host AS dest, count(*) AS weight FROM clicks
    WHERE source <> dest AND NOT list_has_any([source, dest], ['DIRECT', 'INVALID']) GROUP BY ALL),
hosts AS (SELECT DISTINCT unnest([source, dest]) AS hostname FROM edges)"""


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_referral_edges(read_history_clicks(spark, data_dir))


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's PageRank, with edges weighted by click count."""
    return ranking.pagerank(_edges(spark, data_dir))


def host_hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's hub and authority scores using ten HITS iterations."""
    return ranking.compute_hits_scores(_edges(spark, data_dir))


def host_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of hosts that exchange most of their clicks with each other."""
    return communities.detect_communities(_edges(spark, data_dir))


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components to identify hosts isolated from the main referral graph."""
    return reach.find_connected_components(_edges(spark, data_dir))


HOST_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH},
links AS (SELECT source, dest FROM edges UNION ALL SELECT dest, source FROM edges),
labels (hostname, component) USING KEY (hostname) AS (
    SELECT hostname, hostname FROM hosts
    UNION ALL
    SELECT dest, min(changed.component)
    FROM labels changed JOIN links ON source = changed.hostname
    JOIN recurring.labels known ON known.hostname = dest
    WHERE changed.component < known.component GROUP BY dest)
SELECT *, count(*) OVER (PARTITION BY component) AS component_hosts FROM labels
"""


def host_referral_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's shortest-path distance in hops from the top ten referrers."""
    return reach.compute_referral_distances(_edges(spark, data_dir))


HOST_REFERRAL_DISTANCE_SQL = f"""
WITH RECURSIVE {_GRAPH},
origins AS (SELECT source FROM edges GROUP BY source ORDER BY sum(weight) DESC, source LIMIT 10),
paths (hostname, hops, origin) USING KEY (hostname) AS (
    SELECT source, 0, source FROM origins
    UNION ALL
    SELECT dest, min(hops) + 1, min(origin) FROM paths JOIN edges ON source = hostname
    WHERE dest NOT IN (SELECT hostname FROM recurring.paths) GROUP BY dest)
SELECT * FROM hosts LEFT JOIN paths USING (hostname)
"""


def similar_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all destination pairs whose referrer sets have high Jaccard similarity."""
    return similarity.find_similar_destinations(_edges(spark, data_dir))


SIMILAR_DESTINATIONS_SQL = f"""
WITH {_GRAPH},
fed AS (SELECT *, count(*) OVER (PARTITION BY dest) AS size FROM edges QUALIFY size >= 10)
SELECT a.dest AS host_a, b.dest AS host_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS similarity
FROM fed a JOIN fed b ON a.source = b.source AND a.dest < b.dest
GROUP BY a.dest, b.dest, a.size, b.size HAVING 5 * shared >= 2 * (a.size + b.size - shared)
"""
