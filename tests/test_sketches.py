"""Test that approximate results stay within their documented error bounds."""

from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from hoptally.functions.distinct import distinct_sketch, estimate_merged_distinct
from hoptally.jobs.summaries import HostFrequencyStore
from hoptally.operators import windows as sliding
from hoptally.operators.cardinality import referrer_overlap
from hoptally.operators.frequency import CountMin, estimate_heavy_hitters
from hoptally.plans import feed, sketches, windows
from hoptally.plans.inputs import (
    DIRECTED_CLICKS_CTE,
    FEED_CLICKS_CTE,
    HISTORY_CLICKS_CTE,
    read_feed_clicks,
    read_history_clicks,
)
from tests.support import (
    assert_estimates_are_close,
    to_multiset,
    collect_records,
    run_sql,
)


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(result, data_dir, sql, *key_cols):
    """Pair each result row with its exact SQL row by key, asserting that the keys match."""
    exact_rows = run_sql(data_dir, sql)
    exact_by_key = {tuple(row[name] for name in key_cols): row for row in exact_rows}
    rows = collect_records(result)
    assert to_multiset(
        tuple(row[name] for name in key_cols) for row in rows
    ) == to_multiset(exact_by_key)
    return [(row, exact_by_key[tuple(row[name] for name in key_cols)]) for row in rows]


def test_count_min_merges_losslessly_and_never_undercounts_with_collisions(spark):
    sketch = CountMin(error=0.1)
    df = spark.range(3000).selectExpr("id % 7 AS part", "string(int(sqrt(id))) AS item")
    sketch_df = sketch.build(df, [], "item", lit(1))
    assert to_multiset(
        sketch.merge(sketch.build(df, ["part"], "item", lit(1)), [])
    ) == to_multiset(sketch_df)
    assert sketch_df.count() <= sketch.depth * sketch.width

    exact_df = df.groupBy("item").count()
    estimates_df = sketch.estimate(
        exact_df, sketch.with_total(sketch_df, []), [], "item"
    ).join(exact_df, "item")
    overcounts = [row["estimate"] - row["count"] for row in estimates_df.collect()]
    assert len(overcounts) == exact_df.count()
    assert 0 <= min(overcounts) < max(overcounts) <= 0.1 * 3000


def test_merged_distinct_sketches_count_each_value_once(spark):
    df = spark.range(300_000).selectExpr(
        "id % 11 AS part", "string(id % 100000) AS value"
    )
    sketches_df = df.groupBy("part").agg(distinct_sketch("value").alias("sketch"))
    assert sketches_df.agg(estimate_merged_distinct("sketch")).first()[
        0
    ] == pytest.approx(100_000, rel=0.05)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 5000


def test_host_frequencies(spark, data_dir):
    sql = f"""WITH {HISTORY_CLICKS_CTE}, {DIRECTED_CLICKS_CTE}
        SELECT direction, hostname, count(*) AS n, (SELECT count(*) FROM clicks) AS total
        FROM directed GROUP BY direction, hostname"""
    result = sketches.sketch_host_frequencies(spark, data_dir)
    pairs = pair_with_exact_rows(result, data_dir, sql, "direction", "hostname")
    assert all(row["all_clicks"] == exact["total"] for row, exact in pairs)
    errors = [(row["estimate"] - exact["n"]) / exact["total"] for row, exact in pairs]
    assert min(errors) >= 0
    assert sum(error <= 0.0001 for error in errors) >= 0.99 * len(errors)


def test_host_frequencies_for_date_range(spark, awkward_data, tmp_path):
    clicks_df = read_history_clicks(spark, awkward_data)
    day = date(2024, 3, 7)
    store = HostFrequencyStore(spark, str(tmp_path))
    store.summarize(clicks_df)
    outbound_df = store.estimates(day, day).filter("direction = 'outbound'")
    exact_df = clicks_df.filter(col("day") == day).groupBy("dest_host").count()
    assert to_multiset(outbound_df.select("hostname", "estimate")) == to_multiset(
        exact_df
    )


def test_top_urls_are_exact_when_sketch_is_sparse(spark, data_dir):
    sql = f"""WITH {HISTORY_CLICKS_CTE}, {DIRECTED_CLICKS_CTE},
        counts AS (
            SELECT day, direction, if(direction = 'inbound', r, u) AS url, count(*) AS n
            FROM directed GROUP BY ALL)
        SELECT day, direction, url, rank() OVER (w ORDER BY n DESC, url) AS rank, n,
               sum(n) OVER w AS total
        FROM counts WINDOW w AS (PARTITION BY day, direction)
        QUALIFY rank <= 10 AND n * 100 >= total"""
    assert to_multiset(sketches.sketch_top_urls(spark, data_dir)) == to_multiset(
        run_sql(data_dir, sql)
    )


def test_window_top_hosts_are_exact_when_sketch_is_sparse(spark, sample_data):
    exact_rows = run_sql(
        sample_data, f"SELECT * EXCLUDE (day) FROM ({windows.SLIDING_TOP_HOSTS_SQL})"
    )
    assert to_multiset(
        windows.sliding_sketch_leaders(spark, sample_data)
    ) == to_multiset(exact_rows)


def test_window_sketches_find_all_heavy_hitters_despite_collisions(spark, awkward_data):
    window_spec = sliding.SlidingWindows()
    pane_counts_df = sliding.count_pane_facets(
        read_feed_clicks(spark, awkward_data), window_spec
    )
    hosts_df = sliding.count_pane_hosts(pane_counts_df)
    totals_df = sliding.compute_window_totals(pane_counts_df, window_spec)
    heavy_hitters = estimate_heavy_hitters(
        hosts_df, totals_df, window_spec, CountMin(error=0.3)
    ).collect()
    estimates = {row[:3]: row.clicks for row in heavy_hitters}
    overcounts = [
        estimates[row["window_end_ms"], row["direction"], row["hostname"]]
        - row["clicks"]
        for row in run_sql(awkward_data, windows.SLIDING_HEAVY_HITTERS_SQL)
    ]
    assert 0 <= min(overcounts) < max(overcounts)


def test_distinct_rollup(spark, data_dir):
    sql = f"""WITH {HISTORY_CLICKS_CTE}
        SELECT grain, period_ms, count(*) AS clicks, max(ts_ms) AS ts_ms,
               count(DISTINCT dest_host) AS dest_hosts, count(DISTINCT c) AS countries,
               count(DISTINCT u) AS dest_urls
        FROM (SELECT *, unnest(['hour', 'day', 'week', 'all']) AS grain, unnest([
            t // 3600 * 3600000, epoch_ms(day), epoch_ms(date_trunc('week', day)), 0]) AS period_ms
            FROM clicks) GROUP BY ALL"""
    result = sketches.sketch_distinct_rollup(spark, data_dir)
    pairs = pair_with_exact_rows(
        result, data_dir, sql, "grain", "period_ms", "clicks", "ts_ms"
    )
    for name in ("dest_hosts", "countries", "dest_urls"):
        assert_estimates_are_close((row[name], exact[name]) for row, exact in pairs)


def test_rolling_reach(spark, data_dir):
    sql = f"""WITH {HISTORY_CLICKS_CTE}
        SELECT dest_host, day + ahead AS day, count(*) AS clicks,
               count(DISTINCT source_host) AS referrers, count(DISTINCT c) AS countries
        FROM (SELECT *, unnest(range(7))::INTEGER AS ahead FROM clicks)
        GROUP BY 1, 2 HAVING min(ahead) = 0"""
    result = sketches.sketch_rolling_reach(spark, data_dir)
    pairs = pair_with_exact_rows(result, data_dir, sql, "dest_host", "day", "clicks")
    for name in ("referrers", "countries"):
        assert min(row[name] for row, _ in pairs) >= 1
        assert_estimates_are_close((row[name], exact[name]) for row, exact in pairs)


def assert_overlaps_are_close(result, referrers: dict[str, set]):
    rows_by_pair = {
        (row["host_a"], row["host_b"]): row for row in collect_records(result)
    }
    assert sorted(rows_by_pair) == list(combinations(sorted(referrers), 2))
    for (a, b), row in rows_by_pair.items():
        union_size = len(referrers[a] | referrers[b])
        intersection_size = len(referrers[a] & referrers[b])
        assert abs(row["either_count"] - union_size) <= 0.10 * union_size + 2
        assert abs(row["both_count"] - intersection_size) <= 0.15 * union_size + 4
        assert 0 <= row["both_count"] <= row["either_count"]


def test_referrer_overlap(spark, data_dir):
    sql = f"""WITH {HISTORY_CLICKS_CTE}
        SELECT dest_host, list(source_host) AS sources FROM clicks GROUP BY ALL
        HAVING count(*) * 100 >= (SELECT count(*) FROM clicks)"""
    referrers = {
        row["dest_host"]: set(row["sources"]) for row in run_sql(data_dir, sql)
    }
    assert_overlaps_are_close(
        sketches.sketch_referrer_overlap(spark, data_dir), referrers
    )


def test_referrer_overlap_when_sets_exceed_sketch_size(spark):
    clicks_df = spark.range(90_000).selectExpr(
        "string(id div 30000) AS dest_host",
        "string(id - id div 30000 * 12000) AS source_host",
    )
    referrers = defaultdict(set)
    for row in collect_records(clicks_df):
        referrers[row["dest_host"]].add(row["source_host"])
    assert_overlaps_are_close(referrer_overlap(clicks_df), referrers)


def test_accuracy_audit(spark, data_dir):
    sql = f"""WITH {HISTORY_CLICKS_CTE}
        SELECT day, count(DISTINCT dest_host) AS exact_hosts, unnest([8, 10, 12, 14]) AS index_bits
        FROM clicks GROUP BY day"""
    result = sketches.sketch_accuracy_audit(spark, data_dir)
    normalized_errors = []
    for row, _ in pair_with_exact_rows(
        result, data_dir, sql, "day", "index_bits", "exact_hosts"
    ):
        exact = row["exact_hosts"]
        estimate = row["estimated_hosts"]
        assert row["standard_error"] == pytest.approx(
            1.04 / 2 ** (row["index_bits"] / 2)
        )
        assert row["relative_error"] == pytest.approx(estimate / exact - 1)
        normalized_errors.append(
            abs(estimate - exact) / (3 * row["standard_error"] * exact + 2)
        )
    assert max(normalized_errors) <= 2
    assert sum(error <= 1 for error in normalized_errors) >= 0.95 * len(
        normalized_errors
    )


def test_lag_quantiles(spark, data_dir):
    sql = f"""WITH {FEED_CLICKS_CTE}
        SELECT topic, epoch_ms(received_at) // 300000 * 300000 AS bucket_ms, count(*) AS clicks,
               list(epoch_ms(received_at) - ts_ms) AS lags
        FROM clicks GROUP BY ALL"""
    result = feed.feed_lag_quantiles(spark, data_dir)
    for row, exact in pair_with_exact_rows(
        result, data_dir, sql, "topic", "bucket_ms", "clicks"
    ):
        lags = exact["lags"]
        assert row["max_lag_ms"] == max(lags)
        for name, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert row[name] in lags
            assert sum(lag <= row[name] for lag in lags) >= (quantile - 0.001) * len(
                lags
            )
            assert sum(lag < row[name] for lag in lags) <= (quantile + 0.001) * len(
                lags
            )
