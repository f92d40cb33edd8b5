"""Test that the models beat simple baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from hoptally.functions.epoch import DAY_MS, HOUR_MS, WEEK_MS, date_to_epoch_ms
from hoptally.models import recommendations
from hoptally.models.automation import score_clients
from hoptally.models.country import predict_countries
from hoptally.models.first_visit import train, train_and_score
from hoptally.models.forecast import forecast_week
from hoptally.models.popularity import predict_first_day_clicks
from hoptally.models.reviewed_visitors import classify_visitors
from hoptally.models.rhythms import cluster_hourly_profiles
from hoptally.plans import models
from hoptally.plans.inputs import HISTORY_CLICKS_CTE, read_history_clicks
from hoptally.sources.datasets import SCHEMAS
from tests.support import to_multiset, create_df, collect_records, run_sql

CUTOFF_MS = date_to_epoch_ms(models.CUTOFF)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module", params=["sample_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clicks(data_dir):
    columns = "line_id, ts_ms, source_host, dest_host, first_visit, g, hc"
    return pd.DataFrame(
        run_sql(data_dir, f"WITH {HISTORY_CLICKS_CTE} SELECT {columns} FROM clicks")
    )


def test_first_visit_model_beats_referrer_rate_baseline(spark, data_dir, clicks):
    train_pdf = clicks[clicks.ts_ms < CUTOFF_MS]
    test_pdf = clicks[clicks.ts_ms >= CUTOFF_MS]
    result = table(models.first_visit_model(spark, data_dir))
    scored = test_pdf.merge(result, on=["line_id", "first_visit"])
    assert len(scored) == len(result) == len(test_pdf)
    assert scored.probability.between(0, 1, inclusive="neither").all()

    global_rate = train_pdf.first_visit.mean()
    by_source = train_pdf.groupby("source_host").first_visit
    rates = (by_source.sum() + 20 * global_rate) / (by_source.size() + 20)

    def log_loss(probability):
        return -np.log(
            np.where(scored.first_visit == 1, probability, 1 - probability)
        ).mean()

    assert log_loss(scored.probability) < log_loss(
        scored.source_host.map(rates).fillna(global_rate)
    )


def test_first_visit_model_does_not_leak_test_labels(spark, tiny_data, tmp_path):
    original_df = read_history_clicks(spark, tiny_data)
    is_test = col("ts_ms") >= CUTOFF_MS
    flipped_df = original_df.withColumn(
        "first_visit", (col("first_visit") + is_test.cast("int")) % 2
    )

    def predict(df, model_name):
        scored_df = train_and_score(df, models.CUTOFF, str(tmp_path / model_name))
        return dict(scored_df.select("line_id", "probability").collect())

    assert predict(original_df, "honest") == pytest.approx(
        predict(flipped_df, "flipped"), abs=1e-6
    )


def test_first_visit_probabilities_stay_nonzero_on_single_class_data(
    spark, awkward_data, tmp_path
):
    repeat_visits_df = read_history_clicks(spark, awkward_data).withColumn(
        "first_visit", lit(0)
    )
    scored = table(
        train_and_score(repeat_visits_df, date(2024, 3, 7), str(tmp_path / "model"))
    )
    assert len(scored) == repeat_visits_df.where("day >= '2024-03-07'").count()
    assert scored.probability.between(0, 0.01, inclusive="neither").all()


def test_training_warns_only_when_not_converged(spark, tiny_data, tmp_path, caplog):
    clicks_df = read_history_clicks(spark, tiny_data)
    train(clicks_df, str(tmp_path / "settled"))
    assert "not converged" not in caplog.text
    train(clicks_df, str(tmp_path / "hasty"), max_iterations=2)
    assert "the first-visit model has not converged in 2 iterations" in caplog.text


def test_country_model_accuracy_is_comparable_to_exact_header_baseline(spark, data_dir):
    sql = """SELECT line_id, t * 1000 AS ts_ms, ifnull(al, '') AS al, nullif(c, '') AS c
        FROM redirect_log
        WHERE t BETWEEN 0 AND 4294967295 AND r IS NOT NULL AND u IS NOT NULL AND nk IS NOT NULL"""
    visits = pd.DataFrame(run_sql(data_dir, sql))
    is_train = (visits.ts_ms < CUTOFF_MS) & visits.c.notna()
    result = table(models.missing_country_model(spark, data_dir))
    assert sorted(result.line_id) == sorted(visits.line_id[~is_train])
    assert set(result.predicted_code) <= set(visits.c[is_train])

    scored = visits[visits.c.notna()].merge(result, on="line_id")
    assert (scored.c == scored.country_code).all()
    mode_by_header = visits[is_train].groupby("al").c.agg(lambda codes: codes.mode()[0])
    baseline = scored.al.map(mode_by_header).fillna(visits.c[is_train].mode()[0])
    assert (scored.predicted_code == scored.c).mean() >= (
        baseline == scored.c
    ).mean() - 0.01


def test_unseen_header_falls_back_to_language_without_label_leakage(spark):
    train_visits = [("en-US", "US")] * 9 + [("de-DE,de", "DE")] * 4
    test_visits = [("de-AT", "AT")] * 20 + [(None, ""), ("xx", None)]
    rows = [(0, *visit) for visit in train_visits] + [
        (DAY_MS, *visit) for visit in test_visits
    ]
    schema = "line_id bigint, ts_ms bigint, accept_language string, country_code string"
    visits_df = create_df(
        spark, schema, [(line_id, *row) for line_id, row in enumerate(rows)]
    )
    predictions_df = predict_countries(visits_df, date(1970, 1, 2)).drop("line_id")
    assert to_multiset(predictions_df) == to_multiset(
        [("AT", "DE")] * 20 + [(None, "US")] * 2
    )


def test_country_candidate_pruning_matches_brute_force(spark):
    rng = random.Random(0)
    headers = [
        f"{lang}-{region},{n}"
        for lang in "abcdefgh"
        for region in "xyz"
        for n in range(3)
    ]
    train_visits = [
        (rng.choice(headers[:60]), rng.choice("AAAABBBCCDEFG")) for _ in range(40)
    ]

    def brute_force_predict(header):
        probabilities, backoff_weight = Counter(), 1.0
        for prefix_len in (5, 3, 1, 0):
            codes = [
                code
                for other, code in train_visits
                if other[:prefix_len] == header[:prefix_len]
            ]
            for code in codes:
                probabilities[code] += backoff_weight / (
                    len(codes) + 2 * bool(prefix_len)
                )
            backoff_weight *= 2 / (len(codes) + 2)
        return min(
            probabilities, key=lambda code: (-round(probabilities[code], 12), code)
        )

    rows = [(-1, 0, *visit) for visit in train_visits] + [
        (n, 0, h, None) for n, h in enumerate(headers)
    ]
    schema = "line_id bigint, ts_ms bigint, accept_language string, country_code string"
    predictions_df = predict_countries(create_df(spark, schema, rows), date(1970, 1, 2))
    assert to_multiset(predictions_df.drop("country_code")) == to_multiset(
        enumerate(map(brute_force_predict, headers))
    )


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, data_dir, clicks):
    history = clicks[clicks.ts_ms.between(CUTOFF_MS - 28 * DAY_MS, CUTOFF_MS - 1)]
    active_days = (history.ts_ms // DAY_MS).groupby(history.dest_host).nunique()
    counts = Counter(zip(clicks.dest_host, clicks.ts_ms // HOUR_MS * HOUR_MS))
    hours = range(CUTOFF_MS, CUTOFF_MS + WEEK_MS, HOUR_MS)

    result = table(models.host_traffic_forecast(spark, data_dir))
    assert to_multiset(
        zip(result.dest_host, result.hour_ms, result.actual)
    ) == to_multiset(
        (host, hour, counts[host, hour])
        for host in active_days[active_days >= 14].index
        for hour in hours
    )
    assert result.forecast.between(0, 1e9).all()

    def msle(forecast):
        return ((np.log1p(forecast) - np.log1p(result.actual)) ** 2).mean()

    last_week = [counts[key] for key in zip(result.dest_host, result.hour_ms - WEEK_MS)]
    assert msle(result.forecast) < min(msle(last_week), msle(0))


def test_forecast_ignores_data_after_cutoff(spark, sample_data):
    clicks_df = read_history_clicks(spark, sample_data)
    forecasts = [
        to_multiset(forecast_week(df, models.CUTOFF).drop("actual"))
        for df in (clicks_df, clicks_df.where(col("ts_ms") < CUTOFF_MS))
    ]
    assert forecasts[0] == forecasts[1]


def test_forecast_reproduces_daily_seasonality_and_skips_sparse_hosts(spark):
    def make_morning_clicks(host, days_ago):
        return [(host, CUTOFF_MS - day * DAY_MS + 9 * HOUR_MS) for day in days_ago] * 3

    rows = make_morning_clicks("steady", range(1, 29)) + make_morning_clicks(
        "rare", [*range(1, 8), *range(29, 40)]
    )
    clicks_df = create_df(spark, "dest_host string, ts_ms bigint", rows)
    result = forecast_week(
        clicks_df.withColumn("t", expr("ts_ms DIV 1000")), models.CUTOFF
    )
    assert to_multiset(result) == to_multiset(
        ("steady", CUTOFF_MS + hour * HOUR_MS, 0, 3.0 * (hour % 24 == 9))
        for hour in range(168)
    )


def test_links_with_equal_first_hour_clicks_get_equal_predictions(spark):
    def make_clicks(link, created_ms, first_hour_count, later_count):
        ages = [0] * first_hour_count + [HOUR_MS] * later_count + [-1, DAY_MS]
        return [(link, created_ms + age, created_ms) for age in ages] + [
            (link, created_ms - 1, None)
        ]

    rows = [
        row
        for n in range(1, 30)
        for row in make_clicks(f"old{n}", n * HOUR_MS, n, 4 * n)
    ]
    rows += make_clicks("fades", CUTOFF_MS, 10, 0) + make_clicks(
        "soars", CUTOFF_MS, 10, 500
    )
    rows += (
        make_clicks("slow", CUTOFF_MS, 0, 5)
        + make_clicks(None, CUTOFF_MS, 5, 5)
        + [("undated", 0, None)]
    )
    clicks_df = create_df(spark, "link string, ts_ms bigint, created_ms bigint", rows)
    no_growth, high_growth = sorted(
        predict_first_day_clicks(clicks_df, models.CUTOFF, models.CUTOFF).collect()
    )
    assert (no_growth[:3], high_growth[:3]) == (("fades", 10, 10), ("soars", 10, 510))
    assert no_growth.predicted == high_growth.predicted == pytest.approx(50, rel=0.1)


def test_link_predictions_are_no_worse_than_constant_growth_baseline(
    spark, data_dir, clicks
):
    created_ms = clicks.hc.where(clicks.hc.between(0, 2**32 - 1)) * 1000
    age = clicks.ts_ms - created_ms.groupby(clicks.g).transform("min")
    links = pd.DataFrame(
        {"hour": age.between(0, HOUR_MS - 1), "day": age.between(0, DAY_MS - 1)}
    )
    links = (
        links.groupby(clicks.g).sum().assign(created=created_ms.groupby(clicks.g).min())
    )
    links = links[links.hour > 0]
    train_pdf = links[links.created < CUTOFF_MS - DAY_MS]
    test_pdf = links[links.created.between(CUTOFF_MS, CUTOFF_MS + 6 * DAY_MS - 1)]

    result = table(models.link_popularity_model(spark, data_dir))
    assert to_multiset(result.iloc[:, :3].values.tolist()) == to_multiset(
        zip(test_pdf.index, test_pdf.hour, test_pdf.day)
    )
    assert result.predicted.between(result.first_hour_clicks, 1e9).all()

    def rmsle(predicted):
        return np.sqrt(
            ((np.log1p(predicted) - np.log1p(result.first_day_clicks)) ** 2).mean()
        )

    if len(test_pdf) >= 100:
        growth_factor = train_pdf.day.sum() / train_pdf.hour.sum()
        assert rmsle(result.predicted) <= rmsle(
            result.first_hour_clicks * growth_factor
        )


def test_each_host_is_assigned_to_nearest_centroid(spark, data_dir, clicks):
    counts = pd.crosstab(clicks.dest_host, clicks.ts_ms // HOUR_MS % 24)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        table(models.host_rhythm_clusters(spark, data_dir))
        .set_index("dest_host")
        .sort_index()
    )
    assert result.clicks.to_dict() == counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(result.cluster_name).mean()
    distances = (
        centroids.apply(
            lambda centroid: ((profiles - centroid) ** 2).sum(axis=1), axis=1
        ).T
        ** 0.5
    )
    members = result.groupby("cluster_name").groups.values()
    assert list(centroids.index) == [min(hosts) for hosts in members]
    assert len(centroids) == 4
    assert list(distances.idxmin(axis=1)) == list(result.cluster_name)
    assert list(distances.min(axis=1)) == pytest.approx(list(result.distance))


def test_identical_hourly_profiles_share_a_cluster(spark):
    rows = [
        (host, hour * HOUR_MS) for host, hour in (("a", 1), ("b", 1), ("c", 2))
    ] * 20
    clusters_df = cluster_hourly_profiles(
        create_df(spark, "dest_host string, ts_ms bigint", rows)
    )
    assert to_multiset(clusters_df) == to_multiset(
        [("a", 20, "a", 0.0), ("b", 20, "a", 0.0), ("c", 20, "c", 0.0)]
    )


def test_recommendations_beat_popularity_baseline(spark, data_dir, clicks):
    train_sources = defaultdict(set)
    test_edges = set()
    for source, dest, ts_ms in zip(clicks.source_host, clicks.dest_host, clicks.ts_ms):
        if len({source, dest} - {"DIRECT", "INVALID"}) < 2:
            continue
        if ts_ms < CUTOFF_MS:
            train_sources[dest].add(source)
        else:
            test_edges.add((source, dest))
    degrees = Counter(
        source for sources in train_sources.values() for source in sources
    )
    popular_sources = sorted(degrees, key=lambda source: (-degrees[source], source))

    recs_by_dest = defaultdict(list)
    for row in collect_records(
        models.referrer_recommendations(spark, data_dir).orderBy("rank")
    ):
        recs_by_dest[row["dest_host"]].append(row)
    assert set(recs_by_dest) == {
        dest for dest, sources in train_sources.items() if len(sources) >= 5
    }

    hits = baseline_hits = 0
    for dest, rows in recs_by_dest.items():
        candidates = [
            source
            for source in popular_sources
            if source != dest and source not in train_sources[dest]
        ]
        sources, scores = {row["source_host"] for row in rows}, [
            row["score"] for row in rows
        ]
        assert [row["rank"] for row in rows] == list(range(1, 11))
        assert len(sources) == 10 and sources <= set(candidates)
        assert scores == sorted(scores, reverse=True)
        hits += sum((source, dest) in test_edges for source in sources)
        baseline_hits += sum((source, dest) in test_edges for source in candidates[:10])
    assert hits > baseline_hits


def test_recommendations_are_limited_to_available_candidates(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_PLACES_PER_ROW", 3)
    rows = [(f"known{n}", "park") for n in range(5)]
    rows += [("park", "zoo"), ("busy", "zoo"), ("busy", "lab"), ("quiet", "lab")]
    result = recommendations.recommend_referrers(
        create_df(spark, "source string, dest string", rows)
    )
    assert to_multiset(result.drop("score")) == to_multiset(
        [("park", 1, "busy"), ("park", 2, "quiet")]
    )


def test_client_scoring_counts_each_click_once_on_edge_cases(spark, awkward_data):
    clients = table(models.automated_traffic_detection(spark, awkward_data))
    assert clients.clicks.sum() == read_history_clicks(spark, awkward_data).count()
    assert clients.score.between(0, 1).all()


def test_flags_injected_bots_but_not_normal_visitors(spark, sample_data):
    clicks_df = read_history_clicks(spark, sample_data)
    # Synthetic bot traffic: one client floods a single site, another replays a single click.
    injected_df = spark.range(120).selectExpr(
        "'Skiffer/1.0' AS user_agent",
        "'US' AS country_code",
        "if(id < 60, 'Hammer', 'Replay') AS city",
        "'DIRECT' AS source_host",
        "'inflated.example' AS dest_host",
        f"{CUTOFF_MS} + if(id < 60, id * 1000, 0) AS ts_ms",
        "string(least(id, 60)) AS click_id",
        "int(id < 60) AS first_visit",
    )
    clients = table(
        score_clients(clicks_df.unionByName(injected_df, allowMissingColumns=True))
    )
    is_injected = clients.city.isin(["Hammer", "Replay"])
    is_declared_bot = clients.user_agent.str.contains("Bot/")
    assert clients.clicks.sum() == clicks_df.count() + 120
    assert clients.score.between(0, 1).all()
    assert set(clients.nlargest(2, "score").city) == {"Hammer", "Replay"}
    assert set(clients.top_dest_host[is_injected]) == {"inflated.example"}
    assert clients.flagged[is_injected | is_declared_bot].all()
    assert clients.flagged[~is_injected & ~is_declared_bot].mean() < 0.002


def test_does_not_flag_clients_typical_of_their_referrer(spark):
    clicks_df = spark.range(5000).selectExpr(
        "'Skiffer/1.0' AS user_agent",
        "'US' AS country_code",
        "string(id % 10) AS city",
        "'newsletter.test' AS source_host",
        "'park.example' AS dest_host",
        "id * 60000 AS ts_ms",
        "string(id) AS click_id",
        "1 AS first_visit",
    )
    assert to_multiset(
        score_clients(clicks_df).select("clicks", "flagged")
    ) == to_multiset([(500, False)] * 10)


def test_visitor_classifier_precision_and_recall_on_held_out_data(spark, large_data):
    visitors = table(models.reviewed_visitor_model(spark, large_data))
    assert visitors.user_agent.is_unique and visitors.probability.between(0, 1).all()
    test_pdf = visitors[visitors.held_out & visitors.verdict.notna()]
    flagged = test_pdf.probability >= 0.5
    automated = test_pdf.verdict.astype(bool)
    assert automated.sum() >= 30
    assert min(flagged[automated].mean(), automated[flagged].mean()) >= 0.8


def test_visitor_label_is_majority_vote_including_invalid_records(spark):
    visit = dict(t=0, r="direct", u="http://park.example/", nk=0)
    log_rows = [dict(visit, line_id=1, a="split"), dict(visit, line_id=2, a="robot")]
    log_rows.append(dict(line_id=3, a="robot"))
    labels = [(1, True), (1, False), (1, None), (2, False), (3, True), (3, True)]
    reviews = [
        dict(line_id=line_id, automated=automated) for line_id, automated in labels
    ]
    visitors_df = classify_visitors(
        create_df(spark, SCHEMAS["visitor_log"], log_rows),
        create_df(spark, SCHEMAS["click_reviews"], reviews),
    )
    assert to_multiset(visitors_df.drop("held_out")) == to_multiset(
        [("split", 1, None, None), ("robot", 1, True, None)]
    )
