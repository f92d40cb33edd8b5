"""Tests for sessionization and host ranking with bots excluded, using synthetic visitors."""

from hoptally.operators.visitors import compare_ranks_without_bots, sessionize
from tests.support import to_multiset, create_df


def test_gap_equal_to_timeout_ends_session(spark):
    rows = [
        ("reader", 9, "news", "b"),
        ("reader", 9, "blog", "c"),
        ("reader", 18, "news", "d"),
        ("reader", 27, "news", "a"),
        ("reader", 37, "mail", "e"),
        ("reader", 37, "mail", "e"),
        ("other", 30, "news", "a"),
        (None, 31, "news", "a"),
    ]
    schema = "user_agent string, ts_ms bigint, source_host string, dest_host string"
    assert to_multiset(
        sessionize(create_df(spark, schema, rows), pause_ms=10)
    ) == to_multiset(
        [
            ("reader", 9, 27, 4, "blog", "c", "a"),
            ("reader", 37, 37, 2, "mail", "e", "e"),
            ("other", 30, 30, 1, "news", "a", "a"),
        ]
    )


def test_inflated_host_drops_in_rank_without_bot_clicks(spark):
    rows = [(1, "pushed", "inflater")] * 5 + [
        (1, "pushed", "reader"),
        (2, "pushed", "inflater"),
    ]
    rows += [(1, "read", agent) for agent in ("reader", "unjudged", "unknown", None)]
    visits_df = create_df(spark, "day int, dest_host string, user_agent string", rows)
    bot_probabilities = [
        ("inflater", 0.5),
        ("inflater", 0.5),
        ("reader", 0.49),
        ("unjudged", None),
    ]
    visitors_df = create_df(
        spark, "user_agent string, probability double", bot_probabilities
    )
    assert to_multiset(
        compare_ranks_without_bots(visits_df, visitors_df)
    ) == to_multiset(
        [(1, "pushed", 6, 1, 1, 2), (1, "read", 4, 4, 2, 1), (2, "pushed", 1, 0, 1, 1)]
    )
