"""Test graph algorithms against dense linear algebra and graphs with known structure."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from hoptally.graph import communities, ranking, reach, similarity
from hoptally.graph.edges import build_referral_edges
from hoptally.plans.inputs import read_history_clicks
from tests.support import to_multiset, create_df

EDGES_SCHEMA = "source string, dest string, clicks bigint"


@pytest.fixture(scope="module", params=["sample_data", "awkward_data"])
def edges(spark, request):
    return build_referral_edges(
        read_history_clicks(spark, request.getfixturevalue(request.param))
    )


def build_adjacency_matrix(edges):
    rows = edges.collect()
    hosts = sorted({host for row in rows for host in row[:2]})
    host_index = {host: index for index, host in enumerate(hosts)}
    matrix = np.zeros((len(hosts), len(hosts)))
    for source, dest, clicks in rows:
        matrix[host_index[source], host_index[dest]] = clicks
    return hosts, matrix


def assert_pagerank_matches_exact_solution(edges):
    hosts, weights = build_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(hosts), 0.15 / len(hosts))
    expected = np.linalg.solve(
        np.eye(len(hosts)) - 0.85 * transition_matrix.T, teleport
    )
    scores = dict(ranking.pagerank(edges).collect())
    assert scores == pytest.approx(dict(zip(hosts, expected)), rel=1e-8)


def test_pagerank(edges):
    assert_pagerank_matches_exact_solution(edges)


def test_pagerank_on_closed_cycle_with_shuffle_joins(spark, as_if_large):
    rows = [("in", "a", 3), ("in", "out", 1), ("a", "b", 1), ("b", "a", 5)]
    assert_pagerank_matches_exact_solution(create_df(spark, EDGES_SCHEMA, rows))


def test_pagerank_with_only_source_and_sink_nodes(spark):
    assert_pagerank_matches_exact_solution(
        create_df(spark, EDGES_SCHEMA, [("a", "x", 1), ("a", "y", 2)])
    )


def test_hubs_and_authorities(edges):
    hosts, weights = build_adjacency_matrix(edges)
    adjacency, hubs = weights > 0, np.ones(len(hosts))
    for _ in range(10):
        authorities = adjacency.T @ hubs / (adjacency.T @ hubs).sum()
        hubs = adjacency @ authorities / (adjacency @ authorities).sum()
    result = sorted(ranking.compute_hits_scores(edges).collect())
    assert [row.hostname for row in result] == hosts
    assert [row.hub for row in result] == pytest.approx(hubs, rel=1e-9, abs=0)
    assert [row.authority for row in result] == pytest.approx(
        authorities, rel=1e-9, abs=0
    )


def test_connected_components_of_long_chains(spark, as_if_large):
    chain_sizes = {"a": 400, "b": 30, "C": 2}
    rows = [
        (f"{c}{i - 1:03}", f"{c}{i:03}", 1)
        for c in chain_sizes
        for i in range(1, chain_sizes[c])
    ]
    expected = [
        (f"{c}{i:03}", f"{c}000", size)
        for c, size in chain_sizes.items()
        for i in range(size)
    ]
    assert to_multiset(
        reach.find_connected_components(create_df(spark, EDGES_SCHEMA, rows))
    ) == to_multiset(expected)


def test_referral_distances_on_long_cycle_with_tied_origins(spark):
    cycle = [(f"r{i}", f"r{(i + 1) % 18}", 1) for i in range(18)]
    rows = [
        *cycle,
        ("b", "r0", 9),
        ("a", "r0", 9),
        ("b", "r11", 1),
        ("cut off", "a", 1),
    ]
    expected = [("a", 0, "a"), ("b", 0, "b"), ("cut off", None, None)]
    expected += [
        (f"r{i}", i + 1, "a") if i < 11 else (f"r{i}", i - 10, "b") for i in range(18)
    ]
    assert to_multiset(
        reach.compute_referral_distances(
            create_df(spark, EDGES_SCHEMA, rows), origins=2
        )
    ) == to_multiset(expected)


def test_finds_all_similar_pairs_when_referrers_are_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "_DESTINATIONS_PER_TASK", 7)
    rng = random.Random(0)
    referrers = {
        f"d{i}": {"big", *map(str, rng.sample(range(34), rng.randrange(7, 28)))}
        for i in range(90)
    }
    expected = [
        (
            a,
            b,
            len(referrers[a] & referrers[b]),
            len(referrers[a] & referrers[b]) / len(referrers[a] | referrers[b]),
        )
        for a, b in combinations(
            sorted(dest for dest in referrers if len(referrers[dest]) >= 10), 2
        )
        if 5 * len(referrers[a] & referrers[b]) >= 2 * len(referrers[a] | referrers[b])
    ]
    edges = create_df(
        spark,
        EDGES_SCHEMA,
        [(source, dest, 1) for dest in referrers for source in referrers[dest]],
    )
    assert any(row[3] == 0.4 for row in expected)
    assert to_multiset(similarity.find_similar_destinations(edges)) == to_multiset(
        expected
    )


def test_detects_planted_communities(spark):
    rng = random.Random(0)
    clicks = Counter()
    for _ in range(4000):
        source_topic = rng.randrange(5)
        dest_topic = source_topic if rng.random() < 0.85 else rng.randrange(5)
        clicks[
            f"{source_topic}-news{rng.randrange(20)}",
            f"{dest_topic}-site{rng.randrange(10)}",
        ] += 1
    edges = create_df(
        spark, EDGES_SCHEMA, [(*pair, count) for pair, count in clicks.items()]
    )
    result = communities.detect_communities(edges)

    members = defaultdict(list)
    for row in result.collect():
        members[row.community].append(row)
    assert sorted(members) == [f"{topic}-news0" for topic in range(5)]
    for community, rows in members.items():
        assert {(row.hostname[0], row.community_hosts) for row in rows} == {
            (community[0], 30)
        }
        assert all(row.inside_share > 0.5 for row in rows)


def test_sample_communities_have_high_coverage_and_modularity(spark, sample_data):
    edges = build_referral_edges(read_history_clicks(spark, sample_data))
    rows = communities.detect_communities(edges).collect()
    total = sum(row.clicks for row in rows)
    volumes = Counter()
    for row in rows:
        volumes[row.community] += row.clicks / total
    intra_community_share = sum(row.clicks * row.inside_share for row in rows) / total
    assert sorted(row.hostname for row in rows) == build_adjacency_matrix(edges)[0]
    assert intra_community_share > 0.5
    assert intra_community_share - sum(volume**2 for volume in volumes.values()) > 0.5
