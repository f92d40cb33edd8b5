import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftleft, xxhash64
from xxhash import xxh64_intdigest

from hoptally.llm import simhash
from hoptally.llm.components import label_connected_components
from hoptally.llm.queries import simhash_groups
from hoptally.llm.simhash import (
    ByteIndex,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import to_multiset, executed_plan, create_df, collect_records


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_duplicate_groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(seed):
    """Generate clusters and chains of fingerprints by flipping bits in one or several bytes."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    for _ in range(400):
        fingerprint = (
            rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        )
        for bit in rng.sample(range(rng.choice([8, 64, 64])), rng.randint(1, 7)):
            fingerprint ^= 1 << bit
        fingerprints.append(fingerprint)
    return sorted({fingerprint - 2**63 for fingerprint in fingerprints})


@pytest.mark.parametrize(
    "index",
    [
        ByteIndex(4, 0),
        ByteIndex(4, 2),
        ByteIndex(4, 3),
        ByteIndex(4, 2, 16),
        ByteIndex(2, 1, 50),
    ],
    ids=str,
)
def test_components_match_brute_force_across_index_configs(spark, index):
    fingerprints = generate_clustered_fingerprints(1)
    edges = index.links(
        create_df(spark, "fingerprint bigint", zip(fingerprints))
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_near_duplicate_groups(fingerprints, index.max_distance)


def test_search_handles_cells_spanning_row_and_pair_batches(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_ROWS_PER_SEARCH", 20)
    monkeypatch.setattr(simhash, "_PAIRS_PER_TALLY", 30)
    fingerprints = generate_clustered_fingerprints(2)
    index = ByteIndex(4, 2)
    cells_df = index._cells(create_df(spark, "fingerprint bigint", zip(fingerprints)))
    batches = cells_df.orderBy("section", "low", "high").toArrow().to_batches(7)
    edges = [
        row.values() for batch in index._search(batches) for row in batch.to_pylist()
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_near_duplicate_groups(fingerprints, 4)


def test_skewed_section_is_split_into_bounded_cells(spark):
    fingerprints_df = spark.range(3000).select(shiftleft("id", 48).alias("fingerprint"))
    cell_sizes_df = (
        ByteIndex(4, 2, 200)
        ._cells(fingerprints_df)
        .groupBy("section", "low", "high")
        .count()
    )
    assert cell_sizes_df.agg(F.max("count")).first()[0] < 3 * 200


def test_connected_components_of_long_chain_and_star_graphs(spark, as_if_large):
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 300)]
    labels = dict(
        label_connected_components(
            create_df(spark, "a bigint, b bigint", edges)
        ).collect()
    )
    assert (
        len(labels) == 600
        and len({(node < 0, label) for node, label in labels.items()}) == 2
    )
    assert labels[0] != labels[-1]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    df = spark.range(1).select(lit("One\tTWO  É").alias("text"))
    hashes = df.select(simhash.fingerprint(df.text), xxhash64(lit("one two É"))).first()
    assert hashes[0] == hashes[1]


def test_sample_corpus_groups_match_reference(spark, sample_data, sample_documents):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in sample_documents
    }
    groups = reference_near_duplicate_groups(set(fingerprints.values()), 4)
    min_id_by_group = {}
    expected = [
        (doc_id, f"{fp:016x}", min_id_by_group.setdefault(groups[fp], doc_id))
        for doc_id, fp in fingerprints.items()
    ]
    assert max(map(len, groups.values())) > 1
    assert to_multiset(simhash_groups(spark, sample_data)) == to_multiset(expected)


def test_groups_and_deduplicates_edge_case_documents(spark, as_if_large):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, generate_text(1, 40).upper().replace("É", "é")),
        (1, generate_text(5, 59_990)),
    ]
    component_ids = [7, 3, 3, 3, None, -9, 11, 11, 11, 1, 12, 7, 1]
    actual = collect_records(find_near_duplicate_groups(documents(spark, rows)))
    assert to_multiset(
        (r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in actual
    ) == to_multiset(
        (doc_id, reference_fingerprint(text), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    )
    expected_df = documents(spark, [rows[i] for i in (0, 1, 4, 5, 6, 8, 10, 12)])
    assert to_multiset(drop_near_duplicates(documents(spark, rows))) == to_multiset(
        expected_df
    )


def test_deduplication_shuffles_text_once(spark, as_if_large):
    plan = executed_plan(
        drop_near_duplicates(documents(spark, EDGE_CASE_DOCUMENTS[:3]).repartition(2))
    )
    assert "Exchange" not in plan[: plan.index("Window ")]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
