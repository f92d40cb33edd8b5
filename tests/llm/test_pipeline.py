"""The toxic word, email address and benchmark item in this module are synthetic test data."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hoptally.llm.corpus import SCHEMAS, get_tokenizer_path
from hoptally.session import materialize_as_table
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, collect_records

BENCHMARK_ITEM = f"{generate_text(50, 25)}? {generate_text(51, 5)}."


def write_corpus(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        create_df(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each pipeline stage."""
    base_rows = [
        (n, generate_text(n, 40) + " grumblefix" * (n % 4 == 0))
        for n in range(100, 300)
    ]
    injected_rows = [
        (401, generate_text(60, 900)),
        (400, generate_text(60, 899)),
        (402, f"{generate_text(61, 99)} {BENCHMARK_ITEM}"),
    ]
    injected_rows += [(403, "write to jo@mail.example.org")]
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        labels=[(n, None, int(n % 4 == 0)) for n in range(100, 260)]
        + [(None, None, None)],
        benchmark=[(1, BENCHMARK_ITEM), (None, None)],
    )
    stage_dfs = [
        with_conflicting_columns(
            create_df(
                spark,
                SCHEMAS["documents"],
                base_rows + injected_rows + EDGE_CASE_DOCUMENTS,
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_as_table(stage(spark, stage_dfs[-1], data_dir)))
    return stage_dfs


def test_each_stage_removes_only_expected_documents(stages):
    ids = [to_multiset(df.select("doc_id")) for df in stages[:5]]
    removed_ids = [
        sorted(n for (n,) in (a - b).elements()) for a, b in zip(ids, ids[1:])
    ]
    assert removed_ids == [list(range(100, 300, 4)), [4, 5, 11, 401], [402], []]


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages[0].dtypes for df in stages[:5])


def test_packing_uses_masked_text(stages, plain_ids):
    masked_df, packed_df = stages[-2:]
    assert masked_df.filter("doc_id = 403").first().n_chars == len("write to [EMAIL]")
    ids = np.frombuffer(packed_df.filter("doc_id = 403").first().ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert tokenizer.decode(ids[:-1]) == "write to [EMAIL]"
    num_tokens = sum(len(plain_ids(doc["text"])) for doc in collect_records(masked_df))
    assert (
        sum(segment["length"] for segment in collect_records(packed_df)) == num_tokens
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
