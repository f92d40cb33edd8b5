"""Tests for table storage: idempotent retries, upserts, partition overwrites and compaction."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from hoptally.sources.tables import (
    Batch,
    CounterTable,
    LogTable,
    PartitionedTable,
    UpsertTable,
)
from tests.support import to_multiset, create_df

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))
TABLE_SCHEMA = "day date, name string, n bigint"


def counters(spark, path):
    return CounterTable(spark, str(path), "day date, name string", ["n"])


def create_upsert_table(spark, path):
    return UpsertTable(spark, str(path), "day date, name string", "n bigint")


def get_partition_file_mtimes(path, day):
    return {file: file.stat().st_mtime_ns for file in (path / f"day={day}").rglob("*")}


def test_missing_table_raises_and_new_table_is_empty(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), TABLE_SCHEMA)
    with pytest.raises(AnalysisException):
        table.read()
    table.create()
    assert table.read().count() == 0


def test_replace_overwrites_only_input_partitions_and_create_preserves_data(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), TABLE_SCHEMA)
    table.replace(create_df(spark, TABLE_SCHEMA, [(MONDAY, "a", 1), (TUESDAY, "b", 2)]))
    monday_mtimes = get_partition_file_mtimes(tmp_path, MONDAY)
    table.replace(create_df(spark, TABLE_SCHEMA, [(TUESDAY, "c", 3)]))
    table.create()
    assert get_partition_file_mtimes(tmp_path, MONDAY) == monday_mtimes
    assert to_multiset(table.read()) == to_multiset(
        [(MONDAY, "a", 1), (TUESDAY, "c", 3)]
    )
    assert to_multiset(table.stored(TUESDAY, WEDNESDAY)) == to_multiset(
        [(TUESDAY, "c", 3)]
    )
    assert table.stored(WEDNESDAY).count() == table.stored(TUESDAY, MONDAY).count() == 0


def test_date_range_read_prunes_partitions(spark, tmp_path):
    table = counters(spark, tmp_path)
    table.replace(create_df(spark, TABLE_SCHEMA, [(MONDAY, "a", 1), (TUESDAY, "b", 2)]))
    for file in tmp_path.glob(f"day={MONDAY}/*/*.parquet"):
        file.write_text("corrupted for the test")
    for end_date in (TUESDAY, WEDNESDAY, date.max, None):
        df = table.read(TUESDAY, end_date)
        assert all(f"day={TUESDAY}" in file for file in df.inputFiles())
        assert to_multiset(df) == to_multiset([(TUESDAY, "b", 2)])


@pytest.mark.parametrize("keyed", [False, True])
def test_replace_clears_listed_partitions_without_input_rows(spark, tmp_path, keyed):
    table = (
        counters(spark, tmp_path)
        if keyed
        else PartitionedTable(spark, str(tmp_path), TABLE_SCHEMA)
    )
    table.replace(
        create_df(
            spark, TABLE_SCHEMA, [(day, "a", 1) for day in (MONDAY, TUESDAY, WEDNESDAY)]
        )
    )
    table.replace(
        create_df(spark, TABLE_SCHEMA, [(TUESDAY, "b", 2)]), [TUESDAY, WEDNESDAY]
    )
    assert to_multiset(table.read()) == to_multiset(
        [(MONDAY, "a", 1), (TUESDAY, "b", 2)]
    )


def test_log_table_deduplicates_batches_but_not_rows(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), TABLE_SCHEMA)
    df = create_df(spark, TABLE_SCHEMA, [(MONDAY, "a", 1)] * 2)
    for batch_id in (0, 0, 1):
        table.add(df, Batch("stream", batch_id))
    assert to_multiset(table.read()) == to_multiset([(MONDAY, "a", 1)] * 4)


def test_counter_add_is_idempotent_per_writer_and_batch(spark, tmp_path):
    table = counters(spark, tmp_path)
    for batch in (Batch("one", 0), Batch("one", 0), Batch("one", 1), Batch("two", 0)):
        table.add(create_df(spark, TABLE_SCHEMA, [(MONDAY, "a", 5)]), batch)
    assert to_multiset(table.read()) == to_multiset([(MONDAY, "a", 15)])


def test_batch_retry_is_idempotent_across_compactions(spark, tmp_path):
    source_table, compacted_table, final_table = (
        counters(spark, tmp_path / name) for name in "abc"
    )
    df = create_df(spark, TABLE_SCHEMA, [(MONDAY, "a", 1)])
    for batch_id in range(4):
        source_table.add(df, Batch("stream", batch_id))
    source_table.compact_into(compacted_table)
    compacted_table.add(df, Batch("stream", 3))
    compacted_table.add(df, Batch("stream", 4))
    compacted_table.compact_into(final_table)
    assert final_table.stored().count() == 1
    assert to_multiset(final_table.read()) == to_multiset([(MONDAY, "a", 5)])


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, tmp_path):
    table = create_upsert_table(spark, tmp_path)
    schema = f"{TABLE_SCHEMA}, version array<bigint>"
    table.upsert(
        create_df(
            spark, schema, [(MONDAY, "a", None, [2, 1]), (TUESDAY, "b", 1, [1, 1])]
        )
    )
    tuesday_mtimes = get_partition_file_mtimes(tmp_path, TUESDAY)
    for _ in range(2):
        table.upsert(create_df(spark, schema, [(MONDAY, "a", 7, [1, 9])]))
    assert to_multiset(table.read()) == to_multiset(
        [(MONDAY, "a", None), (TUESDAY, "b", 1)]
    )
    assert get_partition_file_mtimes(tmp_path, TUESDAY) == tuesday_mtimes


def test_compaction_leaves_one_row_per_key_and_preserves_other_partitions(
    spark, tmp_path
):
    table = counters(spark, tmp_path)
    df = create_df(
        spark, TABLE_SCHEMA, [(MONDAY, "a", 1), (TUESDAY, "a", 1), (TUESDAY, "b", 1)]
    )
    table.add(df, Batch("stream", 0))
    table.add(df.filter("name = 'a'"), Batch("stream", 1))
    monday_mtimes = get_partition_file_mtimes(tmp_path, MONDAY)
    for _ in range(2):
        table.compact(TUESDAY, TUESDAY)
    assert get_partition_file_mtimes(tmp_path, MONDAY) == monday_mtimes
    assert table.stored(TUESDAY, TUESDAY).count() == 2
    assert sorted(layer_dir[-7:] for layer_dir in table.superseded()) == [
        "layer=0",
        "layer=1",
    ]

    # The last batch was only partially written, so retry it in full.
    table.add(df, Batch("stream", 1))
    assert to_multiset(table.read()) == to_multiset(
        [(MONDAY, "a", 2), (TUESDAY, "a", 2), (TUESDAY, "b", 2)]
    )


def test_interrupted_compaction_does_not_affect_reads(spark, tmp_path, monkeypatch):
    table = counters(spark, tmp_path)
    df = create_df(spark, TABLE_SCHEMA, [(MONDAY, "a", 1), (MONDAY, "b", 1)])
    table.add(df, Batch("stream", 0))
    original_write = table._write

    def fail_after_partial_write(df, mode):
        original_write(df.filter("name = 'a'"), mode)
        raise OSError("storage failure, made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_write", fail_after_partial_write)
        table.compact()
    table.add(df, Batch("stream", 1))
    for _ in range(2):
        assert to_multiset(table.read()) == to_multiset(
            [(MONDAY, "a", 2), (MONDAY, "b", 2)]
        )
        table.compact()
