import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex, xxhash64

from hoptally.llm.batches import (
    ArrowCache,
    split_casefolded_words,
    to_python_list,
    slice_by_size,
)
from hoptally.llm.corpus import bounded_sample, sanitize_text


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_slices_cover_all_rows_within_the_limit(sizes, limit):
    slices = list(slice_by_size(np.array(sizes, int), limit))
    assert [size for row_slice in slices for size in sizes[row_slice]] == sizes
    assert all(sum(sizes[row_slice][:-1]) < limit for row_slice in slices)


@settings(deadline=None)
@given(st.lists(st.text("aZ9 _.\nßÉ́数😀 ", max_size=12), min_size=2, max_size=6))
def test_words_are_runs_of_letters_marks_and_digits(texts):
    words = split_casefolded_words(pa.array(texts)[1:])
    flat_words = words.distinct.take(words.numbers).to_pylist()
    for text, start, stop in zip(texts[1:], words.bounds, words.bounds[1:]):
        assert flat_words[start:stop] == regex.findall(
            r"[\p{L}\p{M}\p{N}]+", text.casefold()
        )


@settings(deadline=None)
@given(st.lists(st.text("aé9 。の数据𠀀😀", max_size=12), min_size=1, max_size=6))
def test_optionally_splits_ideographs_into_separate_words(texts):
    words = split_casefolded_words(pa.array(texts), ideographs_apart=True)
    flat_words = words.distinct.take(words.numbers).to_pylist()
    for text, start, stop in zip(texts, words.bounds, words.bounds[1:]):
        assert flat_words[start:stop] == regex.findall(r"\p{Han}|[^\W\p{Han}]+", text)


def test_cache_returns_correct_values_and_stays_within_capacity(monkeypatch):
    monkeypatch.setattr(ArrowCache, "CAPACITY_BYTES", 200)
    cache_misses = []

    def compute_lengths(strings):
        cache_misses.extend(to_python_list(strings))
        return pa.array(map(len, to_python_list(strings)), pa.int64())

    cache = ArrowCache(compute_lengths)
    for start in range(0, 60, 5):
        words = ["the", *("x" * size for size in range(start, start + 5))]
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
        assert cache._keys.nbytes + cache._values.nbytes <= 200
    assert cache_misses.count("the") == 1


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert invalid_df.select(sanitize_text()).first().text == "a�b"


def test_sample_is_bounded_and_deduplicated(spark):
    df = spark.range(30_000)
    sample_key = xxhash64("id")
    expected = df.orderBy(sample_key).limit(50).collect()
    duplicates_df = spark.range(15_000).select(lit(expected[0].id).cast("bigint"))
    assert bounded_sample(df.union(duplicates_df), sample_key, 50).collect() == expected
