"""Utilities for processing a task's Arrow batches in slices of bounded size."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from hoptally.session import ship_package

SLICE_BYTES = 2 << 20
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Alternating start and exclusive end code points of Unicode's CJK ideograph blocks.
_IDEOGRAPH_BLOCKS = (0x3400, 0x4DC0, 0x4E00, 0xA000, 0xF900, 0xFB00, 0x20000, 0x40000)


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the high (best-mixed) bits of uint64 multiplicative hashes as table indices."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices that exceed ``limit`` by at most the size of their last row."""
    for start, stop in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes in ``column``."""
    for batch in batches:
        for row_slice in slice_texts(batch[column], limit):
            yield batch[row_slice]


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors, and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with this package available on the executors."""
    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_texts(
    func: Callable[[pa.Array], pa.Array], texts: Column, return_type: str
) -> Column:
    """Apply a vectorized function to a column of non-null texts as an Arrow UDF."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in slice_texts(batch)]
        )

    _prepare_session(SparkSession.active())
    return arrow_udf(apply, return_type)(texts)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the segments of ``data`` delimited by ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Fragments(NamedTuple):
    """Dictionary-encoded text fragments, so each distinct fragment is processed once per slice.

    Text ``i`` consists of ``distinct[n] for n in numbers[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text's fragments, given one value per distinct fragment."""
        sums = np.zeros(len(self.bounds) - 1, values.dtype)
        non_empty = np.diff(self.bounds) > 0
        sums[non_empty] = np.add.reduceat(
            values.take(self.numbers), self.bounds[:-1][non_empty]
        )
        return sums


def _build_fragments(
    data: np.ndarray, split_offsets: np.ndarray, text_offsets: np.ndarray
) -> Fragments:
    encoded = to_binary_array(data, split_offsets).view(pa.string()).dictionary_encode()
    return Fragments(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)


def split_texts(
    texts: pa.Array,
    mark_boundaries: Callable[[np.ndarray], np.ndarray],
    max_bytes: int | None = None,
) -> Fragments:
    """Split texts at the byte gaps flagged by ``mark_boundaries`` (``n - 1`` for ``n`` bytes).

    Fragments over ``max_bytes`` are split at character boundaries into chunks of about that size.
    """
    data, offsets = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = mark_boundaries(data)
    is_boundary[offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    if max_bytes and len(
        oversized := np.flatnonzero(np.diff(split_offsets) > max_bytes)
    ):
        extra_offsets = np.concatenate(
            [
                np.arange(split_offsets[n], split_offsets[n + 1], max_bytes)
                for n in oversized
            ]
        )
        while (is_continuation_byte := data[extra_offsets] >> 6 == 0b10).any():
            extra_offsets -= is_continuation_byte
        split_offsets = np.union1d(split_offsets, extra_offsets)
    return _build_fragments(
        data, split_offsets, np.searchsorted(split_offsets, offsets)
    )


def look_up_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return ``table[a, b]`` for each pair of adjacent bytes ``a`` and ``b``."""
    return table.take((data[:-1].astype(np.uint16) << 8) | data[1:])


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_word_character_mask() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LMN" for category in categories), bool)


def split_casefolded_words(
    texts: pa.Array, ideographs_apart: bool = False
) -> Fragments:
    """Tokenize texts into case-folded words: runs of letters, marks and digits.

    Chinese and Japanese have no spaces; ``ideographs_apart`` treats each ideograph as a word.
    """
    casefolded = pa.array(
        [text.casefold() for text in to_python_list(texts)], pa.large_string()
    )
    data, offsets = byte_view(casefolded)
    in_word = _build_word_character_mask().take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    characters = code_points(data[non_ascii].tobytes().decode())
    in_word[non_ascii] = _build_word_character_mask()[characters][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]

    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    if ideographs_apart:
        is_ideograph = np.searchsorted(_IDEOGRAPH_BLOCKS, characters, "right") % 2 == 1
        ideograph_starts = non_ascii[data[non_ascii] >= 0xC0][is_ideograph]
        continues_word[ideograph_starts] = continues_word[
            ideograph_starts + np.where(characters[is_ideograph] > 0xFFFF, 4, 3)
        ] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return _build_fragments(
        data[in_word],
        sizes_to_offsets(ends + 1 - starts),
        np.searchsorted(starts, offsets),
    )


class ArrowCache:
    """Memoizes a function of strings in two Arrow arrays of bounded size.

    When full, it evicts the newest quarter of its entries, as frequent words tend to appear early.
    """

    CAPACITY_BYTES = 32 << 20

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._values = compute(self._keys)

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        # Hash the few requested keys and probe with the cached ones to stay within the CPU cache.
        request_indices = pc.index_in(self._keys, distinct_keys)
        cache_indices = np.full(len(distinct_keys), -1)
        cache_indices[request_indices.drop_null()] = pc.indices_nonzero(
            request_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))

        new_keys = distinct_keys.take(misses)
        keys = pa.concat_arrays([self._keys, new_keys])
        values = pa.concat_arrays([self._values, self._compute(new_keys)])
        num_retained = len(keys)
        while (
            num_retained
            and keys[:num_retained].nbytes + values[:num_retained].nbytes
            > self.CAPACITY_BYTES
        ):
            num_retained = num_retained * 3 // 4
        self._keys, self._values = keys[:num_retained], values[:num_retained]
        return values.take(cache_indices)
