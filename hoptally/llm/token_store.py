"""Store a corpus as a single stream of token ids in grammar-compressed shards.

``shards/`` is a Parquet dataset with one row per shard: its document ids and lengths, and its
grammar. Shards are sorted by ascending ``doc_id``, both across and within files. ``parts/`` has one
row per file, with that file's start offset in the stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    substring,
    zeroifnull,
)

from hoptally.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    sizes_to_offsets,
    map_batches,
    split_batches,
)
from hoptally.llm.corpus import document_id, sanitize_text
from hoptally.llm.grammar import Grammar, compress
from hoptally.llm.tokens import ID_TYPE, Encoder

_GRAMMAR_ARRAY_FIELDS = ("left", "right", "lengths", "sequence", "marks")
_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, doc_tokens array<bigint>, first_rule bigint, "
    + ", ".join(f"`{name}` binary" for name in _GRAMMAR_ARRAY_FIELDS)
)
# Rows are megabytes each, so the writer must check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Split 32-bit integers into byte planes, least significant first, to improve compression."""
    return values.astype(ID_TYPE).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(encoded: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(encoded.as_buffer(), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view(ID_TYPE).ravel().astype(np.int64)


def _build_shard(docs: pa.RecordBatch, encoder: Encoder, offset: int) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder.encode(docs["text"])
    grammar = compress(token_ids)
    doc_ids = docs["doc_id"]
    return pa.record_batch(
        {
            "part": docs["part"][:1],
            "offset": [offset],
            "n_tokens": [len(token_ids)],
            "first_doc_id": pa.array(
                doc_ids.drop_null()[:1].to_pylist() or [None], pa.int64()
            ),
            "last_doc_id": doc_ids[-1:],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], doc_ids),
            "doc_tokens": pa.array([np.diff(doc_offsets)]),
            "first_rule": [grammar.first_rule],
            **{
                name: [_to_byte_planes(getattr(grammar, name))]
                for name in _GRAMMAR_ARRAY_FIELDS
            },
        }
    )


def _deserialize_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            arrays = {
                name: _from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAY_FIELDS
            }
            yield shard, Grammar(shard["first_rule"].as_py(), **arrays)


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``. ``ids`` are returned as little-endian unsigned 32-bit integers."""

    spark: SparkSession
    path: str

    def write(
        self, docs: DataFrame, encoder: Encoder, shard_bytes: int = SLICE_BYTES
    ) -> None:
        """Encode ``docs(doc_id, text)`` into a new store; fail if one already exists at the path.

        A shard holds about ``shard_bytes`` of text, but can be larger as documents are never split.
        A null or empty text encodes to just the end id. Null ids sort first; rows with duplicate
        ids are all kept, ordered by text. Other columns are ignored. An empty input produces an
        empty store.
        """
        broadcast_encoder = self.spark.sparkContext.broadcast(encoder)

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for batch in split_batches(batches, limit=shard_bytes):
                shard = _build_shard(batch, broadcast_encoder.value, offset)
                offset += shard["n_tokens"][0].as_py()
                yield shard

        (
            docs.select(document_id(), "text")
            .repartitionByRange("doc_id", substring("text", 1, 64))
            .sortWithinPartitions("doc_id", "text")
            .select(spark_partition_id().alias("part"), "doc_id", sanitize_text())
            .transform(map_batches, build_shards, _SHARD_SCHEMA)
            .write.options(**_PARQUET_OPTIONS)
            .parquet(f"{self.path}/shards")
        )
        # This unpartitioned window only processes one row per write task.
        preceding_window = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        (
            self._stored()
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .select(
                "part",
                zeroifnull(F.sum("n_tokens").over(preceding_window)).alias(
                    "part_start"
                ),
            )
            .write.parquet(f"{self.path}/parts")
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def shards(self) -> DataFrame:
        """Read the shard rows, adding each shard's ``start`` offset in the full stream."""
        parts_df = self.spark.read.schema("part int, part_start bigint").parquet(
            f"{self.path}/parts"
        )
        shards_df = self._stored().join(broadcast(parts_df), "part")
        return shards_df.withColumn("start", col("part_start") + col("offset"))

    def documents(self, id_range: tuple[int, int] | None = None) -> DataFrame:
        """Read ``doc_id, start, n_tokens, ids`` for all documents, or for an inclusive id range."""
        shards_df = self.shards()
        if id_range:
            min_id, max_id = id_range
            shards_df = shards_df.filter(
                (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
            )

        def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialize_shards(batches):
                doc_ids = shard["doc_ids"].values
                start_idx, stop_idx = 0, len(doc_ids)
                if id_range:
                    non_null_ids = doc_ids.drop_null().to_numpy()
                    start_idx = doc_ids.null_count + np.searchsorted(
                        non_null_ids, id_range[0]
                    )
                    stop_idx = doc_ids.null_count + np.searchsorted(
                        non_null_ids, id_range[1], "right"
                    )
                doc_offsets = sizes_to_offsets(shard["doc_tokens"].values.to_numpy())[
                    start_idx : stop_idx + 1
                ]
                if start_idx < stop_idx:
                    token_ids = grammar.extract(doc_offsets[0], doc_offsets[-1])
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[start_idx:stop_idx],
                            "start": shard["start"].as_py() + doc_offsets[:-1],
                            "n_tokens": np.diff(doc_offsets),
                            "ids": to_binary_array(
                                token_ids, doc_offsets - doc_offsets[0]
                            ),
                        }
                    )

        return map_batches(
            shards_df,
            decode,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Read the tokens at stream offsets ``[start, stop)``, as ``start, ids`` per shard."""

        def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialize_shards(batches):
                shard_start = shard["start"].as_py()
                n_tokens = shard["n_tokens"].as_py()
                token_ids = grammar.extract(
                    max(start - shard_start, 0), min(stop - shard_start, n_tokens)
                )
                yield pa.record_batch(
                    {"start": [max(start, shard_start)], "ids": [token_ids.tobytes()]}
                )

        overlap_end = least(col("start") + col("n_tokens"), lit(stop))
        overlapping_df = self.shards().filter(
            greatest("start", lit(start)) < overlap_end
        )
        return map_batches(overlapping_df, decode, "start bigint, ids binary")
