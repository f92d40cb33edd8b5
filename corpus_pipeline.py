"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and the benchmark. Each stage's output is written as Parquet and read by the next stage.

    spark-submit corpus_pipeline.py CORPUS OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from hoptally.llm.corpus import read_table
from hoptally.llm.decontamination import drop_contaminated, split_questions_and_answers
from hoptally.llm.packing import assemble_sequences, encode_and_chunk, pack
from hoptally.llm.personal_data import fit_on_synthetic_examples, mask_personal_data
from hoptally.llm.queries import (
    SEQUENCE_TOKENS,
    load_default_encoder,
    read_training_labels,
)
from hoptally.llm.simhash import drop_near_duplicates
from hoptally.llm.toxicity import drop_toxic, fit_toxicity_model
from hoptally.session import build_session, materialize_as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled ones; no-op without labels."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, split_questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    )


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII in every document. No rows are dropped, and rows without PII are unchanged."""
    return mask_personal_data(docs, fit_on_synthetic_examples(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token IDs and sequence position. Null text yields only the end token."""
    return pack(
        encode_and_chunk(docs, load_default_encoder(), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_private_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the training sequences to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="folder with documents, labels and benchmark")
    parser.add_argument("output")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.corpus)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
