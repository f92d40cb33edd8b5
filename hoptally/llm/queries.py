"""Queries that run each operator with typical parameters on a corpus directory's full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    transform,
)

from hoptally.llm.chat import format_conversations, extract_loss_text, parse_turns
from hoptally.llm.corpus import in_fold, read_table, get_tokenizer_path
from hoptally.llm.decontamination import find_leaks, split_questions_and_answers
from hoptally.llm.language import fit_language_model, identify_languages
from hoptally.llm.packing import encode_and_chunk, pack
from hoptally.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    fit_on_synthetic_examples,
)
from hoptally.llm.search import quantize_embedding, top_k_products
from hoptally.llm.simhash import find_near_duplicate_groups
from hoptally.llm.token_counts import count_tokens
from hoptally.llm.token_store import TokenStore
from hoptally.llm.tokens import Encoder
from hoptally.llm.toxicity import fit_toxicity_model, score_toxicity
from hoptally.llm.vocabulary import Vocabulary
from hoptally.session import new_work_dir
from hoptally.sources.datasets import repartition_small_input

END_ID = 2
SEQUENCE_TOKENS = 1024


def load_default_encoder() -> Encoder:
    """Load the byte-level BPE tokenizer used to produce token ids."""
    return Encoder(get_tokenizer_path("byte_bpe_50k.json"), END_ID)


def load_default_vocabulary() -> Vocabulary:
    """Load the scored SentencePiece vocabulary used by the unigram models."""
    return Vocabulary.from_sentencepiece(get_tokenizer_path("piece_bpe_32k.model"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% held out to evaluate the toxicity model."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def grammar_compressed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and checksum."""
    store = TokenStore(spark, new_work_dir(spark, "tokens"))
    store.write(_read_documents(spark, data_dir), load_default_encoder())
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    scored = score_toxicity(repartition_small_input(docs), model)
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        repartition_small_input(_read_documents(spark, data_dir))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its checksum and position in a packed training sequence."""
    docs = repartition_small_input(_read_documents(spark, data_dir))
    chunks = encode_and_chunk(docs, load_default_encoder(), SEQUENCE_TOKENS)
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _count_spans(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, plus counts and a digest of the regex spans."""
    docs = _read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: ~span.learned)
    return find_personal_data(docs, fit_on_synthetic_examples(docs)).select(
        "doc_id",
        *[
            _count_spans(kind, pattern_spans).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    docs = repartition_small_input(_read_documents(spark, data_dir))
    held_out = in_fold(4, 2)
    model = fit_language_model(docs.filter(~held_out), load_default_vocabulary())
    predicted = identify_languages(docs, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    counts = count_tokens(
        repartition_small_input(_read_documents(spark, data_dir)),
        load_default_vocabulary(),
    )
    return counts.select("doc_id", "n_tokens")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-masked text parsed back from the output.

    Partial digests can't be combined, so the few multi-part conversations are concatenated first.
    """

    def format_turn(turn: Column) -> Column:
        return concat(turn.role, lit("\n"), turn.text, lit("\n"))

    parsed_turns = parse_turns(col("text"), continued_role=col("continued_role"))
    parts = format_conversations(turns).withColumn("turns", parsed_turns)
    sizes = {
        "n_turns": F.size("turns"),
        "formatted_chars": length("text"),
        "n_messages": col("n_messages"),
    }
    texts = {
        "transcript": array_join(transform("turns", format_turn), ""),
        "masked": extract_loss_text(col("text"), col("loss_spans")),
    }
    parts = parts.withColumns(
        {name: size.cast("bigint") for name, size in sizes.items()} | texts
    )
    sorted_parts = sort_array(collect_list(struct("part", *texts)))
    concatenated = (
        parts.filter("parts > 1")
        .groupBy("conv_id")
        .agg(
            *[F.sum(name).alias(name) for name in sizes],
            *[array_join(sorted_parts[name], "").alias(name) for name in texts],
        )
    )
    return (
        parts.filter("parts = 1")
        .select(concatenated.columns)
        .union(concatenated)
        .select(
            "conv_id",
            "n_turns",
            sha2("transcript", 256).alias("turns_sha256"),
            length("masked").cast("bigint").alias("loss_chars"),
            sha2("masked", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_messages",
        )
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of every fiftieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding(col("embedding"), 256).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k_products(queries, vectors, 5)


BEST_INNER_PRODUCTS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components q JOIN components c ON q.place = c.place AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document contaminated by a benchmark item, with the item and match evidence."""
    items = split_questions_and_answers(read_table(spark, data_dir, "benchmark"))
    return find_leaks(repartition_small_input(_read_documents(spark, data_dir)), items)
