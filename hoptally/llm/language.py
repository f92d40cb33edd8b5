"""Language identification with one unigram model per language over a fixed, shared vocabulary.

A text's likelihood under a language is the sum over all its segmentations into pieces. The piece
probabilities are fitted by expectation maximisation, as in Kudo, "Subword Regularization" (2018),
on the fragment counts of all labelled documents. The vocabulary itself is never changed.

Scores are exact for texts of any length. During fitting only, a run of over 2,048 bytes with no
safe split point, such as one repeated character, is split into chunks of that size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from hoptally.llm.batches import (
    SLICE_BYTES,
    map_batches,
    map_texts,
    offsets_to_segment_ids,
    split_batches,
    slice_texts,
)
from hoptally.llm.corpus import sanitize_text
from hoptally.llm.lattice import Lattice, PieceTrie
from hoptally.llm.vocabulary import Vocabulary
from hoptally.session import materialize_as_table

UNDETERMINED = "und"

# A lattice needs a few hundred bytes of memory per input byte for each group of languages.
_LATTICE_BYTES = 128 << 10
_LANGUAGES_PER_PASS = 16
_MAX_RUN_LENGTH = 2048


def _text() -> Column:
    """Prefix the text with a space, so that its first word is segmented like any other."""
    return concat(lit(" "), sanitize_text()).alias("text")


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log-probabilities (pieces × languages) and per-language log-priors."""

    vocabulary: Vocabulary
    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Score lower-cased texts over all segmentations, returning a texts × languages array."""
        fragments = self.vocabulary.fragments(pc.utf8_lower(texts))
        scores = np.zeros((len(self.languages), len(fragments.distinct)))
        is_long = pc.binary_length(fragments.distinct).to_numpy() > _MAX_RUN_LENGTH
        short_fragments = pc.if_else(is_long, "", fragments.distinct)
        for rows in slice_texts(short_fragments, _LATTICE_BYTES):
            lattice = Lattice(self.trie, short_fragments[rows])
            for start in range(0, len(self.languages), _LANGUAGES_PER_PASS):
                group = slice(start, start + _LANGUAGES_PER_PASS)
                scores[group, rows] = lattice.log_likelihoods(
                    self.log_probabilities[:, group]
                ).T
        for row in np.flatnonzero(is_long):
            fragment = fragments.distinct[row].as_buffer().to_pybytes()
            scores[:, row] = Lattice.long_log_likelihood(
                self.trie, fragment, self.log_probabilities, _MAX_RUN_LENGTH
            )
        return np.stack(
            [fragments.totals(lang_scores) for lang_scores in scores], axis=1
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text, with its posterior probability."""
        predictions = pa.repeat(UNDETERMINED, len(texts))
        scores = pa.repeat(0.0, len(texts))
        if self.languages:
            log_joint = self.log_likelihoods(texts) + self.log_priors
            posteriors = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_letter = pc.match_substring_regex(texts, r"\pL")
            predictions = pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint.argmax(axis=1)),
                predictions,
            )
            scores = pc.if_else(has_letter, posteriors, scores)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def _count_fragments(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count fragment occurrences per language, with map-side aggregation before the shuffle."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=2 * SLICE_BYTES):
            fragments = vocabulary_bc.value.fragments(
                pc.utf8_lower(batch["text"]), _MAX_RUN_LENGTH
            )
            languages = batch["lang"].dictionary_encode()
            num_fragments = len(fragments.distinct)
            lang_indices = languages.indices.to_numpy().astype(np.int64)[
                offsets_to_segment_ids(fragments.bounds)
            ]
            keys, counts = np.unique(
                lang_indices * num_fragments + fragments.numbers, return_counts=True
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(keys // num_fragments),
                    "fragment": fragments.distinct.take(keys % num_fragments),
                    "repeats": counts,
                }
            )

    schema = "lang string, fragment string, repeats bigint"
    partial_counts = docs.select("lang", _text()).transform(
        map_batches, count_partition, schema
    )
    return partial_counts.groupBy("lang", "fragment").agg(
        F.sum("repeats").alias("repeats")
    )


def _compute_expected_counts(
    counts: DataFrame, model: LanguageModel
) -> tuple[np.ndarray, float]:
    """Run the E-step: return expected counts (pieces × languages) and the total log-likelihood."""
    model_bc = counts.sparkSession.sparkContext.broadcast(model)

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = model_bc.value
        # The flattened count matrix, plus one trailing cell for the log-likelihood.
        sums = np.zeros(local_model.log_probabilities.size + 1)
        for batch in split_batches(batches, "fragment", _LATTICE_BYTES):
            lang_indices = pc.index_in(
                batch["lang"], pa.array(local_model.languages)
            ).to_numpy()
            frequencies = batch["repeats"].to_numpy()
            lattice = Lattice(local_model.trie, batch["fragment"])
            expected, log_likelihoods = lattice.expected_uses(
                local_model.log_probabilities, lang_indices, frequencies
            )
            sums[:-1] += expected.ravel()
            sums[-1] += log_likelihoods @ frequencies
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "amount": sums[cells]})

    partial_sums = map_batches(counts, accumulate_counts, "cell bigint, amount double")
    totals = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    model_bc.destroy()
    sums = np.zeros(model.log_probabilities.size + 1)
    sums[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return sums[:-1].reshape(model.log_probabilities.shape), sums[-1]


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    tolerance: float = 0.01,
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on every row of ``docs(text, lang)`` whose ``lang`` isn't null.

    The texts are read once; EM then iterates over their distinct fragments until the relative
    log-likelihood gain falls below ``tolerance``. A ``smoothing`` fraction of each language's
    probability mass is spread evenly over all pieces. The model is broadcast, so more than
    ``max_languages`` labels raise ``ValueError``. Without labelled rows the model has no languages.
    """
    docs = docs.filter(col("lang").isNotNull())
    doc_counts = (
        docs.groupBy("lang").count().orderBy("lang").limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    trie = PieceTrie(vocabulary.scores)
    uniform = np.full((len(trie.pieces), len(doc_counts)), 1 / len(trie.pieces))
    priors = np.array([num_docs for _, num_docs in doc_counts], float)
    languages = [lang for lang, _ in doc_counts]
    model = LanguageModel(
        vocabulary, trie, languages, np.log(priors / priors.sum()), np.log(uniform)
    )
    if not doc_counts:
        return model

    counts = materialize_as_table(_count_fragments(docs, vocabulary))
    prev_log_likelihood = -np.inf
    while True:
        expected, log_likelihood = _compute_expected_counts(counts, model)
        probabilities = (1 - smoothing) * expected / expected.sum(
            axis=0
        ) + smoothing * uniform
        model = replace(model, log_probabilities=np.log(probabilities))
        if log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood):
            return model
        prev_log_likelihood = log_likelihood


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``score``, based only on each row's full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Rows are scored independently, regardless
    of their ids. Other columns are preserved; existing ``lang_pred`` and ``score`` are overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        lambda texts: model_bc.value.predict(texts),
        _text(),
        "lang_pred string, score double",
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
