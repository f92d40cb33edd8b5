"""Count unigram-model tokens without materialising them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi pass then
tracks only the best score and its token count at each position, so no backtracking is needed.
"""

from __future__ import annotations

from collections import deque
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when

from hoptally.llm.batches import ArrowCache, map_texts, to_python_list
from hoptally.llm.corpus import sanitize_text
from hoptally.llm.vocabulary import SPACE_MARKER, Vocabulary

# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


class ViterbiCounter:
    """Counts the pieces in the highest-scoring segmentation, following unigram tokenizer rules.

    Ties go to the segmentation whose last piece starts earliest. A character is unknown only if
    it is not itself a vocabulary piece. Scores are accumulated in double precision.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._longest = max(map(len, vocabulary.scores))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._vocabulary.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _counts_of(self) -> ArrowCache:
        return ArrowCache(
            lambda texts: pa.array(map(self.count, to_python_list(texts)), pa.int64())
        )

    def count(self, text: str) -> int:
        """Count the tokens in a single text, without preprocessing it."""
        best_scores = deque([0.0], self._longest)
        counts = deque([0], self._longest)
        matches = self._automaton.iter(text)
        no_match = (-1, (0, 0.0))
        end, (length, score) = next(matches, no_match)
        last_unknown_pos = -2
        for pos, character in enumerate(text):
            best_score, count, min_length = None, 0, 0
            # Matches with the same end arrive longest first, so ties keep the longest piece.
            while end == pos:
                total = best_scores[-length] + score
                if best_score is None or total > best_score:
                    best_score, count = total, counts[-length] + 1
                min_length = length
                end, (length, score) = next(matches, no_match)
            if min_length != 1 and (
                best_score is None or best_scores[-1] + self._unknown_score > best_score
            ):
                best_score = best_scores[-1] + self._unknown_score
                if self._vocabulary.byte_fallback:
                    count = counts[-1] + len(character.encode())
                else:
                    count = counts[-1] + (last_unknown_pos != pos - 1)
                last_unknown_pos = pos
            best_scores.append(best_score)
            counts.append(count)
        return counts[-1]

    def count_all(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text, calling ``count`` once per distinct fragment."""
        fragments = self._vocabulary.fragments(texts)
        return pa.array(
            fragments.totals(self._counts_of(fragments.distinct).to_numpy())
        )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, leading_space: bool = True
) -> DataFrame:
    """Add ``n_tokens``, the token count of each row's full ``text``, without a shuffle.

    As in SentencePiece, U+2581 is treated as a space and a leading space is added unless disabled;
    nothing else is normalised. A null or empty text has 0 tokens. Rows are counted independently,
    regardless of id. Other columns are preserved, but an existing ``n_tokens`` is overwritten.
    """
    counter = docs.sparkSession.sparkContext.broadcast(ViterbiCounter(vocabulary))
    prefix = when(col("text") != "", " " if leading_space else "").otherwise("")
    text = concat(prefix, replace(sanitize_text(), lit(SPACE_MARKER), lit(" ")))
    counts = map_texts(lambda texts: counter.value.count_all(texts), text, "bigint")
    return docs.withColumn("n_tokens", counts)
