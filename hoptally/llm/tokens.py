"""Encode text to token ids with the ``tokenizers`` library, caching results per distinct word."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hoptally.llm.batches import (
    ArrowCache,
    to_binary_array,
    sizes_to_offsets,
    byte_view,
    split_texts,
    look_up_pairs,
    to_python_list,
    slice_texts,
)

ID_TYPE = np.dtype("<u4")

_BYTES_PER_CALL = 32 << 10
_WORDS_PER_PHRASE = 64
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def _build_word_boundary_table(config: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs between which the tokenizer always splits.

    Boundaries are known for the standard byte-level pre-tokenizer: before whitespace that follows
    non-whitespace, and before punctuation that follows a letter or digit. Other tokenizers get no
    boundaries, so their texts are encoded without splitting.
    """
    table = np.zeros((256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return table
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    table[0x21:, list(b" \t\r\n")] = True
    table[np.ix_(alphanumeric, list(string.punctuation.encode()))] = True
    for token in added_tokens:
        content = list(token["content"].encode())
        table[content[:-1], content[1:]] = False
    return table


class Encoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Broadcast the encoder: it is the size of the vocabulary file, and each Python worker can then
    reuse its word cache across the tasks of a job.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._boundaries = _build_word_boundary_table(json.loads(self._definition))
        self.end_id = end_id

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token in a byte-level vocabulary, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    @cached_property
    def _ids_of(self) -> ArrowCache:
        return ArrowCache(self._encode_words)

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        is_boundary = look_up_pairs(self._boundaries, data)
        for byte in _MULTIBYTE_SPACE_BYTES:
            is_boundary[1:] &= data[:-2] != byte
        return is_boundary

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            to_python_list(texts), add_special_tokens=False
        )
        token_ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(token_ids, ID_TYPE), sizes_to_offsets(
            list(map(len, encodings))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are joined into phrases, which encode faster."""
        encoded = [pa.array([], pa.binary())]
        for rows in slice_texts(words, _BYTES_PER_CALL):
            data, byte_offsets = byte_view(words[rows])
            is_phrase_boundary = np.ones(len(byte_offsets), bool)
            is_phrase_boundary[1:-1] = ~self._may_cut(data)[byte_offsets[1:-1] - 1]
            is_phrase_boundary[::_WORDS_PER_PHRASE] = True
            token_ids, _ = self._encode_whole(
                to_binary_array(data, byte_offsets[is_phrase_boundary]).view(
                    pa.string()
                )
            )
            token_offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[token_ids]), byte_offsets
            )
            encoded.append(to_binary_array(token_ids, token_offsets))
        return pa.concat_arrays(encoded)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with the end id after each text, and per-text offsets."""
        if self._boundaries.any():
            words = split_texts(texts, self._may_cut)
            data, word_offsets = byte_view(
                self._ids_of(words.distinct).take(words.numbers)
            )
            token_ids = data.view(ID_TYPE)
            offsets = word_offsets[words.bounds] // ID_TYPE.itemsize
        else:
            token_ids, offsets = self._encode_whole(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )
