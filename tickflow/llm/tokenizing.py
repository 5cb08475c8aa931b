"""Batch text encoding with a Hugging Face ``tokenizers`` tokenizer file."""

import json
import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickflow.llm.ragged import Ragged, lengths_to_offsets
from tickflow.llm.word_cache import WordCache, cache_per_worker


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER_MASK = _make_byte_mask(string.ascii_letters.encode())
_WORD_END_BYTES = _make_byte_mask(b".,;:!?\n")
# UTF-8 lead bytes that never start a whitespace character. C2, E1, E2 and E3 can, so they are excluded.
_VISIBLE_BYTES = _make_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
_WORDS_PER_CALL = 256


class TextEncoder:
    """Encodes texts to the same ids as ``tokenizers``, without adding special tokens, truncating or padding.

    A byte-level tokenizer never merges across pre-tokenizer boundaries, so texts are split at those
    boundaries and only uncached words are tokenized. Other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._cache = (
            WordCache(self._encode_words)
            if _supports_word_splitting(json.loads(tokenizer_json))
            else None
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        if self._cache is None:
            return self._by_library(texts)
        return self._cache.encode(texts, _find_split_boundaries(texts))

    def encode_with_spans(self, texts: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return the token ids of each text, and every token's start and end code point offsets in its text."""
        if self._cache is None:
            encodings = self._tokenizer.encode_batch(
                _to_strings(texts), add_special_tokens=False
            )
            spans = np.array(
                [span for encoding in encodings for span in encoding.offsets], np.int64
            )
            return _extract_token_ids(encodings), *spans.reshape(-1, 2).T
        ids = self.encode(texts)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids.values])
        char_offsets = lengths_to_offsets((texts.values & 0xC0) != 0x80)
        text_starts = np.repeat(char_offsets[texts.offsets[:-1]], ids.lengths)
        return (
            ids,
            char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts,
            char_offsets[byte_offsets[1:]] - text_starts,
        )

    def _by_library(self, texts: Ragged) -> Ragged:
        return _extract_token_ids(
            self._tokenizer.encode_batch_fast(
                _to_strings(texts), add_special_tokens=False
            )
        )

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode ``words``, concatenating those that always start at a split boundary to halve the runtime."""
        starts = words.offsets[:-1]
        concat_mask = _mark_spaces_before_words(words)[starts] & (
            np.arange(len(words)) % _WORDS_PER_CALL > 0
        )
        ids = self._by_library(
            Ragged(words.values, np.append(starts[~concat_mask], len(words.values)))
        ).values
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Broadcast the tokenizer and return an encoder getter for tasks. Only the driver needs ``tokenizer_file``."""
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    return cache_per_worker(spark, lambda: TextEncoder(tokenizer_json))


def _supports_word_splitting(config: dict) -> bool:
    """Return whether tokens cover every input byte and are unchanged by splitting at ``_find_split_boundaries``."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    added_texts = Ragged.of_bytes(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config.get("post_processor")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not (
            _find_split_boundaries(added_texts) | (added_texts.values == 0x20)
        ).any()
    )


def _mark_spaces_before_words(texts: Ragged) -> np.ndarray:
    mask = np.zeros(len(texts.values), bool)
    mask[:-1] = (texts.values[:-1] == 0x20) & _VISIBLE_BYTES[texts.values[1:]]
    mask[texts.offsets[1:][texts.lengths > 0] - 1] = False
    return mask


def _find_split_boundaries(texts: Ragged) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer splits regardless of wider context."""
    mask = _mark_spaces_before_words(texts)
    mask[1:] |= _LETTER_MASK[texts.values[:-1]] & _WORD_END_BYTES[texts.values[1:]]
    return mask


def _to_strings(texts: Ragged) -> list[str]:
    return texts.to_binary().cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


def _extract_token_ids(encodings: list) -> Ragged:
    ids = [encoding.ids for encoding in encodings]
    return Ragged.of_lengths(
        np.fromiter(chain.from_iterable(ids), np.int32),
        np.fromiter(map(len, ids), np.int64),
    )
