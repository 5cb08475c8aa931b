"""Speed up corpus tokenization by caching the token ids of each distinct word per worker."""

from collections.abc import Callable
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tickflow.llm.ragged import Ragged, lengths_to_offsets

T = TypeVar("T")


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast, so it may capture a vocabulary but nothing that grows with the corpus.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "result" not in broadcast.value:
            broadcast.value["result"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["result"]

    return get_or_create


class WordCache:
    """Caches the 32-bit token ids returned by ``encode_words`` for up to roughly ``max_words`` short words."""

    def __init__(
        self,
        encode_words: Callable[[Ragged], Ragged],
        max_words: int = 600_000,
        max_bytes: int = 48,
    ):
        self._encode_words = encode_words
        self._max_words = max_words
        self._max_bytes = max_bytes
        self._ids: dict[bytes, bytes] = {}

    def encode(self, texts: Ragged, boundary_mask: np.ndarray) -> Ragged:
        """Return the token ids of ``texts``. ``boundary_mask`` marks word starts, which no token may cross."""
        boundary_mask[texts.offsets[:-1][texts.lengths > 0]] = True
        starts = np.flatnonzero(boundary_mask)
        words = (
            Ragged(texts.values, np.append(starts, len(texts.values)))
            .to_binary()
            .dictionary_encode()
        )
        ids = self._look_up(words.dictionary).take(words.indices.to_numpy())
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, texts.offsets)])

    def _look_up(self, words: pa.Array) -> Ragged:
        cache_entries = pa.array(list(map(self._ids.get, _as_list(words))), pa.binary())
        miss_indices = np.flatnonzero(
            cache_entries.is_null().to_numpy(zero_copy_only=False)
        )
        new_words = words.take(miss_indices)
        cached_bytes = Ragged.of_bytes(cache_entries)
        new_ids = self._encode_words(Ragged.of_bytes(new_words))
        self._remember(new_words, new_ids)

        lengths = np.concatenate([cached_bytes.lengths // 4, new_ids.lengths])
        all_ids = Ragged(
            np.concatenate([cached_bytes.values.view(np.int32), new_ids.values]),
            lengths_to_offsets(lengths),
        )
        row_indices = np.arange(len(words))
        row_indices[miss_indices] = len(words) + np.arange(len(miss_indices))
        return all_ids.take(row_indices)

    def _remember(self, words: pa.Array, ids: Ragged) -> None:
        if len(self._ids) > self._max_words:
            # Evict the newest entries, since frequent words tend to be cached early.
            for word in list(
                islice(reversed(self._ids), len(self._ids) - self._max_words * 2 // 3)
            ):
                del self._ids[word]
        packed_ids = Ragged(ids.values.view(np.uint8), 4 * ids.offsets).to_binary()
        is_cacheable = pa.array(Ragged.of_bytes(words).lengths <= self._max_bytes)
        self._ids.update(
            zip(
                _as_list(words.filter(is_cacheable)),
                _as_list(packed_ids.filter(is_cacheable)),
            )
        )


def _as_list(binary_array: pa.Array) -> list[bytes]:
    return binary_array.to_numpy(zero_copy_only=False).tolist()
