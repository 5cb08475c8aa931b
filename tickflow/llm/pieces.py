"""SentencePiece encoding and decoding of DataFrames, backed by ``piece_transducer``.

The model is compiled once and broadcast. Each job is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tickflow.llm.columns import text_or_empty
from tickflow.llm.piece_model import PieceModel
from tickflow.llm.piece_transducer import PieceTransducer
from tickflow.llm.ragged import Ragged, slice_by_size, split_batches
from tickflow.llm.word_cache import cache_per_worker

_IDS_PER_CHUNK = 1 << 19


class PieceCodec:
    """Converts between text and piece ids using ``model_file``. Executors do not need access to the file."""

    def __init__(self, spark: SparkSession, model_file: str):
        transducer = PieceTransducer(PieceModel.read(model_file))
        self._transducer = cache_per_worker(spark, lambda: transducer)

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``ids`` for every input row, including duplicates.

        Null or empty text produces no tokens. If ``verify`` is set, the ids are decoded and ``round_trips``
        indicates whether the result matches the text. It is false if the text contains the space marker
        U+2581 or anything that the model's normaliser changes.
        """
        get_transducer = self._transducer

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                ids = get_transducer().encode(batch["text"])
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_lists(),
                }
                if verify:
                    columns["round_trips"] = pc.equal(
                        _decode_utf8_lossy(get_transducer().decode(ids)), batch["text"]
                    )
                yield pa.record_batch(columns)

        texts = docs.select(
            col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
        )
        output_schema = (
            "doc_id long, n_tokens long, ids array<int>"
            + ", round_trips boolean" * verify
        )
        return texts.mapInArrow(encode_batches, output_schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``ids`` and return ``doc_id`` and ``text``. A null array is treated as empty.

        Control pieces produce no text, null or out-of-vocabulary ids decode as the unknown piece,
        and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        get_transducer = self._transducer

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
                for row_slice in slice_by_size(lengths, _IDS_PER_CHUNK):
                    ids = np.asarray(batch["ids"][row_slice].flatten().fill_null(-1))
                    texts = get_transducer().decode(
                        Ragged.of_lengths(ids, lengths[row_slice])
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row_slice],
                            "text": _decode_utf8_lossy(texts),
                        }
                    )

        ids = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
        return ids.mapInArrow(decode_batches, "doc_id long, text string")


def _decode_utf8_lossy(texts: Ragged) -> pa.Array:
    raw = texts.to_binary()
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in raw.to_pylist())
        return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])
