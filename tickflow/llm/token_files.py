"""Store token ids as Arrow IPC stream files of fixed-length sequences that a training job can memory-map.

The token ids of all documents are concatenated in ``doc_id`` order, and each task writes one *shard* of
that stream. Each row of a shard is a sequence with the fixed-size list columns ``input_ids``,
``attention_mask`` (false for the padding at the end of a shard) and ``document_start``. All record batches
except the last have the same size, so a reader can compute any sequence's position and read it zero-copy.

Each task attempt writes to a unique file name, and the Spark-committed ``documents`` and ``shards`` tables
act as the manifest of valid files. A lost executor can leave an orphaned file but cannot corrupt the output.
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    expr,
    make_valid_utf8,
    xxhash64,
)

from tickflow.llm.columns import text_or_empty
from tickflow.llm.ragged import Ragged, slice_by_size, flag_run_starts, split_batches
from tickflow.llm.tokenizing import broadcast_encoder
from tickflow.operators.joins import lookup_join
from tickflow.sources.folders import Folder
from tickflow.sources.scratch import new_scratch_path

_IDS_PER_READ = 1 << 21


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized dataset at ``path``: the ``tokens`` folder and the ``documents`` and ``shards`` Parquet tables."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int,
        path: str | None = None,
        sequence_length: int = 2048,
        batch_sequences: int = 256,
    ) -> "TokenFiles":
        """Tokenize ``docs`` and write them to ``path``, which must not exist and defaults to a scratch path.

        Every row, including duplicates, is terminated with ``eos_id``; null or empty text yields only that
        token. Rows with a null ``doc_id`` sort last, and ties are broken by a hash of the text. Token ids are
        stored as uint16 if they fit, otherwise as uint32. Empty input produces no shards.
        """
        spark = docs.sparkSession
        files = cls(spark, path or new_scratch_path(spark, "token-files"))
        get_encoder = broadcast_encoder(spark, tokenizer_file)
        folder = files.shard_folder()

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = split_batches(batches, 2 << 20)
            if (first_batch := next(batches, None)) is None:
                return
            name = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.arrows"
            id_dtype = (
                np.uint16
                if max(get_encoder().n_ids - 1, eos_id) < 1 << 16
                else np.uint32
            )
            file_system, folder_path = fs.FileSystem.from_uri(folder)
            file_system.create_dir(folder_path)
            with file_system.open_output_stream(f"{folder_path}/{name}") as sink:
                writer = _ShardWriter(sink, id_dtype, sequence_length, batch_sequences)
                for batch in chain([first_batch], batches):
                    ids = get_encoder().encode(Ragged.of_bytes(batch["text"]))
                    ids_with_eos = Ragged.of_lengths(
                        np.insert(ids.values, ids.offsets[1:], eos_id), ids.lengths + 1
                    )
                    spans = {
                        "offset": writer.append(ids_with_eos),
                        "n_tokens": ids_with_eos.lengths,
                    }
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"],
                            "shard": pa.repeat(name, len(ids)),
                            **spans,
                        }
                    )
                writer.finish()

        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        (
            docs.select(
                col("doc_id").cast("long"),
                make_valid_utf8(text_or_empty()).alias("text"),
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                write_shard, "doc_id long, shard string, offset long, n_tokens long"
            )
            .write.parquet(f"{files.path}/documents")
        )
        (
            files.documents()
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .withColumn("n_sequences", ceil(col("n_tokens") / sequence_length))
            .withColumn(
                "shard_start", expr("sum(n_tokens) OVER (ORDER BY shard) - n_tokens")
            )
            .write.parquet(f"{files.path}/shards")
        )
        return files

    def shard_folder(self) -> str:
        """Return the URI of the folder containing the shard files."""
        return (Folder(self.spark, self.path) / "tokens").uri()

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``shard``, ``offset`` within the shard, and ``n_tokens``."""
        return self.spark.read.parquet(f"{self.path}/documents")

    def shards(self) -> DataFrame:
        """Return ``n_tokens``, ``n_sequences`` and ``shard_start`` (global token offset) for each ``shard``."""
        return self.spark.read.parquet(f"{self.path}/shards")

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
        return self._read(
            "ids", "array<int>", lambda ids: ids.to_lists().cast(pa.list_(pa.int32()))
        )

    def checksums(self) -> DataFrame:
        """Like ``read``, but replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian uint32."""

        def compute_crc32(ids: Ragged) -> pa.Array:
            uint32_ids = Ragged(ids.values.astype("<u4"), ids.offsets)
            return pa.array(
                [zlib.crc32(uint32_ids[row]) for row in range(len(uint32_ids))],
                pa.int64(),
            )

        return self._read("ids_crc32", "long", compute_crc32)

    def _read(
        self, name: str, sql_type: str, convert: Callable[[Ragged], pa.Array]
    ) -> DataFrame:
        folder = self.shard_folder()

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in chain.from_iterable(map(_split_contiguous_documents, batches)):
                offsets = run["offset"].to_numpy()
                lengths = run["n_tokens"].to_numpy()
                with Shard(f"{folder}/{run['shard'][0].as_py()}") as shard:
                    for rows in slice_by_size(lengths, _IDS_PER_READ):
                        ids = shard.ids(
                            int(offsets[rows.start]), int(lengths[rows].sum())
                        )
                        yield run[rows].append_column(
                            name, convert(Ragged.of_lengths(ids, lengths[rows]))
                        )

        tokens_df = self.documents().mapInArrow(
            read_tokens,
            f"doc_id long, shard string, offset long, n_tokens long, {name} {sql_type}",
        )
        joined_df = lookup_join(
            tokens_df, self.shards().select("shard", "shard_start"), ["shard"], "offset"
        )
        return joined_df.selectExpr(
            "doc_id", "shard_start + offset AS start", "n_tokens", name
        )


class Shard:
    """Random-access reader for one shard. Local files are memory-mapped, so sequences are zero-copy views."""

    def __init__(self, uri: str):
        file_system, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._file = (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(self._file))
        self.sequence_length = self._schema.field("input_ids").type.list_size
        self._header_bytes = self._file.tell()
        self._batch_bytes = 0
        self._batch_sequences = self._batch(0).num_rows
        self._batch_bytes = self._file.tell() - self._header_bytes

    def __enter__(self) -> "Shard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def sequence(self, index: int) -> dict[str, pa.Array]:
        """Return the token ids and masks of the sequence at ``index``."""
        batch, row = divmod(index, self._batch_sequences)
        return {
            name: column[row].values
            for name, column in zip(self._schema.names, self._batch(batch).columns)
        }

    def ids(self, offset: int, count: int) -> np.ndarray:
        """Return ``count`` token ids starting at ``offset``, reading across sequence boundaries."""
        ids_per_batch = self._batch_sequences * self.sequence_length
        batch_indices = range(
            offset // ids_per_batch, (offset + count - 1) // ids_per_batch + 1
        )
        ids = np.concatenate(
            [
                self._batch(index)["input_ids"].flatten().to_numpy()
                for index in batch_indices
            ]
        )
        return ids[offset % ids_per_batch :][:count]

    def _batch(self, index: int) -> pa.RecordBatch:
        self._file.seek(self._header_bytes + index * self._batch_bytes)
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)


class _ShardWriter:
    """Packs documents into fixed-length sequences, buffering less than one record batch between appends."""

    def __init__(
        self,
        sink: pa.NativeFile,
        id_dtype: type,
        sequence_length: int,
        batch_sequences: int,
    ):
        types = {
            "input_ids": pa.from_numpy_dtype(id_dtype),
            "attention_mask": pa.bool_(),
            "document_start": pa.bool_(),
        }
        self._schema = pa.schema(
            {
                name: pa.list_(item_type, sequence_length)
                for name, item_type in types.items()
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._sequence_length = sequence_length
        self._batch_ids = sequence_length * batch_sequences
        self._ids = np.empty(0, id_dtype)
        self._starts = np.empty(0, bool)
        self._n_appended = 0

    def append(self, documents: Ragged) -> np.ndarray:
        """Append ``documents`` and return their token offsets within the shard."""
        start_mask = np.zeros(len(documents.values), bool)
        start_mask[documents.offsets[:-1]] = True
        self._ids = np.concatenate(
            [self._ids, documents.values.astype(self._ids.dtype)]
        )
        self._starts = np.concatenate([self._starts, start_mask])
        while len(self._ids) >= self._batch_ids:
            self._write(self._batch_ids)
        offsets = self._n_appended + documents.offsets[:-1]
        self._n_appended += len(start_mask)
        return offsets

    def finish(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()

    def _write(self, count: int) -> None:
        columns = self._ids[:count], np.ones(count, bool), self._starts[:count]
        padded = [
            pa.array(np.pad(column, (0, -count % self._sequence_length)))
            for column in columns
        ]
        list_arrays = [
            pa.FixedSizeListArray.from_arrays(column, self._sequence_length)
            for column in padded
        ]
        self._stream.write_batch(pa.record_batch(list_arrays, schema=self._schema))
        self._ids, self._starts = self._ids[count:], self._starts[count:]


def _split_contiguous_documents(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into runs of documents stored contiguously in the same shard."""
    lengths = batch["n_tokens"].to_numpy()
    shifts = batch["offset"].to_numpy() + lengths - np.cumsum(lengths)
    starts = np.flatnonzero(
        flag_run_starts(batch["shard"].dictionary_encode().indices.to_numpy(), shifts)
    ).tolist()
    return (
        batch[start:end] for start, end in zip(starts, [*starts[1:], batch.num_rows])
    )
