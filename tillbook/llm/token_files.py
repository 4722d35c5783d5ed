"""Write and read a tokenized corpus as Arrow IPC files.

Documents are concatenated and packed into fixed-length sequences. Each row holds one sequence,
with ``input_ids`` and ``attention_mask`` as fixed-size lists, plus ``doc_ids`` and ``doc_offsets``
for the documents that start in it. Only the last row of a file is padded. All record batches except
the last have the same row count, so the file footer provides random access to any sequence.

Each task attempt writes to a unique file name. The manifest, committed by Spark, lists only files
from successful attempts, so a lost executor leaves at worst an orphaned file.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.corpus import settle
from tillbook.llm.text_encoder import TextEncoder
from tillbook.llm.workers import (
    BATCH_BYTES_SETTING,
    MEGABYTE,
    WorkerResource,
    slice_batches,
)
from tillbook.operators.running import add_running_aggregates
from tillbook.session import default_setting
from tillbook.storage.files import HadoopFileSystem
from tillbook.storage.scratch import write_table

MANIFEST = "manifest.parquet"
FILES_PER_BLOCK = 1024
TEXT_BATCH_BYTES = 10 * MEGABYTE


@dataclass(frozen=True)
class PackingConfig:
    end_id: int
    sequence_length: int = 2048
    sequences_per_batch: int = 256


def write_token_files(
    documents_df: DataFrame,
    output_dir: str,
    encoder: TextEncoder,
    config: PackingConfig,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, in ``doc_id`` order, and return the manifest.

    The manifest lists each ``file`` with ``n_documents``, ``n_tokens`` and ``start``, its global token
    offset. ``output_dir`` must not exist yet and must be accessible to Arrow on every executor.

    A null or empty text produces only ``end_id``, and long texts span as many sequences as needed.
    Null doc ids sort first, ties are broken by text hash, and duplicate rows are all written.
    Empty input produces no token files. Other columns are ignored.
    """
    spark = documents_df.sparkSession
    filesystem = HadoopFileSystem(spark, output_dir)
    if filesystem.exists(output_dir):
        raise FileExistsError(output_dir)
    filesystem.make_folder(output_dir)
    shared_encoder = WorkerResource(spark, encoder)
    id_type = encoder.id_type

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        with shared_encoder.borrowed() as encode:
            for batch in slice_batches(batches, "text", TEXT_BATCH_BYTES):
                yield from zip(batch["doc_id"].to_pylist(), encode(batch["text"]))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = encode_batches(batches)
        if first_row := next(rows, None):
            partition_id = TaskContext.get().partitionId()
            file_name = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.arrow"
            counts = _write_file(
                f"{output_dir}/{file_name}", chain([first_row], rows), id_type, config
            )
            yield pa.RecordBatch.from_pylist(
                [{"file_no": partition_id, "file": file_name, **counts}]
            )

    texts_df = documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    texts_df = texts_df.selectExpr("*", "xxhash64(text) AS text_hash")
    sorted_df = texts_df.repartitionByRange("doc_id", "text_hash").sortWithinPartitions(
        "doc_id", "text_hash"
    )
    with default_setting(spark, BATCH_BYTES_SETTING, str(TEXT_BATCH_BYTES)):
        file_stats_df = settle(
            sorted_df.mapInArrow(
                write_partition,
                "file_no bigint, file string, n_documents bigint, n_tokens bigint",
            )
        )

    corpus_files_df = file_stats_df.selectExpr("*", "0 AS corpus")
    block_expr = f"file_no DIV {FILES_PER_BLOCK}"
    manifest_df = add_running_aggregates(
        corpus_files_df, ["corpus"], "file_no", block_expr, start=("sum", "n_tokens")
    )
    return write_table(
        manifest_df.drop("corpus").fillna({"start": 0}), f"{output_dir}/{MANIFEST}"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, and ``token_ids`` as little-endian 32-bit integers."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{input_dir}/{entry['file']}") as token_file:
                yield from token_file.documents(entry["start"])

    manifest_df = spark.read.parquet(f"{input_dir}/{MANIFEST}")
    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "file_no"
    )
    return partitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, token_ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Access is zero-copy on a locally mounted file system."""

    def __init__(self, path: str):
        filesystem, fs_path = fs.FileSystem.from_uri(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._rows_per_batch = len(self._reader.get_batch(0))

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *error) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._rows_per_batch + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's token ids and its attention mask, which is false for padding."""
        if not 0 <= index < self._reader.num_record_batches * self._rows_per_batch:
            raise IndexError(index)
        batch_index, row_index = divmod(index, self._rows_per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield document batches in the ``read_token_files`` schema, given the file's global token offset ``start``."""
        schema = pa.schema(
            {"doc_id": pa.int64(), "start": pa.int64(), "token_ids": pa.binary()}
        )
        buffer, doc_ids, doc_starts = bytearray(), [], []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            doc_offsets = batch["doc_offsets"]
            sequence_length = batch["input_ids"].type.list_size
            offsets_in_batch = (
                doc_offsets.value_parent_indices().to_numpy() * sequence_length
                + doc_offsets.flatten().to_numpy()
            )
            doc_starts += (start + len(buffer) // 4 + offsets_in_batch).tolist()
            doc_ids += batch["doc_ids"].flatten().to_pylist()
            buffer += (
                batch["input_ids"]
                .flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy()
                .astype("<u4")
                .data
            )
            if batch_index == self._reader.num_record_batches - 1:
                doc_starts.append(start + len(buffer) // 4)

            n_complete = len(doc_starts) - 1
            token_ids = [
                buffer[4 * (doc_start - start) : 4 * (doc_end - start)]
                for doc_start, doc_end in zip(doc_starts, doc_starts[1:])
            ]
            yield pa.record_batch(
                [doc_ids[:n_complete], doc_starts[:n_complete], token_ids],
                schema=schema,
            )
            del (
                buffer[: 4 * (doc_starts[-1] - start)],
                doc_ids[:n_complete],
                doc_starts[:n_complete],
            )
            start = doc_starts[0]


def _write_file(
    path: str, rows: Iterable[tuple], id_type: np.dtype, config: PackingConfig
) -> dict[str, int]:
    batches = _pack_sequences(rows, id_type, config)
    first_batch = next(batches)
    counts = {"n_documents": 0, "n_tokens": 0}
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    with filesystem.open_output_stream(fs_path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            counts["n_documents"] += len(batch["doc_ids"].values)
            counts["n_tokens"] += batch["attention_mask"].values.true_count
    return counts


def _pack_sequences(
    rows: Iterable[tuple], id_type: np.dtype, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([config.end_id], id_type).tobytes()
    batch_bytes = config.sequence_length * config.sequences_per_batch * len(end_token)
    buffer, doc_ids, doc_starts = bytearray(), [], []
    for doc_id, token_ids in rows:
        doc_ids.append(doc_id)
        doc_starts.append(len(buffer) // len(end_token))
        buffer += token_ids + end_token
        while len(buffer) >= batch_bytes:
            yield _build_sequence_batch(
                np.frombuffer(buffer[:batch_bytes], id_type),
                doc_ids,
                doc_starts,
                config,
            )
            del buffer[:batch_bytes], doc_ids[:], doc_starts[:]
    if buffer:
        yield _build_sequence_batch(
            np.frombuffer(buffer, id_type), doc_ids, doc_starts, config
        )


def _build_sequence_batch(
    token_ids: np.ndarray, doc_ids: list, doc_starts: list[int], config: PackingConfig
) -> pa.RecordBatch:
    sequence_length = config.sequence_length
    padded_ids = np.pad(token_ids, (0, -len(token_ids) % sequence_length))
    row_indices, doc_offsets = np.divmod(
        np.array(doc_starts, np.int32), sequence_length
    )
    list_offsets = np.searchsorted(
        row_indices, np.arange(len(padded_ids) // sequence_length + 1)
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(padded_ids), sequence_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded_ids)) < len(token_ids)), sequence_length
            ),
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, pa.array(doc_ids, pa.int64())
            ),
            "doc_offsets": pa.ListArray.from_arrays(list_offsets, doc_offsets),
        }
    )
