"""Utilities for processing text in Python workers with bounded memory."""

import gc
import pickle
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20
SLICE_BYTES = 2 * MEGABYTE
CACHE_ENTRY_BYTES = 64
IDLE_TIMEOUT_SECONDS = 4
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class MemoCache(dict):
    """Memoization cache that computes missing values on lookup and uses at most about ``budget`` bytes.

    Frequent keys tend to appear early, so the newer half is evicted when the cache is full.
    """

    def __init__(self, compute: Callable, budget: int = 64 * MEGABYTE):
        self._compute = compute
        self._budget = budget
        self._used = 0

    def __missing__(self, key):
        if self._used > self._budget:
            while 2 * self._used > self._budget:
                self._used -= sum(map(getsizeof, self.popitem())) + CACHE_ENTRY_BYTES
        value = self[key] = self._compute(key)
        self._used += getsizeof(key) + getsizeof(value) + CACHE_ENTRY_BYTES
        return value


class ArrayMemoCache:
    """Vectorised ``MemoCache`` mapping Arrow string arrays to binary arrays, without per-element Python objects."""

    def __init__(
        self,
        compute: Callable[[pa.StringArray], pa.BinaryArray],
        budget: int = 40 * MEGABYTE,
    ):
        self._compute, self._budget = compute, budget
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())

    def __call__(self, keys: pa.StringArray) -> pa.BinaryArray:
        while self._keys.nbytes + self._values.nbytes > self._budget:
            self._keys, self._values = (
                column[: len(column) // 2] for column in (self._keys, self._values)
            )
        encoded_keys = keys.dictionary_encode()
        n_cached = len(self._keys)
        merged = pa.concat_arrays(
            [self._keys, encoded_keys.dictionary]
        ).dictionary_encode()
        if len(new_keys := merged.dictionary[n_cached:]):
            self._keys, self._values = merged.dictionary, pa.concat_arrays(
                [self._values, self._compute(new_keys)]
            )
        return self._values.take(merged.indices[n_cached:]).take(encoded_keys.indices)


class WorkerResource:
    """A fixed-size object that each Python worker reuses across tasks, along with its caches.

    Workers outlive jobs, so the object is released after an idle timeout to free memory for other executor work.
    """

    def __init__(self, spark: SparkSession, value):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @contextmanager
    def borrowed(self) -> Iterator:
        kept = self._broadcast.value
        if "release" in kept:
            kept["release"].cancel()
        value = kept.pop("value", None) or pickle.loads(kept["pickled"])
        yield value
        pa.default_memory_pool().release_unused()
        kept.update(
            value=value,
            release=threading.Timer(IDLE_TIMEOUT_SECONDS, _release_memory, [kept]),
        )
        kept["release"].daemon = True
        kept["release"].start()


def map_texts(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., tuple],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each row, replacing the text columns ``input_cols`` with the columns in ``output_ddl``.

    ``func`` receives the input values as UTF-8 bytes (empty for null) and returns a tuple.
    """
    arrow_types = to_arrow_schema(StructType.fromDDL(output_ddl)).types

    def map_rows(*columns: pa.BinaryArray) -> Iterable[pa.Array]:
        return map(
            pa.array,
            zip(*map(func, *(column.to_pylist() for column in columns))),
            arrow_types,
        )

    return map_slices(df, input_cols, map_rows, output_ddl)


def map_slices(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_texts``, but ``func`` maps arrays to arrays. Each slice has about ``slice_bytes`` of the first input.

    Also sets the session's Arrow batch size to ``slice_bytes`` unless it is already configured,
    because executors retain the buffers of larger batches off-heap.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, str(slice_bytes))
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    output_schema = StructType.fromDDL(output_ddl)
    resource = WorkerResource(df.sparkSession, func)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with resource.borrowed() as worker_func:
            for batch in slice_batches(batches, input_cols[0], slice_bytes):
                results = worker_func(*(batch[name] for name in input_cols))
                yield pa.record_batch(
                    [*(batch[name] for name in passthrough_cols), *results],
                    names=[*passthrough_cols, *output_schema.names],
                )

    binary_exprs = (
        f"coalesce(CAST({name} AS BINARY), X'') AS {name}" for name in input_cols
    )
    return df.selectExpr(*passthrough_cols, *binary_exprs).mapInArrow(
        map_batches, StructType([*df.select(passthrough_cols).schema, *output_schema])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``slice_bytes`` of text in ``column``."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch[column]).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // slice_bytes
        boundaries = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _release_memory(kept: dict) -> None:
    kept.pop("value", None)
    gc.collect()
    pa.default_memory_pool().release_unused()
