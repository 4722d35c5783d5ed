"""Scratch folders and staging tables in the cluster's shared checkpoint directory.

Intermediate results that are read more than once are materialized as Parquet rather than cached.
This makes them resilient to executor loss, truncates lineage, allows column pruning for each reader
and gives the optimizer accurate size statistics.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PAYLOAD_COLUMNS = {"dados", "nfce", "nfxml"}
# The default codec has no entropy coding, so it compresses base64 poorly.
# Each row group is read by one task, so large row groups would leave most cores idle during parsing.
PAYLOAD_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 * 1024 * 1024}

Stage = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is deleted when Spark exits, and return its path."""
    folder = _ScratchFolder(spark)
    folder.create()
    folder.remove_at_exit()
    return folder.path


def get_writer(frame: DataFrame) -> DataFrameWriter:
    """Return the DataFrame's writer, with ``PAYLOAD_OPTIONS`` applied if it has payload columns."""
    return (
        frame.write.options(**PAYLOAD_OPTIONS)
        if PAYLOAD_COLUMNS.intersection(frame.columns)
        else frame.write
    )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. An existing table is never overwritten."""
    get_writer(frame).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_by_tenant(frame: DataFrame, path: str, rebalance: bool = True) -> DataFrame:
    """Like ``write_table``, but partitioned by tenant. Rebalancing splits large tenants across tasks.

    Disable ``rebalance`` if the rows are already distributed by tenant.
    """
    get_writer(frame.hint("rebalance", "tenant") if rebalance else frame).partitionBy(
        "tenant"
    ).parquet(path)
    # Empty partition values are read back as null. Tenants are never null, so restore the empty string.
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .fillna({"tenant": ""})
        .select(frame.columns)
    )


def stage(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in a scratch folder and read it back. The folder is deleted when Spark exits."""
    folder = _ScratchFolder(frame.sparkSession)
    table = write_table(frame, folder.path)
    folder.remove_at_exit()
    return table


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the table when the context exits."""
    with scratch_folder(frame.sparkSession) as path:
        yield write_table(frame, path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage`` whose tables are all deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield lambda frame: write_table(frame, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path and delete it recursively when the context exits."""
    folder = _ScratchFolder(spark)
    try:
        yield folder.path
    finally:
        folder.remove()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


class _ScratchFolder:
    """A uniquely named scratch folder. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "scratch")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
