"""Atomic commits across Parquet tables, at a cost that scales with the update rather than the table size.

Plain Parquet supports neither updates nor transactions, so each commit writes its changed rows to a
new folder, called a *run*, and then publishes a small manifest of the active runs:

    runs/<id>/<table>/...        immutable Parquet files
    versions/0000000007.json     manifest of the runs in version 7

Runs are merged on read: each key's rows come from the latest run that contains the key. A failed
commit leaves orphan files that no manifest references. Concurrent writers are not supported.

Compaction is tiered: runs containing the same number of commits are merged. Both the number of runs
and the write amplification therefore grow logarithmically with the number of commits.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillbook.operators.partitioning import broadcast_if_small, select_join_keys
from tillbook.operators.unions import union_with_labels
from tillbook.schemas import Table
from tillbook.storage.files import HadoopFileSystem
from tillbook.storage.scratch import run_concurrently
from tillbook.storage.spans import append_by_span, build_span_filter

RUNS_PER_FOLD = 6
_MAX_VERSION = 2**30


class Run(NamedTuple):
    """A manifest entry: a run's folder, tables, tenants whose earlier ledger it replaces, and commit count."""

    folder: str
    tables: Sequence[str]
    replaced_tenants: Sequence[str] = ()
    n_commits: int = 1


class TableSet:
    """A snapshot of the tables under ``root`` at the time of opening, plus this instance's commits.

    Tables with a key are upserted. Tables without one are append-only.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Sequence[Table]):
        self.spark = spark
        self.root = str(root)
        self.tables = tables
        self._files = HadoopFileSystem(spark, self.root)
        self._opened: dict[tuple[str, str], DataFrame] = {}
        self.version = self._latest_version()
        manifest = (
            json.loads(self._files.read_text(self._version_file(self.version)))
            if self.version
            else []
        )
        self.runs = [Run(**run) for run in manifest]

    def read(
        self,
        table: Table,
        runs: Sequence[Run] | None = None,
        within: Column | str = "true",
    ) -> DataFrame:
        """Return the table's current rows, or merge only ``runs`` if given.

        ``within`` is a predicate on spans or partition columns and must match every version of the requested rows.
        The first run is the largest, so it is anti-joined against only the keys of later runs, which Spark
        broadcasts when they are small enough.
        """
        runs = self.runs if runs is None else runs
        run_indices = [
            index for index, run in enumerate(runs) if table.name in run.tables
        ]
        if not run_indices:
            return table.empty(self.spark)
        rows = union_with_labels(
            "run",
            {
                index: self._visible(table, runs[index], runs[index + 1 :])
                for index in run_indices
            },
        )
        rows = rows.filter(within)
        if table.key and len(run_indices) > 1:
            updates = union_with_labels(
                "run",
                {
                    index: self._superseding(table, runs[index])
                    for index in run_indices[1:]
                },
            )
            keys_match = " AND ".join(
                f"old.{name} = new.{name}" for name in self._unit(table)
            )
            is_superseded = expr(f"{keys_match} AND old.run < new.run")
            rows = rows.alias("old").join(
                updates.filter(within).alias("new"), is_superseded, "left_anti"
            )
        return table.project(rows)

    def matching(self, table: Table, batch: DataFrame, *key: str) -> DataFrame:
        """Return the current rows that match the batch on ``key``, reading only the batch's spans."""
        candidates = (
            self.read(table, within=build_span_filter(batch, table.span))
            if self.runs
            else table.empty(self.spark)
        )
        return candidates.join(
            broadcast_if_small(select_join_keys(batch, *key), batch),
            list(key),
            "left_semi",
        )

    def commit(
        self, frames: Mapping[Table, DataFrame], replaced_tenants: Collection[str] = ()
    ) -> None:
        """Write the changed rows of the given tables and publish them atomically."""
        while self._ends_in_equal_runs():
            self._fold(RUNS_PER_FOLD)
        run = self._write_run(frames)._replace(
            replaced_tenants=sorted(replaced_tenants)
        )
        self._publish([*self.runs, run])

    def compact(self) -> None:
        """Compact all runs into one. This rewrites every row, so it is intended for scheduled maintenance."""
        if len(self.runs) > 1:
            self._fold(len(self.runs))

    def _ends_in_equal_runs(self) -> bool:
        """Check whether the last ``RUNS_PER_FOLD`` runs have the same commit count.

        The first run and runs that replace tenants are bulk writes and are not eligible.
        """
        recent_runs = [
            run for run in self.runs[1:][-RUNS_PER_FOLD:] if not run.replaced_tenants
        ]
        return (
            len(recent_runs) == RUNS_PER_FOLD
            and len({run.n_commits for run in recent_runs}) == 1
        )

    def _fold(self, n_runs: int) -> None:
        """Compact the last ``n_runs`` runs into one. Their folders stay on disk, since readers may still use them."""
        retained_runs = self.runs[:-n_runs]
        source_runs = self.runs[-n_runs:]
        table_names = {name for run in source_runs for name in run.tables}
        frames = {
            table: self.read(table, source_runs)
            for table in self.tables
            if table.name in table_names
        }
        run = self._write_run(frames)
        self._publish(
            [
                *retained_runs,
                run._replace(n_commits=sum(source.n_commits for source in source_runs)),
            ]
        )

    def _visible(self, table: Table, run: Run, later_runs: Sequence[Run]) -> DataFrame:
        """Return a run's rows, excluding any that later runs invalidate other than by key."""
        return self._rows(table, run)

    def _unit(self, table: Table) -> Sequence[str]:
        """Return the merge key: the columns identifying a group of rows that is always replaced as a whole."""
        return table.key

    def _superseding(self, table: Table, run: Run) -> DataFrame:
        """Return a row for each merge key for which the run supersedes earlier runs."""
        return self._rows(table, run)

    def _open(self, table: Table, path: str) -> DataFrame:
        return self.spark.read.schema(f"{table.ddl}, span bigint").parquet(path)

    def _write(self, table: Table, frame: DataFrame, path: str) -> None:
        if table.span:
            append_by_span(table.project(frame), table.span, path)
        else:
            table.project(frame).hint("rebalance").write.parquet(path)

    def _rows(self, table: Table, run: Run) -> DataFrame:
        """Return the table's rows in a run. Runs are immutable, so the DataFrame is reused to avoid relisting files."""
        if (run.folder, table.name) not in self._opened:
            self._opened[run.folder, table.name] = self._open(
                table, f"{self.root}/{run.folder}/{table.name}"
            )
        return self._opened[run.folder, table.name]

    def _write_run(self, frames: Mapping[Table, DataFrame]) -> Run:
        folder = f"runs/{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        writes = (
            partial(self._write, table, frame, f"{self.root}/{folder}/{table.name}")
            for table, frame in frames.items()
        )
        run_concurrently(self.spark, *writes)
        return Run(folder, [table.name for table in frames])

    def _publish(self, runs: list[Run]) -> None:
        manifest = json.dumps([run._asdict() for run in runs], indent=2)
        self._files.create_text(self._version_file(self.version + 1), manifest)
        self.version, self.runs = self.version + 1, runs
        active_folders = {run.folder for run in runs}
        self._opened = {
            key: frame
            for key, frame in self._opened.items()
            if key[0] in active_folders
        }

    def _version_file(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are consecutive, so a binary search avoids listing every manifest."""
        versions = range(1, _MAX_VERSION)
        return bisect_left(
            versions,
            True,
            key=lambda version: not self._files.exists(self._version_file(version)),
        )
