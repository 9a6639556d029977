"""A store of named Parquet tables in one directory, with atomic multi-table commits.

Every write goes to a new directory, ``<table>/write=<version>-<id>``. After writing all its tables,
a job publishes the manifest ``_commits/<version>.json``, which lists the current directories of each
table. Readers use the latest manifest, so a job that fails midway has no visible effect and can be
rerun safely. Nothing is overwritten or deleted. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewmart.operators.joins import fits_broadcast
from reviewmart.schemas import Fields, SchemaError, to_ddl, quoted
from reviewmart.session import run_concurrently
from reviewmart.sources.folders import Folder

# Compaction rewrites rows under a later version, so compacted rows keep their original one in _version.
_FIRST_VERSION = "coalesce(_version, bigint(left(write, 12)))"


def _write_prefix(version: int) -> str:
    return f"write={version:012d}-"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and sort order, which enable data skipping for filters on these columns."""

    partition_by: str | None = None
    sort_by: Sequence[str] = ()

    def write(self, df: DataFrame, path: str, in_ranges: bool = False) -> None:
        """Write ``df`` to a new directory. Sorting shuffles it first, unless it is small or ``in_ranges`` is set."""
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.sort_by:
            if not in_ranges and not fits_broadcast(df):
                # Rebalancing coalesces a small partition into one file while still splitting a large one.
                df = (
                    df.hint("rebalance", *partition_cols)
                    if partition_cols
                    else df.repartitionByRange(*self.sort_by)
                )
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        df.write.partitionBy(*partition_cols).parquet(path)


class TableStore:
    """The latest committed snapshot of the tables at ``location``, plus this instance's uncommitted writes.

    :ivar counters: job-defined counters that are committed atomically with the tables.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._commits = Folder(spark, f"{self.location}/_commits")
        latest_commit = self._commits.last_name("[0-9]*.json")
        manifest = (
            json.loads(self._commits.read_text(latest_commit)) if latest_commit else {}
        )
        self.version: int = manifest.get("version", 0)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.counters: dict[str, int] = manifest.get("counters", {})
        self._last_batch: int = manifest.get("last_batch", -1)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._tables)

    def folders(self, table: str, since: int = 0) -> list[str]:
        """Return a table's current data directories, for tools that read Parquet directly."""
        if table not in self:
            raise LookupError(f"no table {table} is stored at {self.location}")
        data_dirs = self._tables[table]["folders"]
        return [
            f"{self.location}/{table}/{name}"
            for name in data_dirs
            if name >= _write_prefix(since + 1)
        ]

    def read(self, table: str, since: int = 0) -> DataFrame:
        """Read a table, or only rows written after version ``since``. Columns added later are null in older rows."""
        return self._read(table, self.folders(table, since), since)

    def read_if_written(self, table: str) -> DataFrame | None:
        """Read a table, or return None if it has not been written yet."""
        return self.read(table) if table in self and self.folders(table) else None

    def size(self, table: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(Folder(self.spark, path).size() for path in self.folders(table))

    def register_views(self, tables: Iterable[str]) -> None:
        """Register each table's current snapshot as a temporary view for ``spark.sql`` and ``spark.table``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table)

    def declare(self, table: str, fields: Fields) -> None:
        """Register a table's schema so that it reads as empty before its first write."""
        self._tables.setdefault(table, {"fields": dict(fields), "folders": []})

    def append(
        self,
        table: str,
        df: DataFrame,
        layout: Layout = Layout(),
        in_ranges: bool = False,
    ) -> DataFrame:
        """Append ``df`` to a table, matching columns by name, and return the appended rows as stored.

        A table keeps the layout of its first write.

        :param in_ranges: whether ``df`` is already range-partitioned on the first sort column.
        """
        metadata = {
            "fields": {},
            "folders": [],
            "layout": asdict(layout),
            **self._tables.get(table, {}),
        }
        fields = dict(metadata["fields"])
        for name, dtype in df.dtypes:
            if fields.setdefault(name, dtype) != dtype:
                raise SchemaError(
                    f"{table}.{name} is stored as {fields[name]}, not {dtype}"
                )
        new_dirs = self._write(table, df, Layout(**metadata["layout"]), in_ranges)
        self._tables[table] = {
            **metadata,
            "fields": fields,
            "folders": metadata["folders"] + new_dirs,
        }
        return self._read(table, self.folders(table)[len(metadata["folders"]) :])

    def replace(
        self, table: str, df: DataFrame, layout: Layout = Layout()
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the stored rows. ``df`` may derive from the table."""
        self.forget(table)
        return self.append(table, df, layout)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run :meth:`replace` on several tables concurrently."""
        return run_concurrently(
            self.spark,
            {table: partial(self.replace, table, df) for table, df in tables.items()},
        )

    def forget(self, table: str) -> None:
        """Drop a table, if it exists, from the next commit."""
        self._tables.pop(table, None)

    def start_over(self) -> None:
        """Drop all existing tables and counters from the next commit."""
        self._tables, self.counters = {}, {}

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, as happens when it is retried after a restart."""
        if batch_id < self._last_batch:
            raise RuntimeError(
                f"{self.location} is at batch {self._last_batch}, ahead of the stream's checkpoint"
            )
        return batch_id == self._last_batch

    def commit(self, batch_id: int | None = None) -> None:
        """Commit all pending writes atomically. Fails if another writer has committed in the meantime."""
        if batch_id is not None:
            self._last_batch = batch_id
        manifest = {
            "version": self.version + 1,
            "last_batch": self._last_batch,
            "counters": self.counters,
            "tables": self._tables,
        }
        self._commits.publish_text(
            f"{self.version + 1:012d}.json", json.dumps(manifest, indent=1)
        )
        self.version += 1

    def compact(self, threshold_bytes: int = 128 * 1024 * 1024) -> None:
        """Compact each table's small appends, such as those from a streaming job, into a single write."""
        for table, metadata in self._tables.items():
            paths = dict(zip(metadata["folders"], self.folders(table)))
            small_dirs = {
                name: path
                for name, path in paths.items()
                if Folder(self.spark, path).size() < threshold_bytes
            }
            if len({name.partition("/")[0] for name in small_dirs}) > 1:
                df = self._scan(table, list(small_dirs.values()))
                df = df.selectExpr(
                    *map(quoted, metadata["fields"]), f"{_FIRST_VERSION} AS _version"
                )
                compacted_dirs = self._write(
                    table, df.hint("rebalance"), Layout(**metadata["layout"])
                )
                metadata["folders"] = [
                    name for name in paths if name not in small_dirs
                ] + compacted_dirs

    def superseded_folders(self) -> list[str]:
        """List directories of replaced or aborted writes. A retention job may delete them once they have no readers."""
        orphaned_paths = []
        for table in Folder(self.spark, self.location).names():
            active_dirs = {
                path.partition("/")[0]
                for path in self._tables.get(table, {}).get("folders", [])
            }
            write_dirs = Folder(self.spark, f"{self.location}/{table}").names()
            candidate_dirs = [
                name
                for name in write_dirs
                if _write_prefix(0) < name < _write_prefix(self.version + 1)
            ]
            orphaned_paths += [
                f"{self.location}/{table}/{name}"
                for name in candidate_dirs
                if name not in active_dirs
            ]
        return orphaned_paths

    def _write(
        self, table: str, df: DataFrame, layout: Layout, in_ranges: bool = False
    ) -> list[str]:
        subdir = _write_prefix(self.version + 1) + uuid.uuid4().hex[:8]
        path = f"{self.location}/{table}/{subdir}"
        layout.write(df, path, in_ranges)
        return (
            [f"{subdir}/{name}" for name in Folder(self.spark, path).names()]
            if layout.partition_by
            else [subdir]
        )

    def _read(self, table: str, paths: list[str], since: int = 0) -> DataFrame:
        fields = self._tables[table]["fields"]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {quoted(name)}"
                for name, dtype in fields.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs)
        df = self._scan(table, paths)
        if since:
            df = df.filter(f"_version IS NULL OR _version > {since}")
        return df.selectExpr(*map(quoted, fields))

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        schema = to_ddl(
            {**self._tables[table]["fields"], "_version": "bigint", "write": "string"}
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.location}/{table}")
            .parquet(*paths)
        )
