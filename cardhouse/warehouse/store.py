"""Warehouse storage backed by plain Parquet folders. Supports one writer at a time."""

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.operators.rows import union_all
from cardhouse.schemas import TableSpec
from cardhouse.sources.filesystem import HadoopPath
from cardhouse.sources.tables import (
    Tables,
    create_empty_df,
    read_table,
    with_derived_columns,
)

Partition = date | bool


@dataclass(frozen=True)
class Manifest:
    """The contents of one table version.

    Attributes:
        parts: The active data folders, one per partition per write.
        hidden: The superseded partitions of the base table, or None if the base table is not used.
        label: The name of the write that created this version.
    """

    parts: list[str] = field(default_factory=list)
    hidden: list[str] | None = None
    label: str = ""


class StoredTable:
    """A versioned table with immutable data files and atomic writes.

    A write stores only its own rows in a new folder, then commits a manifest under ``_versions``
    listing the folders that make up the table. Until then, readers see the previous version.

    Args:
        delete_callbacks: Callbacks that delete the folders created by this run, keyed by path.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        root: str,
        base: str | None,
        delete_callbacks: dict[str, Callable[[], None]],
    ):
        self._spark = spark
        self._spec = spec
        self._folder = f"{root}/{spec.name}"
        self._base = base
        self._made = delete_callbacks

    @property
    def version(self) -> str:
        """The name of the current version; empty before the first write."""
        return max(self._at("_versions").names(), default="")

    def exists(self) -> bool:
        manifest = self._contents()
        return (
            bool(manifest.parts)
            or manifest.hidden is not None
            or manifest.label == "created"
        )

    def was_written_by(self, label: str) -> bool:
        """Return whether the latest write had this label, so that a retry can be skipped."""
        return self._contents().label == label

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows of all or selected partitions. No other folder is listed or opened."""
        return self._rows(self._contents(), partitions).select(self._spec.columns)

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally with initial rows."""
        if not self.exists():
            self._commit(rows, Manifest(label="created"))

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with the rows and return them as stored."""
        self._commit(rows, Manifest(label=label))
        return self.read()

    def clear(self) -> None:
        """Logically truncate the table so it reads as if it had never been written."""
        if self._contents().parts:
            self._commit(None, Manifest())

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        label: str = "",
        onto: str | None = None,
    ) -> None:
        """Drop these partitions and append the rows, which may be read from those partitions.

        Args:
            onto: An earlier version to start from instead of the current one.
        """
        manifest = self._contents(onto)
        replaced_partitions = _partition_names(partitions)
        parts = [
            part
            for part in manifest.parts
            if _parse_partition_value(part) not in replaced_partitions
        ]
        hidden = (
            None
            if manifest.hidden is None
            else sorted(replaced_partitions.union(manifest.hidden))
        )
        self._commit(rows, Manifest(parts, hidden, label))

    def replace_files(
        self, rows: DataFrame, files_df: DataFrame, batch_dates: Collection[date]
    ) -> None:
        """Write the rows of source files, replacing any previously loaded from the same files.

        New files are appended. Only folders containing rows of a redelivered file are rewritten.

        Args:
            files_df: The ``file_path`` of every source file, including those that yield no rows.
            batch_dates: The batch dates of those files.
        """
        spec, manifest = self._spec, self._contents()
        stored_df = self._rows(manifest, batch_dates)
        redelivered_df = (
            stored_df.select("part", "file_path").distinct().join(files_df, "file_path")
        )
        stale_parts = [
            row.part for row in redelivered_df.select("part").distinct().collect()
        ]
        rows = with_derived_columns(rows, spec).select(spec.columns)
        if stale_parts:
            affected_df = stored_df.filter(F.col("part").isin(stale_parts)).drop("part")
            rows = rows.unionByName(
                affected_df.join(files_df, "file_path", "left_anti")
            )
        if base_partitions := [
            _parse_partition_value(part)
            for part in stale_parts
            if part not in manifest.parts
        ]:
            manifest = replace(manifest, hidden=manifest.hidden + base_partitions)
        self._commit(
            rows,
            Manifest(
                [p for p in manifest.parts if p not in stale_parts], manifest.hidden
            ),
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which hold replaced rows or uncommitted writes."""
        parts = set(self._contents().parts)
        active_writes, unused = {part.partition("/")[0] for part in parts}, []
        for write_dir in (
            name for name in self._at("").names() if name.startswith("write=")
        ):
            unused += (
                sorted(set(self._parts_of(write_dir)) - parts)
                if write_dir in active_writes
                else [write_dir]
            )
        return [f"{self._folder}/{name}" for name in unused]

    def remove_unused(self) -> None:
        """Delete the ``unused_folders`` created by this run, leaving those of earlier runs."""
        for folder in self.unused_folders():
            if folder in self._made:
                self._made.pop(folder)()

    def _contents(self, version: str | None = None) -> Manifest:
        if version := self.version if version is None else version:
            return Manifest(**json.loads(self._at(f"_versions/{version}").read_text()))
        base_path = self._base and HadoopPath(
            self._spark, f"{self._base}/{self._spec.name}.parquet"
        )
        return Manifest(hidden=[] if base_path and base_path.exists() else None)

    def _rows(
        self, manifest: Manifest, partitions: Collection[Partition] | None
    ) -> DataFrame:
        """Read a table version, adding a ``part`` column that names each row's folder."""
        spec, dfs = self._spec, []
        requested = None if partitions is None else _partition_names(partitions)
        if manifest.hidden is not None:
            base_df = read_table(self._spark, self._base, spec)
            if manifest.hidden:
                base_df = base_df.filter(
                    f"({self._is_among(manifest.hidden)}) IS NOT TRUE"
                )
            base_df = (
                base_df
                if requested is None
                else base_df.filter(self._is_among(requested))
            )
            dfs.append(base_df.withColumn("write", F.lit("base")))
        parts = [
            part
            for part in manifest.parts
            if requested is None or _parse_partition_value(part) in requested
        ]
        if parts:
            reader = self._spark.read.schema(spec.schema).option(
                "basePath", self._folder
            )
            stored_df = reader.parquet(*(f"{self._folder}/{part}" for part in parts))
            dfs.append(stored_df.select(*spec.columns, "write"))
        rows = union_all(
            dfs or [create_empty_df(self._spark, spec).withColumn("write", F.lit(""))]
        )
        part_sql = (
            f"'write=' || write || '/{spec.partition}=' || {self._partition_value}"
        )
        return rows.selectExpr(*spec.columns, f"{part_sql} AS part")

    @property
    def _partition_value(self) -> str:
        return self._spec.derived.get(
            self._spec.partition, self._spec.partition or "NULL"
        )

    def _is_among(self, partition_names: Iterable[str]) -> str:
        literals = (
            name if name.isalpha() else f"DATE '{name}'"
            for name in sorted(partition_names)
        )
        return f"{self._partition_value} IN ({', '.join(literals) or 'NULL'})"

    def _commit(self, rows: DataFrame | None, manifest: Manifest) -> None:
        version = f"v{int(self.version[1:9] or 0) + 1:08d}-{uuid4().hex[:8]}"
        new_parts = [] if rows is None else self._write(rows, f"write={version}")
        new_manifest = replace(manifest, parts=manifest.parts + new_parts)
        self._at(f"_versions/{version}").create_text(json.dumps(asdict(new_manifest)))

    def _write(self, rows: DataFrame, write_dir: str) -> list[str]:
        spec = self._spec
        path = f"{self._folder}/{write_dir}"
        partition_cols = [spec.partition] if spec.partition else []
        rows = with_derived_columns(rows, spec).select(
            *dict.fromkeys(spec.columns + partition_cols)
        )
        if spec.order:
            # If Spark can infer that the partition column is constant, it drops the file sort order.
            rows = rows.withColumn(spec.partition, F.explode(F.array(spec.partition)))
        if spec.partition in spec.types:
            # Rebalance to split large date partitions across tasks and write small ones as one file.
            rows = rows.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *spec.order
            )
        self._made[path] = delete_folder = self._at(write_dir).make_folder()
        rows.write.parquet(path, mode="append", partitionBy=partition_cols)
        parts = self._parts_of(write_dir)
        for part in parts if partition_cols else ():
            self._made[f"{self._folder}/{part}"] = partial(
                delete_folder, part.partition("/")[2]
            )
        return parts

    def _parts_of(self, write_dir: str) -> list[str]:
        if self._spec.partition is None:
            return [write_dir]
        return [
            f"{write_dir}/{name}" for name in self._at(write_dir).names() if "=" in name
        ]

    def _at(self, relative_path: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._folder}/{relative_path}")


def _partition_names(partitions: Iterable[Partition]) -> set[str]:
    return {str(value).lower() for value in partitions}


def _parse_partition_value(part: str) -> str:
    return part.rpartition("=")[2]


class Warehouse:
    """A collection of tables stored under one root folder.

    Args:
        base: A read-only folder of ``<name>.parquet`` tables that the warehouse overlays without
            copying them. Each base table and partition stays visible until it is overwritten here.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root
        self._base = base
        self._made: dict[str, Callable[[], None]] = {}

    def __getitem__(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self.spark, spec, self.root, self._base, self._made)

    def tables(self) -> Tables:
        """Return a read-only view that snapshots each table on first access."""
        return Tables(lambda spec: self[spec].read())
