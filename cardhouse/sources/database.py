"""Incremental extracts of clients, accounts and cards from the source system."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.functions.time import timestamp_literal, truncate_to_second
from cardhouse.schemas import MIN_TIMESTAMP, Dimension
from cardhouse.sources.tables import Tables

_JDBC_DEFAULTS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


def conform_to_schema(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Rename and cast source columns to the warehouse schema, trim padding and drop ``create_dt``.

    The key and attributes are matched by position, so their source names do not matter.
    """
    renamed_df = df.select(*_business_columns(df), "update_dt").toDF(
        *dimension.staged_changes.types
    )
    trimmed_df = renamed_df.withColumns(
        {name: F.rtrim(name) for name in dimension.padded}
    )
    types = dimension.staged_changes.types.items()
    return trimmed_df.selectExpr(
        *(f"CAST({name} AS {data_type.simpleString()})" for name, data_type in types)
    )


def _business_columns(df: DataFrame) -> list[str]:
    return [
        name for name in df.columns if name.lower() not in ("create_dt", "update_dt")
    ]


def normalize_update_dt(df: DataFrame) -> DataFrame:
    """Truncate ``update_dt`` to seconds and fill nulls so it can serve as ``effective_from``."""
    return df.withColumn(
        "update_dt",
        F.coalesce(truncate_to_second("update_dt"), timestamp_literal(MIN_TIMESTAMP)),
    )


class Source(ABC):
    """Source tables that hold only the current state: one row per key, with hard deletes."""

    @abstractmethod
    def raw(self, dimension: Dimension) -> DataFrame:
        """Read a source table without transforming it."""

    def rows(self, dimension: Dimension) -> DataFrame:
        """Read a full table conformed to the warehouse schema, without normalizing ``update_dt``."""
        return conform_to_schema(self.raw(dimension), dimension)

    def changes(self, dimension: Dimension, since: datetime) -> DataFrame:
        """Return rows updated after ``since``, plus never-updated rows, which may be new."""
        return normalize_update_dt(self._updated(dimension, since))

    def keys(self, dimension: Dimension) -> DataFrame:
        """Return all current source keys, for delete detection."""
        return self.rows(dimension).select(dimension.key)

    def _updated(self, dimension: Dimension, since: datetime) -> DataFrame:
        update_dt = F.col("update_dt")
        return self.rows(dimension).filter(
            update_dt.isNull() | (update_dt > timestamp_literal(since))
        )


class SnapshotSource(Source):
    """A source that has been exported to tables named ``src_<dimension>``."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def raw(self, dimension: Dimension) -> DataFrame:
        return self._tables.read(dimension.source)


class JdbcSource(Source):
    """A live database, read in parallel over JDBC during concurrent writes.

    Each task reads one key range. Keys are immutable, so no write can move a row into a second
    range or out of all of them. However, the ranges are read at different times, and a row may
    be committed well after its ``update_dt``. Extracts therefore stop a safety margin before the
    database's current time. Otherwise the watermark could advance past an unread update.

    Args:
        properties: Options for Spark's JDBC source, such as ``user`` and ``password``.
        schema: The database schema that holds the tables.
        partitions: The number of key ranges, and therefore connections, per table.
        commit_seconds: The safety margin: the maximum lag from a row's ``update_dt`` to its commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        schema: str = "info",
        partitions: int = 16,
        commit_seconds: float = 600,
    ):
        self._spark = spark
        self._url = url
        self._properties = {**_JDBC_DEFAULTS, **(properties or {})}
        self._schema = schema
        self._partitions = partitions
        self._margin = timedelta(seconds=commit_seconds)
        self._ranges: dict[str, list[str]] = {}

    def raw(self, dimension: Dimension) -> DataFrame:
        if dimension.name not in self._ranges:
            self._ranges[dimension.name] = self._key_ranges(dimension)
        return self._read(self._table(dimension), self._ranges[dimension.name])

    def _updated(self, dimension: Dimension, since: datetime) -> DataFrame:
        (db_now,) = self._values(f"""
            SELECT CAST(CURRENT_TIMESTAMP AS TIMESTAMP) AS clock, COUNT(*) AS n_rows
            FROM {self._table(dimension)} WHERE 1 = 0
        """)
        update_dt = F.col("update_dt")
        within_cutoff = update_dt.isNull() | (
            update_dt <= timestamp_literal(db_now - self._margin)
        )
        return super()._updated(dimension, since).filter(within_cutoff)

    def _key_ranges(self, dimension: Dimension) -> list[str]:
        """Build JDBC partition predicates that cover all keys.

        The database computes the split points, so they follow its own collation.
        """
        table = self._table(dimension)
        key = _business_columns(self._read(table))[0]
        (row_count,) = self._values(f"SELECT COUNT(*) AS n_rows FROM {table}")
        stride = row_count // self._partitions + 1
        split_positions = ", ".join(
            str(stride * index) for index in range(self._partitions)
        )
        split_keys = self._values(f"""
            SELECT {key}, place FROM (
                SELECT {key}, ROW_NUMBER() OVER () AS place
                FROM (SELECT {key} FROM {table} ORDER BY {key}) in_order
            ) numbered WHERE place IN ({split_positions})
        """)
        bounds = [
            "'" + str(split_key).replace("'", "''") + "'" for split_key in split_keys
        ]
        lower_predicates = ["1 = 1", *(f"{key} > {bound}" for bound in bounds)]
        upper_predicates = [*(f"{key} <= {bound}" for bound in bounds), "1 = 1"]
        return [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]

    def _table(self, dimension: Dimension) -> str:
        return f"{self._schema}.{dimension.name}"

    def _values(self, query: str) -> list:
        """Collect a small query result and return its first column, sorted by its last column."""
        rows = self._read(f"({query}) answer").collect()
        return [row[0] for row in sorted(rows, key=lambda row: row[-1])]

    def _read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self._spark.read
        return reader.jdbc(
            self._url, table, predicates=predicates, properties=self._properties
        )
