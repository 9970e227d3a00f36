"""Change data capture (CDC) for the client, account and card SCD Type 2 histories.

Changes may arrive late, duplicated or out of order, so they are all logged. Each batch rebuilds
the versions of only its affected keys, using the initial history snapshot and all changes to
those keys since. Versions closed before the stream first started are never rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.time import (
    timestamp_literal,
    interval_seconds,
    truncate_to_second,
)
from cardhouse.operators.history import NOT_DELETED, History
from cardhouse.operators.joins import lookup_join, salted_join
from cardhouse.operators.rows import greatest_per_key, union_all
from cardhouse.runtime import run_concurrently, materialize
from cardhouse.schemas import (
    DATE,
    OPEN_END,
    OPEN_VERSION_PARTITIONS,
    SOURCE_CHANGES,
    SOURCE_DIMENSIONS,
    TEXT,
    TIMESTAMP,
    Dimension,
    TableSpec,
)
from cardhouse.sources.filesystem import HadoopPath
from cardhouse.streaming.base import BatchLog, MicroBatchJob
from cardhouse.warehouse.store import StoredTable, Warehouse

_KEY = ["table_name", "record_key"]
_LATEST_STARTS = TableSpec(
    "latest_starts", dict.fromkeys(_KEY, TEXT) | {"latest_start": TIMESTAMP}
)
_VALIDATED_CHANGES = TableSpec(
    "changes",
    {
        **SOURCE_CHANGES.types,
        "record_key": TEXT,
        "second": TIMESTAMP,
        "reason": TEXT,
        "arrival": DATE,
    },
    partition="arrival",
    derived={"arrival": "CAST(arrived_at AS DATE)"},
)


class ChangeCapture(MicroBatchJob):
    """Applies a stream of ``schemas.SOURCE_CHANGES``. Must be the three histories' only writer.

    Changes are deduplicated per key and second, keeping the last committed. An insert or update
    adds a version unless it is a no-op. A delete adds a soft-deleted copy of the active version.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        super().__init__(warehouse.spark, folder)
        self._warehouse = warehouse
        self._state = Warehouse(warehouse.spark, folder)
        self._log = BatchLog(warehouse.spark, _VALIDATED_CHANGES, folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._state[_LATEST_STARTS].exists():
            self._note_starting_point()
        validated = materialize(
            _validate_changes(batch, self._state[_LATEST_STARTS].read())
        )
        self._log.append(validated, batch_id)
        affected_keys = materialize(
            validated.filter("reason IS NULL").select(_KEY).distinct()
        )
        valid_changes = self._log.read().filter("reason IS NULL")
        changes = lookup_join(
            valid_changes, affected_keys, _KEY, by=["change_no"], how="left_semi"
        )
        deduplicated = greatest_per_key(
            changes, [*_KEY, "second"], first=SOURCE_CHANGES.columns
        )
        apply_changes = partial(self._apply, materialize(deduplicated))
        run_concurrently(
            self.spark,
            (partial(apply_changes, dimension) for dimension in SOURCE_DIMENSIONS),
        )

    def results(self) -> DataFrame:
        """Return the rejected changes, each with its ``reason``."""
        rejected = self._log.read().filter("reason IS NOT NULL")
        return rejected.select(*SOURCE_CHANGES.columns, "reason")

    def _note_starting_point(self) -> None:
        """Snapshot each history's open versions and latest ``effective_from`` per key.

        The latest starts are written last, as that table marks the snapshot as complete.
        """

        def snapshot_dimension(dimension: Dimension) -> DataFrame:
            table = self._warehouse[dimension.history]
            if not self._first_version(dimension).exists():
                self._first_version(dimension).create_text(table.version)
            self._own(dimension, "open_at_start").replace(
                table.read(OPEN_VERSION_PARTITIONS)
            )
            group_keys = F.lit(dimension.name), F.col(dimension.key)
            latest_starts = (
                table.read().groupBy(*group_keys).agg(F.max("effective_from"))
            )
            return latest_starts.toDF(*_LATEST_STARTS.columns)

        latest_starts = run_concurrently(
            self.spark, (partial(snapshot_dimension, dim) for dim in SOURCE_DIMENSIONS)
        )
        self._state[_LATEST_STARTS].replace(union_all(latest_starts))

    def _apply(self, changes: DataFrame, dimension: Dimension) -> None:
        key = dimension.key
        history = self._warehouse[dimension.history]
        dimension_columns = (
            F.col(dimension.source_names.get(name, name)).alias(name)
            for name in dimension.types
        )
        changes = changes.filter(F.col("table_name") == dimension.name)
        changes = changes.select(*dimension_columns, "op", "second")
        baseline = self._own(dimension, "open_at_start").read()
        added_table = self._own(dimension, "added")
        unaffected = added_table.read().join(
            changes.select(key).distinct(), key, "left_anti"
        )
        versions = added_table.replace(
            unaffected.unionByName(_build_versions(changes, History(baseline, key)))
        )
        end_times = versions.groupBy(key).agg(
            (F.min("effective_from") - interval_seconds(1)).alias("end")
        )
        updated_baseline = baseline.join(end_times, key, "left")
        updated_baseline = updated_baseline.withColumn(
            "effective_to", F.coalesce("end", "effective_to")
        ).drop("end")
        base_version = self._first_version(dimension).read_text()
        history.remove_unused()
        history.replace_partitions(
            updated_baseline.unionByName(versions),
            OPEN_VERSION_PARTITIONS,
            onto=base_version,
        )
        added_table.remove_unused()

    def _own(self, dimension: Dimension, name: str) -> StoredTable:
        return self._state[
            TableSpec(f"{dimension.name}_{name}", dimension.history.types)
        ]

    def _first_version(self, dimension: Dimension) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/{dimension.name}_first_version")


def _validate_changes(changes: DataFrame, latest_starts: DataFrame) -> DataFrame:
    """Trim padded columns and add ``record_key``, ``second`` and any rejection ``reason``."""
    padded_columns = {
        dim.source_names.get(name, name)
        for dim in SOURCE_DIMENSIONS
        for name in dim.padded
    }
    table_name = F.col("table_name")
    known_tables = [dimension.name for dimension in SOURCE_DIMENSIONS]
    key_exprs = (
        F.when(table_name == dim.name, F.col(dim.source.columns[0]))
        for dim in SOURCE_DIMENSIONS
    )
    normalized = changes.withColumns(
        {name: F.rtrim(name) for name in padded_columns}
    ).withColumns(
        {
            "record_key": F.coalesce(*key_exprs),
            "second": truncate_to_second("changed_at"),
        }
    )
    reject_reason = (
        F.when(table_name.isNull() | ~table_name.isin(known_tables), "unknown_table")
        .when(F.expr("(op IN ('I', 'U', 'D')) IS NOT TRUE"), "unknown_op")
        .when(F.isnull("record_key"), "null_key")
        .when(F.expr("second <= latest_start"), "not_after_history")
    )
    joined = salted_join(normalized, latest_starts, _KEY, by=["change_no"], how="left")
    return joined.withColumn("reason", reject_reason)


def _build_versions(changes: DataFrame, baseline: History) -> DataFrame:
    """Build the SCD2 versions that follow ``baseline``, given at most one change per key and second."""
    key = baseline.key
    attributes = F.struct(*baseline.attributes)
    current = baseline.current().select(
        key, F.when(F.expr(NOT_DELETED), attributes).alias("first")
    )
    key_window = Window.partitionBy(key).orderBy("second")
    # The state after a change is independent of prior state: its attributes, or null for a delete.
    new_state = F.when(F.col("op") != "D", attributes)
    initial_state = F.when(F.row_number().over(key_window) == 1, F.col("first"))
    return (
        changes.join(current, key, "left")
        .withColumns(
            {
                "live": new_state,
                "earlier": initial_state.otherwise(F.lag(new_state).over(key_window)),
            }
        )
        .filter("NOT (live <=> earlier)")
        .withColumn("shown", F.coalesce("live", "earlier"))
        .select(
            key,
            "shown.*",
            F.col("second").alias("effective_from"),
            F.coalesce(
                F.lead("second").over(key_window) - interval_seconds(1),
                timestamp_literal(OPEN_END),
            ).alias("effective_to"),
            F.expr("IF(op = 'D', 'Y', 'N') AS deleted_flg"),
        )
    )
