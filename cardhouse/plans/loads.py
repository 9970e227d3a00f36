"""Load the drop folder and the source system into staging, then from staging into fact tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardhouse import schemas
from cardhouse.functions.outcomes import total_amount
from cardhouse.operators.rows import union_all
from cardhouse.runtime import run_concurrently, materialize
from cardhouse.schemas import Dimension, TableSpec
from cardhouse.sources.database import Source
from cardhouse.sources.drop import (
    BLACKLIST,
    TERMINALS,
    TRANSACTIONS,
    DropFolder,
    hidden_folder,
)
from cardhouse.sources.transaction_files import number_lines, stage_lines
from cardhouse.sources.workbooks import new_entries, read_blacklist, read_terminals
from cardhouse.warehouse.calendar import record_transaction_days
from cardhouse.warehouse.marks import read_marks
from cardhouse.warehouse.store import Warehouse


class Delivery:
    """The files processed by one load. Files that arrive mid-load are deferred to the next one.

    Args:
        files_df: Stored rows of ``schemas.STAGED_FILES``.
    """

    def __init__(self, files_df: DataFrame):
        self.files = files_df
        locations_df = files_df.select(
            "kind", "batch_date", hidden_folder().alias("hidden_folder")
        )
        self._places = locations_df.distinct().collect()

    @classmethod
    def take(
        cls, warehouse: Warehouse, files_df: DataFrame, kind: str | None = None
    ) -> "Delivery":
        """Record a classified listing's pending files as the delivery, optionally of one kind."""
        pending_df = files_df.filter("status = 'pending'")
        pending_df = pending_df.filter(F.col("kind") == kind) if kind else pending_df
        return cls(warehouse[schemas.STAGED_FILES].replace(pending_df))

    def of_kind(self, kind: str) -> DataFrame:
        return self.files.filter(F.col("kind") == kind)

    def workbooks(self, drop: DropFolder, kind: str) -> DataFrame:
        """Return the workbooks of a kind with their ``content``, left empty if not found."""
        files_df = self.of_kind(kind)
        workbooks_df = drop.workbooks(kind, self._places_of(kind))
        missing_df = files_df.join(workbooks_df, "location", "left_anti").withColumn(
            "content", F.lit(b"")
        )
        return workbooks_df.join(files_df, "location").unionByName(missing_df)

    def lines(self, drop: DropFolder) -> DataFrame:
        """Read the lines of the transaction files and of any sibling files with the same dates."""
        return drop.transaction_lines(self._places_of(TRANSACTIONS))

    def dates(self, kind: str) -> list[date]:
        """Return the sorted, distinct batch dates for files of the given kind."""
        return sorted({location.batch_date for location in self._places_of(kind)})

    def _places_of(self, kind: str) -> list[Row]:
        return [location for location in self._places if location.kind == kind]


def stage_transactions(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Parse lines from ``DropFolder.transaction_lines`` into staging."""
    return warehouse[schemas.STAGED_TRANSACTIONS].replace(stage_lines(lines_df))


def stage_blacklist(warehouse: Warehouse, drop: DropFolder, delivery: Delivery) -> None:
    """Read the delivery's blacklist workbooks into staging."""
    entries_df = read_blacklist(delivery.workbooks(drop, BLACKLIST))
    warehouse[schemas.STAGED_BLACKLIST].replace(entries_df)


def stage_terminals(warehouse: Warehouse, drop: DropFolder, delivery: Delivery) -> None:
    """Read the delivery's terminal workbooks into staging and quarantine the unreadable ones."""
    terminals_df = read_terminals(delivery.workbooks(drop, TERMINALS))
    invalid_df = (
        warehouse[schemas.STAGED_TERMINALS]
        .replace(terminals_df)
        .filter("reason IS NOT NULL")
    )
    _write_outputs(
        warehouse, delivery, TERMINALS, [(schemas.QUARANTINED_TERMINALS, invalid_df)]
    )


def stage_files(warehouse: Warehouse, drop: DropFolder, delivery: Delivery) -> None:
    """Read the delivery's transaction, blacklist and terminal files into staging."""
    jobs = [
        lambda: stage_transactions(warehouse, delivery.lines(drop)),
        lambda: stage_blacklist(warehouse, drop, delivery),
        lambda: stage_terminals(warehouse, drop, delivery),
    ]
    run_concurrently(warehouse.spark, jobs)


def stage_source(
    warehouse: Warehouse,
    source: Source,
    dimensions: Sequence[Dimension] = schemas.SOURCE_DIMENSIONS,
) -> None:
    """Stage each source table's changes since its watermark, then a full snapshot of its keys.

    Order matters: a row inserted between the two reads is simply picked up by the next load. If
    the keys were read first, that row would be missing from the snapshot.
    """
    watermarks = read_marks(warehouse[schemas.LOAD_MARKS].read())

    def stage_dimension(dimension: Dimension) -> None:
        changes_df = source.changes(dimension, watermarks[dimension.name])
        warehouse[dimension.staged_changes].replace(changes_df)
        warehouse[dimension.staged_keys].replace(source.keys(dimension))

    run_concurrently(
        warehouse.spark,
        (partial(stage_dimension, dimension) for dimension in dimensions),
    )


def store_transactions(
    warehouse: Warehouse, delivery: Delivery, load_date: date
) -> None:
    """Write staged lines to the fact or quarantine table and record per-file load statistics.

    A non-empty file that yields no lines is quarantined by name with reason ``unreadable``.
    """
    files_df = delivery.of_kind(TRANSACTIONS)
    lines_df = number_lines(warehouse[schemas.STAGED_TRANSACTIONS].read(), files_df)
    is_valid = "line_no > 1 AND reason IS NULL"
    is_invalid = "line_no > 1 AND reason IS NOT NULL"
    file_metadata_df = files_df.select("file_path", "batch_date", "length")
    per_file_df = (
        lines_df.unionByName(file_metadata_df, allowMissingColumns=True)
        .groupBy("file_path", "batch_date")
        .agg(
            F.count_if(F.expr(is_valid)).alias("n_loaded"),
            F.count_if(F.expr(is_invalid)).alias("n_quarantined"),
            total_amount(is_valid).alias("total_amt"),
            F.expr(
                "IF(count(line_no) = 0 AND max(length) > 0, 'unreadable', NULL) AS reason"
            ),
        )
    )

    def write_table(spec: TableSpec, df: DataFrame) -> None:
        output_df = df.withColumn("load_date", F.lit(load_date))
        warehouse[spec].replace_files(output_df, files_df, delivery.dates(TRANSACTIONS))

    def write_quarantine() -> DataFrame:
        stats_df = materialize(per_file_df)
        unreadable_df = stats_df.filter("reason IS NOT NULL")
        invalid_df = lines_df.filter(is_invalid).unionByName(
            unreadable_df, allowMissingColumns=True
        )
        write_table(schemas.QUARANTINED_LINES, invalid_df)
        return stats_df

    def write_fact() -> None:
        record_transaction_days(warehouse, lines_df.filter(is_valid))
        write_table(schemas.TRANSACTIONS, lines_df.filter(is_valid))

    stats_df, _ = run_concurrently(warehouse.spark, [write_quarantine, write_fact])
    # Mark a file as loaded only after its rows have been written.
    write_table(schemas.LOADED_FILES, stats_df)


def store_blacklist(warehouse: Warehouse, delivery: Delivery) -> None:
    """Write new staged entries to the blacklist fact table and quarantine unreadable ones."""
    entries_df = warehouse[schemas.STAGED_BLACKLIST].read()
    outputs = [
        (schemas.BLACKLIST, new_entries(entries_df)),
        (schemas.QUARANTINED_BLACKLIST, entries_df.filter("reason IS NOT NULL")),
    ]
    _write_outputs(warehouse, delivery, BLACKLIST, outputs)


def store_facts(warehouse: Warehouse, delivery: Delivery, load_date: date) -> None:
    """Write the staged transactions and blacklist entries to their fact tables."""
    jobs = [
        partial(store_transactions, warehouse, delivery, load_date),
        partial(store_blacklist, warehouse, delivery),
    ]
    run_concurrently(warehouse.spark, jobs)


def load_drop(warehouse: Warehouse, drop: DropFolder, load_date: date) -> DataFrame:
    """Load and archive all pending files, and report on every file found in the drop folder.

    Returns:
        One row per file with its ``outcome`` and its loaded row count, ``n_loaded``. The outcome
        is ``ignored`` if the file was not pending, ``quarantined`` if it was entirely unreadable,
        and ``loaded`` otherwise.
    """
    files_df = materialize(drop.files())
    delivery = Delivery.take(warehouse, files_df)
    stage_files(warehouse, drop, delivery)
    store_facts(warehouse, delivery, load_date)
    drop.archive(delivery.files)

    def read_load_stats(
        spec: TableSpec, kind: str, loaded_expr: str, unreadable_expr: str
    ) -> DataFrame:
        df = warehouse[spec].read(delivery.dates(kind) if spec.partition else None)
        return df.selectExpr(
            "file_path",
            f"BIGINT({loaded_expr}) AS loaded",
            f"{unreadable_expr} AS unread",
        )

    stats_df = union_all(
        [
            read_load_stats(schemas.LOADED_FILES, TRANSACTIONS, "n_loaded", "false"),
            read_load_stats(
                schemas.QUARANTINED_LINES, TRANSACTIONS, "0", "line_no IS NULL"
            ),
            read_load_stats(
                schemas.STAGED_TERMINALS, TERMINALS, "reason IS NULL", "row_no IS NULL"
            ),
            read_load_stats(schemas.BLACKLIST, BLACKLIST, "1", "false"),
            read_load_stats(
                schemas.QUARANTINED_BLACKLIST, BLACKLIST, "0", "row_no IS NULL"
            ),
        ]
    )
    totals_df = stats_df.groupBy("file_path").agg(
        F.sum("loaded").alias("loaded"), F.bool_or("unread").alias("unread")
    )
    return files_df.join(totals_df, "file_path", "left").selectExpr(
        "file_path",
        "kind",
        "batch_date",
        "IF(status = 'pending', IF(unread, 'quarantined', 'loaded'), 'ignored') AS outcome",
        "coalesce(loaded, 0) AS n_loaded",
    )


def load_transactions(warehouse: Warehouse, drop: DropFolder, load_date: date) -> None:
    """Load and archive the pending transaction files, outside the nightly run."""
    delivery = Delivery.take(warehouse, drop.files(), TRANSACTIONS)
    stage_transactions(warehouse, delivery.lines(drop))
    store_transactions(warehouse, delivery, load_date)
    drop.archive(delivery.files)


def load_blacklist(warehouse: Warehouse, drop: DropFolder) -> None:
    """Load and archive the pending blacklist workbooks, outside the nightly run."""
    delivery = Delivery.take(warehouse, drop.files(), BLACKLIST)
    stage_blacklist(warehouse, drop, delivery)
    store_blacklist(warehouse, delivery)
    drop.archive(delivery.files)


def _write_outputs(
    warehouse: Warehouse,
    delivery: Delivery,
    kind: str,
    outputs: Sequence[tuple[TableSpec, DataFrame]],
) -> None:
    files_df = delivery.files
    batch_dates = delivery.dates(kind)
    jobs = (
        partial(warehouse[spec].replace_files, df, files_df, batch_dates)
        for spec, df in outputs
    )
    run_concurrently(warehouse.spark, jobs)
