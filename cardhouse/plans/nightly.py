"""Nightly pipeline that ingests files and source changes and publishes the fraud report."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse import schemas
from cardhouse.fraud.rules import Thresholds
from cardhouse.operators.days import collect_distinct_dates
from cardhouse.plans import loads, merges
from cardhouse.plans.loads import Delivery
from cardhouse.plans.report import publish_report
from cardhouse.runtime import run_concurrently, materialize, scratch_scope
from cardhouse.sources.database import Source
from cardhouse.sources.drop import DropFolder
from cardhouse.warehouse.journal import STEPS, Run, begin_run, get_unfinished_run
from cardhouse.warehouse.kept import HistoryCache
from cardhouse.warehouse.marks import advance_marks, initial_marks
from cardhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

TABLES = (*schemas.STAGING, *schemas.STORED_TABLES)


def create_warehouse(warehouse: Warehouse) -> None:
    """Create any missing tables. The watermark table is created last to signal completion."""
    for spec in TABLES:
        warehouse[spec].create()
    warehouse[schemas.LOAD_MARKS].create(initial_marks(warehouse.spark))


class NightlyJob:
    """Nightly load that can be interrupted and resumed at any point.

    Each run works from staging, and every step is idempotent. Completed steps are recorded in the
    warehouse journal, and an unfinished run is always completed before another begins.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        drop: DropFolder,
        source: Source,
        thresholds: Thresholds = Thresholds(),
    ):
        self.warehouse = warehouse
        self._drop = drop
        self._source = source
        self._thresholds = thresholds
        self._kept = HistoryCache()

    def run(self, run_date: date, stop_after: str | None = None) -> None:
        """Load all pending files in one run. No new run is started if there are none.

        Args:
            stop_after: Name of the step to stop after, leaving the run unfinished.
        """
        if stop_after not in (None, *STEPS):
            raise ValueError(f"No such step: {stop_after!r}")
        with self._sharing_histories():
            self._recover()
            files_df = self._pending_files()
            if not files_df.isEmpty():
                self._begin(run_date, files_df, stop_after)

    def catch_up(self) -> None:
        """Backfill pending files with one run per batch date, oldest first."""
        with self._sharing_histories():
            self._recover()
            files_df = self._pending_files()
            for batch_date in collect_distinct_dates(files_df, "batch_date"):
                self._begin(
                    batch_date, files_df.filter(F.col("batch_date") == batch_date)
                )

    @contextmanager
    def _sharing_histories(self) -> Iterator[None]:
        """Cache history timelines across reports in this context until a merge invalidates them."""
        try:
            yield
        finally:
            self._kept.release()

    def _pending_files(self) -> DataFrame:
        return materialize(self._drop.files().filter("status = 'pending'"))

    def _recover(self) -> None:
        """Complete warehouse initialization if needed and resume any unfinished run."""
        if not self.warehouse[schemas.LOAD_MARKS].exists():
            create_warehouse(self.warehouse)
        if run := get_unfinished_run(self.warehouse):
            self._carry_on(run, Delivery(self.warehouse[schemas.STAGED_FILES].read()))

    def _begin(
        self, run_date: date, files_df: DataFrame, stop_after: str | None = None
    ) -> None:
        delivery = Delivery.take(self.warehouse, files_df)
        self._carry_on(begin_run(self.warehouse, run_date), delivery, stop_after)

    def _carry_on(
        self, run: Run, delivery: Delivery, stop_after: str | None = None
    ) -> None:
        steps = {
            "stage": lambda: self._stage(delivery),
            "store_facts": lambda: loads.store_facts(
                self.warehouse, delivery, run.date
            ),
            "merge_histories": lambda: self._merge(run.date),
            "report": lambda: self._report(run.date),
            "archive": lambda: self._drop.archive(delivery.files),
            "advance_marks": lambda: self._advance_marks(run.date),
        }
        for step_name in run.steps_left():
            log.info("Run %s: %s", run.name, step_name)
            with scratch_scope():
                steps[step_name]()
            run.record(step_name)
            if step_name == stop_after:
                return

    def _stage(self, delivery: Delivery) -> None:
        jobs = [
            lambda: loads.stage_files(self.warehouse, self._drop, delivery),
            lambda: loads.stage_source(self.warehouse, self._source),
        ]
        run_concurrently(self.warehouse.spark, jobs)

    def _merge(self, run_date: date) -> None:
        changed_histories = merges.merge_staged(self.warehouse, run_date)
        self._kept.release(changed_histories)

    def _report(self, run_date: date) -> None:
        publish_report(self.warehouse, run_date, self._thresholds, self._kept)

    def _advance_marks(self, run_date: date) -> None:
        tables = self.warehouse.tables()
        staged_changes = {
            d.name: tables.read(d.staged_changes) for d in schemas.SOURCE_DIMENSIONS
        }
        terminals_df = tables.read(schemas.STAGED_TERMINALS)
        staged_changes[schemas.TERMINALS.name] = terminals_df.filter("reason IS NULL")
        watermarks_df = advance_marks(
            tables.read(schemas.LOAD_MARKS), staged_changes, run_date
        )
        self.warehouse[schemas.LOAD_MARKS].replace(watermarks_df)
