"""Streaming warehouse loads, each run in place of the nightly batch load of the same table."""

from datetime import date
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse import schemas
from cardhouse.plans.loads import Delivery, stage_transactions, store_transactions
from cardhouse.plans.merges import merge_changes
from cardhouse.runtime import materialize, scratch_scope
from cardhouse.schemas import Dimension
from cardhouse.sources.database import normalize_update_dt, conform_to_schema
from cardhouse.sources.drop import (
    TRANSACTIONS,
    DropFolder,
    hidden_folder,
    filter_pending,
)
from cardhouse.streaming.base import MicroBatchJob
from cardhouse.warehouse.store import Warehouse


class FileIngest(MicroBatchJob):
    """Loads each transaction file from ``DropFolder.transaction_stream`` once.

    The stream skips empty files and hidden folders. To load those too, the job lists the drop
    folder after each batch, and after a ``drain`` that processes no batches.

    Args:
        load_date: The load date assigned to rows. Defaults to the date each batch is processed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        drop: DropFolder,
        load_date: date | None = None,
    ):
        super().__init__(warehouse.spark, folder)
        self._warehouse = warehouse
        self._drop = drop
        self._load_date = load_date
        self._swept = False

    def process(self, batch: DataFrame, batch_id: int) -> None:
        staged = stage_transactions(self._warehouse, batch)
        self._warehouse[schemas.STAGED_TRANSACTIONS].remove_unused()
        files = self._drop.describe(staged.select("file_uri").distinct())
        delivery = Delivery.take(self._warehouse, files)
        store_transactions(self._warehouse, delivery, self._load_date or date.today())
        self._load_unseen()

    def drain(self, stream: DataFrame) -> None:
        self._swept = False
        super().drain(stream)
        if not self._swept:
            with scratch_scope():
                self._load_unseen()

    def results(self) -> DataFrame:
        """Return the load statistics for each file."""
        return self._warehouse[schemas.LOADED_FILES].read().drop("load_date")

    def _load_unseen(self) -> None:
        pending_files = filter_pending(self._drop.files(), TRANSACTIONS)
        skipped_files = pending_files.filter(
            (hidden_folder() != "") | (F.col("length") == 0)
        )
        skipped_files = materialize(
            skipped_files.join(self.results(), "file_path", "left_anti")
        )
        if not skipped_files.isEmpty():
            delivery = Delivery.take(self._warehouse, skipped_files)
            stage_transactions(self._warehouse, delivery.lines(self._drop))
            store_transactions(
                self._warehouse, delivery, self._load_date or date.today()
            )
        self._swept = True


class HistoryUpdates(MicroBatchJob):
    """Merges a stream of source rows into a dimension's history. Never deletes keys.

    Args:
        run_date: The effective date for a reactivated key whose row does not provide one.
            Defaults to the date each batch is processed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        dimension: Dimension,
        run_date: date | None = None,
    ):
        super().__init__(warehouse.spark, folder)
        self._warehouse = warehouse
        self._dimension = dimension
        self._run_date = run_date

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._warehouse[self._dimension.history].remove_unused()
        merge_changes(
            self._warehouse,
            self._dimension,
            normalize_update_dt(conform_to_schema(batch, self._dimension)),
            self._run_date or date.today(),
            label=f"{uuid5(NAMESPACE_URL, self.folder).hex[:8]}-batch{batch_id}",
        )

    def results(self) -> DataFrame:
        return self._warehouse[self._dimension.history].read()
