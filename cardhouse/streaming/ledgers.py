"""Streaming jobs that must handle arbitrarily late data.

Without a watermark, Spark could never evict state from its state store. These jobs use their
stored output as state instead, and each batch reads only the date partitions its rows belong to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardhouse.fraud.rules import Screening, to_report_rows
from cardhouse.functions.outcomes import IS_SUCCESS, reject_count, total_amount
from cardhouse.functions.time import to_day, truncate_to_hour
from cardhouse.operators.days import collect_distinct_dates
from cardhouse.operators.skew import estimate_task_count
from cardhouse.schemas import (
    DATE,
    HIT,
    LONG,
    OPERATION,
    TEXT,
    TIMESTAMP,
    TOTAL,
    TableSpec,
    day_partitioned_spec,
)
from cardhouse.sources.tables import Tables
from cardhouse.streaming.base import (
    BatchLog,
    MicroBatchJob,
    StreamJob,
    get_latest_values,
)


class DocumentAlerts(StreamJob):
    """Flags invalid passports and expired accounts, using the histories as of job start."""

    output = TableSpec("alerts", {**HIT, "batch_date": DATE})

    def __init__(self, spark: SparkSession, folder: str, tables: Tables):
        super().__init__(spark, folder)
        self._screening = Screening(tables, traffic=tables.traffic)
        self._path = f"{folder}/{self.output.name}"

    def results(self) -> DataFrame:
        return self.spark.read.schema(self.output.schema).parquet(self._path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        alerts = to_report_rows(self._screening.invalid_documents(stream), "batch_date")
        return alerts.writeStream.format("parquet").option("path", self._path)


class TransactionDeduplicator(MicroBatchJob):
    """Deduplicates transactions within and across micro-batches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._log = BatchLog(
            spark,
            day_partitioned_spec("transactions", "trans_date", **OPERATION),
            folder,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing = _read_prior_batches(self._log, batch, batch_id)
        incoming = batch.withColumn("batch_id", F.lit(batch_id))
        combined = incoming.unionByName(existing, allowMissingColumns=True)
        first_seen = combined.groupBy(*OPERATION).agg(
            F.min("batch_id").alias("batch_id")
        )
        self._log.append(first_seen.filter(F.col("batch_id") == batch_id), batch_id)

    def results(self) -> DataFrame:
        return self._log.read().select(*OPERATION)


class HourlyTerminalTotals(MicroBatchJob):
    """Maintains hourly totals per terminal. Each batch upserts only the totals it affects.

    There are nearly as many totals as transactions, and they use far more memory than their
    compressed size suggests, so tasks are sized by row count rather than bytes.
    """

    _KEY = ("terminal", "hour_start")
    _TOTALS = {"n_rows": LONG, "n_rejects": LONG, "success_amt": TOTAL}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        spec = day_partitioned_spec(
            "hours", "hour_start", terminal=TEXT, hour_start=TIMESTAMP, **self._TOTALS
        )
        self._log = BatchLog(spark, spec, folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(
            "terminal",
            truncate_to_hour("trans_date").alias("hour_start"),
            "oper_result",
            "amt",
        )
        existing = _read_prior_batches(self._log, batch, batch_id).drop("trans_day")
        combined = incoming.unionByName(existing, allowMissingColumns=True)
        is_new = F.isnull("batch_id")
        increments = F.count_if(is_new), reject_count(), total_amount(IS_SUCCESS)
        total_exprs = (
            (F.coalesce(F.max_by(name, "batch_id"), F.lit(0)) + increment)
            .cast(dtype)
            .alias(name)
            for (name, dtype), increment in zip(self._TOTALS.items(), increments)
        )
        totals = (
            combined.repartitionByRange(
                estimate_task_count(combined), "hour_start", "terminal"
            )
            .groupBy(*self._KEY)
            .agg(*total_exprs, F.bool_or(is_new).alias("changed"))
        )
        self._log.append(totals.filter("changed"), batch_id, as_arrived=True)

    def results(self) -> DataFrame:
        log_df = self._log.read()
        repartitioned = log_df.repartition(estimate_task_count(log_df), *self._KEY)
        return get_latest_values(repartitioned, self._KEY, self._TOTALS)


def _read_prior_batches(log: BatchLog, batch: DataFrame, batch_id: int) -> DataFrame:
    """Read earlier batches' rows for this batch's dates, excluding its own previous attempts."""
    dates = collect_distinct_dates(batch, to_day("trans_date"))
    return log.read(dates).filter(F.col("batch_id") < batch_id)
