"""Feed monitoring: volume and lateness metrics for each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.functions.time import to_day
from cardhouse.schemas import DATE, LONG, TIMESTAMP, TableSpec
from cardhouse.streaming.base import BatchLog, MicroBatchJob
from cardhouse.streaming.patterns import MAX_DAYS_LATE


class FeedMonitor(MicroBatchJob):
    """Tracks running metrics per batch date, including rows too late for the pattern jobs.

    Each micro-batch stores only its own counts, so a branch may deliver any date at any time.
    """

    _COUNTS = {"n_rows": LONG, "n_late": LONG, "n_too_late": LONG}

    def __init__(
        self, spark: SparkSession, folder: str, max_days_late: int = MAX_DAYS_LATE
    ):
        super().__init__(spark, folder)
        self._max_days_late = max_days_late
        column_types = {"batch_date": DATE, **self._COUNTS, "oldest": TIMESTAMP}
        self._log = BatchLog(
            spark, TableSpec("deliveries", column_types, "batch_date"), folder
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        days_late = F.datediff("batch_date", to_day("trans_date"))
        metrics = batch.groupBy("batch_date").agg(
            F.count("*").alias("n_rows"),
            F.count_if(days_late > 0).alias("n_late"),
            F.count_if(days_late > self._max_days_late).alias("n_too_late"),
            F.min("trans_date").alias("oldest"),
        )
        self._log.append(metrics, batch_id)

    def results(self) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in self._COUNTS)
        return (
            self._log.read()
            .groupBy("batch_date")
            .agg(*totals, F.min("oldest").alias("oldest"))
        )
