"""Shared streaming components: the input feed, job base classes and batch logs."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardhouse.runtime import scratch_scope
from cardhouse.schemas import LONG, TableSpec
from cardhouse.sources.filesystem import HadoopPath
from cardhouse.sources.tables import create_empty_df, with_derived_columns


class Feed:
    """A streaming source folder to which a producer appends Parquet files."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self._spark = spark
        self._path = path
        self._spec = spec

    def publish(self, df: DataFrame) -> None:
        """Append rows to the feed as new files."""
        df.select(self._spec.columns).write.parquet(self._path, mode="append")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each file once."""
        return self._spark.readStream.schema(self._spec.schema).parquet(self._path)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start from the checkpoint, forwarding keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""


class MicroBatchJob(StreamJob):
    """A ``foreachBatch`` job that stores its state in tables and updates them per micro-batch."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent: Spark may replay the last one on restart."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch, batch_id)

        return stream.writeStream.foreachBatch(process_batch)


class BatchLog:
    """A table partitioned by date and batch ID, so replayed batches can be written idempotently."""

    def __init__(self, spark: SparkSession, spec: TableSpec, root: str):
        self._spark = spark
        self._spec = TableSpec(
            spec.name, {**spec.types, "batch_id": LONG}, derived=spec.derived
        )
        self._partition = spec.partition
        self._path = f"{root}/{spec.name}"

    def append(self, df: DataFrame, batch_id: int, as_arrived: bool = False) -> None:
        """Write a batch's rows, overwriting matching partitions from any previous attempt.

        Args:
            as_arrived: Whether the rows are in time order, as in the feed, so each task holds few
                dates. If false, they are first rebalanced by date to avoid many small files.
        """
        df = with_derived_columns(df, self._spec).withColumn(
            "batch_id", F.lit(batch_id)
        )
        if not as_arrived:
            df = df.hint("rebalance", self._partition)
        writer = df.select(self._spec.columns).write.partitionBy(
            self._partition, "batch_id"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, mode="overwrite"
        )

    def dates(self) -> list[date]:
        """Return the sorted partition dates."""
        return HadoopPath(self._spark, self._path).partition_dates(self._partition)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given date partitions (all by default), including ``batch_id``.

        Files in other partitions are not listed.
        """
        selected_dates = [day for day in self.dates() if dates is None or day in dates]
        if not selected_dates:
            return create_empty_df(self._spark, self._spec)
        reader = self._spark.read.schema(self._spec.schema).option(
            "basePath", self._path
        )
        return reader.parquet(
            *(f"{self._path}/{self._partition}={day}" for day in selected_dates)
        )


def get_latest_values(
    log_df: DataFrame, key_columns: Iterable[str], value_columns: Iterable[str]
) -> DataFrame:
    """Treat ``BatchLog`` rows as upserts and return each key's values from its latest batch."""
    return log_df.groupBy(*key_columns).agg(
        *(F.max_by(name, "batch_id").alias(name) for name in value_columns)
    )
