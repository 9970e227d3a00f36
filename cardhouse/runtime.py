"""Shared scratch directories, DataFrame materialization and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cardhouse.sources.filesystem import HadoopPath

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Result = TypeVar("Result")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or at shutdown if there is no scope.
    """
    scratch_dir = HadoopPath(
        spark, f"{_checkpoint_dir(spark)}/cardhouse-{label}-{uuid.uuid4().hex}"
    )
    cleanup = scratch_dir.make_temporary_folder()
    if (scope := _scope.get()) is not None:
        scope.callback(cleanup)
    return scratch_dir.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit to limit disk usage in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def scratch_kept_by(scope: ExitStack) -> Iterator[None]:
    """Keep this block's scratch directories until ``scope`` closes, ignoring enclosing scopes."""
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)


def _checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardhouse-"))
    return spark.sparkContext.getCheckpointDir()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it is computed only once.

    This truncates lineage and survives executor loss. It also gives Spark accurate size
    statistics, so joins broadcast the data if it fits the threshold and shuffle it otherwise.
    """
    return _write_and_reload(
        rows, create_scratch_dir(rows.sparkSession, "rows"), partition_by
    )


def materialize_and_release(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and immediately delete its intermediate files.

    Otherwise scratch tables remain until their scope or the application ends, and shuffle files
    until the next garbage collection.
    """
    output_dir = create_scratch_dir(spark, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope():
            return _write_and_reload(build_df(), output_dir)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def _write_and_reload(
    rows: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(f"{output_dir}/data", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output_dir}/data")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently. A failure is raised only after all jobs have finished."""
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
