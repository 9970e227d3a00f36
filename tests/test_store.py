"""Tests for warehouse table storage and scratch directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cardhouse.runtime import (
    CHECKPOINT_DIR,
    run_concurrently,
    materialize,
    materialize_and_release,
    create_scratch_dir,
    scratch_scope,
)
from cardhouse.schemas import DATE, TEXT, TableSpec
from cardhouse.sources.filesystem import HadoopPath
from cardhouse.warehouse.store import Warehouse
from tests.support import to_multiset, make_df

NOTES = TableSpec("notes", {"note": TEXT, "day": DATE}, partition="day")
NOTES_WITH_PATH = TableSpec(
    "filed", {**NOTES.types, "file_path": TEXT}, partition="day"
)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(
        spark, NOTES, [dict(zip(NOTES.types, row)) for row in rows]
    )


def test_failed_replace_preserves_existing_rows(spark, tmp_path, notes):
    table = Warehouse(spark, str(tmp_path))[NOTES]
    old_df = table.replace(notes(("old", MONDAY)))
    with pytest.raises(Exception, match="out of paper"):
        table.replace(
            old_df.withColumn("note", F.raise_error("out of paper").cast("string")),
            "new",
        )
    assert to_multiset(table.read()) == to_multiset([("old", MONDAY)])
    assert not table.was_written_by("new")

    table.replace(old_df.withColumn("note", F.upper("note")), "new")
    assert to_multiset(table.read()) == to_multiset([("OLD", MONDAY)])
    assert table.was_written_by("new")
    assert to_multiset(old_df) == to_multiset([("old", MONDAY)])


def test_empty_overwrite_clears_partition(spark, tmp_path, notes):
    table = Warehouse(spark, str(tmp_path))[NOTES]
    table.replace_partitions(notes(("a", MONDAY), ("b", TUESDAY)), [MONDAY, TUESDAY])
    table.replace_partitions(notes(), [MONDAY])
    assert to_multiset(table.read()) == to_multiset([("b", TUESDAY)])


def test_writes_overlay_base_table_without_modifying_it(spark, tmp_path, notes):
    base_dir = tmp_path / "base"
    notes(("base", MONDAY)).write.parquet(str(base_dir / "notes.parquet"))
    base_files = set(base_dir.rglob("*"))
    table = Warehouse(spark, str(tmp_path / "own"), str(base_dir))[NOTES]

    table.replace_partitions(notes(("added", TUESDAY)), [TUESDAY])
    assert to_multiset(table.read()) == to_multiset(
        [("base", MONDAY), ("added", TUESDAY)]
    )
    table.replace_partitions(notes(("revised", MONDAY)), [MONDAY])
    assert to_multiset(table.read()) == to_multiset(
        [("revised", MONDAY), ("added", TUESDAY)]
    )
    assert to_multiset(table.replace(notes(("all new", MONDAY)))) == to_multiset(
        [("all new", MONDAY)]
    )
    assert set(base_dir.rglob("*")) == base_files


def files(spark, *rows):
    return make_df(
        spark, NOTES_WITH_PATH, [dict(zip(NOTES_WITH_PATH.types, row)) for row in rows]
    )


def test_redelivered_file_rewrites_only_its_directory(spark, tmp_path, monkeypatch):
    table = Warehouse(spark, str(tmp_path))[NOTES_WITH_PATH]
    file_sets = []
    for rows in (
        [("a", MONDAY, "east"), ("b", MONDAY, "north")],
        [("c", MONDAY, "west")],
    ):
        table.replace_files(files(spark, *rows), files(spark, *rows), [MONDAY])
        file_sets.append(set(table.read().inputFiles()))
    assert file_sets[0] < file_sets[1]

    redelivered_df = files(spark, ("d", MONDAY, "east"))
    before = to_multiset(table.read())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopPath, "create_text", Mock(side_effect=ConnectionError))
        table.replace_files(redelivered_df, redelivered_df, [MONDAY])
    assert to_multiset(table.read()) == before

    table.replace_files(redelivered_df, redelivered_df, [MONDAY])
    assert sorted(row.note for row in table.read().collect()) == ["b", "c", "d"]
    assert file_sets[1] & set(table.read().inputFiles()) == file_sets[1] - file_sets[0]


def test_redelivered_file_replaces_its_base_rows(spark, tmp_path):
    base_df = files(spark, ("a", MONDAY, "east"), ("b", MONDAY, "west"))
    base_df.write.parquet(f"{tmp_path}/filed.parquet")
    table = Warehouse(spark, str(tmp_path / "own"), str(tmp_path))[NOTES_WITH_PATH]
    redelivered_df = files(spark, ("c", MONDAY, "east"))
    table.replace_files(redelivered_df, redelivered_df, [MONDAY])
    assert sorted(row.note for row in table.read().collect()) == ["b", "c"]


def test_remove_unused_deletes_only_directories_from_current_run(
    spark, tmp_path, notes
):
    Warehouse(spark, str(tmp_path))[NOTES].replace(notes(("of an earlier run", MONDAY)))
    table = Warehouse(spark, str(tmp_path))[NOTES]
    table.replace(notes(("a", MONDAY), ("b", TUESDAY)))
    (previous_run_dir,) = table.unused_folders()
    for revision in range(3):
        table.replace_partitions(notes((str(revision), MONDAY)), [MONDAY])
    table.remove_unused()

    assert table.unused_folders() == [previous_run_dir]
    assert to_multiset(table.read()) == to_multiset([("2", MONDAY), ("b", TUESDAY)])
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    scratch_dir = Path(create_scratch_dir(spark, "test").removeprefix("file:"))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.parent == Path(checkpoint_dir.removeprefix("file:"))


def test_scratch_scope_removes_only_directories_created_in_scope(spark):
    before_dir = create_scratch_dir(spark, "test")
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, [lambda: create_scratch_dir(spark, "test")]
        )
    after_dir = create_scratch_dir(spark, "test")
    remaining = [
        path
        for path in (before_dir, scoped_dir, after_dir)
        if HadoopPath(spark, path).exists()
    ]
    assert remaining == [before_dir, after_dir]


def test_materialize_and_release_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def build_counts():
        intermediates.append(materialize(spark.range(10)))
        return intermediates[0].groupBy(F.expr("id % 2 AS odd")).count()

    assert to_multiset(materialize_and_release(spark, build_counts)) == to_multiset(
        [(0, 5), (1, 5)]
    )
    assert not any(
        HadoopPath(spark, file).exists() for file in intermediates[0].inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
