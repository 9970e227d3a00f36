"""Nightly runs should avoid merging unchanged rows and launching one listing task per directory."""

from datetime import date

from pyspark.sql import Row
from cardhouse.schemas import CARDS
from cardhouse.sources.drop import DropFolder
from tests.support import parse_time, version


def test_listing_tasks_are_capped_at_default_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    num_branches = sc.defaultParallelism + 40
    for branch in range(num_branches):
        (tmp_path / str(branch)).mkdir()
        (tmp_path / str(branch) / "transactions_01032024.txt").write_text("header\n")
    locations = [Row(batch_date=date(2024, 3, 1), hidden_folder="")]
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        lines_df = DropFolder(spark, str(tmp_path)).transaction_lines(locations)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert lines_df.count() == num_branches
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
