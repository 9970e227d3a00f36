"""Test that the number of hourly totals per task stays bounded as the stream grows."""

from cardhouse import schemas
from cardhouse.operators.skew import MAX_GROUP_ROWS
from cardhouse.streaming.ledgers import HourlyTerminalTotals
from tests.support import parse_time, to_multiset, make_df, make_transaction


def test_partitions_and_files_respect_row_limit(spark, configure, tmp_path):
    configure(MAX_GROUP_ROWS, 100)
    rows = [
        make_transaction("1", parse_time("02-01 12:30"), terminal=str(n))
        for n in range(400)
    ]
    job = HourlyTerminalTotals(spark, str(tmp_path))
    for batch_id in range(2):
        job.process(make_df(spark, schemas.TRANSACTION_FEED, rows), batch_id)

    totals_df = job.results()
    assert to_multiset(totals_df.select("n_rows", "n_rejects", "success_amt")) == {
        (2, 0, 200): 400
    }
    assert (
        max(to_multiset(totals_df.selectExpr("spark_partition_id()")).values()) <= 100
    )
    file_names_df = spark.read.parquet(str(tmp_path / "hours")).selectExpr(
        "input_file_name()"
    )
    assert max(to_multiset(file_names_df).values()) <= 100
