"""Test that both sides of the parity check share their initial scans without dropping rows."""

from cardhouse import schemas
from cardhouse.fraud import legacy
from cardhouse.functions.time import to_day
from cardhouse.operators.skew import MAX_GROUP_ROWS, Traffic
from cardhouse.queries import fraud, fraud_sql
from cardhouse.sources.tables import Tables
from tests.support import assert_matches_sql, write_tables


def test_legacy_and_current_rules_share_transaction_scans(spark, quiet_dir):
    rows_read = spark.sparkContext.accumulator(0)
    source_tables = Tables.in_folder(spark, quiet_dir)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fact_df = source_tables.transactions.mapInArrow(
        count_rows, source_tables.transactions.schema
    )
    fact_df.count = source_tables.transactions.count
    tables = Tables(
        lambda spec: (
            fact_df if spec is schemas.TRANSACTIONS else source_tables.read(spec)
        )
    )

    assert (
        assert_matches_sql(
            legacy.find_parity_mismatches(tables), fraud_sql.REPORT_PARITY, quiet_dir
        )
        > 0
    )
    assert rows_read.value <= 13 * fact_df.count()


def test_hot_key_detection_is_cached(spark, configure):
    configure(MAX_GROUP_ROWS, 10)
    timestamp_expr = (
        "TIMESTAMP_NTZ '2024-02-01' + make_dt_interval(INT(id)) AS trans_date"
    )
    traffic = Traffic(spark.range(20).selectExpr("'card' AS card_num", timestamp_expr))

    assert traffic.busy("card_num") is traffic.busy("card_num") is not None
    assert traffic.busy("card_num", per=[to_day("trans_date")]) is None


def test_empty_input_has_no_mismatches(spark, tmp_path):
    assert fraud.report_parity(spark, write_tables(tmp_path)).isEmpty()
