"""Tests for the nightly job: parity with a reference implementation and failure recovery."""

from datetime import date

import pytest

from cardhouse import cli, schemas
from cardhouse.plans.nightly import TABLES, NightlyJob, create_warehouse
from cardhouse.plans.report import read_report
from cardhouse.queries import nightly
from cardhouse.queries.common import (
    RUN_DATE,
    create_empty_drop,
    get_snapshot_source,
    create_working_copy,
)
from cardhouse.sources.drop import DropFolder
from cardhouse.sources.filesystem import HadoopPath
from cardhouse.warehouse.cleanup import clean_up
from cardhouse.warehouse.store import Warehouse
from tests.support import INPUT_TABLES, to_multiset, create_duckdb, write_tables

TABLE_SPECS = {
    spec.name: spec
    for spec in (
        schemas.TRANSACTIONS,
        schemas.BLACKLIST,
        *(d.history for d in schemas.DIMENSIONS),
    )
}


def assert_same_tables(warehouse, reference_db):
    specs = {**TABLE_SPECS, schemas.LOAD_MARKS.name: schemas.LOAD_MARKS}
    for input_spec in INPUT_TABLES:
        if input_spec.name in specs:
            actual_df = (
                warehouse[specs[input_spec.name]].read().select(input_spec.columns)
            )
            assert to_multiset(actual_df) == to_multiset(
                reference_db.execute(f"FROM {input_spec.name}").fetchall()
            ), input_spec.name


def test_file_redelivered_after_interruption_is_loaded_by_next_run(spark, tmp_path):
    data_dir = write_tables(tmp_path / "base")
    input_file = tmp_path / "in/transactions_02032024.txt"
    warehouse = create_working_copy(spark, data_dir)
    job = NightlyJob(
        warehouse,
        DropFolder(spark, str(input_file.parent)),
        get_snapshot_source(spark, data_dir),
    )
    first_line, second_line = (
        f"{trans_id};2024-03-02 10:00:00;1;K;PAYMENT;SUCCESS;T\n" for trans_id in "12"
    )
    input_file.parent.mkdir()
    input_file.write_text(f"header\n{first_line}")
    job.run(RUN_DATE, stop_after="store_facts")
    with pytest.raises(RuntimeError, match="Finish the run"):
        clean_up(warehouse)

    input_file.write_text(f"header\n{first_line}{second_line}")
    job.run(RUN_DATE)
    assert to_multiset(
        warehouse[schemas.TRANSACTIONS].read().select("trans_id")
    ) == to_multiset(["1", "2"])
    assert not input_file.exists()


def test_status_before_any_run(spark, small_dir):
    status = {
        row.table_name: row
        for row in nightly.warehouse_status(spark, small_dir).collect()
    }
    (expected,) = create_duckdb(small_dir).sql("""
        SELECT table_name, schema_name, max_update_dt, (SELECT count(*) FROM dim_cards_hist)
        FROM load_marks WHERE table_name = 'cards'
    """).fetchall()
    assert len(status) == 6 and tuple(status["cards"]) == expected


def test_run_with_empty_drop_folder_is_noop(spark, small_dir):
    warehouse = create_working_copy(spark, small_dir)
    NightlyJob(
        warehouse, create_empty_drop(spark), get_snapshot_source(spark, small_dir)
    ).run(RUN_DATE)
    assert HadoopPath(spark, warehouse.root).names() == []


def test_cli_loads_late_arriving_branch_file(spark, tmp_path, capsys):
    source_dir = write_tables(
        tmp_path / "source",
        src_cards=[{"card_num": "K ", "account": "A "}],
        src_accounts=[{"account": "A", "client": "C", "valid_to": date(2020, 1, 1)}],
        src_clients=[{"client_id": "C"}],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    drop_dir = tmp_path / "inbox"
    warehouse = Warehouse(spark, warehouse_dir)
    cli.main(["create", "--warehouse", warehouse_dir])
    assert all(
        warehouse[spec].exists() and warehouse[spec].read().isEmpty() for spec in TABLES
    )

    for branch in ("early", "late"):
        (drop_dir / branch).mkdir(parents=True)
        text = f"header\n{branch};2024-02-25 10:00:00;1;K;PAYMENT;SUCCESS;T\n"
        (drop_dir / branch / "transactions_02032024.txt").write_text(text)
        input_args = [
            "--drop",
            str(drop_dir),
            "--archive",
            str(tmp_path / "done"),
            "--source-dir",
            source_dir,
        ]
        cli.main(
            [
                "nightly",
                "--warehouse",
                warehouse_dir,
                "--date",
                "2024-03-02",
                *input_args,
            ]
        )
    create_warehouse(warehouse)

    assert (tmp_path / "done/late/transactions_02032024.txt.blackup").exists()
    report_df = read_report(warehouse).select("trans_id", "event_type")
    assert to_multiset(report_df) == to_multiset([("early", "2"), ("late", "2")])
    cli.main(["status", "--warehouse", warehouse_dir])
    assert "|rep_fraud         |2 " in capsys.readouterr().out
