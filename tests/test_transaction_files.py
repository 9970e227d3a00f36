"""Tests for discovering, parsing, loading and archiving transaction text files."""

from datetime import date
from decimal import Decimal

import pytest

from cardhouse import schemas
from cardhouse.plans.loads import load_drop, load_transactions
from cardhouse.sources.drop import DropFolder, classify_files
from cardhouse.sources.packed import lines_to_chunks, unpack_files
from cardhouse.sources.transaction_files import parse_lines
from cardhouse.warehouse.store import Warehouse
from tests.support import parse_time, to_multiset, make_df, make_workbook

MARCH_1 = date(2024, 3, 1)
FILE_NAME = "transactions_01032024.txt"


def line(
    trans_id="1", time="2024-03-01 10:15:00", amount="1", rest="card;PAYMENT;SUCCESS;T1"
):
    return ";".join([trans_id, time, amount, rest])


# Synthetic lines, most deliberately malformed, mapped to the parsed amount or quarantine reason.
EXPECTED_BY_LINE = {
    line(amount="815,30"): Decimal("815.30"),
    line(amount="-0.005"): Decimal("-0.01"),
    line(amount="99999,994"): Decimal("99999.99"),
    line(amount="0" * 50 + "1," + "4" * 50): Decimal("1.44"),
    line(amount="\N{NO-BREAK SPACE} 2\t\N{IDEOGRAPHIC SPACE}"): Decimal("2.00"),
    line(rest=';;;;"eighth;ninth'): Decimal("1.00"),
    line(time="2024-03-10 02:30:00.9999999"): Decimal("1.00"),
    "": "too_few_fields",
    line(trans_id="", rest="card;PAYMENT;SUCCESS"): "too_few_fields",
    line(trans_id=" ", time="never"): "no_id",
    line(time="2024-02-30 10:15:00", amount="x"): "bad_time",
    line(time="2024-03-01 24:00:00"): "bad_time",
    line(time="2024-03-01T10:15:00"): "bad_time",
    line(time="2024-3-1 10:15:00"): "bad_time",
    line(time="2024-03-01 10:15:00."): "bad_time",
    line(amount=""): "bad_amount",
    line(amount="1 000,00"): "bad_amount",
    line(amount="+1"): "bad_amount",
    line(amount=",5"): "bad_amount",
    line(amount="1e3"): "bad_amount",
    line(amount="\N{ARABIC-INDIC DIGIT THREE}"): "bad_amount",
    line(amount="-99999,995"): "amount_too_large",
    line(amount="9" * 60): "amount_too_large",
}


def test_parse_lines_returns_amount_or_quarantine_reason(spark):
    parsed_df = parse_lines(
        make_df(
            spark, schemas.DROP_LINES, [{"line": text} for text in EXPECTED_BY_LINE]
        )
    )
    assert {
        row.line: row.reason or row.amt for row in parsed_df.collect()
    } == EXPECTED_BY_LINE


def test_fields_are_trimmed_and_mapped_to_columns(spark):
    text = line(" 7\t", "2024-03-10 02:30:59.9", "1,5", " 00 11 ;;success;T1\r")
    parsed_df = parse_lines(make_df(spark, schemas.DROP_LINES, [{"line": text}]))
    expected = (
        "7",
        parse_time("03-10 02:30:59"),
        "00 11",
        Decimal("1.50"),
        None,
        "success",
        "T1",
    )
    assert tuple(parsed_df.select(*schemas.OPERATION).first()) == expected


def test_files_are_classified_by_name(spark):
    expected = [
        (f"a/b/{FILE_NAME}", "transactions", MARCH_1, "pending"),
        (
            "passport_blacklist_29022024.xlsx",
            "passport_blacklist",
            date(2024, 2, 29),
            "pending",
        ),
        ("terminals_29022023.xlsx", "terminals", None, "bad_date"),
        ("terminals_20240301.xlsx", "terminals", None, "bad_date"),
        ("transactions_.txt", "transactions", None, "bad_date"),
        (f"{FILE_NAME}.txt", "transactions", None, "bad_date"),
        (f"{FILE_NAME}.blackup", None, None, "archived"),
        (f"{FILE_NAME}\n", None, None, "ignored"),
        (f"{FILE_NAME}/notes", None, None, "ignored"),
        (FILE_NAME.upper(), None, None, "ignored"),
        ("2024-03-01", None, None, "ignored"),
    ]
    files_df = make_df(
        spark, schemas.DROP_LINES, [{"file_path": row[0]} for row in expected]
    )
    assert to_multiset(classify_files(files_df.select("file_path"))) == to_multiset(
        expected
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box+1"


@pytest.fixture
def deliver(spark, warehouse, inbox):
    """Provide a helper that writes and loads a branch's file, then returns the fact table's IDs."""

    def write_and_load(branch, lines):
        (inbox / branch).mkdir(parents=True, exist_ok=True)
        text = "\n".join(["\N{BYTE ORDER MARK}header", *lines])
        (inbox / branch / FILE_NAME).write_bytes(text.encode())
        load_transactions(warehouse, DropFolder(spark, str(inbox)), MARCH_1)
        return sorted(
            row.trans_id for row in warehouse[schemas.TRANSACTIONS].read().collect()
        )

    return write_and_load


def test_line_numbers_are_preserved_across_input_splits(configure, warehouse, deliver):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines = {n: line(str(n)) if n % 7 else f"broken\r{n}\r" for n in range(2, 300)}
    loaded_ids = deliver("ветка 50%", lines.values())

    staged_df = warehouse[schemas.STAGED_TRANSACTIONS].read()
    assert staged_df.select("split_start").distinct().count() > 9
    assert loaded_ids == sorted(str(n) for n in lines if n % 7)
    assert to_multiset(warehouse[schemas.QUARANTINED_LINES].read()) == to_multiset(
        (f"ветка 50%/{FILE_NAME}", n, text, "too_few_fields", MARCH_1)
        for n, text in lines.items()
        if n % 7 == 0
    )


def test_redelivered_file_replaces_only_its_own_rows(warehouse, inbox, deliver):
    assert deliver("east", [line("1"), line("1"), "broken"]) == ["1", "1"]
    assert deliver("west", [line("2")]) == ["1", "1", "2"]
    assert deliver("east", [line("1"), line("3")]) == ["1", "2", "3"]

    assert warehouse[schemas.QUARANTINED_LINES].read().isEmpty()
    archived_names = sorted(path.name for path in (inbox / "east").iterdir())
    assert archived_names == [f"{FILE_NAME}.2.blackup", f"{FILE_NAME}.blackup"]


def test_load_reports_every_file_regardless_of_directory_or_size(
    spark, warehouse, inbox
):
    folders = [
        "_held",
        ".late/x",
        "a/_b/.c",
        "a/_b",
        "_x=1",
        "_[a]*{b}",
        "a:b/%20+",
        "d._COPYING_",
    ]
    contents = {
        f"{folder}/{FILE_NAME}": f"header\n{line(folder)}".encode()
        for folder in folders
    }
    contents["_held/terminals_01032024.xlsx"] = make_workbook(
        {"terminals": [["id"], ["T"]]}
    )
    expected = dict.fromkeys(contents, ("loaded", 1)) | {
        FILE_NAME: ("loaded", 0),
        "terminals_01032024.xlsx": ("quarantined", 0),
        "_held/passport_blacklist_01032024.xlsx": ("quarantined", 0),
        ".late/.notes": ("ignored", 0),
    }
    for path in expected:
        (inbox / path).parent.mkdir(parents=True, exist_ok=True)
        (inbox / path).write_bytes(contents.get(path, b""))
    load_summary = load_drop(
        warehouse, DropFolder(spark, str(inbox)), MARCH_1
    ).collect()

    assert {
        row.file_path: (row.outcome, row.n_loaded) for row in load_summary
    } == expected
    assert to_multiset(
        warehouse[schemas.TRANSACTIONS].read().select("trans_id")
    ) == to_multiset(zip(folders))
    unarchived = [
        path
        for path in inbox.rglob("*")
        if path.is_file() and path.suffix != ".blackup"
    ]
    assert unarchived == [inbox / ".late/.notes"]


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    header = {"file_path": f"../{FILE_NAME}", "line_no": 1, "line": ""}
    lines_df = make_df(spark, schemas.DROP_LINES, [header])
    with pytest.raises(Exception, match="Not a path inside the drop"):
        unpack_files(
            lines_to_chunks(lines_df), DropFolder(spark, str(tmp_path / "drop"))
        )
    assert not any(tmp_path.iterdir())
