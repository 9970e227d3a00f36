"""Test helpers for building small tables and workbooks and comparing results."""

import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cardhouse import schemas
from cardhouse.schemas import OPEN_END, MIN_TIMESTAMP, TableSpec

SECOND = timedelta(seconds=1)

INPUT_TABLES = (
    TableSpec("fact_transactions", schemas.TRANSACTION),
    TableSpec(
        "fact_blacklist", {"passport_num": schemas.TEXT, "entry_dt": schemas.DATE}
    ),
    *(dimension.history for dimension in schemas.DIMENSIONS),
    *(dimension.source for dimension in schemas.SOURCE_DIMENSIONS),
    schemas.LOAD_MARKS,
    schemas.DROP_LINES,
    schemas.DROP_WORKBOOKS,
    schemas.SOURCE_CHANGES,
    schemas.FRAUD_LABELS,
)


def parse_time(text: str) -> datetime:
    """Parse ``MM-DD``, with an optional time of day, as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_transaction(
    trans_id: str, time: datetime, amt: int | str = 100, **overrides
) -> dict:
    return {
        "trans_id": trans_id,
        "trans_date": time,
        "card_num": "card",
        "amt": Decimal(amt),
        "oper_type": "PAYMENT",
        "oper_result": "SUCCESS",
        "terminal": "north",
        "batch_date": time.date(),
        **overrides,
    }


def version(
    start: datetime = MIN_TIMESTAMP,
    end: datetime = OPEN_END,
    flag: str = "N",
    **columns,
):
    return {
        **columns,
        "effective_from": start,
        "effective_to": end,
        "deleted_flg": flag,
    }


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from row dicts. Missing columns default to null."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    assert set(rows) <= {spec.name for spec in INPUT_TABLES}
    data_dir.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(spec, rows.get(spec.name, ())),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


def create_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the input tables into an in-process DuckDB and expose other Parquet files as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        relation_type = (
            "TABLE" if any(spec.name == path.stem for spec in INPUT_TABLES) else "VIEW"
        )
        connection.execute(f"CREATE {relation_type} {path.stem} AS FROM '{path}'")
    return connection


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset, rounding floats to ignore differences due to summation order."""

    def normalize_value(value: object) -> object:
        if isinstance(value, float):
            return round(value + 1e-13, 9)
        return tuple(value) if isinstance(value, list) else value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize_value, row)) for row in rows)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names and rows match the DuckDB query result. Return the row count."""
    cursor = create_duckdb(data_dir).execute(sql)
    assert actual_df.columns == [column[0] for column in cursor.description]
    expected = to_multiset(cursor.fetchall())
    actual = to_multiset(actual_df)
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, lost: {list(expected - actual)[:3]}"
    return actual.total()


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each selected test that uses the calling fixture.

    Small tables leave most cores idle, so cases run concurrently. Yields futures keyed by test
    name so that each test can wait for its own result.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {test.name: pool.submit(check, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


def make_workbook(
    sheets: dict[str, Sequence[Sequence] | str], properties: str = ""
) -> bytes:
    """Build an XLSX file whose text cells mix shared, inline and rich text strings.

    Each sheet is either a sequence of rows (strings, dates and None) or the raw XML of its rows.
    """
    shared_strings = []

    def render_cell(address: str, value: object, variant: int) -> str:
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        text = f"<t>{escape(value)}</t>"
        if variant % 3 == 0:
            bold, plain = escape(value[:1]), escape(value[1:])
            text = f"<r><rPr><b/></rPr><t>{bold}</t></r><r><t>{plain}</t></r>"
        if variant % 2:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{'ABCDE'[index]}{row_number}", value, row_number + index)
            for index, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>' if cells else ""

    base_ns = "http://schemas.openxmlformats.org"
    main_ns = f"{base_ns}/spreadsheetml/2006/main"
    rels_ns = f"{base_ns}/officeDocument/2006/relationships"
    parts, sheet_entries = {}, ""
    relationships = f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>'
    for index, (name, rows) in enumerate(sheets.items()):
        sheet_data = (
            rows
            if isinstance(rows, str)
            else "".join(
                render_row(*numbered_row) for numbered_row in enumerate(rows, 1)
            )
        )
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        parts[part] = (
            f'<worksheet xmlns="{main_ns}"><sheetData>{sheet_data}</sheetData></worksheet>'
        )
        sheet_entries += f'<sheet name="{name}" r:id="r{index}"/>'
        relationships += (
            f'<Relationship Id="r{index}" Type="{rels_ns}/worksheet" Target="{part}"/>'
        )
    parts["sharedStrings.xml"] = (
        f'<sst xmlns="{main_ns}">{"".join(shared_strings)}</sst>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{relationships}</Relationships>"
    parts["workbook.xml"] = (
        f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}">'
        f"{properties}<sheets>{sheet_entries}</sheets></workbook>"
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()
