"""Single-machine reference implementations of the jobs that cannot be expressed in SQL alone."""

import html
import io
import re
from datetime import date, datetime, timedelta
from zipfile import BadZipFile, ZipFile

import duckdb

from cardhouse import schemas
from cardhouse.queries import common_sql, loads_sql
from cardhouse.schemas import OPEN_END, TERMINALS
from tests.support import SECOND, version

Database = duckdb.DuckDBPyConnection


def read_sheet_cells(content: bytes, sheet: str) -> dict[int, dict[str, str | date]]:
    """Parse the cells below the header with regexes, keyed by row number and column letter."""
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return {}
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    sheet_match = re.search(f'name="{sheet}"[^>]* r:id="(.*?)"', parts["workbook.xml"])
    if not sheet_match:
        return {}
    sheet_path = re.search(
        f'Id="{sheet_match[1]}"[^>]* Target="(.*?)"', parts["_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall("<si>(.*?)</si>", parts.get("sharedStrings.xml", ""))
    rows = {}
    cells = re.findall(r'<c r="(\D)(\d+)"([^>/]*)>(.*?)</c>', parts[sheet_path])
    for col_letter, row_no, attrs, xml in cells:
        text = re.sub("<.*?>", "", xml)
        if 't="s"' in attrs:
            text = re.sub("<.*?>", "", shared_strings[int(text)])
        value = (
            html.unescape(text)
            if "t=" in attrs
            else date(1899, 12, 30) + timedelta(int(text))
        )
        if value and row_no != "1":
            rows.setdefault(int(row_no), {})[col_letter] = value
    return rows


def iter_sheet_rows(db: Database, kind: str, sheet: str):
    files = db.execute(f"""
        SELECT file_path, batch_date, content FROM drop_workbooks JOIN ({loads_sql.DROP_FILES})
        USING (file_path) WHERE kind = '{kind}' AND status = 'pending'
    """)
    for path, batch_date, content in files.fetchall():
        for row_no, cells in read_sheet_cells(content, sheet).items():
            yield path, batch_date, row_no, cells


def read_terminal_rows(db: Database) -> list[tuple]:
    return [
        (path, row_no, *map(cells.get, "ABCD"), datetime.fromisoformat(str(batch_date)))
        for path, batch_date, row_no, cells in iter_sheet_rows(
            db, "terminals", "terminals"
        )
        if cells.keys() & set("ABCD")
    ]


def try_parse_date(cell: str | date | None) -> date | None:
    try:
        return date.fromisoformat(str(cell))
    except ValueError:
        return None


def read_blacklist_entries(db: Database) -> list[tuple]:
    """Return the passport, entry date and batch date of every row with a valid date."""
    return [
        (cells.get("B"), entry_date, batch_date)
        for _, batch_date, _, cells in iter_sheet_rows(
            db, "passport_blacklist", "blacklist"
        )
        if (entry_date := try_parse_date(cells.get("A")))
    ]


def expected_terminal_history(db: Database, rejects: list | None = None) -> list[dict]:
    history = db.sql("FROM dim_terminals_hist").to_arrow_table().to_pylist()
    latest_rows = {
        (row[6], row[2]): row
        for row in sorted(read_terminal_rows(db), key=lambda r: r[:2])
    }
    columns = ["file_path", "row_no", *TERMINALS.staged_changes.columns]
    changes = [
        dict(zip(columns, row)) for row in latest_rows.values() if row[2] is not None
    ]
    return apply_changes_sequentially(history, changes, TERMINALS, rejects)


def apply_changes_sequentially(
    history: list[dict],
    changes: list[dict],
    dimension: schemas.Dimension,
    rejects: list | None = None,
) -> list[dict]:
    """Apply changes in time order to a copy of an SCD2 history.

    Each change is compared with the active version of its key. If it predates that version, it is
    appended to ``rejects`` with the version's ``effective_from``.
    """
    history = [dict(row) for row in history]
    for change in sorted(changes, key=lambda change: change["update_dt"]):
        update_dt = change["update_dt"]
        values = {name: change[name] for name in dimension.types}
        open_versions = [
            row
            for row in history
            if row[dimension.key] == change[dimension.key]
            and row["effective_to"] == OPEN_END
        ]
        active_version = get_latest_version(
            [row for row in open_versions if row["deleted_flg"] == "N"], dimension
        )
        if active_version and values.items() <= active_version.items():
            continue
        if active_version and update_dt < active_version["effective_from"]:
            if rejects is not None:
                rejects.append((change, active_version["effective_from"]))
            continue
        if active_version and update_dt == active_version["effective_from"]:
            for row in open_versions:
                row.update(values if row["effective_from"] == update_dt else {})
            continue
        for row in open_versions:
            row["effective_to"] = update_dt - SECOND
        history.append(version(update_dt, **values))
    return history


def stringify_attributes(row: dict, dimension: schemas.Dimension) -> list[str | None]:
    return [
        None if row[name] is None else str(row[name]) for name in dimension.attributes
    ]


def expected_rejected_changes(db: Database) -> list[tuple]:
    rows = [
        ("terminals", None, path, row_no, attributes, update_dt, "null_key", None)
        for path, row_no, key, *attributes, update_dt in read_terminal_rows(db)
        if key is None
    ]
    for dimension in schemas.DIMENSIONS:
        rejects = []
        if dimension is TERMINALS:
            expected_terminal_history(db, rejects)
        else:
            current, changes = (
                db.sql(f"FROM {build_sql(dimension)}").to_arrow_table().to_pylist()
                for build_sql in (common_sql.current, common_sql.changes)
            )
            apply_changes_sequentially(current, changes, dimension, rejects)
        for row, effective_from in rejects:
            origin = (
                dimension.name,
                row[dimension.key],
                row.get("file_path"),
                row.get("row_no"),
            )
            change = stringify_attributes(row, dimension), row["update_dt"]
            rows.append((*origin, *change, "older_than_current", effective_from))
    return rows


def expected_cdc_history(db: Database, dimension: schemas.Dimension) -> list[dict]:
    """Return the dimension's history after applying its CDC events in order."""
    key = dimension.key
    source_key = dimension.source.columns[0]
    history = db.sql(f"FROM {dimension.history.name}").to_arrow_table().to_pylist()
    trim_sql = ", ".join(
        f"rtrim({c}, ' ') AS {c}" for c in ("phone", "account", "card_num")
    )
    changes = db.sql(f"""
        SELECT *, date_trunc('second', changed_at) AS start
        FROM (SELECT * REPLACE ({trim_sql}) FROM src_changes) c
        WHERE table_name = '{dimension.name}' AND op IN ('I', 'U', 'D') AND {source_key} IS NOT NULL
            AND NOT EXISTS (
                FROM {dimension.history.name} h
                WHERE h.{key} = c.{source_key}
                    AND effective_from >= date_trunc('second', changed_at)
            )
        QUALIFY row_number() OVER (
            PARTITION BY {source_key}, start
            ORDER BY {common_sql.order_by_desc(schemas.SOURCE_CHANGES.columns)}
        ) = 1
        ORDER BY start
    """)
    for change in changes.to_arrow_table().to_pylist():
        values = {
            name: change[dimension.source_names.get(name, name)]
            for name in dimension.types
        }
        open_versions = [
            r
            for r in history
            if r[key] == values[key] and r["effective_to"] == OPEN_END
        ]
        current = get_latest_version(open_versions, dimension)
        is_active = current and current["deleted_flg"] == "N"
        is_delete = change["op"] == "D"
        if (
            is_active
            if is_delete
            else not (is_active and values.items() <= current.items())
        ):
            for row in open_versions:
                row["effective_to"] = change["start"] - SECOND
            values = {name: current[name] for name in values} if is_delete else values
            history.append(version(change["start"], flag="NY"[is_delete], **values))
    return history


def get_latest_version(
    versions: list[dict], dimension: schemas.Dimension
) -> dict | None:
    """Return the version with the latest ``effective_from``, breaking ties by highest values."""
    sort_cols = ["effective_from", *dimension.history.columns]
    sorted_versions = sorted(
        versions, key=lambda row: [(row[c] is not None, row[c]) for c in sort_cols]
    )
    return sorted_versions[-1] if sorted_versions else None
