"""Names, schemas and storage layout of every table that the library reads or writes."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
LONG = LongType()
BOOLEAN = BooleanType()
AMOUNT = DecimalType(7, 2)
TOTAL = DecimalType(17, 2)

# Sentinel timestamps: the effective_to of an open version, the update_dt of a never-updated row
# (also the watermark of a never-loaded table), and the effective_from of a seeded history.
OPEN_END = datetime(9999, 12, 31)
MIN_TIMESTAMP = datetime(1900, 1, 1)
INITIAL_EFFECTIVE_FROM = datetime(1900, 12, 31)

# The history table partition that holds the open versions.
OPEN_VERSION_PARTITIONS = (True,)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        partition: The partition column, if any. It is hidden from readers if it is derived and
            not listed in ``types``.
        order: Columns by which each file is sorted.
        derived: SQL expressions for columns that are computed from other columns.
    """

    name: str
    types: Mapping[str, DataType]
    partition: str | None = None
    order: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )


def day_partitioned_spec(name: str, time: str, **types: DataType) -> TableSpec:
    """Build a table spec partitioned by ``trans_day``, the date of the column named by ``time``."""
    derived = {"trans_day": f"CAST({time} AS DATE)"}
    return TableSpec(
        name, {**types, "trans_day": DATE}, partition="trans_day", derived=derived
    )


@dataclass(frozen=True)
class Dimension:
    """A slowly changing dimension. The first column is the business key; the rest are attributes.

    Attributes:
        padded: Fixed-width source columns, padded with trailing spaces.
        source_names: Mapping from warehouse to source column names, where they differ.
    """

    name: str
    types: Mapping[str, DataType]
    padded: tuple[str, ...] = ()
    source_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.types))

    @property
    def attributes(self) -> list[str]:
        return list(self.types)[1:]

    @property
    def source(self) -> TableSpec:
        types = {
            self.source_names.get(name, name): data_type
            for name, data_type in self.types.items()
        }
        return TableSpec(
            f"src_{self.name}",
            {**types, "create_dt": TIMESTAMP, "update_dt": TIMESTAMP},
        )

    @property
    def staged_changes(self) -> TableSpec:
        return TableSpec(f"stg_{self.name}", {**self.types, "update_dt": TIMESTAMP})

    @property
    def staged_keys(self) -> TableSpec:
        return TableSpec(f"stg_{self.name}_keys", {self.key: TEXT})

    @property
    def history(self) -> TableSpec:
        scd_columns = {
            "effective_from": TIMESTAMP,
            "effective_to": TIMESTAMP,
            "deleted_flg": TEXT,
        }
        derived = {"is_open": f"effective_to = TIMESTAMP_NTZ '{OPEN_END}'"}
        return TableSpec(
            f"dim_{self.name}_hist",
            {**self.types, **scd_columns},
            "is_open",
            derived=derived,
        )

    @property
    def rejects(self) -> TableSpec:
        lineage_columns = {"update_dt": TIMESTAMP, "file_path": TEXT, "row_no": LONG}
        types = {
            **self.types,
            **lineage_columns,
            "reason": TEXT,
            "current_from": TIMESTAMP,
            "load_date": DATE,
        }
        return TableSpec(f"rejected_{self.name}", types, partition="load_date")


CLIENTS = Dimension(
    "clients",
    {
        "client_id": TEXT,
        "last_name": TEXT,
        "first_name": TEXT,
        "patronymic": TEXT,
        "date_of_birth": DATE,
        "passport_num": TEXT,
        "passport_valid_to": DATE,
        "phone": TEXT,
    },
    padded=("phone",),
)
ACCOUNTS = Dimension(
    "accounts",
    {"account_num": TEXT, "valid_to": DATE, "client": TEXT},
    padded=("account_num",),
    source_names={"account_num": "account"},
)
CARDS = Dimension(
    "cards",
    {"card_num": TEXT, "account_num": TEXT},
    padded=("card_num", "account_num"),
    source_names={"account_num": "account"},
)
TERMINALS = Dimension(
    "terminals",
    {
        "terminal_id": TEXT,
        "terminal_type": TEXT,
        "terminal_city": TEXT,
        "terminal_address": TEXT,
    },
)
SOURCE_DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)
DIMENSIONS = (*SOURCE_DIMENSIONS, TERMINALS)

OPERATION = {
    "trans_id": TEXT,
    "trans_date": TIMESTAMP,
    "card_num": TEXT,
    "amt": AMOUNT,
    "oper_type": TEXT,
    "oper_result": TEXT,
    "terminal": TEXT,
}
TRANSACTION = {**OPERATION, "batch_date": DATE}
HIT = {
    "trans_id": TEXT,
    "event_dt": TIMESTAMP,
    "passport": TEXT,
    "fio": TEXT,
    "phone": TEXT,
    "event_type": TEXT,
}

# trans_day is stored alongside the timestamp because Parquet scans can skip row groups on DATE but
# not on TIMESTAMP_NTZ. file_path and load_date let a reload replace previously loaded rows.
TRANSACTIONS = TableSpec(
    "fact_transactions",
    {**TRANSACTION, "trans_day": DATE, "file_path": TEXT, "load_date": DATE},
    partition="batch_date",
    order=("trans_day",),
    derived={"trans_day": "CAST(trans_date AS DATE)"},
)
TRANSACTION_DAYS = TableSpec(
    "fact_transaction_days", {"batch_date": DATE, "trans_day": DATE}
)
TRANSACTION_FEED = TableSpec("transaction_feed", TRANSACTION)
COMPACTED_TRANSACTIONS = TableSpec(
    "fact_transactions_compacted",
    {**TRANSACTION, "n_copies": LONG, "id_conflict": BOOLEAN},
    partition="batch_date",
)
BLACKLIST = TableSpec(
    "fact_blacklist",
    {"passport_num": TEXT, "entry_dt": DATE, "batch_date": DATE, "file_path": TEXT},
    partition="batch_date",
)
REPORT = TableSpec(
    "rep_fraud",
    {**HIT, "report_dt": TIMESTAMP, "report_date": DATE},
    partition="report_date",
    order=("event_dt",),
    derived={"report_date": "CAST(report_dt AS DATE)"},
)
LOAD_MARKS = TableSpec(
    "load_marks", {"schema_name": TEXT, "table_name": TEXT, "max_update_dt": TIMESTAMP}
)
LOADED_FILES = TableSpec(
    "loaded_files",
    {
        "file_path": TEXT,
        "batch_date": DATE,
        "n_loaded": LONG,
        "n_quarantined": LONG,
        "total_amt": TOTAL,
        "load_date": DATE,
    },
    partition="batch_date",
)

STAGED_FILES = TableSpec(
    "stg_files",
    {
        "location": TEXT,
        "file_path": TEXT,
        "kind": TEXT,
        "batch_date": DATE,
        "length": LONG,
        "modified": LONG,
    },
)
STAGED_TRANSACTIONS = TableSpec(
    "stg_transactions",
    {
        **OPERATION,
        "file_uri": TEXT,
        "split_start": LONG,
        "read_order": LONG,
        "line": TEXT,
        "reason": TEXT,
    },
)
_SHEET_ROW = {"file_path": TEXT, "row_no": LONG, "reason": TEXT, "batch_date": DATE}
STAGED_TERMINALS = TableSpec(
    "stg_terminals", {**TERMINALS.staged_changes.types, **_SHEET_ROW}
)
STAGED_BLACKLIST = TableSpec("stg_blacklist", {**BLACKLIST.types, **_SHEET_ROW})

STORED_TABLES = (
    TRANSACTIONS,
    BLACKLIST,
    *(dimension.history for dimension in DIMENSIONS),
    REPORT,
)
STAGING = (
    *(dimension.staged_keys for dimension in SOURCE_DIMENSIONS),
    *(dimension.staged_changes for dimension in SOURCE_DIMENSIONS),
    STAGED_TERMINALS,
    STAGED_BLACKLIST,
    STAGED_TRANSACTIONS,
    STAGED_FILES,
)

QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    {
        "file_path": TEXT,
        "line_no": LONG,
        "line": TEXT,
        "reason": TEXT,
        "batch_date": DATE,
    },
    partition="batch_date",
)
QUARANTINED_TERMINALS = TableSpec(
    "quarantined_terminals", _SHEET_ROW, partition="batch_date"
)
QUARANTINED_BLACKLIST = TableSpec(
    "quarantined_blacklist", _SHEET_ROW, partition="batch_date"
)

# The source's CDC log. Each change holds the full after-image of the row in its table's columns.
SOURCE_CHANGES = TableSpec(
    "src_changes",
    {
        "change_no": LONG,
        "table_name": TEXT,
        "op": TEXT,
        "changed_at": TIMESTAMP,
        "arrived_at": TIMESTAMP,
        **CLIENTS.types,
        "account": TEXT,
        "valid_to": DATE,
        "client": TEXT,
        "card_num": TEXT,
    },
)
FRAUD_LABELS = TableSpec(
    "fraud_labels",
    {
        "label_id": LONG,
        "trans_id": TEXT,
        "card_num": TEXT,
        "verdict": TEXT,
        "decided_at": TIMESTAMP,
    },
)

# A file drop packed into two tables: one row per text file line, and one binary row per workbook.
DROP_LINES = TableSpec("drop_lines", {"file_path": TEXT, "line_no": LONG, "line": TEXT})
DROP_WORKBOOKS = TableSpec(
    "drop_workbooks", {"file_path": TEXT, "content": BinaryType()}
)
