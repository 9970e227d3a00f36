"""Row counts and data freshness of the warehouse tables."""

from pyspark.sql import DataFrame

from cardhouse import schemas
from cardhouse.operators.rows import union_all
from cardhouse.warehouse.store import Warehouse


def get_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count and latest business time of each fact, history and report table."""
    table_time_cols = [
        (schemas.TRANSACTIONS, "trans_date"),
        (schemas.BLACKLIST, "entry_dt"),
        *((dimension.history, "effective_from") for dimension in schemas.DIMENSIONS),
        (schemas.REPORT, "event_dt"),
    ]
    tables = warehouse.tables()
    return union_all(
        tables.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS n_rows",
            f"CAST(max({time_col}) AS TIMESTAMP_NTZ) AS latest",
        )
        for spec, time_col in table_time_cols
    )


def get_load_status(warehouse: Warehouse) -> DataFrame:
    """Return each high-water mark with the row count of the table it tracks."""
    tracked_specs = {
        "transactions": schemas.TRANSACTIONS,
        "passport_blacklist": schemas.BLACKLIST,
        **{dimension.name: dimension.history for dimension in schemas.DIMENSIONS},
    }
    tables = warehouse.tables()
    row_counts_df = union_all(
        tables.read(spec).selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name, spec in tracked_specs.items()
    )
    return tables.read(schemas.LOAD_MARKS).join(row_counts_df, "table_name")
