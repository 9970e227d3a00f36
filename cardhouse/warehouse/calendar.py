"""Index from business days to the fact table's batch date partitions.

The fact table is partitioned by delivery date but queried by transaction day, and a row can arrive
any number of days late or early. This small lookup table maps between the two.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.time import to_day
from cardhouse.operators.days import collect_distinct_dates
from cardhouse.schemas import TRANSACTION_DAYS, TRANSACTIONS
from cardhouse.warehouse.store import Warehouse


def record_transaction_days(warehouse: Warehouse, incoming_df: DataFrame) -> None:
    """Add the transaction days of incoming rows to the index.

    Call this before writing the rows, since an extra index entry is harmless. The first call also
    backfills the index from the existing fact table.
    """
    index_table = warehouse[TRANSACTION_DAYS]
    existing_df = (
        index_table if index_table.exists() else warehouse[TRANSACTIONS]
    ).read()
    new_entries_df = incoming_df.select(
        "batch_date", to_day("trans_date").alias("trans_day")
    )
    index_table.replace(
        new_entries_df.unionByName(
            existing_df.select(TRANSACTION_DAYS.columns)
        ).distinct()
    )


def find_partitions_for_days(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Read the fact partitions containing any of these days, or all if there is no index yet."""
    index_table = warehouse[TRANSACTION_DAYS]
    if not index_table.exists():
        return warehouse[TRANSACTIONS].read()
    entries_df = index_table.read().filter(F.col("trans_day").isin(list(days)))
    return warehouse[TRANSACTIONS].read(
        collect_distinct_dates(entries_df, "batch_date")
    )
