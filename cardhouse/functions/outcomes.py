"""Predicates and aggregates for transaction outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IS_SUCCESS = "oper_result = 'SUCCESS'"
IS_REJECT = "oper_result = 'REJECT'"


def reject_count() -> Column:
    """Count the rejected rows in a group."""
    return F.expr(f"count_if({IS_REJECT})")


def total_amount(condition: str = "true") -> Column:
    """Sum ``amt`` over a group's rows that match the SQL condition, or return 0 if none match."""
    return F.expr(
        f"CAST(coalesce(sum(IF({condition}, amt, NULL)), 0) AS DECIMAL(17, 2))"
    )


def outcome_totals(count_alias: str = "n_rows") -> list[Column]:
    """Return aggregates for a group's row count, ``n_rejects`` and ``success_amt``."""
    return [
        F.count("*").alias(count_alias),
        reject_count().alias("n_rejects"),
        total_amount(IS_SUCCESS).alias("success_amt"),
    ]
