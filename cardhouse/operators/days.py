"""Group and filter transactions by business day."""

from collections.abc import Collection, Iterator
from datetime import date, timedelta
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.time import (
    DAY,
    to_day,
    to_epoch_seconds,
    timestamp_literal,
    interval_seconds,
)


def expand_to_day_groups(df: DataFrame, lookback: int) -> DataFrame:
    """Assign each row to its own ``group_day`` and to each later day whose lookback includes it.

    ``is_lookback`` flags the replicated rows. Grouping by key and ``group_day`` then gives every
    row of a day access to the preceding ``lookback`` seconds.
    """
    epoch_seconds = to_epoch_seconds("trans_date")
    days = F.sequence(
        F.floor(epoch_seconds / DAY), F.floor((epoch_seconds + lookback) / DAY)
    )
    return df.select("*", F.posexplode(days).alias("_days_on", "_day")).selectExpr(
        "* EXCEPT (_days_on, _day)",
        "date_from_unix_date(CAST(_day AS INT)) AS group_day",
        "_days_on > 0 AS is_lookback",
    )


def collect_distinct_dates(df: DataFrame, date_col: str | Column) -> list[date]:
    """Collect the sorted, distinct non-null dates. At one per day, they fit on the driver."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def expand_days(days: Collection[date], lookback: int, lookahead: int) -> list[date]:
    """Return the given days plus those within their lookback and lookahead, both in seconds."""
    offsets = range(-ceil(lookback / DAY), ceil(lookahead / DAY) + 1)
    return sorted({day + timedelta(offset) for day in days for offset in offsets})


def filter_by_days(
    transactions: DataFrame,
    days: Collection[date],
    lookback: int = 0,
    lookahead: int = 0,
) -> DataFrame:
    """Filter transactions to the given days, extended by ``lookback`` and ``lookahead`` seconds."""
    if not days:
        return transactions.limit(0)
    trans_time = F.col("trans_date")
    range_conditions = (
        (trans_time >= timestamp_literal(start) - interval_seconds(lookback))
        & (trans_time < timestamp_literal(end) + interval_seconds(DAY + lookahead))
        for start, end in _iter_date_ranges(days)
    )
    filtered = transactions.filter(reduce(or_, range_conditions))
    if "trans_day" not in filtered.columns:
        return filtered
    # This filter is logically redundant, but enables partition pruning and row group skipping.
    return filtered.filter(
        F.col("trans_day").isin(expand_days(days, lookback, lookahead))
    )


def _iter_date_ranges(days: Collection[date]) -> Iterator[tuple[date, date]]:
    """Return the first and last day of each run of consecutive days."""
    starts = (day for day in sorted(days) if day - timedelta(1) not in days)
    ends = (day for day in sorted(days) if day + timedelta(1) not in days)
    return zip(starts, ends)


def compute_day_bounds(transactions: DataFrame) -> DataFrame:
    """Compute the first and last transaction time per ``day`` as ``day_first`` and ``day_last``."""
    return transactions.groupBy(to_day("trans_date").alias("day")).agg(
        F.min("trans_date").alias("day_first"), F.max("trans_date").alias("day_last")
    )


def get_max_timestamp(df: DataFrame, column: str = "trans_date") -> Column:
    """Return a column's maximum timestamp as a literal, so later plans do not recompute it."""
    (latest,) = df.select(F.max(column).cast("string")).first()
    return F.lit(latest).cast("timestamp_ntz")


def build_daily_working_sets(
    transactions: DataFrame, lookback: int, bounds: DataFrame | None = None
) -> DataFrame:
    """Return each day's transactions plus those up to ``lookback`` seconds before its first one.

    Adds ``day``, ``day_first``, ``day_last`` and ``is_lookback``. The bounds have one row per
    calendar day, so they are broadcast to avoid shuffling the transactions.

    Args:
        bounds: The result of ``compute_day_bounds`` for the transactions, if already available.
    """
    bounds = compute_day_bounds(transactions) if bounds is None else bounds
    return (
        expand_to_day_groups(transactions, lookback)
        .withColumnRenamed("group_day", "day")
        .join(F.broadcast(bounds), "day")
        .filter(F.col("trans_date") >= F.col("day_first") - interval_seconds(lookback))
    )
