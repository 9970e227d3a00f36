"""Broadcast and salted joins for tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = "spark.cardhouse.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 200_000

_SALTS_PER_TASK = 8
_MAX_SALTS = 8_192


def is_broadcastable(stored: DataFrame) -> bool:
    """Check whether a materialized table is within the broadcast row limit. Assumes narrow rows."""
    max_rows = stored.sparkSession.conf.get(
        MAX_BROADCAST_ROWS, str(DEFAULT_MAX_BROADCAST_ROWS)
    )
    return stored.count() <= int(max_rows)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialized table. Larger tables are shuffled as usual."""
    return F.broadcast(stored) if is_broadcastable(stored) else stored


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_salt_count(rows: DataFrame) -> int:
    """Return the number of salts. Each partition needs several to even out hash partitioning."""
    return min(_SALTS_PER_TASK * get_shuffle_partitions(rows), _MAX_SALTS)


def with_salt(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a deterministic ``salt`` column by hashing the ``by`` columns."""
    return rows.withColumn("salt", F.pmod(F.hash(*by), F.lit(get_salt_count(rows))))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting each key across partitions.

    Lookup rows are replicated only for the salts that occur with their key, so a rare key costs one
    copy and hot keys need not be known in advance.

    Args:
        by: Columns to derive the salt from. They should vary within a join key.
    """
    salted = with_salt(rows, by)
    replicated = salted.select(*on, "salt").distinct().join(lookup, list(on))
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame,
    stored: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized table, using a broadcast if it is small, else ``salted_join``."""
    if is_broadcastable(stored):
        return rows.join(F.broadcast(stored), list(on), how)
    return salted_join(rows, stored, on, by, how)
