"""Lookups, unions, deduplication and upserts on unversioned tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def where_equal(df: DataFrame, **filters: object) -> DataFrame:
    """Filter to rows where every named column equals the given value. Nulls never match."""
    for name, value in filters.items():
        df = df.filter(F.col(name) == value)
    return df


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the keys for use as a window's leading partition column, to speed up sorting.

    Spark sorts on an eight-byte prefix of the first column and compares full rows on a tie. Account
    and card numbers mostly share a prefix, so without the hash nearly every comparison ties.
    """
    return F.xxhash64(*keys)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], first: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``first``, then the other columns in order.

    Nulls sort lowest. Each task keeps only the top row per key before the shuffle, so this is safe
    for skewed keys.
    """
    order_cols = [*first, *(name for name in df.columns if name not in (*keys, *first))]
    window = Window.partitionBy(group_hash(keys), *keys).orderBy(
        *map(F.desc, order_cols)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Insert or overwrite whole rows by key. Both inputs must have at most one row per key.

    Adds an ``action`` column with the value ``inserted``, ``overwritten`` or ``kept``.
    """
    values = F.struct(*(name for name in target.columns if name != key))
    joined = target.select(key, values.alias("old")).join(
        updates.select(key, values.alias("new")), key, "full"
    )
    return joined.selectExpr(
        key,
        "coalesce(new, old) AS chosen",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' "
        "ELSE 'overwritten' END AS action",
    ).select(key, "chosen.*", "action")
