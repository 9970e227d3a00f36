"""Skewed key detection and join salting.

Skew detection only selects between two exact execution strategies. A false negative or false
positive affects performance, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.operators.joins import broadcast_if_small, get_salt_count
from cardhouse.runtime import materialize

MAX_GROUP_ROWS = "spark.cardhouse.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

_SIGHTINGS = 32
_PROFILED = (
    "trans_id",
    "trans_date",
    "card_num",
    "account_num",
    "terminal",
    "passport",
)
_CODED = {"card_code": "card_num", "terminal_code": "terminal"}


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def estimate_task_count(stored: DataFrame) -> int:
    """Estimate the tasks a stored table needs to keep each well under ``max_group_rows``."""
    return 2 * stored.count() // max_group_rows(stored.sparkSession) + 1


def find_skewed_groups(
    rows: DataFrame, group_cols: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the groups with more than roughly ``limit`` rows, estimated from a random sample."""
    return _find_frequent_groups(_sample_rows(rows, limit), group_cols, limit)


def code_of(key: str) -> Column:
    """Return a 32-bit hash of the key, preserving nulls. Collisions are possible."""
    return F.when(F.isnotnull(key), F.hash(key))


def _with_encoded_keys(rows: DataFrame) -> DataFrame:
    hash_cols = (
        code_of(key).alias(name) for name, key in _CODED.items() if key in rows.columns
    )
    return rows.select("*", *hash_cols)


def _project_skew_columns(transactions: DataFrame, *extra_cols: Column) -> DataFrame:
    return _with_encoded_keys(transactions).select(
        *_CODED, "trans_date", "oper_result", *extra_cols
    )


def _sample_fraction(limit: int) -> float:
    """Return the fraction needed to sample a few dozen rows from a group of ``limit`` rows."""
    return min(1.0, _SIGHTINGS / limit)


def _sample_rows(rows: DataFrame, limit: int) -> DataFrame:
    return rows.sample(fraction=_sample_fraction(limit), seed=0)


def _find_frequent_groups(
    sample_df: DataFrame, group_cols: Sequence[str | Column], limit: int
) -> DataFrame:
    return (
        sample_df.groupBy(*group_cols)
        .count()
        .filter(F.col("count") > min(limit, _SIGHTINGS))
    )


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the ``key`` column, held in a single-column DataFrame of any size."""

    key: str
    values: DataFrame

    def flag(self, rows: DataFrame) -> DataFrame:
        """Add an ``is_busy`` column marking rows with a hot key. A null key can also be hot."""
        hot_keys_df = self.values.select(
            F.col(self.key).alias("_busy"), F.lit(True).alias("is_busy")
        )
        joined_df = rows.join(
            hot_keys_df, F.col(self.key).eqNullSafe(F.col("_busy")), "left"
        )
        return joined_df.select(*rows.columns, F.isnotnull("is_busy").alias("is_busy"))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the non-skewed and skewed rows, materialized once into separate partitions."""
        flagged_df = materialize(self.flag(rows), partition_by=["is_busy"])
        return flagged_df.filter("NOT is_busy").drop("is_busy"), flagged_df.filter(
            "is_busy"
        ).drop("is_busy")


class Traffic:
    """Detects hot keys in transactions using one materialized sample shared by all lookups.

    No data is read until first use, and tables too small to be skewed are not sampled.
    """

    def __init__(self, transactions: DataFrame):
        self._transactions = transactions
        self._limit = max_group_rows(transactions.sparkSession)
        self._lock = Lock()
        self._keeps_outline = False
        self._outline: DataFrame | None = None
        self._busy: dict[tuple[str, ...], HotKeys | None] = {}

    def keep_outline(self) -> None:
        """Take the sample if still pending, materializing the ``outline`` in the same scan."""
        self._keeps_outline = True
        self.is_light()

    def outline(self, transactions: DataFrame) -> DataFrame:
        """Project ``card_code``, ``terminal_code``, time and result, reusing any stored copy."""
        is_materialized = (
            transactions is self._transactions and self._outline is not None
        )
        return self._outline if is_materialized else _project_skew_columns(transactions)

    def is_light(self) -> bool:
        """Return whether there are too few transactions for any key to be hot."""
        with self._lock:
            return self._sample is None

    def busy(
        self,
        key: str,
        per: Sequence[Column] = (),
        add_key: Callable[[DataFrame], DataFrame] | None = None,
    ) -> HotKeys | None:
        """Return the keys with oversized groups, or None if there are none. Results are cached.

        Args:
            per: Additional columns to group each key's rows by, such as the day.
            add_key: Joins the key onto the sample when the transactions do not contain it. The
                result is not cached in this case.
        """
        if self.is_light():
            return None
        if add_key:
            return self._busy_among(add_key(self._sample), key, per)
        cache_key = (key, *map(str, per))
        with self._lock:
            if cache_key not in self._busy:
                self._busy[cache_key] = self._busy_among(self._sample, key, per)
            return self._busy[cache_key]

    def _busy_among(
        self, sample_df: DataFrame, key: str, per: Sequence[Column]
    ) -> HotKeys | None:
        hot_keys_df = materialize(
            _find_frequent_groups(sample_df, [key, *per], self._limit)
            .select(key)
            .distinct()
        )
        return (
            None
            if hot_keys_df.isEmpty()
            else HotKeys(key, broadcast_if_small(hot_keys_df))
        )

    @cached_property
    def _sample(self) -> DataFrame | None:
        df = self._transactions
        if df.count() <= self._limit:
            return None
        key_cols = [name for name in _PROFILED if name in df.columns]
        if self._keeps_outline:
            sampled_keys = F.when(
                F.rand(0) < _sample_fraction(self._limit), F.struct(key_cols)
            )
            projected_df = materialize(
                _project_skew_columns(df, sampled_keys.alias("drawn"))
            )
            self._outline = projected_df.drop("drawn")
            sample_df = projected_df.filter("drawn IS NOT NULL").select("drawn.*")
        else:
            sample_df = _sample_rows(df.select(key_cols), self._limit)
        return _with_encoded_keys(materialize(sample_df.hint("rebalance")))


def salted(
    rows: DataFrame, lookup_df: DataFrame, key: str, traffic: Traffic
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to transactions and a lookup table, for use as an extra join key.

    Rows with a hot key are salted by a hash of their time and IDs, and the matching lookup rows
    are replicated for every salt value. All other rows get salt 0.
    """
    hot_keys = traffic.busy(key)
    if hot_keys is None:
        return rows.withColumn("salt", F.lit(0)), lookup_df.withColumn("salt", F.lit(0))
    salt_count = F.when(F.col("is_busy"), get_salt_count(rows)).otherwise(1)
    hash_cols = [
        name for name in ("trans_date", "trans_id", *_CODED) if name in rows.columns
    ]
    row_salt = F.pmod(F.hash(*hash_cols), salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return (
        hot_keys.flag(rows).withColumn("salt", row_salt).drop("is_busy"),
        hot_keys.flag(lookup_df).withColumn("salt", all_salts).drop("is_busy"),
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    traffic: Traffic,
    how: str = "inner",
) -> DataFrame:
    """Join transactions to a lookup table on ``key``, salting hot keys with ``salted``."""
    rows, lookup_df = salted(rows, lookup_df, key, traffic)
    return rows.join(lookup_df, [key, "salt"], how).drop("salt")
