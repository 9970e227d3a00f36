"""Query SCD Type 2 history tables that may contain overlaps, gaps and duplicates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.time import timestamp_literal, interval_seconds
from cardhouse.operators.joins import broadcast_if_small
from cardhouse.operators.periods import CROWDED_PERIODS, Periods
from cardhouse.operators.rows import greatest_per_key, group_hash
from cardhouse.operators.sieve import apply_bloom_filter
from cardhouse.operators.skew import HotKeys, find_skewed_groups
from cardhouse.runtime import materialize
from cardhouse.schemas import OPEN_END

IS_OPEN = f"effective_to = TIMESTAMP_NTZ '{OPEN_END}'"
NOT_DELETED = "deleted_flg = 'N'"
IS_LIVE = f"{IS_OPEN} AND {NOT_DELETED}"


class History:
    """SCD Type 2 versions by key, each valid from ``effective_from`` to ``effective_to`` inclusive.

    When versions overlap, the latest start takes precedence, with ties going to the greatest row.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.rows = rows
        self.key = key
        self._crowded: bool | None = None
        self._stored: dict[bool, DataFrame] = {}

    @property
    def attributes(self) -> list[str]:
        excluded_cols = (self.key, "effective_from", "effective_to", "deleted_flg")
        return [name for name in self.rows.columns if name not in excluded_cols]

    def narrowed(self, keys: DataFrame) -> "History":
        """Prefilter the history to the given keys with a Bloom filter, allowing false positives."""
        filtered = History(apply_bloom_filter(self.rows, [self.key], keys), self.key)
        filtered._crowded = self._crowded
        return filtered

    def copied(self) -> "History":
        """Materialize a copy in scratch storage. Intended for small subsets read more than once."""
        materialized = History(materialize(self.rows), self.key)
        materialized._crowded = self._crowded
        return materialized

    def current(self) -> DataFrame:
        """Return each key's open version, even if it is deleted."""
        return greatest_per_key(
            self.rows.filter(IS_OPEN), [self.key], ["effective_from"]
        )

    def live(self) -> DataFrame:
        """Return each key's open, non-deleted version."""
        return greatest_per_key(
            self.rows.filter(IS_LIVE), [self.key], ["effective_from"]
        )

    def live_keys(self) -> DataFrame:
        """Return the distinct keys that have an open, non-deleted version."""
        return self.rows.filter(IS_LIVE).select(self.key).distinct()

    def as_of(self, time: datetime) -> DataFrame:
        """Return all versions effective at ``time``, including deleted ones."""
        is_effective = timestamp_literal(time).between(
            F.col("effective_from"), F.col("effective_to")
        )
        return self.rows.filter(is_effective)

    def versions(self, *columns: str | Column, deleted: bool = True) -> Periods:
        """Return the versions with overlaps unresolved, so a join yields every matching version."""
        rows = self._rows(deleted).select(
            self.key,
            *columns,
            F.expr("effective_from AS valid_from"),
            F.expr("effective_to AS valid_until"),
        )
        return Periods(rows, self.key, self.is_crowded())

    def timeline(
        self, *columns: str | Column, deleted: bool = True, backdate: bool = False
    ) -> Periods:
        """Return non-overlapping periods with the version that takes precedence at each second.

        Overlaps are resolved before the join, so each fact row matches at most one period and
        needs no second shuffle to deduplicate matches.

        Args:
            columns: Column names or expressions to select from each version.
            deleted: Whether to include deleted versions.
            backdate: Whether to extend each key's earliest period to cover all earlier times.
        """
        start = F.col("valid_from")
        if backdate:
            start = F.when(
                start == F.col("first_start"), timestamp_literal(datetime.min)
            ).otherwise(start)
        rows = self._winning(deleted).select(
            self.key, *columns, start.alias("valid_from"), "valid_until"
        )
        return Periods(rows, self.key, self.is_crowded())

    def coverage(self, *columns: str | Column) -> Periods:
        """Return the cheaper of ``timeline`` and ``versions`` when some overlap is acceptable."""
        return self.timeline(*columns) if self.is_crowded() else self.versions(*columns)

    def is_crowded(self) -> bool:
        """Check if any key has too many versions for a plain range join. The result is cached."""
        if self._crowded is None:
            self._crowded = not find_skewed_groups(
                self.rows, [self.key], CROWDED_PERIODS
            ).isEmpty()
        return self._crowded

    def store_timeline(self, deleted: bool = True) -> None:
        """Materialize the timeline eagerly, for jobs that join it more than once."""
        periods = self._winning(deleted)
        if deleted not in self._stored:
            self._stored[deleted] = materialize(periods)

    def _winning(self, deleted: bool) -> DataFrame:
        if deleted in self._stored:
            return self._stored[deleted]
        rows = self._rows(deleted)
        if not self.is_crowded():
            return _winning_periods(rows, self.key)
        hot_keys = materialize(
            find_skewed_groups(rows, [self.key], CROWDED_PERIODS).select(self.key)
        )
        regular_df, hot_df = HotKeys(self.key, broadcast_if_small(hot_keys)).split(rows)
        # Deduplicate by period, so a key's row count scales with time rather than table size.
        hot_df = greatest_per_key(hot_df, [self.key, "effective_from", "effective_to"])
        periods = _winning_periods(regular_df, self.key).unionByName(
            _resolve_overlaps_by_blocks(hot_df, self.key)
        )
        self._stored[deleted] = materialize(periods)
        return self._stored[deleted]

    def _rows(self, deleted: bool) -> DataFrame:
        return self.rows if deleted else self.rows.filter(NOT_DELETED)


# A version takes precedence until it ends or the next one starts. If it ends first, earlier
# versions that are still effective apply again, latest first, each until its own end.
_LAST_END = "element_at(shown, -1).version.effective_to"
_SHOWING = f"""
    aggregate(
        reverse(enclosing),
        array(struct(version, starts AS valid_from)),
        (shown, earlier) -> IF(
            earlier.effective_to > {_LAST_END},
            array_append(shown, struct(
                earlier AS version, greatest(starts, {_LAST_END} + INTERVAL 1 SECOND) AS valid_from
            )),
            shown
        )
    )
"""


def _winning_periods(rows: DataFrame, key: str) -> DataFrame:
    """Resolve overlaps by trimming each version to the periods in which it takes precedence.

    The ``nest`` column groups a version with the later versions contained in it. Only versions
    that enclose another are collected, and only within their group, so nothing is collected for a
    history without overlaps.
    """
    versions = rows.select(
        group_hash([key]).alias("key_hash"),
        F.col(key).alias("key"),
        F.col("effective_from").alias("starts"),
        F.col("effective_to").alias("ends"),
        F.struct(rows.columns).alias("version"),
    )
    key_window = Window.partitionBy("key_hash", "key").orderBy("starts", "version")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = (
        Window.partitionBy("key_hash", "key", "nest")
        .orderBy("starts", "version")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_cols = {
        "first_start": F.first("starts").over(running_window),
        "next_start": F.lead("starts").over(key_window),
        "next_end": F.lead("ends").over(key_window),
        "nest": F.max(F.struct("ends", "starts")).over(running_window),
    }
    enclosing = F.collect_list(F.expr("IF(ends > next_end, version, NULL)")).over(
        preceding_window
    )
    annotated = versions.withColumns(window_cols).withColumn("enclosing", enclosing)
    # Take the key from the generated rows to force a new shuffle in downstream joins. Without
    # it, adaptive query execution (AQE) could not split a hot key on the other side of the join.
    return (
        annotated.selectExpr("first_start", "next_start", f"inline({_SHOWING})")
        .selectExpr(
            "version.*",
            "first_start",
            "valid_from",
            "least(version.effective_to, next_start - INTERVAL 1 SECOND) AS valid_until",
        )
        .filter("valid_from <= valid_until")
        .drop("effective_from", "effective_to")
    )


def _resolve_overlaps_by_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Resolve overlaps like ``_winning_periods``, for keys with too many versions to collect.

    Version boundaries split a key's timeline into elementary intervals, numbered by ``step``. As in
    a segment tree, each version covers a few aligned blocks of 2**level intervals, and each
    interval belongs to one block per level.
    """
    endpoints = rows.select(
        F.col(key).alias("key"),
        F.struct("effective_from", F.struct(rows.columns).alias("version")).alias(
            "ranked"
        ),
        F.posexplode(
            F.array("effective_from", F.col("effective_to") + interval_seconds(1))
        ),
    ).withColumnsRenamed({"pos": "is_end", "col": "time"})
    key_window = Window.partitionBy("key").orderBy("time")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals = materialize(
        endpoints.groupBy("key", "time")
        .agg(F.min("ranked.effective_from").alias("start"))
        .select(
            "key",
            "time",
            F.row_number().over(key_window).alias("step"),
            (F.lead("time").over(key_window) - interval_seconds(1)).alias(
                "valid_until"
            ),
            F.min("start").over(unbounded_window).alias("first_start"),
            F.log2(F.count("*").over(unbounded_window)).cast("int").alias("top"),
        )
    )
    level_expr = "explode(sequence(0, top)) AS level"
    blocks = (
        endpoints.join(intervals, ["key", "time"])
        .groupBy("key", "ranked", "top")
        .agg(
            F.min_by("step", "is_end").alias("low"),
            F.max_by("step", "is_end").alias("high"),
        )
        .selectExpr("*", level_expr)
        .selectExpr(
            "key", "ranked", "level", "-(-low >> level) AS low", "high >> level AS high"
        )
        .filter("low < high")
        .selectExpr(
            "*", "stack(2, low, low % 2, high - 1, high % 2) AS (block, is_unpaired)"
        )
        .filter("is_unpaired = 1")
        .groupBy("key", "level", "block")
        .agg(F.max("ranked").alias("ranked"))
    )
    return (
        intervals.selectExpr("*", level_expr)
        .withColumn("block", F.expr("step >> level"))
        .join(blocks, ["key", "level", "block"])
        .groupBy("key", "first_start", F.col("time").alias("valid_from"), "valid_until")
        .agg(F.max("ranked").alias("ranked"))
        .select("ranked.version.*", "first_start", "valid_from", "valid_until")
        .drop("effective_from", "effective_to")
    )
