"""Point-in-time joins and interval overlap joins on validity periods."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.time import (
    to_epoch_seconds,
    timestamp_literal,
    interval_seconds,
)
from cardhouse.operators.joins import broadcast_if_small
from cardhouse.operators.skew import Traffic, code_of, salted
from cardhouse.runtime import materialize
from cardhouse.schemas import INITIAL_EFFECTIVE_FROM

CROWDED_PERIODS = 256

_PERIODS_PER_CELL = 8
_MAX_CELLS = 4_096


@dataclass(frozen=True)
class Periods:
    """Keyed rows that are valid from ``valid_from`` to ``valid_until``, both inclusive.

    Joins match on the key and then test each of that key's periods. ``crowded`` indicates that some
    keys have more than ``CROWDED_PERIODS`` periods. Their time ranges are split into bins (grid
    cells) that become part of the join key, so each row is compared only with nearby periods.
    """

    rows: DataFrame
    key: str
    crowded: bool = False

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Periods":
        """Return a copy with ``func``, such as a filter or projection, applied to the rows."""
        return replace(self, rows=func(self.rows))

    def coded(self) -> "Periods":
        """Encode the key with ``code_of``. Keys with the same code share all their periods."""
        return self.transform(lambda rows: rows.withColumn(self.key, code_of(self.key)))


def join_at(
    rows: DataFrame,
    periods: Periods,
    on: str,
    at: str = "trans_date",
    how: str = "inner",
    traffic: Traffic | None = None,
) -> DataFrame:
    """Join each row to the periods that match its join key ``on`` and contain its timestamp ``at``.

    Args:
        traffic: Identifies the hot keys to salt. If omitted, skew is left to adaptive query
            execution, which splits a hot key once its partition is large enough.
    """
    periods_df = periods.rows.withColumnRenamed(periods.key, on)
    condition = f"{on} = _key AND valid_from <= {at} AND {at} <= valid_until"
    if periods.crowded:
        grid = _build_time_grid(periods)
        cells = _explode_cells("valid_from", "valid_until").alias("_cell")
        periods_df = materialize(_with_cells(periods_df, grid, on, cells))
        rows = _with_cells(rows, grid, on, _cell_index(at).alias("_row_cell"))
        condition += " AND _row_cell = _cell"
    if traffic is not None and not traffic.is_light():
        rows, periods_df = salted(rows, periods_df, on, traffic)
        condition += " AND salt = _salt"
    periods_df = periods_df.withColumnsRenamed({on: "_key", "salt": "_salt"})
    joined = rows.join(periods_df, F.expr(condition), how)
    return joined.drop(
        "_key", "salt", "_salt", "_cell", "_row_cell", "valid_from", "valid_until"
    )


def join_chain(
    rows: DataFrame,
    timelines: Mapping[str, Periods],
    how: str = "inner",
    traffic: Traffic | None = None,
) -> DataFrame:
    """Apply ``join_at`` to a chain of timelines, where each join supplies the next join key.

    Only the first key can be salted, so under heavy ``traffic`` the timelines are intersected
    first. The rows are then shuffled only once, on that key.
    """
    (on, first_timeline), *remaining = timelines.items()
    if traffic is not None and not traffic.is_light():
        *preceding, (join_key, combined) = timelines.items()
        for previous_key, periods in reversed(preceding):
            join_key, combined = previous_key, intersect(
                periods, combined, join_key, how
            )
        return join_at(
            rows, combined.transform(materialize), on, how=how, traffic=traffic
        )
    rows = join_at(rows, first_timeline, on, how=how, traffic=traffic)
    for join_key, periods in remaining:
        rows = join_at(rows, periods, join_key, how=how)
    return rows


def intersect(left: Periods, right: Periods, on: str, how: str = "inner") -> Periods:
    """Intersect each left period with the right periods whose key matches its ``on`` column.

    With ``how="left"``, intervals not covered by the right side are kept and filled with nulls.
    In that case, the right periods must not overlap.
    """
    left_df = left.rows
    right_df = (_fill_gaps(right) if how == "left" else right.rows).withColumnsRenamed(
        {right.key: "_key", "valid_from": "_from", "valid_until": "_until"}
    )
    start = "greatest(valid_from, _from)"
    end = "least(valid_until, _until)"
    condition = f"{on} = _key AND {start} <= {end}"
    if right.crowded:
        grid = _build_time_grid(right)
        left_cells = _explode_cells("valid_from", "valid_until").alias("_row_cell")
        left_df = _with_cells(
            left_df, grid, on, left_cells, _cell_index("valid_from").alias("_row_first")
        )
        right_cells = _explode_cells("_from", "_until").alias("_cell")
        right_df = _with_cells(
            right_df, grid, "_key", right_cells, _cell_index("_from").alias("_first")
        )
        # Two periods may share many cells; match only in the first one to avoid duplicates.
        condition += " AND _row_cell = _cell AND _cell = greatest(_row_first, _first)"
    joined = left_df.join(right_df, F.expr(condition), how)
    if right.crowded:
        # Keep an unmatched left period once rather than once per cell.
        joined = joined.filter("_key IS NOT NULL OR _row_cell = _row_first")
    intersections = joined.withColumns(
        {"valid_from": F.expr(start), "valid_until": F.expr(end)}
    ).drop("_key", "_from", "_until", "_cell", "_row_cell", "_first", "_row_first")
    return Periods(intersections, left.key, left.crowded or right.crowded)


def merge_adjacent(periods: Periods) -> DataFrame:
    """Merge contiguous periods that have the same key and values."""
    group_cols = [
        name
        for name in periods.rows.columns
        if name not in ("valid_from", "valid_until")
    ]
    window = Window.partitionBy(group_cols).orderBy("valid_from")
    is_adjacent = F.lag("valid_until").over(window) + interval_seconds(1) == F.col(
        "valid_from"
    )
    return (
        periods.rows.withColumn(
            "opens", F.when(is_adjacent, None).otherwise(F.col("valid_from"))
        )
        .withColumn("valid_from", F.max("opens").over(window))
        .groupBy(*group_cols, "valid_from")
        .agg(F.max("valid_until").alias("valid_until"))
    )


def _fill_gaps(periods: Periods) -> DataFrame:
    """Fill the gaps before, between and after each key's periods with null-valued periods."""
    key = periods.key
    bounds = ("valid_from", "valid_until")
    values = F.struct(periods.rows.drop(key, *bounds).columns)
    window = Window.partitionBy(key).orderBy("valid_from")
    start, end = map(F.col, bounds)

    def build_period(
        content: Column, valid_from: Column, valid_until: Column
    ) -> Column:
        return F.struct(
            key,
            content.alias("content"),
            valid_from.alias("valid_from"),
            valid_until.alias("valid_until"),
        )

    gap_start = F.coalesce(
        F.lag(end).over(window) + interval_seconds(1), timestamp_literal(datetime.min)
    )
    trailing_gap_end = F.when(
        F.lead(start).over(window).isNull(), timestamp_literal(datetime.max)
    )
    period_with_gaps = F.array(
        build_period(F.lit(None), gap_start, start - interval_seconds(1)),
        build_period(values, start, end),
        build_period(F.lit(None), end + interval_seconds(1), trailing_gap_end),
    )
    return (
        periods.rows.select(period_with_gaps.alias("around"))
        .select(F.inline("around"))
        .filter(start <= end)
        .select(key, "content.*", *bounds)
    )


def _build_time_grid(periods: Periods) -> DataFrame:
    """Compute the grid bounds for keys above ``CROWDED_PERIODS``. All other keys use only cell 0.

    Equal-width cells span a key's earliest to latest start, ignoring starts at or before the
    ``INITIAL_EFFECTIVE_FROM`` sentinel.
    """
    start = F.when(
        F.col("valid_from") > timestamp_literal(INITIAL_EFFECTIVE_FROM),
        to_epoch_seconds("valid_from"),
    )
    grid = (
        periods.rows.groupBy(F.col(periods.key).alias("_grid_key"))
        .agg(
            F.count("*").alias("_size"),
            F.min(start).alias("_low"),
            F.max(start).alias("_high"),
        )
        .filter(F.col("_size") > CROWDED_PERIODS)
    )
    return broadcast_if_small(materialize(grid))


def _with_cells(
    rows: DataFrame, grid: DataFrame, key: str, *cells: Column
) -> DataFrame:
    return rows.join(grid, F.col(key) == F.col("_grid_key"), "left").select(
        *rows.columns, *cells
    )


def _cell_index(time_col: str) -> Column:
    num_cells = F.expr(f"least(_size DIV {_PERIODS_PER_CELL}, {_MAX_CELLS})")
    return F.coalesce(
        F.width_bucket(to_epoch_seconds(time_col), "_low", "_high", num_cells), F.lit(0)
    )


def _explode_cells(start_col: str, end_col: str) -> Column:
    return F.explode(F.sequence(_cell_index(start_col), _cell_index(end_col)))
