"""Skew-aware lag computation over the ordered rows of each key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardhouse.functions.time import MINUTE, to_epoch_seconds
from cardhouse.operators.rows import group_hash
from cardhouse.operators.skew import HotKeys, Traffic, max_group_rows
from cardhouse.runtime import materialize


@dataclass(frozen=True)
class SkewProfile:
    """Summary of a table's key skew.

    Attributes:
        busy: The hot keys with too many rows for one task, if any.
        dense: Whether any key has too many rows within a single minute, such as after a burst of
            duplicates.
    """

    busy: HotKeys | None = None
    dense: bool = False


def detect_skew(
    traffic: Traffic,
    key: str,
    per: Sequence[Column] = (),
    add_key: Callable[[DataFrame], DataFrame] | None = None,
) -> SkewProfile:
    """Build a table's skew profile. See ``Traffic.busy`` for the arguments."""
    hot_keys = traffic.busy(key, per, add_key)
    return SkewProfile(
        hot_keys,
        hot_keys is not None
        and traffic.busy(key, [_epoch_minute()], add_key) is not None,
    )


def with_slice_id(
    df: DataFrame, order_cols: Sequence[str | Column], skew: SkewProfile
) -> DataFrame:
    """Add an increasing ``slice`` ID that splits each key's rows into groups that fit in one task.

    Slices are one minute long by default. If that is too coarse, rows are range-partitioned by
    ``order_cols`` instead, which costs a shuffle and two writes but splits even identical rows.
    """
    if not skew.dense:
        return df.withColumn("slice", _epoch_minute())
    indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    # Set the partition count explicitly: duplicates compress so well that Spark's size-based
    # coalescing would merge the partitions again.
    num_partitions = 2 * indexed.count() // max_group_rows(df.sparkSession) + 1
    partitioned = indexed.repartitionByRange(num_partitions, *order_cols, "_row").drop(
        "_row"
    )
    sliced = materialize(partitioned.withColumn("slice", F.spark_partition_id()))
    return sliced.repartition(num_partitions, "slice")


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    lags: Mapping[str, tuple[str, int]],
    skew: SkewProfile = SkewProfile(),
) -> DataFrame:
    """Add lag columns with values from preceding rows of the same key.

    Hot keys are sorted per slice. Only the first rows of a slice need values from earlier slices,
    and they get them from a second window over just the head and tail rows of every slice.

    Args:
        order_cols: The sort columns, starting with ``trans_date``.
        lags: Mapping of output column name to (source column, row offset).
    """

    def build_lag_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(source, offset).over(window)
            for name, (source, offset) in lags.items()
        }

    key_window = Window.partitionBy(group_hash(keys), *keys)
    if skew.busy is None:
        return df.withColumns(build_lag_cols(key_window.orderBy(*order_cols)))

    max_offset = max(offset for _, offset in lags.values())
    slice_window = Window.partitionBy("slice", *keys).orderBy(*order_cols)
    position_cols = {
        "_place": F.row_number().over(slice_window),
        "_is_tail": F.lead("slice", max_offset).over(slice_window).isNull(),
    }
    regular_df, hot_df = skew.busy.split(df)
    hot_df = with_slice_id(hot_df, [*keys, *order_cols], skew).withColumns(
        build_lag_cols(slice_window) | position_cols
    )
    is_head = F.col("_place") <= max_offset
    boundary_df = hot_df.filter(is_head | F.col("_is_tail"))
    head_df = boundary_df.withColumns(
        build_lag_cols(key_window.orderBy("slice", "_place"))
    ).filter(is_head)
    lagged_hot_df = (
        hot_df.filter(~is_head).unionByName(head_df).drop("slice", *position_cols)
    )
    return with_lags(regular_df, keys, order_cols, lags).unionByName(lagged_hot_df)


def _epoch_minute() -> Column:
    return F.floor(to_epoch_seconds("trans_date") / MINUTE)
