"""Per-key metrics over a trailing time window, computed without a self-join of row pairs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.time import to_epoch_seconds
from cardhouse.operators.days import expand_to_day_groups
from cardhouse.operators.rows import group_hash
from cardhouse.operators.skew import HotKeys

Measure = Callable[[DataFrame, list[str]], DataFrame]


def over_trailing_seconds(
    df: DataFrame,
    key: str,
    lookback_seconds: int,
    add_metrics: Measure,
    *,
    busy: HotKeys | None = None,
    grain: Sequence[str] = (),
    summaries: Sequence[Column] = (),
) -> DataFrame:
    """Add metrics to each row, computed over its key's rows in the last ``lookback_seconds``.

    Rows are partitioned by key and day, with lookback rows copied from the end of the previous
    day. This takes one shuffle. Hot keys are first pre-aggregated to one row per second and
    ``grain``, which bounds the group size by the length of a day regardless of volume, and the
    results are joined back by second.

    Args:
        df: Rows with ``trans_date`` and a non-null key.
        add_metrics: Takes the rows, with epoch time in ``second`` and the partition's day in
            ``group_day``, and the partition columns. Returns the rows with metric columns added.
        busy: Hot keys, which have too many rows in a day for a single task.
        grain: Columns read by ``add_metrics`` that distinguish rows within the same second.
        summaries: Aggregates for the other columns it reads, each aliased to that column's name.
    """

    def compute_metrics(input_df: DataFrame) -> DataFrame:
        helper_cols = {
            "second": to_epoch_seconds("trans_date"),
            "hash": group_hash([key, "group_day"]),
        }
        expanded_df = expand_to_day_groups(input_df, lookback_seconds).withColumns(
            helper_cols
        )
        result_df = add_metrics(expanded_df, ["hash", key, "group_day"]).filter(
            "NOT is_lookback"
        )
        return result_df.drop("is_lookback", "group_day", *helper_cols)

    if busy is None:
        return compute_metrics(df)

    non_skewed_df, skewed_df = busy.split(df)
    # Struct equality is null-safe, so a row with a null field (e.g. city) still joins back.
    skewed_df = skewed_df.withColumn("kind", F.struct(key, *grain))
    per_second_df = skewed_df.groupBy("trans_date", "kind").agg(
        F.count("*"), *summaries
    )
    per_second_df = per_second_df.select("*", "kind.*")
    metrics_df = compute_metrics(per_second_df)
    metric_cols = [
        name for name in metrics_df.columns if name not in per_second_df.columns
    ]
    joined_df = skewed_df.join(
        metrics_df.select("trans_date", "kind", *metric_cols), ["trans_date", "kind"]
    )
    return compute_metrics(non_skewed_df).unionByName(joined_df.drop("kind"))
