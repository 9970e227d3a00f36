"""Match rejected card transactions to successful retries and detect bursts of rejects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.outcomes import IS_REJECT, IS_SUCCESS, reject_count
from cardhouse.functions.time import MINUTE, to_day, to_epoch_seconds, interval_seconds
from cardhouse.operators.sieve import apply_bloom_filter

# Retry time limit, maximum gap within a burst, and reject count that makes a burst suspicious.
RETRY_WINDOW_SECONDS = 20 * MINUTE
BURST_MAX_GAP_SECONDS = 20 * MINUTE
BURST_REJECTS = 3


def match_retries(
    transactions: DataFrame, window_seconds: int = RETRY_WINDOW_SECONDS
) -> DataFrame:
    """Left-join each reject to its successful retries.

    A retry has the same card, terminal and amount, and occurs less than ``window_seconds`` later.
    An unmatched reject appears once, with null retry columns.

    The join key includes a time slot, so a frequently repeated payment is only compared with
    repeats close in time. Most successes match no reject, so a Bloom filter drops them before
    the join.
    """
    epoch_seconds = to_epoch_seconds("trans_date")
    slot_seconds = 6 * window_seconds
    join_keys = ["card_num", "terminal", "amt"]
    rejects = transactions.filter(IS_REJECT).select(
        F.expr("trans_id AS reject_id"),
        F.expr("trans_date AS reject_dt"),
        *join_keys,
        F.floor(epoch_seconds / slot_seconds).alias("slot"),
    )
    slots = F.sequence(
        F.floor((epoch_seconds - window_seconds) / slot_seconds),
        F.floor(epoch_seconds / slot_seconds),
    )
    successes = apply_bloom_filter(
        transactions.filter(IS_SUCCESS), join_keys, rejects.select(join_keys)
    ).select(
        F.expr("trans_id AS retry_id"),
        F.expr("trans_date AS retry_dt"),
        *(F.col(key).alias(f"retry_{key}") for key in join_keys),
        F.explode(slots).alias("retry_slot"),
    )
    keys_match = " AND ".join(f"{key} = retry_{key}" for key in (*join_keys, "slot"))
    in_window = f"reject_dt <= retry_dt AND retry_dt < reject_dt + INTERVAL {window_seconds} SECONDS"
    return rejects.join(
        successes, F.expr(f"{keys_match} AND {in_window}"), "left"
    ).select("reject_id", "reject_dt", *join_keys, "retry_id", "retry_dt")


def build_daily_burst_snapshots(
    transactions: DataFrame,
    max_gap_seconds: int = BURST_MAX_GAP_SECONDS,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Sessionize card activity into bursts, with an end-of-day snapshot for each day they span.

    A gap longer than ``max_gap_seconds`` ends a burst. Rows are pre-aggregated into time slots of
    that length, which cannot contain such a gap. This bounds the rows per day in each card's
    window partition, regardless of transaction volume.

    Args:
        carried: Snapshots from a previous run for the day before the earliest transaction.

    Returns:
        ``card_num`` and the burst's ``first_dt``, ``last_dt``, ``n_rows`` and ``n_rejects`` as of
        each day, plus ``is_whole``, which is true on the burst's last day.
    """
    slot = F.floor(to_epoch_seconds("trans_date") / max_gap_seconds)
    burst_cols = ["card_num", "first_dt", "last_dt", "n_rows", "n_rejects"]
    slot_totals = (
        transactions.filter("card_num IS NOT NULL")
        .groupBy("card_num", to_day("trans_date"), slot)
        .agg(
            F.min("trans_date").alias("first_dt"),
            F.max("trans_date").alias("last_dt"),
            F.count("*").alias("n_rows"),
            reject_count().alias("n_rejects"),
        )
        .select(burst_cols)
    )
    if carried is not None:
        slot_totals = slot_totals.unionByName(carried.select(burst_cols))

    card_window = Window.partitionBy("card_num").orderBy("last_dt")
    burst_window = Window.partitionBy("card_num", "first_dt").orderBy("last_dt")
    continues_burst = F.col("first_dt") <= F.lag("last_dt").over(
        card_window
    ) + interval_seconds(max_gap_seconds)
    return (
        slot_totals.withColumn(
            "opens", F.when(continues_burst, None).otherwise(F.col("first_dt"))
        )
        .withColumn("first_dt", F.max("opens").over(card_window))
        .withColumns(
            {
                "n_rows": F.sum("n_rows").over(burst_window),
                "n_rejects": F.sum("n_rejects").over(burst_window),
                "next_dt": F.lead("last_dt").over(burst_window),
            }
        )
        .filter(~to_day("last_dt").eqNullSafe(to_day("next_dt")))
        .select(*burst_cols, F.isnull("next_dt").alias("is_whole"))
    )
