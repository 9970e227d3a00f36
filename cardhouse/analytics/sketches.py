"""Approximate aggregations that shuffle mergeable per-task sketches instead of raw rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.fraud.cities import with_city
from cardhouse.functions.time import to_day
from cardhouse.operators.history import History

# 2^15 buckets give a standard error of 0.6%.
_HLL_BITS = 15
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch with M entries over N rows has a count error of at most this * N / M.
_FREQUENCY_ERROR = 3.5


def estimate_active_cards(transactions: DataFrame, terminals: History) -> DataFrame:
    """Estimate daily and trailing seven-day distinct card counts per city with HyperLogLog."""
    daily_sketches = (
        with_city(transactions, terminals)
        .filter("card_num IS NOT NULL AND city IS NOT NULL")
        .groupBy("city", to_day("trans_date").alias("seen_on"))
        .agg(F.hll_sketch_agg(F.xxhash64("card_num"), _HLL_BITS).alias("cards"))
    )
    daily_estimate = F.when(F.expr("day = seen_on"), F.hll_sketch_estimate("cards"))
    return (
        daily_sketches.withColumn(
            "day", F.expr("explode(sequence(seen_on, date_add(seen_on, 6)))")
        )
        .groupBy("city", "day")
        .agg(
            F.max(daily_estimate).alias("cards_day"),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards_week"),
        )
        .filter("cards_day IS NOT NULL")
    )


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate amount percentiles per operation type and result, as ``p<percentile>`` columns."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("amt", probabilities, _QUANTILE_ACCURACY)
    return transactions.groupBy("oper_type", "oper_result").agg(
        F.count("*").alias("n_rows"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float) -> DataFrame:
    """Find the cards and terminals that account for at least ``min_share`` of a day's rows.

    Keys below the threshold may also be returned, but none below half of it. Estimated counts
    are accurate to within ``min_share / 8`` of the day's row count.
    """
    sketch_size = ceil(8 * _FREQUENCY_ERROR / min_share)
    top_k = ceil(2 / min_share)
    key_cols = {"card": "card_num", "terminal": "terminal"}
    sketch_exprs = ", ".join(
        f"'{kind}', approx_top_k({col}, {top_k}, {sketch_size})"
        for kind, col in key_cols.items()
    )
    return (
        transactions.groupBy(to_day("trans_date").alias("day"))
        .agg(F.count("*").alias("n_rows"), F.expr(f"map({sketch_exprs}) AS frequent"))
        .selectExpr("day", "n_rows", "explode(frequent) AS (kind, items)")
        .selectExpr("day", "n_rows", "kind", "inline(items) AS (key_value, est_rows)")
        .filter("key_value IS NOT NULL")
        .filter(F.col("est_rows") >= 0.75 * min_share * F.col("n_rows"))
        .drop("n_rows")
    )
