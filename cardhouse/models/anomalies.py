"""Detect anomalies by scoring how far each transaction deviates from its card's profile."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.fraud.cities import with_city
from cardhouse.operators.history import History
from cardhouse.operators.joins import lookup_join
from cardhouse.operators.rows import group_hash
from cardhouse.operators.skew import Traffic, salted_join
from cardhouse.runtime import materialize

# Each card's profile is smoothed toward a global prior, weighted as this many transactions.
PRIOR_ROWS = 5
HOURS_PER_BAND = 6
ALERT_SCORE = 9.0

_MIN_VARIANCE = 0.01
_OUTPUT_COLUMNS = ["trans_id", "trans_date", "card_num", "amt", "city"]
_TOTALS = ("n_rows", "sum_size", "sum_square")
_CATEGORICAL_FEATURES = ("band", "city")


def materialize_with_city(transactions: DataFrame, terminals: History) -> DataFrame:
    """Materialize transactions with their ``city`` so that ``fit`` and ``score`` skip the lookup.

    Rows are clustered by card within each file to minimize their size on disk and in a shuffle.
    """
    enriched = with_city(transactions, terminals).select(_OUTPUT_COLUMNS)
    return materialize(
        enriched.sortWithinPartitions(group_hash(["card_num"]), "trans_date")
    )


def fit(transactions: DataFrame, terminals: History, model_dir: str) -> None:
    """Save per-card and global profiles: amount statistics and counts by hour band and city.

    Rows are pre-aggregated, so even a high-volume card's window has few rows per band and city.
    """
    aggregated = materialize(
        _with_features(_with_city(transactions, terminals, Traffic(transactions)))
        .groupBy("card_num", *_CATEGORICAL_FEATURES)
        .agg(F.count("*"), F.sum("size"), F.sum(F.col("size") ** 2))
        .toDF("card_num", *_CATEGORICAL_FEATURES, *_TOTALS)
    )
    totals = [F.sum(name).alias(name) for name in _TOTALS]
    for feature in _CATEGORICAL_FEATURES:
        aggregated.groupBy(feature).agg(*totals).write.parquet(f"{model_dir}/{feature}")
    counts = {
        f"by_{feature}": F.when(
            F.isnotnull(feature),
            F.struct(
                feature, F.sum("n_rows").over(Window.partitionBy("card_num", feature))
            ),
        )
        for feature in _CATEGORICAL_FEATURES
    }
    count_maps = (
        F.map_from_entries(F.collect_set(name)).alias(name) for name in counts
    )
    by_card = aggregated.repartition("card_num").withColumns(counts).groupBy("card_num")
    by_card.agg(*totals, *count_maps).write.parquet(f"{model_dir}/cards")


def score(
    transactions: DataFrame,
    terminals: History,
    model_dir: str,
    *,
    were_fitted: bool = False,
) -> DataFrame:
    """Score each transaction by how anomalous its amount, hour and city are for its card.

    ``amount_z`` is the z-score of the log amount. ``hour_surprise`` and ``city_surprise`` are
    negative log-probabilities, and ``score`` sums all three on that scale, including the amount
    only if it is above the mean. Rows with a null or unseen card fall back to the global profile;
    rows with a null city have a ``city_surprise`` of zero.

    Args:
        were_fitted: Whether the profiles were fitted on these same rows. If so, card statistics
            are computed leave-one-out, so that a single outlier cannot mask itself.
    """
    read_parquet = transactions.sparkSession.read.parquet
    traffic = Traffic(transactions)
    global_stats = read_parquet(f"{model_dir}/band").agg(*map(F.sum, _TOTALS)).first()
    global_count = global_stats[0] or 1
    global_sum = global_stats[1] or 0.0
    global_sum_sq = global_stats[2] or 0.0
    df = _with_city(transactions, terminals, traffic)
    df = _with_features(
        salted_join(
            df, read_parquet(f"{model_dir}/cards"), "card_num", traffic, how="left"
        )
    )
    for feature in _CATEGORICAL_FEATURES:
        counts = read_parquet(f"{model_dir}/{feature}").selectExpr(
            feature, f"n_rows AS all_in_{feature}"
        )
        df = lookup_join(df, counts, [feature], by=["trans_id"], how="left")
    num_excluded = int(were_fitted)

    def smoothed_mean(row_value: Column, card_total: Column, prior: Column) -> Column:
        """Compute the card's mean from its total, smoothed toward the prior."""
        smoothed_total = (
            F.coalesce(card_total, F.lit(0))
            - num_excluded * row_value
            + PRIOR_ROWS * prior
        )
        return F.coalesce(
            smoothed_total / (F.col("n_rows") - num_excluded + PRIOR_ROWS), prior
        )

    def negative_log_prob(feature: str) -> Column:
        prior = F.coalesce(f"all_in_{feature}", F.lit(1)) / global_count
        probability = smoothed_mean(
            F.lit(1), F.try_element_at(f"by_{feature}", F.col(feature)), prior
        )
        return F.when(F.isnull(feature), 0.0).otherwise(F.abs(F.ln(probability)))

    log_amount = F.col("size")
    mean = smoothed_mean(
        log_amount, F.col("sum_size"), F.lit(global_sum / global_count)
    )
    variance = (
        smoothed_mean(
            log_amount**2, F.col("sum_square"), F.lit(global_sum_sq / global_count)
        )
        - mean**2
    )
    score_components = {
        "amount_z": (log_amount - mean)
        / F.sqrt(F.greatest(variance, F.lit(_MIN_VARIANCE))),
        "hour_surprise": negative_log_prob("band"),
        "city_surprise": negative_log_prob("city"),
    }
    anomaly_score = F.expr(
        "pow(greatest(amount_z, 0), 2) / 2 + hour_surprise + city_surprise"
    )
    return (
        df.withColumns(score_components)
        .withColumns(
            {"score": anomaly_score, "is_anomaly": anomaly_score >= ALERT_SCORE}
        )
        .select(*_OUTPUT_COLUMNS, *score_components, "score", "is_anomaly")
    )


def _with_city(
    transactions: DataFrame, terminals: History, traffic: Traffic
) -> DataFrame:
    if "city" not in transactions.columns:
        transactions = with_city(transactions, terminals, traffic)
    return transactions.select(_OUTPUT_COLUMNS)


def _with_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"hour(trans_date) DIV {HOURS_PER_BAND} AS band",
        "ln(1 + abs(amt)) AS size",
    )
