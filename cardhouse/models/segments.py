"""Segment cards by usage pattern with k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.outcomes import IS_REJECT
from cardhouse.runtime import run_concurrently

FEATURES = {
    "activity": "ln(count(*))",
    "amount": "avg(ln(1 + abs(amt)))",
    "cash_share": "count_if(oper_type = 'WITHDRAW') / count(*)",
    "night_share": "count_if(hour(trans_date) < 6) / count(*)",
    "reject_share": f"count_if({IS_REJECT}) / count(*)",
}

# A standard deviation below this is floating-point error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def compute_card_features(transactions: DataFrame) -> DataFrame:
    """Return one row per card with its ``n_rows`` and ``FEATURES``."""
    features = (F.expr(sql).alias(name) for name, sql in FEATURES.items())
    by_card = transactions.filter("card_num IS NOT NULL").groupBy("card_num")
    return by_card.agg(F.count("*").alias("n_rows"), *features)


def fit(cards: DataFrame, model_dir: str, num_segments: int, num_runs: int = 3) -> None:
    """Save the feature scaling statistics and the centroids of the lowest-cost k-means run."""
    spark = cards.sparkSession
    scaling_stats = cards.agg(
        F.array(*map(F.avg, FEATURES)).alias("means"),
        F.array(*map(F.stddev_pop, FEATURES)).alias("deviations"),
    )
    means, stddevs = scaling_stats.first()
    if None in means:
        raise ValueError("There are no cards to segment.")
    training_df = cards.select(
        array_to_vector(F.array(_standardize_features(means, stddevs))).alias(
            "features"
        )
    )

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        # The block solver fails when there are fewer distinct points than segments.
        model = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row"
        ).fit(training_df)
        return model.summary.trainingCost, sorted(
            c.tolist() for c in model.clusterCenters()
        )

    _, centroids = min(
        run_concurrently(spark, (partial(fit_kmeans, seed) for seed in range(num_runs)))
    )
    model = spark.range(1, numPartitions=1).select(
        F.lit(list(FEATURES)).alias("features"),
        F.lit(means).alias("means"),
        F.lit(stddevs).alias("deviations"),
        F.lit(centroids).alias("centres"),
    )
    model.write.parquet(f"{model_dir}/model")


def assign_segments(cards: DataFrame, model_dir: str) -> DataFrame:
    """Add each card's ``segment``: the index of the nearest saved centroid."""
    model = cards.sparkSession.read.parquet(f"{model_dir}/model").first()
    point = _standardize_features(model.means, model.deviations)
    distances = F.array(
        [
            sum((value - coord) ** 2 for value, coord in zip(point, centroid))
            for centroid in model.centres
        ]
    )
    nearest_index = F.expr("INT(array_position(distances, array_min(distances))) - 1")
    return (
        cards.withColumn("distances", distances)
        .withColumn("segment", nearest_index)
        .drop("distances")
    )


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]
