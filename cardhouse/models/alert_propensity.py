"""Predict the probability that a card triggers a multi-city alert in the next week."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.fraud.cities import with_city
from cardhouse.fraud.rules import Screening
from cardhouse.functions.time import DAY, to_epoch_seconds, timestamp_literal
from cardhouse.models import logistic
from cardhouse.runtime import materialize
from cardhouse.sources.tables import Tables

HORIZON = timedelta(days=7)

# Use rates rather than counts so that a model fitted on a short history generalizes to a longer one.
_FEATURES = (
    "ln(n_rows / n_days)",
    "ln((n_away + 0.5) / n_days)",
    "n_away / n_rows",
    "n_cities > 1",
    "ln((n_hits + 0.5) / n_days)",
    "n_hits > 0",
)


class AlertPropensityModel:
    """Predicts alerts from a card's activity rate, usage outside its main city and past alerts."""

    def __init__(self, tables: Tables, model_dir: str):
        self._path = f"{model_dir}/model"
        transactions = tables.transactions.filter("card_num IS NOT NULL")
        alerts = (
            Screening(tables)
            .multi_city(tables.transactions)
            .select("card_num", "trans_date")
        )
        enriched = with_city(transactions, tables.terminals, tables.traffic)
        card_activity = materialize(enriched.select("card_num", "trans_date", "city"))
        self._events = card_activity.withColumn("is_hit", F.lit(False)).unionByName(
            materialize(alerts).withColumn("is_hit", F.lit(True)),
            allowMissingColumns=True,
        )

    def fit(self, cutoff: datetime) -> None:
        """Fit and save a model that predicts the week before ``cutoff`` from earlier history."""
        logistic.fit_and_save(
            self._cards_at(cutoff - HORIZON), _FEATURES, "was_hit", self._path
        )

    def score(self, cutoff: datetime) -> DataFrame:
        """Return ``score`` and the next week's ``was_hit`` label per card used before ``cutoff``."""
        scored = logistic.score(self._cards_at(cutoff), _FEATURES, self._path, "score")
        return scored.select("card_num", "was_hit", "score")

    def _cards_at(self, cutoff: datetime) -> DataFrame:
        events = self._events.filter(
            F.col("trans_date") < timestamp_literal(cutoff + HORIZON)
        ).withColumns(
            {
                "cut": timestamp_literal(cutoff),
                "is_past": F.col("trans_date") < timestamp_literal(cutoff),
            }
        )
        per_city = events.groupBy("card_num", "city").agg(
            F.expr("count_if(is_past AND NOT is_hit) AS n_rows"),
            F.expr("count_if(is_past AND is_hit) AS n_hits"),
            F.expr("bool_or(is_hit AND NOT is_past) AS was_hit"),
            F.max(to_epoch_seconds("cut") - to_epoch_seconds("trans_date")).alias(
                "age"
            ),
        )
        known_city_rows = F.expr("IF(city IS NULL, 0, n_rows)")
        per_card = per_city.groupBy("card_num").agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum(known_city_rows) - F.max(known_city_rows)).alias("n_away"),
            F.count_if(known_city_rows > 0).alias("n_cities"),
            F.sum("n_hits").alias("n_hits"),
            (F.max("age") / DAY + HORIZON.days).alias("n_days"),
            F.bool_or("was_hit").alias("was_hit"),
        )
        return per_card.filter("n_rows > 0")
