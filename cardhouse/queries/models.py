"""Queries that fit a model on warehouse data, save it and score with the saved model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.functions.outcomes import IS_REJECT
from cardhouse.functions.time import timestamp_literal
from cardhouse.models import anomalies, reject_risk, segments
from cardhouse.models.alert_propensity import AlertPropensityModel
from cardhouse.queries.common import read_packed_lines
from cardhouse.runtime import materialize, create_scratch_dir
from cardhouse.schemas import TRANSACTION
from cardhouse.sources.tables import Tables

TRAINING_CUTOFF = datetime(2024, 2, 22)


def reject_risks(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on attempts before ``cutoff`` and predict the reject probability of the rest."""
    attempts = reject_risk.filter_decided_attempts(
        Tables.in_folder(spark, data_dir).transactions
    )
    is_training = F.col("trans_date") < timestamp_literal(cutoff)
    model_dir = create_scratch_dir(spark, "model")
    reject_risk.fit(attempts.filter(is_training), model_dir)
    return reject_risk.score(attempts.filter(~is_training), model_dir).selectExpr(
        "trans_id", "trans_date", "card_num", f"{IS_REJECT} AS is_reject", "p_reject"
    )


def alert_propensities(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each card's probability of a multi-city alert in the week starting at ``cutoff``.

    The result also includes the observed outcome.
    """
    model = AlertPropensityModel(
        Tables.in_folder(spark, data_dir), create_scratch_dir(spark, "model")
    )
    model.fit(cutoff)
    return model.score(cutoff)


def card_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster cards by usage to give analysts peer groups."""
    features = materialize(
        segments.compute_card_features(Tables.in_folder(spark, data_dir).transactions)
    )
    if features.isEmpty():
        return features.selectExpr("card_num", "n_rows", "0 AS segment")
    model_dir = create_scratch_dir(spark, "model")
    segments.fit(features, model_dir, num_segments)
    return segments.assign_segments(features, model_dir).select(
        "card_num", "n_rows", "segment"
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction against its card's typical amounts, hours and locations."""
    tables = Tables.in_folder(spark, data_dir)
    model_dir = create_scratch_dir(spark, "model")
    transactions_with_city = anomalies.materialize_with_city(
        tables.transactions, tables.terminals
    )
    anomalies.fit(transactions_with_city, tables.terminals, model_dir)
    return anomalies.score(
        transactions_with_city, tables.terminals, model_dir, were_fitted=True
    )


def night_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pending drop folder transactions with a model fitted on the stored transactions."""
    tables = Tables.in_folder(spark, data_dir)
    model_dir = create_scratch_dir(spark, "model")
    anomalies.fit(tables.transactions, tables.terminals, model_dir)
    pending = (
        read_packed_lines(spark, data_dir).filter("reason IS NULL").select(*TRANSACTION)
    )
    return anomalies.score(materialize(pending), tables.terminals, model_dir)
