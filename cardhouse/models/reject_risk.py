"""Predict a transaction's rejection probability from its amount, type, hour, card and terminal."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.outcomes import IS_REJECT, IS_SUCCESS, reject_count
from cardhouse.models import logistic
from cardhouse.operators.skew import Traffic, salted_join
from cardhouse.runtime import run_concurrently

_HISTORY_KEYS = ("card_num", "terminal")

# Smooth with a prior of 2 rejects in 20 attempts so that short histories carry little weight.
_FEATURES = (
    "ln(1 + abs(amt))",
    "pow(ln(1 + abs(amt)) - 7, 2)",
    "hour(trans_date) < 6",
    *(
        f"oper_type <=> '{oper_type}'"
        for oper_type in ("WITHDRAW", "DEPOSIT", "REFUND")
    ),
    *(
        f"ln(({key}_rejects + 2) / ({key}_rows - {key}_rejects + 18))"
        for key in _HISTORY_KEYS
    ),
)


def filter_decided_attempts(transactions: DataFrame) -> DataFrame:
    """Return the attempts that either succeeded or were rejected."""
    return transactions.filter(f"{IS_SUCCESS} OR {IS_REJECT}")


def fit(transactions: DataFrame, model_dir: str) -> None:
    """Save attempt and reject counts per card and terminal, then fit and save a model on them."""
    attempts = filter_decided_attempts(transactions)

    def save_history_stats(key: str) -> None:
        counts = F.count("*").alias(f"{key}_rows"), reject_count().alias(
            f"{key}_rejects"
        )
        attempts.groupBy(key).agg(*counts).write.parquet(f"{model_dir}/{key}_records")

    run_concurrently(
        attempts.sparkSession,
        (partial(save_history_stats, key) for key in _HISTORY_KEYS),
    )
    # Exclude each attempt from its own card and terminal counts to avoid target leakage.
    leave_one_out = {}
    for key in _HISTORY_KEYS:
        leave_one_out[f"{key}_rows"] = F.expr(f"greatest({key}_rows - 1, 0)")
        leave_one_out[f"{key}_rejects"] = F.expr(
            f"greatest({key}_rejects - INT({IS_REJECT}), 0)"
        )
    training_df = _with_history_stats(attempts, model_dir).withColumns(leave_one_out)
    logistic.fit_and_save(training_df, _FEATURES, IS_REJECT, f"{model_dir}/model")


def score(transactions: DataFrame, model_dir: str) -> DataFrame:
    """Add ``p_reject`` using the saved model. The input rows' actual outcomes are not read."""
    df = _with_history_stats(transactions, model_dir)
    scored = logistic.score(df, _FEATURES, f"{model_dir}/model", "p_reject")
    return scored.select(*transactions.columns, "p_reject")


def _with_history_stats(transactions: DataFrame, model_dir: str) -> DataFrame:
    df, traffic = transactions, Traffic(transactions)
    for key in _HISTORY_KEYS:
        schema = f"{key} string, {key}_rows bigint, {key}_rejects bigint"
        history_stats = df.sparkSession.read.schema(schema).parquet(
            f"{model_dir}/{key}_records"
        )
        joined = salted_join(df, history_stats, key, traffic, how="left")
        df = joined.fillna(0, [f"{key}_rows", f"{key}_rejects"])
    return df
