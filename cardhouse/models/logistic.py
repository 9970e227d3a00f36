"""Logistic regression helpers shared by the scoring models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.runtime import materialize


def fit_and_save(df: DataFrame, features: Sequence[str], label: str, path: str) -> None:
    """Fit a model on SQL expressions and save it to ``path``, which must not already exist.

    One pseudo-observation per class acts as a weak prior. It keeps the fit well defined when the
    training data is empty or contains only one class.
    """
    feature_names = [f"feature_{index}" for index in range(len(features))]
    training_df = materialize(
        df.selectExpr(*features, f"DOUBLE({label})").toDF(*feature_names, "label")
    )
    prior = df.sparkSession.range(2, numPartitions=1).select(
        _assemble_features(["0"] * len(features)), F.expr("DOUBLE(id) AS label")
    )
    estimator = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4)
    estimator.fit(
        training_df.select(_assemble_features(feature_names), "label").unionByName(
            prior
        )
    ).save(path)


def score(
    df: DataFrame, features: Sequence[str], path: str, output_col: str
) -> DataFrame:
    """Add the saved model's positive-class probability as the column ``output_col``."""
    scored = LogisticRegressionModel.load(path).transform(
        df.select("*", _assemble_features(features))
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def _assemble_features(features: Sequence[str]) -> Column:
    features_sql = ", ".join(f"DOUBLE({feature})" for feature in features)
    return array_to_vector(F.expr(f"array({features_sql})")).alias("features")
