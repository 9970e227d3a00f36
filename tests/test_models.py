"""Tests for model quality on held-out data and for temporal data leakage."""

from datetime import timedelta
from math import log, sqrt
from random import Random

import numpy as np
import pytest

from cardhouse.models import anomalies
from cardhouse.models.anomalies import PRIOR_ROWS
from cardhouse.queries import fraud_sql, models
from cardhouse.schemas import TRANSACTION_FEED
from cardhouse.sources.tables import Tables
from tests.support import (
    parse_time,
    to_multiset,
    create_duckdb,
    make_df,
    make_transaction,
    version,
    write_tables,
)


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * num_negatives)


def test_reject_risk_ranks_held_out_attempts(spark, medium_dir):
    scored_pdf = models.reject_risks(spark, medium_dir).toPandas()
    assert len(scored_pdf) >= 5000
    assert scored_pdf.p_reject.between(0, 1).all()
    assert area_under_curve(scored_pdf.p_reject, scored_pdf.is_reject) >= 0.68
    assert scored_pdf.p_reject.mean() == pytest.approx(
        scored_pdf.is_reject.mean(), abs=0.015
    )


def test_alert_propensity_predicts_next_week_alerts(spark, large_dir):
    scored_pdf = models.alert_propensities(spark, large_dir).toPandas()
    assert scored_pdf.was_hit.sum() >= 100
    assert scored_pdf.score.between(0, 1).all()
    assert area_under_curve(scored_pdf.score, scored_pdf.was_hit) >= 0.70


def test_alert_propensity_labels_every_card_seen_before_cutoff(spark, small_dir):
    expected = create_duckdb(small_dir).execute(f"""{fraud_sql.HITS}
        SELECT DISTINCT card_num, card_num IN (
            SELECT card_num FROM rule_3 WHERE trans_date::DATE - DATE '2024-02-22' BETWEEN 0 AND 6
        )
        FROM facts WHERE card_num IS NOT NULL AND trans_date < DATE '2024-02-22'
    """)
    labels_df = models.alert_propensities(spark, small_dir).drop("score")
    assert to_multiset(labels_df) == to_multiset(expected.fetchall())


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    cards = create_duckdb(medium_dir).execute("""
        SELECT card_num, count(*), ln(count(*)), avg(ln(1 + abs(amt))),
            avg((oper_type IS NOT DISTINCT FROM 'WITHDRAW')::INT), avg((hour(trans_date) < 6)::INT),
            avg((oper_result IS NOT DISTINCT FROM 'REJECT')::INT)
        FROM fact_transactions WHERE card_num IS NOT NULL GROUP BY ALL
    """).fetchall()
    assignments = {
        row[:2]: row.segment
        for row in models.card_segments(spark, medium_dir).collect()
    }
    assert assignments.keys() == {card[:2] for card in cards}
    assert set(assignments.values()) == set(range(5))

    labels = np.array([assignments[card[:2]] for card in cards])
    features = np.array([card[2:] for card in cards])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[labels]) ** 2).sum() <= 0.55 * (features**2).sum()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


def test_cards_with_identical_features_share_a_segment(spark, tmp_path):
    rows = [
        make_transaction("1", parse_time("02-01"), card_num=card)
        for card in ("a", "b", None)
    ]
    segments_df = models.card_segments(
        spark, write_tables(tmp_path, fact_transactions=rows)
    )
    assert to_multiset(segments_df) == to_multiset([("a", 1, 0), ("b", 1, 0)])


def test_empty_input_returns_no_segments(spark, tmp_path):
    assert models.card_segments(spark, write_tables(tmp_path)).isEmpty()


def test_anomaly_scores_are_relative_to_each_card_profile(spark, tmp_path):
    rng, rows = Random(0), []
    profiles = {"modest": (12, 20, "north"), "lavish": (3, 9000, "south")}
    for card, (hour, base_amount, terminal) in profiles.items():
        for day in range(40):
            event_time = parse_time("01-01") + timedelta(day, hours=hour)
            amount = base_amount + rng.randrange(base_amount)
            rows.append(
                make_transaction(
                    "usual", event_time, amount, card_num=card, terminal=terminal
                )
            )
        rows.append(
            make_transaction(
                card, parse_time("02-20 03:00"), 12000, card_num=card, terminal="south"
            )
        )
    terminals = [
        version(terminal_id=name, terminal_city=name) for name in ("north", "south")
    ]
    data_dir = write_tables(
        tmp_path, fact_transactions=rows, dim_terminals_hist=terminals
    )

    (flagged,) = models.anomaly_scores(spark, data_dir).where("is_anomaly").collect()
    assert flagged.trans_id == "modest"

    log_amounts = np.log([float(row["amt"]) + 1 for row in rows])
    mean, second_moment = (
        ((log_amounts[:40] ** power).sum() + PRIOR_ROWS * (log_amounts**power).mean())
        / (40 + PRIOR_ROWS)
        for power in (1, 2)
    )
    assert flagged.amount_z == pytest.approx(
        (log_amounts[40] - mean) / sqrt(second_moment - mean**2)
    )
    assert flagged.city_surprise == pytest.approx(
        -log(PRIOR_ROWS * 42 / 82 / (40 + PRIOR_ROWS))
    )


def test_new_batch_is_scored_with_saved_model(spark, tmp_path):
    training_rows = [
        make_transaction("usual", parse_time("01-01 12:00") + timedelta(n), 20 + n)
        for n in range(40)
    ]
    tables = Tables.in_folder(
        spark, write_tables(tmp_path / "tables", fact_transactions=training_rows)
    )
    anomalies.fit(tables.transactions, tables.terminals, str(tmp_path / "model"))
    batch_rows = [make_transaction("spree", parse_time("03-01 03:00"), 12000)] * 50
    batch_rows += [
        make_transaction("calm", parse_time("03-01 12:00"), 30, card_num=c)
        for c in ("card", "new", None)
    ]
    batch_df = make_df(spark, TRANSACTION_FEED, batch_rows)
    scored_df = anomalies.score(batch_df, tables.terminals, str(tmp_path / "model"))
    assert to_multiset(scored_df.select("trans_id", "is_anomaly")) == {
        ("spree", True): 50,
        ("calm", False): 3,
    }


def test_anomaly_scores_rank_confirmed_fraud_higher(spark, medium_dir):
    confirmed_fraud = create_duckdb(medium_dir).sql("""
        SELECT trans_id FROM fraud_labels GROUP BY ALL HAVING arg_max(verdict, label_id) = 'FRAUD'
    """)
    scored_pdf = (
        models.anomaly_scores(spark, medium_dir).select("trans_id", "score").toPandas()
    )
    assert (
        area_under_curve(
            scored_pdf.score, scored_pdf.trans_id.isin(confirmed_fraud.df().trans_id)
        )
        >= 0.7
    )
