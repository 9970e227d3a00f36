import numpy as np
import pytest

from cardhouse.llm import queries
from cardhouse.llm.logistic import sigmoid
from cardhouse.llm.quality_ranker import (
    RankerConfig,
    drop_low_quality,
    fit_bradley_terry,
    score_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_rows,
    create_documents_df,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Make every fourth document low quality, label the first 60 and add edge-case labels."""
    texts = [generate_text(n, 60 + n) for n in range(100)]
    texts[::4] = [
        generate_text(n, 8).upper().replace(" ", "!! ") * 9 for n in range(0, 100, 4)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(0, 200_000)]))
    labels = [(n, int(n % 4 > 0)) for n in range(60)]
    labels += [(1, 1), (2, 0), (70, None), (71, 5), (None, 1), (999, 0)]
    rows += [rows[1], (None, texts[5])]
    return create_documents_df(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    a, b = rng.normal(size=(2, 20_000, 3))
    a_wins = (rng.random(len(a)) < sigmoid((a - b) @ true_weights))[:, None]
    fitted_weights = fit_bradley_terry(np.where(a_wins, a, b), np.where(a_wins, b, a))
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_classifies_unlabelled_documents_and_filters_consistently(corpus):
    docs, labels = corpus
    config = RankerConfig(max_training_rows=20)
    scored = score_documents(docs, labels, config).collect()
    assert len(scored) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= 0.3) for row in scored
    )
    by_id = {row.doc_id: row for row in scored}
    assert [by_id[n].accepted for n in range(100)] == [n % 4 > 0 for n in range(100)]
    assert by_id[100].score == by_id[101].score and by_id[None].score == by_id[5].score
    filtered_df = drop_low_quality(docs, labels, config)
    assert filtered_df.columns == docs.columns
    assert to_sorted_rows(filtered_df.select("doc_id")) == to_sorted_rows(
        (row.doc_id,) for row in scored if row.accepted
    )


def test_rejection_rate_matches_configured_quantile(corpus):
    scored = score_documents(*corpus, RankerConfig(reject_quantile=0.6)).collect()
    assert np.mean([not row.accepted for row in scored]) == pytest.approx(0.6, abs=0.03)


def test_accepts_all_documents_without_preference_pairs(corpus):
    docs, labels = corpus
    assert (
        score_documents(docs, labels.filter("quality = 1"))
        .filter("NOT accepted")
        .isEmpty()
    )
    assert score_documents(docs.limit(0), labels.limit(0)).isEmpty()


def test_held_out_accuracy(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    held_out_df = queries.quality_scores(spark, medium_dir).filter("held_out")
    rows = held_out_df.join(labels, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.97
