"""Score document quality with a Bradley-Terry model and apply a corpus-quantile cutoff.

A document's strength is a linear function of its full-text features, and it is preferred to another
with probability sigmoid(difference of strengths). The weights minimise this logistic loss over
pairs of positive and negative examples. Pairwise training only determines a ranking, so the
acceptance cutoff is chosen afterwards, at a quantile of the strengths of all documents.

Labels are rows of ``doc_id`` and ``quality`` (0 or 1). Other values, null ids and ids with
conflicting labels are ignored. Null text is scored as an empty string.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.batches import (
    PhraseHasher,
    WordIndex,
    configure_small_batches,
    map_chunks,
    sum_segments,
)
from cardhouse.llm.logistic import fit_logistic
from cardhouse.runtime import materialize

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_REPEAT_LENGTHS = (1, 3, 8)
_LONG_WORD_BYTES = 25
_NUM_FEATURES = len(_BYTE_CLASSES) + len(_REPEAT_LENGTHS) + 3
_PENALTY = 1e-4
_BINS_PER_UNIT = 256


@dataclass(frozen=True)
class RankerConfig:
    """Training and cutoff settings for the quality ranker.

    Attributes:
        max_training_rows: Maximum number of labelled documents to train on, half per class,
            sampled by id hash. Scores and the quantile are computed over all documents.
        pairs_per_row: Number of preference pairs sampled per training document.
        reject_quantile: Fraction of the corpus to reject, as closely as ties allow. Defaults to
            the fraction that misclassifies the fewest labelled documents.
        pass_score: Score assigned to a document exactly at the cutoff.
    """

    max_training_rows: int = 40_000
    pairs_per_row: int = 4
    reject_quantile: float | None = None
    pass_score: float = 0.3


def score_documents(
    docs: DataFrame, labels: DataFrame, config: RankerConfig = RankerConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id``, a ``score`` from 0 to 1 and an ``accepted`` flag.

    If either label class is missing, no ranking can be learned: all documents tie and are accepted.
    """
    _, strengths, cutoff = _calibrate(docs, labels, config)
    score = _strength_to_score(F.col("strength"), cutoff, config)
    return strengths.select(
        "doc_id", score.alias("score"), (score >= config.pass_score).alias("accepted")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: RankerConfig = RankerConfig()
) -> DataFrame:
    """Keep the documents that ``score_documents`` accepts, rescoring text to avoid shuffling it."""
    weights, _, cutoff = _calibrate(docs, labels, config)
    return docs.filter(
        _strength_to_score(_predict_strength(weights), cutoff, config)
        >= config.pass_score
    )


def _calibrate(
    docs: DataFrame, labels: DataFrame, config: RankerConfig
) -> tuple[np.ndarray, DataFrame, float]:
    """Fit the ranker and return its weights, each document's ``strength`` and the cutoff."""
    labels = materialize(
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    positives, negatives = _sample_training_features(
        configure_small_batches(docs), labels, config.max_training_rows
    )
    weights = fit_bradley_terry(
        *_sample_preference_pairs(positives, negatives, config.pairs_per_row)
    )
    strengths = materialize(
        docs.select("doc_id", _predict_strength(weights).alias("strength"))
    )
    if not weights.any():
        return weights, strengths, -1.0
    return (
        weights,
        strengths,
        _compute_cutoff(strengths.join(labels, "doc_id", "left"), config),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of byte-class, repetition and length features in [0, 1] for each text."""
    words = WordIndex(texts)
    hasher = PhraseHasher(words)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    n_bytes = np.diff(words.text_offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bin_ids = np.repeat(
        np.arange(len(texts)) * n_classes, n_bytes
    ) + byte_to_class.take(words.data)
    class_counts = np.bincount(bin_ids, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )[:, :-1]
    word_lengths = words.ends - words.starts
    word_stats = [
        *(hasher.repeated_words(length) for length in _REPEAT_LENGTHS),
        sum_segments(word_lengths == 1, words.offsets),
        sum_segments(word_lengths >= _LONG_WORD_BYTES, words.offsets),
    ]
    return np.column_stack(
        (
            np.sqrt(class_counts / n_bytes[:, None]),
            np.column_stack(word_stats) / np.maximum(words.counts, 1)[:, None],
            np.tanh(np.log1p(words.counts) / 10),
        )
    )


def _sample_training_features(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature matrices for bounded samples of positive and negative documents."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: pa.array(list(extract_text_features(chunk))), texts
        )

    id_hash = F.xxhash64("doc_id")
    max_per_class = max_rows // 2
    positives, negatives = (
        labels.filter(labels.quality == n).orderBy(id_hash).limit(max_per_class)
        for n in (1, 0)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(positives.union(negatives)), "doc_id")
        .select(
            "doc_id",
            "quality",
            F.arrow_udf(extract_features, "array<double>")("text").alias("row"),
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("row").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        rows["row"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    )
    is_positive = rows["quality"].to_numpy() == 1
    return features[is_positive], features[~is_positive]


def _sample_preference_pairs(
    positives: np.ndarray, negatives: np.ndarray, pairs_per_row: int
) -> tuple[np.ndarray, np.ndarray]:
    if not (len(positives) and len(negatives)):
        return positives[:0], negatives[:0]
    rng = np.random.default_rng(0)
    n_pairs = pairs_per_row * (len(positives) + len(negatives))
    return rng.choice(positives, n_pairs), rng.choice(negatives, n_pairs)


def fit_bradley_terry(winners: np.ndarray, losers: np.ndarray) -> np.ndarray:
    """Fit Bradley-Terry weights by logistic regression on winner-minus-loser features."""
    targets = np.ones(len(winners))
    return fit_logistic(
        winners - losers, targets, targets / max(len(targets), 1), _PENALTY
    )


def _predict_strength(weights: np.ndarray) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: pa.array((extract_text_features(chunk) * weights).sum(1)),
            texts,
        )

    return F.arrow_udf(predict, "double")("text")


def _compute_cutoff(strengths: DataFrame, config: RankerConfig) -> float:
    """Estimate the strength at the reject quantile from a histogram of all documents.

    Features and regularised weights are bounded, which limits the number of bins collected.
    """
    histogram = strengths.groupBy(F.floor(F.col("strength") * _BINS_PER_UNIT)).agg(
        F.count("*"),
        F.count_if(F.col("quality") == 1),
        F.count_if(F.col("quality") == 0),
    )
    bins, *counts = np.array(sorted(histogram.collect())).T
    centres = (bins + 0.5) / _BINS_PER_UNIT
    cutoffs = np.concatenate(
        ([centres[0] - 1], (centres[:-1] + centres[1:]) / 2, [centres[-1] + 1])
    )
    cum_total, cum_positives, cum_negatives = np.cumsum(
        np.pad(counts, ((0, 0), (1, 0))), axis=1
    )
    quantiles = cum_total / cum_total[-1]
    target_quantile = config.reject_quantile
    if target_quantile is None:
        net_errors = cum_positives - cum_negatives
        best_indices = np.flatnonzero(net_errors == net_errors.min())
        midpoint = (cutoffs[best_indices[0]] + cutoffs[best_indices[-1]]) / 2
        target_quantile = quantiles[
            best_indices[np.abs(cutoffs[best_indices] - midpoint).argmin()]
        ]
    return float(cutoffs[np.abs(quantiles - target_quantile).argmin()])


def _strength_to_score(strength: Column, cutoff: float, config: RankerConfig) -> Column:
    odds_at_cutoff = config.pass_score / (1 - config.pass_score)
    return 1 / (1 + F.exp(cutoff - math.log(odds_at_cutoff) - strength))
