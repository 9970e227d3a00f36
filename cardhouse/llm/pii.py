"""Detect and redact PII using weak supervision, without any labelled text.

1. Each candidate span is encoded as a profile: its kind, shape features and ``pii_labelers`` votes.
2. Spark counts profiles across the corpus. There are at most ``prod(PROFILE_SIZES)`` distinct ones.
3. Expectation-maximisation estimates each labeler's reliability from labeler agreement, and from
   that the probability that each profile is PII.
4. A logistic classifier is trained on those soft labels and applied to every span.

Base spans pass deterministic validation and are always treated as PII, whatever the prediction.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cardhouse.llm.batches import configure_small_batches, map_chunks
from cardhouse.llm.logistic import fit_logistic, sigmoid
from cardhouse.llm.pii_labelers import KINDS, LABELERS, Candidate, find_candidates
from cardhouse.runtime import materialize

# Cardinality of each profile feature: kind, length, digit ratio, quoting, labeler votes.
PROFILE_SIZES = (len(KINDS), 4, 3, 2, *[3] * len(LABELERS))

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_SPANS_TYPE = pa.list_(
    pa.struct({**_SPAN_FIELDS, "base": pa.bool_(), "profile": pa.int64()})
)
_EM_STEPS = 200
# Priors for labeler reliability and the PII rate, and their weight as a pseudo-count of spans.
_PRIOR_RELIABILITY = 0.85
_PRIOR_PERSONAL = 0.3
_PRIOR_SPANS = 20
_PENALTY = 0.01


@dataclass(frozen=True)
class SpanModel:
    """Labeler ``reliabilities`` keyed by name, and the span classifier's ``weights``."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def is_personal(self, profiles: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the profiles classified as PII."""
        return _one_hot_encode(profiles) @ self.weights > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id`` and its PII ``spans``, sorted by start and kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``base``
    flag. Null or empty text has no spans. Duplicate rows each count towards training and get the
    same spans.
    """
    candidates = materialize(
        configure_small_batches(docs).select(
            "doc_id", _detect_candidate_spans().alias("spans")
        )
    )
    profiles, counts = _count_profiles(candidates)
    pii_profiles = profiles[
        train_span_model(profiles, counts).is_personal(profiles)
    ].tolist()
    spans = F.filter(
        "spans", lambda span: span["base"] | span["profile"].isin(pii_profiles)
    )
    return candidates.select(
        "doc_id",
        F.transform(spans, lambda span: span.dropFields("profile")).alias("spans"),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder like ``[EMAIL]``.

    Overlapping spans merge into one placeholder with the first span's kind. Null text stays null.
    Text is scanned once for training and once for redaction, and is never shuffled. The Python UDF
    returns only the texts it modifies.
    """
    candidates = configure_small_batches(docs).select(
        _detect_candidate_spans().alias("spans")
    )
    model = train_span_model(*_count_profiles(candidates))

    def redact_chunk(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [_redact(text, model) for text in chunk.to_pylist()], pa.string()
        )

    def redact(texts: pa.Array) -> pa.Array:
        return map_chunks(redact_chunk, texts)

    text = F.make_valid_utf8("text")
    return docs.withColumn(
        "text", F.coalesce(F.arrow_udf(redact, "string")(text), text)
    )


def _redact(text: str, model: SpanModel) -> str | None:
    """Return the redacted text, or None if no PII is detected."""
    if not (spans := find_candidates(text)):
        return None
    parts, cursor = [], 0
    for span, is_pii in zip(
        spans, model.is_personal(np.array([*map(profile_of, spans)]))
    ):
        if span.base or is_pii:
            if span.start >= cursor:
                parts += text[cursor : span.start], f"[{span.kind.upper()}]"
            cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:] if parts else None


def profile_of(span: Candidate) -> int:
    """Encode a span's features and labeler votes as a single integer."""
    digit_ratio = sum(map(str.isdigit, span.value)) / len(span.value)
    features = (
        KINDS.index(span.kind),
        min(len(span.value) // 12, 3),
        (digit_ratio > 0) + (digit_ratio > 0.6),
        int(span.before.rstrip().endswith(("'", '"', "=", ":"))),
        *(labeler(span) + 1 for labeler in LABELERS),
    )
    return int(np.ravel_multi_index(features, PROFILE_SIZES))


def _detect_candidate_spans() -> Column:
    def detect_spans(texts: pa.Array) -> pa.Array:
        candidates = (find_candidates(text.as_py() or "") for text in texts)
        rows = [
            [(*span[:4], profile_of(span)) for span in spans] for spans in candidates
        ]
        return pa.array(rows, _SPANS_TYPE)

    return F.arrow_udf(detect_spans, from_arrow_type(_SPANS_TYPE))(
        F.make_valid_utf8("text")
    )


def _count_profiles(candidates: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    # Use explode_outer: with explode, Spark adds an empty-array filter that rescans every text.
    spans = candidates.select(
        F.explode_outer("spans.profile").alias("profile")
    ).dropna()
    table = np.array(
        sorted(spans.groupBy("profile").count().collect()), np.int64
    ).reshape(-1, 2)
    return table[:, 0], table[:, 1]


def train_span_model(profiles: np.ndarray, counts: np.ndarray) -> SpanModel:
    """Fit the label model and then the classifier from per-profile span counts."""
    kinds, *features = np.unravel_index(profiles, PROFILE_SIZES)
    votes = np.column_stack(features[-len(LABELERS) :]) - 1
    reliabilities, soft_labels = estimate_reliabilities(votes, kinds, counts)
    weights = fit_logistic(_one_hot_encode(profiles), soft_labels, counts, _PENALTY)
    names = (labeler.__name__ for labeler in LABELERS)
    return SpanModel(dict(zip(names, reliabilities.tolist())), weights)


def estimate_reliabilities(
    votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the PII probability of each row of votes using EM.

    Assumes labelers make independent errors and are no worse than chance. Each kind has its own
    PII rate. A span with no positive votes is treated as non-PII.
    """
    has_pii_vote = (votes > 0).any(axis=1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    pii_rates = np.full(len(KINDS), _PRIOR_PERSONAL)
    kind_mask = kinds[:, None] == np.arange(len(KINDS))
    for _ in range(_EM_STEPS):
        posteriors = has_pii_vote * sigmoid(
            _log_odds(pii_rates)[kinds] + votes @ _log_odds(reliabilities)
        )
        pii_counts = counts * posteriors
        n_correct = pii_counts @ (votes > 0) + (counts - pii_counts) @ (votes < 0)
        reliabilities = np.maximum(
            _smooth_rate(n_correct, counts @ (votes != 0), _PRIOR_RELIABILITY), 0.5
        )
        pii_rates = _smooth_rate(
            pii_counts @ kind_mask, counts @ kind_mask, _PRIOR_PERSONAL
        )
    return reliabilities, posteriors


def _smooth_rate(successes: np.ndarray, trials: np.ndarray, prior: float) -> np.ndarray:
    return (successes + _PRIOR_SPANS * prior) / (trials + _PRIOR_SPANS)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _one_hot_encode(profiles: np.ndarray) -> np.ndarray:
    """Decode profiles into their categorical features and one-hot encode each feature."""
    features = np.unravel_index(profiles, PROFILE_SIZES)
    return np.hstack(
        [np.eye(size)[feature] for feature, size in zip(features, PROFILE_SIZES)]
    )
