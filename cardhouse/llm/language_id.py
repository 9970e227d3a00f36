"""Identify languages with multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates the n-gram counts of labelled texts in each task and shuffles only the sums.
The log-probabilities, one row per language and one column per hash bucket, are broadcast. A batch
of texts is scored as a sparse matrix: a flat array of bucket indices plus row offsets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.batches import (
    iter_chunk_slices,
    configure_small_batches,
    map_chunks,
    lengths_to_offsets,
    sum_segments,
    get_utf8_buffers,
)
from cardhouse.runtime import materialize

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_LANGUAGES_IN_MEMORY = 32


@dataclass(frozen=True)
class NgramHashing:
    """Hashes lower-cased character n-grams of lengths 1 to ``longest`` into ``2**bits`` buckets."""

    longest: int = 4
    bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket at every character and the text offsets.

        Each text is padded with a space on both sides. An n-gram that would run past the end is
        assigned to the extra bucket at index ``buckets``, which has zero weight.
        """
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        joined = str(get_utf8_buffers(padded)[0], "utf-8") + " " * self.longest
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        hashes = np.zeros(offsets[-1], np.uint32)
        for shift in range(self.longest):
            hashes = (
                hashes ^ (hashes >> 15) ^ code_points[shift:][: len(hashes)]
            ) * _HASH_MULTIPLIER
            buckets = (hashes >> (32 - self.bits)).astype(np.intp)
            for from_end in range(1, shift + 1):
                buckets[np.maximum(offsets[1:] - from_end, offsets[:-1])] = self.buckets
            yield buckets, offsets


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model: sorted ``languages``, each with a log prior and log-probabilities."""

    hashing: NgramHashing
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely ``language`` of each text and its posterior ``score``."""
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
            for buckets, offsets in self.hashing.sparse_rows(texts):
                for total, log_probs in zip(log_joint, self.log_probabilities):
                    total += sum_segments(log_probs.take(buckets), offsets, np.float64)
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            best_idx = np.where(has_letter, log_joint.argmax(axis=0), best_idx)
            scores = has_letter / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )


def train_language_model(
    examples: DataFrame, hashing: NgramHashing = NgramHashing(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on all rows with a non-null ``text`` and ``lang``, including duplicates.

    Raises:
        ValueError: If the model would have over ``MAX_MODEL_CELLS`` weights to broadcast.
    """
    bucket_counts = materialize(
        configure_small_batches(examples)
        .select(F.make_valid_utf8("text").alias("text"), "lang")
        .dropna()
        .mapInArrow(
            partial(_count_ngrams, hashing), "lang string, bucket long, count long"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    num_languages = bucket_counts.filter(F.col("bucket") == hashing.buckets).count()
    if num_languages * hashing.buckets > MAX_MODEL_CELLS:
        raise ValueError(
            f"{num_languages} languages are too many for {hashing.bits} hash bits."
        )
    table = bucket_counts.toArrow()
    languages = pc.unique(table["lang"]).sort()
    counts = np.zeros((len(languages), hashing.buckets + 1))
    language_idx = pc.index_in(table["lang"], languages).to_numpy()
    counts[language_idx, table["bucket"].to_numpy()] = table["count"].to_numpy()
    text_counts = counts[:, -1]
    smoothed = counts[:, :-1] + smoothing
    weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)
    weights = np.pad(weights, ((0, 0), (0, 1)))
    return LanguageModel(
        hashing, languages.to_pylist(), np.log(text_counts / text_counts.sum()), weights
    )


def _count_ngrams(
    hashing: NgramHashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language. The extra bucket holds the number of texts."""
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            if language not in counts_by_language:
                if len(counts_by_language) == _MAX_LANGUAGES_IN_MEMORY:
                    yield _build_count_batch(*counts_by_language.popitem())
                counts_by_language[language] = np.zeros(hashing.buckets + 1, np.int64)
            counts = counts_by_language[language]
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts[-1] += len(texts)
            for rows in iter_chunk_slices(texts):
                for buckets, _ in hashing.sparse_rows(texts[rows]):
                    counts[:-1] += np.bincount(buckets, minlength=len(counts))[:-1]
    for language, counts in counts_by_language.items():
        yield _build_count_batch(language, counts)


def _build_count_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts)
    return pa.record_batch(
        {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "count": counts[buckets],
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, predicted ``language`` and posterior ``score``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the first language in alphabetical order.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    build_model = partial(
        LanguageModel, model.hashing, model.languages, model.log_priors
    )

    def predict(texts: pa.Array) -> pa.Array:
        return map_chunks(build_model(broadcast_weights.value).predict, texts)

    prediction = F.arrow_udf(predict, "language string, score double")(
        F.make_valid_utf8("text")
    )
    return (
        configure_small_batches(docs)
        .select("doc_id", prediction.alias("guess"))
        .select("doc_id", "guess.*")
    )
