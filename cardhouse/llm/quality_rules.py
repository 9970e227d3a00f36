"""Reject short, repetitive and incompressible documents in a single pass without a shuffle.

The compression ratio of prose depends mainly on its length. A much lower ratio indicates repetitive
text; a much higher one indicates noise such as encoded data. The ratio is computed for the whole
document and for fixed-size chunks, which catch low-quality sections that the average would mask.
"""

from bisect import bisect_right
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.batches import (
    PhraseHasher,
    WordIndex,
    configure_small_batches,
    map_chunks,
    sum_segments,
)

# Expected compression ratio (compressed / raw size) of prose: (min bytes, min ratio, max ratio).
PROSE_BANDS = (
    (0, 0.45, float("inf")),
    (128, 0.40, 1.10),
    (256, 0.35, 0.95),
    (512, 0.30, 0.82),
    (1_024, 0.26, 0.75),
    (2_048, 0.22, 0.71),
    (4_096, 0.19, 0.68),
    (16_384, 0.15, 0.64),
    (65_536, 0.12, 0.60),
)
SYMBOLS = b"#*$%&|<>"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RATIO_FIELDS = (
    "ratio",
    "min_ratio",
    "max_ratio",
    "repetitive_chunks",
    "incompressible_chunks",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality rules.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words in repeated trigrams.
        bands: Allowed compression ratios by length, in the format of ``PROSE_BANDS``.
        level: The zstandard compression level the bands are calibrated for.
        chunk_bytes: Chunk size in bytes. The last chunk is aligned to the end of the text and may
            overlap the previous one.
        max_odd_chunks: Maximum fraction of chunks with a ratio outside the band for their size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1_024
    max_odd_chunks: float = 0.3

    def band(self, n_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum compression ratio allowed for a text of this size."""
        return self.bands[bisect_right(self.bands, n_bytes, key=itemgetter(0)) - 1][1:]


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return one row per document with its metrics, a ``kept`` flag and any rejection ``reason``.

    Words are split on ASCII whitespace. The metrics are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``SYMBOLS``);
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words in trigrams that occur more than once in the text;
    - the compression ``ratio`` and its allowed range, ``min_ratio`` to ``max_ratio``;
    - the fractions of ``repetitive_chunks`` and ``incompressible_chunks``.

    ``base_failed`` is true if the word-count rules alone reject the document. Null or empty text
    has zero counts and a ratio of 1, and is rejected as too short. Rows are evaluated
    independently, including duplicates.
    """

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        return map_chunks(lambda chunk: _compute_metrics(chunk, thresholds), texts)

    fields = [
        *(f"{name} long" for name in _COUNTS),
        *(f"{name} double" for name in _RATIO_FIELDS),
    ]
    metrics = F.arrow_udf(compute_batch_metrics, ", ".join(fields))("text")
    too_short = F.col("n_words") < thresholds.min_words
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    outlier_fraction = F.col("repetitive_chunks") + F.col("incompressible_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(too_repetitive, "repeated_phrases")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(outlier_fraction > thresholds.max_odd_chunks, "odd_chunks")
    )
    return (
        configure_small_batches(docs)
        .select("doc_id", metrics.alias("measures"))
        .select("doc_id", "measures.*")
        .withColumns(
            {
                "base_failed": too_short | too_repetitive,
                "kept": reason.isNull(),
                "reason": reason,
            }
        )
    )


def _compute_metrics(texts: pa.Array, thresholds: QualityThresholds) -> pa.StructArray:
    words = WordIndex(texts)
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    n_whitespace = pc.binary_length(texts).to_numpy() - sum_segments(
        words.ends - words.starts, words.offsets
    )
    counts = (
        words.counts,
        pc.utf8_length(texts).to_numpy() - n_whitespace,
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        PhraseHasher(words).repeated_words(3),
    )
    compressor = zstandard.ZstdCompressor(level=thresholds.level)
    ratios = np.array(
        [
            _compute_compression_metrics(text, compressor, thresholds)
            for text in raw_texts
        ]
    ).T
    return pa.StructArray.from_arrays(
        [*map(pa.array, (*counts, *ratios))], _COUNTS + _RATIO_FIELDS
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _compute_compression_metrics(
    text: bytes, compressor: zstandard.ZstdCompressor, thresholds: QualityThresholds
) -> tuple[float, ...]:
    size = thresholds.chunk_bytes
    ratio = len(compressor.compress(text)) / len(text) if text else 1.0
    if len(text) <= size:
        return ratio, *thresholds.band(len(text)), 0.0, 0.0
    starts = [*range(0, len(text) - size, size), len(text) - size]
    chunk_ratios = [
        len(compressor.compress(text[start : start + size])) / size for start in starts
    ]
    low, high = thresholds.band(size)
    n_below = sum(r < low for r in chunk_ratios)
    n_above = sum(r > high for r in chunk_ratios)
    return (
        ratio,
        *thresholds.band(len(text)),
        n_below / len(chunk_ratios),
        n_above / len(chunk_ratios),
    )
