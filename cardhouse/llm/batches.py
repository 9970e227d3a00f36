"""Views of an Arrow batch of texts as flat numpy arrays of bytes and words.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 19

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "parquet.hadoop.vectored.io.enabled": "false",
}
SMALL_SCAN_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "128"}

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def configure_small_batches(df: DataFrame) -> DataFrame:
    """Set ``SMALL_BATCH_CONF`` and ``SMALL_SCAN_BATCH_CONF`` as session defaults and return ``df``.

    By default an Arrow batch sent to Python grows to 64 MB, and each task holds several copies
    off-heap. A scan decodes 4,096 texts into one array regardless of their length, and a vectored
    read loads all texts of a row group into one buffer. Both make the heap grow far beyond what
    is in use.
    """
    conf = df.sparkSession.conf
    for key, value in (SMALL_BATCH_CONF | SMALL_SCAN_BATCH_CONF).items():
        if (
            conf.get(key, None) is None
            and conf.get(f"spark.hadoop.{key}", None) is None
        ):
            conf.set(key, value)
    return df


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` bytes each, to bound a task's working memory."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    chunk_starts = np.flatnonzero(np.diff(ends // chunk_bytes, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)]))


def map_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func``, which returns one value per text, in chunks. Nulls are treated as empty."""
    return pa.concat_arrays(
        [func(texts[rows].fill_null("")) for rows in iter_chunk_slices(texts)]
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment. The segments must cover all values; an empty segment sums to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_B)
    return values ^ (values >> 31)


class WordIndex:
    """Word boundaries for a chunk of texts, with words indexed consecutively across the chunk.

    Attributes:
        data: The bytes of the texts, each followed by a space.
        text_offsets: The byte offsets of the texts in ``data``.
        starts, ends: The byte range of each word in ``data``.
        offsets: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.data, self.text_offsets = get_utf8_buffers(padded)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word and text index of every ``length``-word window within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        sizes = self.ends - self.starts
        blocks = (sizes + 7) >> 3
        remaining = np.repeat(sizes, blocks) - 8 * concat_ranges(
            np.zeros_like(blocks), blocks
        )
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        unused_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        values = uint64_view[np.repeat(self.ends, blocks) - remaining] << unused_bits
        block_hashes = mix64(
            mix64(values) + remaining.astype(np.uint64) * np.uint64(_GOLDEN)
        )
        return sum_segments(block_hashes, lengths_to_offsets(blocks), np.uint64)


class PhraseHasher:
    """Computes a position-independent 64-bit rolling hash of any word n-gram in constant time."""

    def __init__(self, words: WordIndex):
        self._words = words
        num_words = len(words.starts)
        powers = np.cumprod(np.full(num_words, _GOLDEN, np.uint64))
        self._inverses = np.cumprod(
            np.full(num_words, pow(_GOLDEN, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(words.hashes() * powers))
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the n-grams with the given start word indices and lengths."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )

    def repeated_words(self, length: int) -> np.ndarray:
        """Count, per text, the words covered by ``length``-grams that repeat within that text."""
        starts, text_ids = self._words.windows(length)
        codes = pa.array(
            self.of(starts, length) + text_ids.astype(np.uint64)
        ).dictionary_encode()
        codes = codes.indices.to_numpy()
        repeated_starts = starts[np.bincount(codes)[codes] > 1]
        covered = np.zeros(len(self._words.starts), bool)
        for offset in range(length):
            covered[repeated_starts + offset] = True
        return sum_segments(covered, self._words.offsets)
