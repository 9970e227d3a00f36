"""Split documents into passages so that identical word windows get the same anchor.

A window's anchor is its minimizer, the smallest hash of the short n-grams in it, so it depends only
on the window's own words. Consecutive windows anchored at the same n-gram form a passage, and each
window belongs to exactly one. Sharding passages by anchor therefore co-locates all occurrences of
a window across the corpus.

A passage row holds its document's key, the index of its ``first`` word, its ``length`` in words,
its ``anchor`` and a ``digest`` of its words. It does not include the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.llm.batches import (
    PhraseHasher,
    WordIndex,
    iter_chunk_slices,
    concat_ranges,
)
from cardhouse.llm.row_keys import ROW_KEY
from cardhouse.operators.joins import lookup_join, with_salt
from cardhouse.runtime import materialize, materialize_and_release

PASSAGE_KEY = ["anchor", "digest"]

_SCHEMA = (
    "id_hash long, text_hash long, first int, length int, anchor long, digest long"
)


def find_candidate_passages(
    texts: DataFrame, window: int, max_per_anchor: int
) -> DataFrame:
    """Return the passages whose anchor occurs more than once; no others can contain a duplicate.

    If an anchor has more than ``max_per_anchor`` distinct passages, as happens with boilerplate,
    they are split into individual windows, each anchored by the hash of all its words.

    Args:
        texts: Documents with the row key and ``text`` columns.
    """
    passages = _keep_shared_anchor_passages(
        texts.mapInArrow(partial(_split_at_anchors, window), _SCHEMA)
    )
    distinct_counts = passages.select(*PASSAGE_KEY).distinct().groupBy("anchor").count()
    hot_anchors = materialize(
        distinct_counts.filter(F.col("count") > max_per_anchor).select("anchor")
    )
    if hot_anchors.isEmpty():
        return passages
    join_hot_anchors = partial(
        lookup_join, passages, hot_anchors, ["anchor"], by=[*ROW_KEY, "first"]
    )
    texts_to_split = with_parts(
        texts, join_hot_anchors(how="left_semi").drop(*PASSAGE_KEY)
    )
    windows = _keep_shared_anchor_passages(
        texts_to_split.mapInArrow(partial(_split_into_windows, window), _SCHEMA)
    )
    return join_hot_anchors(how="left_anti").unionByName(windows)


def with_parts(texts: DataFrame, parts: DataFrame, how: str = "inner") -> DataFrame:
    """Join each document to the array of its ``parts``, which has at most one entry per word.

    The shuffle hash join holds only the arrays in memory; the texts are streamed without sorting.
    """
    part = F.struct(*(name for name in parts.columns if name not in ROW_KEY))
    parts_by_doc = parts.groupBy(*ROW_KEY).agg(F.collect_set(part).alias("parts"))
    return texts.join(parts_by_doc.hint("shuffle_hash"), ROW_KEY, how)


def locate_parts(
    chunk: pa.RecordBatch, words: WordIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, chunk-level start word and length of each of a chunk's ``parts``."""
    parts = chunk["parts"].flatten()
    counts = pc.list_value_length(chunk["parts"]).fill_null(0).to_numpy()
    row_idx = np.repeat(np.arange(len(chunk)), counts)
    starts = words.offsets[row_idx] + parts.field("first").to_numpy()
    return row_idx, starts, parts.field("length").to_numpy()


def iter_tokenized_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, WordIndex]]:
    """Yield small chunks of rows, each with a word index of its ``text`` column."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"]):
            yield batch[rows], WordIndex(batch["text"][rows])


def _keep_shared_anchor_passages(passages: DataFrame) -> DataFrame:
    """Materialize passages that share an anchor, and release the storage of the many others."""

    def filter_shared() -> DataFrame:
        salted = with_salt(materialize(passages), [*ROW_KEY, "first"])
        counts = salted.groupBy("anchor", "salt").count()
        totals = counts.withColumn(
            "total", F.sum("count").over(Window.partitionBy("anchor"))
        )
        shared_anchors = totals.filter("total > 1").hint("shuffle_hash")
        return salted.join(shared_anchors, ["anchor", "salt"], "left_semi").drop("salt")

    return materialize_and_release(passages.sparkSession, filter_shared)


def _split_at_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_size = (window + 2) // 3
    for chunk, words in iter_tokenized_chunks(batches):
        starts, row_idx = words.windows(window)
        if not len(starts):
            continue
        hasher = PhraseHasher(words)
        ngram_hashes = hasher.of(
            np.arange(len(words.starts) - ngram_size + 1), ngram_size
        )
        anchor_positions = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[
            starts
        ]
        run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        lengths = np.diff(run_starts, append=len(starts)) + window - 1
        keys = ngram_hashes[anchor_positions[run_starts]], hasher.of(
            starts[run_starts], lengths
        )
        yield _build_passage_batch(
            chunk, words, row_idx[run_starts], starts[run_starts], lengths, *keys
        )


def _split_into_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, words in iter_tokenized_chunks(batches):
        row_idx, starts, lengths = locate_parts(chunk, words)
        window_counts = lengths - window + 1
        row_idx = np.repeat(row_idx, window_counts)
        starts = concat_ranges(starts, window_counts)
        hashes = PhraseHasher(words).of(starts, window)
        lengths = np.full_like(starts, window)
        yield _build_passage_batch(
            chunk, words, row_idx, starts, lengths, hashes, hashes
        )


def _build_passage_batch(
    chunk: pa.RecordBatch,
    words: WordIndex,
    row_idx: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    anchors: np.ndarray,
    digests: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{name: chunk[name].take(row_idx) for name in ROW_KEY},
            "first": (starts - words.offsets[row_idx]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors.view(np.int64),
            "digest": digests.view(np.int64),
        }
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` values."""
    indices = np.arange(len(values), dtype=np.int32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return indices
