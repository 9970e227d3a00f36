"""Remove long word sequences that occur more than once in a corpus, using sharded FM-indexes.

Each shard is indexed and queried by backward search to compute the matching statistics: for every
word, the longest sequence starting there that also occurs elsewhere. Matches of at least ``window``
words are reported and removed from their documents.

Searching every shard for every document would be quadratic, so shards are partitioned by content
(see ``passages``) and each passage is sent only to the shard that can contain its matches.
Identical passages are aggregated into one row with a count, so heavy duplication causes no skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.batches import (
    WordIndex,
    configure_small_batches,
    lengths_to_offsets,
    sum_segments,
)
from cardhouse.llm.fm_index import FMIndex
from cardhouse.llm.passages import (
    PASSAGE_KEY,
    locate_parts,
    find_candidate_passages,
    with_parts,
    iter_tokenized_chunks,
)
from cardhouse.llm.row_keys import ROW_KEY, row_key_columns
from cardhouse.operators.joins import salted_join

_PASSAGE_TEXT_SCHEMA = "anchor long, digest long, copies long, length int, text string"
_MATCH_SCHEMA = "anchor long, digest long, skip int, matched int"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text string"
)


def deduplicate_substrings(
    docs: DataFrame, window: int = 35, shard_words: int = 400_000
) -> DataFrame:
    """Remove duplicated word sequences from each document.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``text``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of a
    sequence of ``window`` words that also starts at another position, in the same row or any other.
    All occurrences are removed, including those in duplicate rows. ``removed`` lists the merged
    intervals as word indices, end exclusive. ``text`` is the input without the removed words and
    their trailing whitespace. Null text is treated as empty. IDs are only passed through, so they
    may be null or duplicated.

    Args:
        shard_words: Approximate number of words per index, which bounds a task's memory use.
    """
    # Both joins below read all of these columns, so Spark reuses a single shuffle of the texts.
    texts = configure_small_batches(docs).select(
        F.col("doc_id").cast("long"), "text", *row_key_columns()
    )
    passages = find_candidate_passages(texts, window, max(shard_words // window, 1))
    distinct_passages = passages.groupBy(*PASSAGE_KEY).agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*ROW_KEY, "first", "length")).alias("place"),
    )
    matches = (
        with_parts(texts, distinct_passages.select(*PASSAGE_KEY, "copies", "place.*"))
        .mapInArrow(_extract_passage_texts, _PASSAGE_TEXT_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_search_shards, window, shard_words), _MATCH_SCHEMA)
    )
    intervals = salted_join(
        passages, matches, PASSAGE_KEY, by=[*ROW_KEY, "first"]
    ).selectExpr(*ROW_KEY, "first + skip AS first", "matched AS length")
    return with_parts(texts, intervals, "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _extract_passage_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk, words in iter_tokenized_chunks(batches):
        _, starts, lengths = locate_parts(chunk, words)
        parts, raw_bytes = chunk["parts"].flatten(), words.data.tobytes()
        spans = zip(
            words.starts[starts].tolist(), words.ends[starts + lengths - 1].tolist()
        )
        yield pa.record_batch(
            {
                **{
                    name: parts.field(name)
                    for name in (*PASSAGE_KEY, "copies", "length")
                },
                "text": _to_string_array(
                    [raw_bytes[start:end] for start, end in spans]
                ),
            }
        )


def _search_shards(
    window: int, shard_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's maximal repeated sequences of at least ``window`` words."""
    for shard in _iter_shards(batches, shard_words):
        words = pc.ascii_split_whitespace(shard["text"]).flatten()
        symbols = words.dictionary_encode().indices.to_numpy() + 1
        offsets = lengths_to_offsets(shard["length"].to_numpy())
        # A passage always matches itself; that counts as a duplicate only if it has several copies.
        min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
        match_lengths = FMIndex(symbols, offsets).matching_statistics(
            symbols, offsets, min_occurrences
        )
        starts = np.flatnonzero(
            (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
        )
        passage_indices = np.searchsorted(offsets, starts, side="right") - 1
        yield pa.record_batch(
            {
                **{name: shard[name].take(passage_indices) for name in PASSAGE_KEY},
                "skip": (starts - offsets[passage_indices]).astype(np.int32),
                "matched": match_lengths[starts],
            }
        )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages already sorted by anchor into shards, keeping an anchor's rows together."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while True:
            anchors = buffer["anchor"].to_numpy()
            limit_index = np.searchsorted(
                np.cumsum(buffer["length"].to_numpy()), shard_words
            )
            if limit_index == len(anchors) or anchors[limit_index] == anchors[-1]:
                break
            end = np.searchsorted(anchors, anchors[limit_index], side="right")
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer is not None:
        yield buffer


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, words in iter_tokenized_chunks(batches):
        doc_indices, starts, ends = _merge_intervals(*locate_parts(chunk, words))
        span_offsets = np.searchsorted(doc_indices, np.arange(len(chunk) + 1))
        doc_starts = words.offsets[doc_indices]
        removed = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": sum_segments(ends - starts, span_offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), removed
                ),
                "text": _build_remaining_text(words, doc_indices, starts, ends),
            }
        )


def _merge_intervals(
    doc_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals per document into ``(doc_indices, starts, ends)``."""
    order = np.argsort(starts)
    doc_indices = doc_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(starts + lengths[order])
    is_new_interval = (starts > np.roll(max_ends, 1)) | (
        np.diff(doc_indices, prepend=-1) > 0
    )
    return (
        doc_indices[is_new_interval],
        starts[is_new_interval],
        max_ends[np.roll(is_new_interval, -1)],
    )


def _build_remaining_text(
    words: WordIndex, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    raw_bytes = words.data.tobytes()
    byte_offsets = np.append(words.starts, len(words.data))
    cursors = words.text_offsets[:-1].tolist()
    doc_ends = (words.text_offsets[1:] - 1).tolist()
    fragments: list[list[bytes]] = [[] for _ in cursors]
    for doc_index, start, end in zip(
        doc_indices.tolist(), byte_offsets[starts].tolist(), byte_offsets[ends].tolist()
    ):
        fragments[doc_index].append(raw_bytes[cursors[doc_index] : start])
        cursors[doc_index] = end
    return _to_string_array(
        [
            b"".join((*head, raw_bytes[start:stop]))
            for head, start, stop in zip(fragments, cursors, doc_ends)
        ]
    )


def _to_string_array(values: list[bytes]) -> pa.StringArray:
    return pa.array(values, pa.binary()).view(pa.string())
