"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardhouse.llm.batches import (
    iter_chunk_slices,
    configure_small_batches,
    lengths_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 3 << 20
_CACHE_BYTES = 24 << 20
_WORDS_PER_RUN = 256

_SPACE, _LINE_FEED = b" \n"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Byte classes. All but the first are guaranteed not to be whitespace.
_UNSURE, _LETTER, _MARK, _OTHER = range(4)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's token IDs, so null or empty text yields one token.
    Only documents longer than ``capacity`` are split: the remainder comes first, then full pieces.
    ``ids`` holds little-endian unsigned 32-bit integers. Duplicate rows are each tokenized.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only the driver needs access to it.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return configure_small_batches(texts).mapInArrow(
        partial(_tokenize_and_split, tokenizer_broadcast, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _get_worker_encoder(tokenizer_broadcast: Broadcast) -> "Encoder":
    """Return the worker's encoder, stored in the broadcast value to reuse its cache across tasks."""
    if "encoder" not in tokenizer_broadcast.value:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each task has only one core.
        tokenizer_broadcast.value["encoder"] = Encoder(
            tokenizer_broadcast.value["definition"]
        )
    return tokenizer_broadcast.value["encoder"]


def _tokenize_and_split(
    tokenizer_broadcast: Broadcast,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            ids, offsets = _get_worker_encoder(tokenizer_broadcast).encode(
                batch["text"][row_slice]
            )
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (token_counts - (piece_counts - 1) * capacity)[
                doc_indices
            ] + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": _split_at_offsets(
                        ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )


class Encoder:
    """Tokenizer wrapper that caches token IDs per word when that cannot change the output.

    A plain byte-level tokenizer always starts a new token at a space or line feed before a
    non-whitespace character, after such a line feed, and at punctuation after a letter. Texts are
    split at those boundaries so that a frequent word is encoded only once. Other tokenizers encode
    each text in full.

    Args:
        cache_bytes: Maximum memory used by the cached words and their token IDs.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._kinds = _classify_bytes(self._tokenizer)
        self._cache_bytes = cache_bytes
        self._cache = pa.record_batch(
            dict.fromkeys(("word", "ids"), pa.array([], pa.binary()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._encode_whole(texts.fill_null("").to_pylist())
        data, text_offsets = get_utf8_buffers(texts)
        boundaries = self._cuts(data, text_offsets)
        words = _split_at_offsets(data, boundaries).dictionary_encode()
        ids, offsets = get_utf8_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        byte_classes = self._kinds[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = ((data == _SPACE) | (data == _LINE_FEED))[:-1] & (
            byte_classes[1:] != _UNSURE
        )
        is_boundary[text_offsets - 1] = False
        is_boundary[1:] |= is_boundary[:-1] & (data == _LINE_FEED)
        is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _MARK
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return each word's token IDs as bytes, encoding cache misses. Words must be distinct."""
        positions = pc.index_in(self._cache["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        cached_ids = self._cache["ids"].filter(positions.is_valid())
        new_ids = (
            self._learn(words.take(miss_indices))
            if len(miss_indices)
            else cached_ids[:0]
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _learn(self, words: pa.BinaryArray) -> pa.BinaryArray:
        new_entries = pa.record_batch({"word": words, "ids": self._encode_words(words)})
        self._cache = pa.concat_batches([self._cache, new_entries])
        while len(self._cache) and self._cache.nbytes > self._cache_bytes:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._cache = self._cache[: len(self._cache) * 7 // 8]
        return new_entries["ids"]

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words in concatenated runs for speed, then split the IDs by word byte offsets."""
        data, offsets = get_utf8_buffers(words)
        first_bytes = data[offsets[:-1]]
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        continues_run = (
            (np.diff(offsets) > 1)
            & (first_bytes == _SPACE)
            & (self._kinds[second_bytes] != _UNSURE)
        )
        continues_run[::_WORDS_PER_RUN] = False
        runs = _split_at_offsets(data, offsets[np.append(~continues_run, True)])
        ids, _ = self._encode_whole(runs.view(pa.string()).to_pylist())
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return _split_at_offsets(ids, token_offsets * TOKEN_ID_DTYPE.itemsize)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(encode([text])[0].ids, TOKEN_ID_DTYPE) for text in texts]
        return np.concatenate(ids), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by ID, or None if the tokenizer is not plain byte-level."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    if (
        tokenizer.normalizer is not None
        or not required_config.items() <= pre_tokenizer_config.items()
        or any(tokenizer.token_to_id(byte) is None for byte in ByteLevel.alphabet())
        or any(token.lstrip or token.rstrip for token in added_tokens.values())
        or any(
            token.content.split() != [token.content] for token in added_tokens.values()
        )
    ):
        return None
    byte_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    byte_lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return byte_lengths


def _classify_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Classify each byte value so that text is never split inside or just before an added token."""
    added_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    byte_classes = np.full(256, _OTHER, np.uint8)
    byte_classes[list(ascii_letters.encode())] = _LETTER
    byte_classes[list(punctuation.encode().translate(None, b"".join(added_tokens)))] = (
        _MARK
    )
    # Whitespace before an added token is encoded like trailing whitespace at the end of a text.
    byte_classes[
        [
            *range(_SPACE + 1),
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token[0] for token in added_tokens),
        ]
    ] = _UNSURE
    return byte_classes


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return zero-copy slices of the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
