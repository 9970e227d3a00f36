"""An FM-index over a shard of integer sequences, with search vectorized across queries.

Matching statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal
Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np


class WaveletTree:
    """A sequence in about log2(alphabet) bits per symbol, stored as one bit vector per level.

    Each level stably partitions the symbols by the next bit, least significant first, so they are
    sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in range(int(symbols.max(initial=1)).bit_length()):
            bits = (symbols & (1 << shift)) != 0
            padded = np.concatenate((bits, np.zeros(64 - len(bits) % 64, bool)))
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            counts = np.bitwise_count(blocks)
            zeros = symbols.compress(~bits)
            self._levels.append(
                (blocks, np.cumsum(counts, dtype=np.int32) - counts, len(zeros))
            )
            symbols = np.concatenate((zeros, symbols.compress(bits)))

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal ones before each position (the LF mapping)."""
        low_bit_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        for shift, (blocks, ones_before, num_zeros) in enumerate(self._levels):
            block = positions >> 6
            block_ones = np.bitwise_count(
                blocks.take(block) & low_bit_masks.take(positions & 63)
            )
            ones = ones_before.take(block) + block_ones
            positions = np.where(
                symbols & (1 << shift), num_zeros + ones, positions - ones
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of a set of sequences. Matches never span two sequences.

    Neither the text nor its suffix array is stored. The longest common prefix (LCP) array is, so a
    match that cannot be extended can be shortened without restarting the search.

    Args:
        symbols: The concatenated sequences, as positive integers.
        offsets: The sequence boundaries, from 0 to the total length.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text = np.insert(symbols.astype(np.int32), offsets[1:], 0)
        suffix_array, self._shared = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._largest = text.max(initial=0)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._enclosing = _compute_lcp_intervals(self._shared)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position.

        Args:
            symbols, offsets: The queries, in the same layout as the indexed sequences.
            min_counts: For each query, the minimum number of times a match must occur in the index.
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts, pos = offsets[:-1], offsets[1:] - 1
        bounds = np.repeat([[0], [self._size]], len(pos), axis=1)
        lengths = np.zeros(len(pos), np.int32)
        while (active := pos >= starts).any():
            starts = starts[active]
            pos = pos[active]
            lengths = lengths[active]
            bounds = bounds.compress(active, axis=1)
            min_counts = min_counts[active]
            extended = self._transform.sorted_rank(symbols[pos], bounds)
            matched = (extended[1] - extended[0] >= min_counts) & (
                symbols[pos] <= self._largest
            )
            should_advance = matched | (lengths == 0)
            # A failed match falls back to its longest prefix that has more occurrences.
            boundary = np.where(
                self._shared[bounds[0]] >= self._shared[bounds[1]], bounds[0], bounds[1]
            )
            bounds = np.where(matched, extended, self._enclosing.take(boundary, axis=1))
            lengths = np.where(matched, lengths + 1, self._shared[boundary])
            statistics[pos] = lengths
            pos = pos - should_advance
        return statistics


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its LCP array.

    Every zero terminates a sequence and is treated as a unique sentinel. The LCP array has a zero
    before the first suffix and after the last.
    """
    size = len(text)
    sentinels = np.flatnonzero(text == 0)
    ranks = text + np.int32(len(sentinels))
    ranks[sentinels] = np.arange(len(sentinels))
    levels, all_distinct = [], False
    while not all_distinct:
        step = 1 << len(levels)
        levels.append(ranks)
        keys = ranks.astype(np.int64) << 32
        keys[:-step] |= ranks[step:]
        suffix_array = np.argsort(keys)
        is_new_key = np.diff(keys[suffix_array], prepend=-1) != 0
        ranks = np.empty(size, np.int32)
        ranks[suffix_array], all_distinct = (
            np.cumsum(is_new_key, dtype=np.int32),
            is_new_key.all(),
        )
    lcp = np.zeros(size + 1, np.int32)
    inner_lcp = lcp[1:size]
    for power, ranks in reversed(list(enumerate(levels))):
        same_rank = (
            ranks[suffix_array[:-1] + inner_lcp] == ranks[suffix_array[1:] + inner_lcp]
        )
        inner_lcp += same_rank * np.int32(1 << power)
    return suffix_array, lcp.astype(np.min_scalar_type(-int(lcp.max()) - 1))


def _compute_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return, for each suffix boundary, the widest enclosing interval with at least its LCP."""
    intervals = np.repeat(np.array([[0], [len(lcp) - 1]], np.int32), len(lcp), axis=1)
    for length in np.flatnonzero(np.bincount(lcp))[1:].tolist():
        positions = np.flatnonzero(lcp == length)
        shorter = np.flatnonzero(lcp < length)
        next_idx = np.searchsorted(shorter, positions)
        intervals[0, positions], intervals[1, positions] = (
            shorter[next_idx - 1],
            shorter[next_idx],
        )
    return intervals
