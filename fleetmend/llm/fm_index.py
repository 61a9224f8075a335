"""A compressed FM-index over the passages of one shard, with vectorized multi-pattern search."""

import numpy as np

from fleetmend.llm.arrays import lengths_to_offsets, is_run_start

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """An integer sequence stored as one packed bit vector per level, in wavelet-matrix layout.

    Queries take ``bounds``, a two-row array holding the starts and ends of a batch of ranges.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        self._first = np.zeros(int(values.max()) + 1, np.int64)
        for bit in reversed(range(int(values.max()).bit_length())):
            is_set = (values >> bit) & 1 == 1
            padded = np.pad(is_set, (0, 64 - len(is_set) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            word_ranks = lengths_to_offsets(np.bitwise_count(words))
            self._levels.append((bit, words, word_ranks, len(is_set) - word_ranks[-1]))
            values = np.concatenate([values[~is_set], values[is_set]])
        starts = np.flatnonzero(is_run_start(values))
        self._first[values[starts]] = starts

    def rank(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before each of its two bounds."""
        for bit, words, word_ranks, n_zeros in self._levels:
            rank1 = _rank1(words, word_ranks, bounds)
            bounds = np.where(values & (1 << bit) != 0, n_zeros + rank1, bounds - rank1)
        return bounds - self._first[values]

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range. The result is undefined for an empty range."""
        min_values = np.zeros(bounds.shape[1], np.int64)
        for _, words, word_ranks, n_zeros in self._levels:
            rank1 = _rank1(words, word_ranks, bounds)
            rank0 = bounds - rank1
            all_ones = rank0[0] == rank0[1]
            bounds = np.where(all_ones, n_zeros + rank1, rank0)
            min_values = 2 * min_values + all_ones
        return min_values


class FMIndex:
    """An index for finding a pattern's longest matches in passages with a lower owner id.

    Stores the Burrows-Wheeler transform and each suffix's owner as wavelet trees, along with the
    longest common prefix (LCP) array. The passages and the suffix array are not retained.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        """Index concatenated passages of positive symbols, given their lengths and owners."""
        text = np.insert(symbols, np.cumsum(lengths), 0)
        suffix_array = _build_suffix_array(text)
        self._everything = np.array([[0], [len(text)]])
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(np.repeat(owners, lengths + 1)[suffix_array])
        self._common = _build_lcp_array(text, suffix_array)
        self._around = _find_lcp_intervals(self._common)

    def matching_statistics(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        owners: np.ndarray,
        threshold: int = 0,
    ) -> np.ndarray:
        """Return the longest match length from each pattern position, among lower owner ids.

        Patterns use the same format as the passages and must not exceed their maximum symbol.
        Backward search runs on all patterns in lockstep. A match that cannot be extended to the
        left is shortened on the right, which widens its suffix range, and retried. A pattern stops
        early, leaving zeros, once none of its remaining positions can reach ``threshold``.
        """
        statistics = np.zeros(len(symbols), np.int32)
        offsets = lengths_to_offsets(lengths)
        starts, positions = offsets[:-1], offsets[1:] - 1
        bounds = np.repeat(self._everything, len(lengths), axis=1)
        match_len = np.zeros(len(lengths), np.int64)
        while len(
            active := np.flatnonzero(
                positions - starts >= np.maximum(0, threshold - match_len - 1)
            )
        ):
            starts = starts[active]
            positions = positions[active]
            owners = owners[active]
            match_len = match_len[active]
            bounds = bounds.take(active, axis=1)
            symbol = symbols[positions]
            extended = self._smaller[symbol] + self._transform.rank(symbol, bounds)
            can_extend = (extended[0] < extended[1]) & (
                self._owners.minimum(extended) < owners
            )
            statistics[positions[can_extend]] = match_len[can_extend] + 1
            positions = positions - (can_extend | (match_len == 0))
            parent_bounds, parent_lcp = self._parents(bounds)
            bounds = np.where(can_extend, extended, parent_bounds)
            match_len = np.where(can_extend, match_len + 1, parent_lcp)
        return statistics

    def _parents(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each suffix range and its common prefix length."""
        left_lcp, right_lcp = self._common[bounds]
        boundary = np.where(left_lcp >= right_lcp, bounds[0], bounds[1])
        return self._around.take(boundary, axis=1), np.maximum(left_lcp, right_lcp)


def _rank1(
    words: np.ndarray, word_ranks: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_idx = positions >> 6
    return word_ranks.take(word_idx) + np.bitwise_count(
        words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
    )


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each 0 is a unique end-of-passage sentinel."""
    is_sentinel = text == 0
    ranks = np.where(is_sentinel, np.cumsum(is_sentinel), text + is_sentinel.sum())
    step = 1
    while True:
        sort_keys = ranks * (ranks.max() + 1)
        sort_keys[:-step] += ranks[step:]
        suffix_array = np.argsort(sort_keys)
        ranks[suffix_array] = np.cumsum(is_run_start(sort_keys[suffix_array]))
        if ranks[suffix_array[-1]] == len(text):
            return suffix_array
        step *= 2


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, with 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.int32)
    rows, depth = np.arange(1, len(text)), 0
    while len(rows):
        symbol = text[suffix_array[rows] + depth]
        rows = rows[(symbol != 0) & (symbol == text[suffix_array[rows - 1] + depth])]
        lcp[rows] = depth = depth + 1
    return lcp.astype(np.min_scalar_type(depth))


def _find_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """For each row, find the nearest preceding and following rows with a smaller LCP value."""
    intervals = np.repeat(np.array([[0], [len(lcp) - 1]], np.int32), len(lcp), axis=1)
    for depth in range(1, int(lcp.max()) + 1):
        rows = np.flatnonzero(lcp == depth)
        smaller_rows = np.flatnonzero(lcp < depth)
        next_idx = np.searchsorted(smaller_rows, rows)
        intervals[:, rows] = smaller_rows[next_idx - 1], smaller_rows[next_idx]
    return intervals
