"""Multi-pattern matching over word sequences.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), with
words as the alphabet.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobtrail.llm.batches import expand_ranges
from jobtrail.llm.words import STRIDE, Words

_LANE_WORDS = 128


class PatternTable:
    """The shift table and suffix buckets for ``patterns``, equal-length rows of word ids."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        self._bits = max(12, (2 * patterns.size).bit_length())
        word_ids = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length
        # A block's shift is its minimum distance from the end of any pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hash(word_ids, ends - shift)] = shift
        keys = self._bucket_key(word_ids, ends)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def _block_hash(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(1, self._block + 1):
            hashes = (hashes + word_ids[ends - offset].astype(np.uint64)) * STRIDE
        return (hashes >> (64 - self._bits)).astype(np.int64)

    def _bucket_key(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix hash and sort by prefix hash within each bucket."""
        prefix_hash = self._block_hash(word_ids, ends - self.length + self._block)
        return self._block_hash(word_ids, ends) << self._bits | prefix_hash

    def possible_ends(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate matches, where the shift is zero.

        The text is split into lanes with one cursor each, so that NumPy can vectorize the scan.
        """
        cursors = np.arange(self.length, len(word_ids) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(word_ids) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hash(word_ids, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidates)

    def search(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(starts, pattern_ids)`` for all matches, each verified word by word."""
        ends = self.possible_ends(word_ids)
        keys = self._bucket_key(word_ids, ends)
        candidate_idx, key_idx = expand_ranges(
            np.searchsorted(self._keys, keys),
            np.searchsorted(self._keys, keys, "right"),
        )
        starts = ends[candidate_idx] - self.length
        pattern_ids = self._by_bucket[key_idx]
        for offset in range(self.length):
            is_match = word_ids[starts + offset] == self._patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids


class WindowSet:
    """An index of the ``width``-word sliding windows in ``items``. A shorter item is one window."""

    def __init__(self, items: pa.Array, width: int):
        words = Words.of(items)
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        lengths = np.minimum(np.diff(words.bounds), width)
        # Use one table per pattern length; otherwise a single short item would limit every shift.
        self._tables: list[tuple[int, PatternTable]] = []
        num_windows = 0
        postings = [np.empty((0, 2), np.int64)]
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_ids = np.flatnonzero(lengths == length)
            range_idx, starts = expand_ranges(
                words.bounds[item_ids], words.bounds[item_ids + 1] - length + 1
            )
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            self._tables.append((num_windows, PatternTable(patterns)))
            postings.append(
                np.column_stack([num_windows + pattern_ids, item_ids[range_idx]])
            )
            num_windows += len(patterns)
        windows, self._holders = np.unique(np.concatenate(postings), axis=0).T
        self._holder_bounds = np.searchsorted(windows, np.arange(num_windows + 1))

    def search(self, words: Words) -> np.ndarray:
        """Return matches as four rows: text index, start word, end word (exclusive), window id."""
        word_ids = (
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        matches = [np.empty((4, 0), np.int64)]
        for window_offset, table in self._tables:
            starts, pattern_ids = table.search(word_ids)
            text_idx = np.searchsorted(words.bounds, starts, "right") - 1
            ends = starts + table.length
            within_text = ends <= words.bounds[text_idx + 1]
            matches.append(
                np.stack([text_idx, starts, ends, window_offset + pattern_ids])[
                    :, within_text
                ]
            )
        return np.concatenate(matches, axis=1)

    def holders(self, text_idx: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Look up the items that contain each matched window.

        Returns sorted, distinct pairs as two rows: text index and item index.
        """
        text_idx, window_ids = np.unique(np.stack([text_idx, window_ids]), axis=1)
        match_idx, posting_idx = expand_ranges(
            self._holder_bounds[window_ids], self._holder_bounds[window_ids + 1]
        )
        return np.unique(
            np.stack([text_idx[match_idx], self._holders[posting_idx]]), axis=1
        )
