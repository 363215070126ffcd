"""Vectorized word tokenization and hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from jobtrail.llm.batches import (
    binary_array,
    expand_ranges,
    flatten_bytes,
    lengths_to_offsets,
)

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_CASE_FOLD_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(0x100)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words, with ASCII letters lowercased.

    ``data`` holds the concatenated text bytes with separators set to 0, and ``offsets`` holds the
    start of each text. Word *w* is ``data[starts[w]:ends[w]]``, and text *t* contains the words
    from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts into words."""
        data, offsets = flatten_bytes(texts)
        data = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
        is_word_byte = data != 0
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data.compress(self.data != 0),
            lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing position-salted hashes of its eight-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_idx, chunk_idx = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_starts = self.starts[word_idx] + 8 * chunk_idx
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[chunk_starts]
        excess_bits = 8 * np.maximum(chunk_starts + 8 - self.ends[word_idx], 0).astype(
            np.uint64
        )
        chunk_hashes = mix64(
            (chunks << excess_bits) + chunk_idx.astype(np.uint64) * STRIDE
        )
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])


def hash_shingles(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, and their per-text offsets.

    A shorter text, including an empty one, produces a single shingle of all its words.
    """
    lengths = np.diff(bounds)
    shingle_counts = np.maximum(lengths - width + 1, 1)
    text_idx, starts = expand_ranges(bounds[:-1], bounds[:-1] + shingle_counts)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    text_lengths = lengths[text_idx]
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        combined = combined * STRIDE + padded[starts + offset] * (text_lengths > offset)
    return mix64(combined), lengths_to_offsets(shingle_counts)


def occurrence_numbers(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each hash within its text, identified by ``text_idx``."""
    keys = hashes + text_idx.astype(np.uint64) * STRIDE
    order = np.argsort(keys, kind="stable")
    keys, positions = keys[order], np.arange(len(keys))
    run_starts = np.maximum.accumulate(np.where(keys != np.roll(keys, 1), positions, 0))
    prior_counts = np.empty_like(positions)
    prior_counts[order] = positions - run_starts
    return prior_counts
