"""Order MinHash sketches and banded edit distance for shingle sequences.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). The
alignment follows Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit
distances" (2003).
"""

from collections import Counter

import numpy as np

from jobtrail.llm.batches import offsets_to_segment_ids
from jobtrail.llm.words import STRIDE, occurrence_numbers, mix64

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def label_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its occurrence number within its sequence."""
    occurrences = occurrence_numbers(shingles, offsets_to_segment_ids(offsets)).astype(
        np.uint64
    )
    return mix64(shingles + (occurrences + 1) * STRIDE)


def compute_minhash_sketch(
    shingles: np.ndarray, offsets: np.ndarray, orders: int, picks: int
) -> np.ndarray:
    """Compute one hash per sequence for each of ``orders`` random permutations of all shingles.

    Shingles are labelled with their occurrence number, so repeats count. Each hash combines the
    ``picks`` lowest-ranked labelled shingles in text order, so two sequences get the same hash
    only if they contain those shingles in the same order.
    """
    labels = label_occurrences(shingles, offsets)
    positions = np.arange(len(labels), dtype=np.uint64)
    ranks = np.empty_like(labels)
    seeds = mix64(np.arange(1, orders + 1, dtype=np.uint64)) | 1
    min_positions = np.empty((picks, len(offsets) - 1, orders), np.int64)
    for permutation, seed in enumerate(seeds):
        # Pack the position into the low bits of each rank so that the minimum also gives the argmin.
        np.multiply(labels, seed, out=ranks)
        ranks &= ~_POSITION_MASK
        ranks |= positions
        for pick in range(picks):
            min_positions[pick, :, permutation] = (
                np.minimum.reduceat(ranks, offsets[:-1]) & _POSITION_MASK
            )
            ranks[min_positions[pick, :, permutation]] |= ~_POSITION_MASK
    hashes = seeds
    for selected_positions in np.sort(min_positions, axis=0):
        hashes = mix64(hashes + labels[selected_positions])
    return hashes


def banded_edit_distance(
    left: list[int], right: list[int], max_distance: int
) -> int | None:
    """Return the edit distance between two sequences, or None if it exceeds ``max_distance``.

    Only diagonals reachable within ``max_distance`` are computed. The band is stored as an integer
    bit vector that advances one row along the longer sequence for each column.
    """
    rows, columns = sorted([left, right], key=len, reverse=True)
    distance = len(rows) - len(columns)
    if distance > max_distance:
        return None
    upper_width = (max_distance - distance) // 2
    lower_width = upper_width + distance
    band_mask = (2 << upper_width + lower_width) - 1
    last_diagonal = 1 << lower_width
    # Maps each symbol to a base row and a bitmask of its positions relative to that row.
    symbol_masks: dict[int, tuple[int, int]] = {}

    def add_row_to_band(row: int) -> None:
        base_row, mask = symbol_masks.get(rows[row], (row, 0))
        shift = max(0, row - upper_width - lower_width - base_row)
        symbol_masks[rows[row]] = (
            base_row + shift,
            mask >> shift | 1 << row - base_row - shift,
        )

    for row in range(min(lower_width, len(rows))):
        add_row_to_band(row)
    vertical_neg = (1 << upper_width) - 1
    vertical_pos = band_mask ^ vertical_neg
    for column, symbol in enumerate(columns):
        if column + lower_width < len(rows):
            add_row_to_band(column + lower_width)
        base_row, mask = symbol_masks.get(symbol, (0, 0))
        offset = base_row - column + upper_width
        match_mask = mask << offset if offset >= 0 else mask >> -offset
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        if (
            not diagonal_zero & last_diagonal
            and (distance := distance + 1) > max_distance
        ):
            return None
        horizontal_pos = vertical_neg | band_mask ^ (diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
        vertical_pos = horizontal_neg | band_mask ^ (
            diagonal_zero >> 1 | horizontal_pos
        )
    return distance


def edit_similarity(
    left: list[int], right: list[int], threshold: float
) -> float | None:
    """Return ``1 - edit distance / max length``, or None if it is below ``threshold``.

    The band starts near the lower bound implied by symbol counts and doubles on each attempt, so
    long, nearly identical texts are cheap to compare.
    """
    max_length = max(len(left), len(right))
    max_distance = int((1 - threshold) * max_length + 1e-9)
    band_width = max_length - (Counter(left) & Counter(right)).total() - 1
    while band_width < max_distance:
        band_width = min(2 * band_width + 64, max_distance)
        if (distance := banded_edit_distance(left, right, band_width)) is not None:
            return 1 - distance / max_length
    return None
