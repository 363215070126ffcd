"""Document-level statistics for quality filtering in any language with space-delimited words."""

import string

import numpy as np
import pyarrow as pa

from jobtrail.llm.batches import flatten_bytes, offsets_to_segment_ids
from jobtrail.llm.words import Words, occurrence_numbers, hash_shingles

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "sentence_marks": ".,;:?'\"()-",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
}
_WORD_RATIO_NAMES = (
    "short_words",
    "echoed_words",
    "repeated_words",
    "top_word",
    "repeated_triples",
)

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    *_CHARACTER_CLASSES,
    *_WORD_RATIO_NAMES,
)

_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(0x100)
    ],
    float,
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTIC_NAMES`` per non-null text.

    ``log_words`` is 0 only for a text without words. Character and word ratios are square-root
    transformed to spread out small values.
    """
    n_texts, (data, offsets), words = len(texts), flatten_bytes(texts), Words.of(texts)
    byte_counts = [
        np.bincount(text, minlength=0x100) for text in np.split(data, offsets[1:-1])
    ]
    character_ratios = (
        byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(np.diff(offsets), 1)[:, None]
    )

    hashes = words.hashes()
    row_ids = offsets_to_segment_ids(words.bounds)
    lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)
    repeats = occurrence_numbers(hashes, row_ids)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, row_ids, repeats)
    trigrams, trigram_bounds = hash_shingles(hashes, words.bounds, 3)
    trigram_row_ids = offsets_to_segment_ids(trigram_bounds)
    totals = [
        np.bincount(row_ids, lengths, n_texts),
        np.bincount(row_ids, lengths <= 3, n_texts),
        np.bincount(row_ids, (hashes == np.roll(hashes, 1)) & (repeats > 0), n_texts),
        np.bincount(row_ids, repeats > 0, n_texts),
        max_repeats,
        np.bincount(
            trigram_row_ids, occurrence_numbers(trigrams, trigram_row_ids) > 0, n_texts
        ),
    ]
    mean_word_length, *word_ratios = totals / np.maximum(n_words, 1)
    sqrt_ratios = np.sqrt(np.column_stack([character_ratios, *word_ratios]))
    return np.column_stack([np.log1p(n_words), np.log1p(mean_word_length), sqrt_ratios])
