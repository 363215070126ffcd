"""Compute token ids and character spans for texts using a Hugging Face tokenizer."""

import os
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from jobtrail.llm.batches import (
    binary_array,
    byte_to_char_offsets,
    flatten_bytes,
    gather_ranges,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from jobtrail.llm.words import STRIDE

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_SLOT_BITS = 21
_KEY_BYTES = 24
_REMEMBERED_IDS = 1 << 24
# Large enough that the joined text bypasses the tokenizer's own cache of short strings.
_WORDS_PER_TEXT = 40
_TEXTS_PER_CALL = 8
# Pieces the pre-tokenizer never splits: an optional space, then letters of at most two bytes each.
_SINGLE_WORD_PATTERN = r"^ ?[^\PL\x{800}-\x{10FFFF}]+$"
# The NUL separator byte and its token in a byte-level vocabulary.
_BARRIER, _BARRIER_TOKEN = "\0", "Ā"


def _byte_class(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(0x100))


_BLANK = _byte_class(b" \t\r\n")
_PUNCTUATION = _byte_class(string.punctuation.encode())
_ALPHANUMERIC = _byte_class((string.ascii_letters + string.digits).encode())


def _guaranteed_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level pre-tokenizer always splits.

    It splits before a space, tab, CR or LF that follows non-whitespace, and before ASCII
    punctuation that follows an ASCII letter or digit.
    """
    raw = data.tobytes()
    blank, punctuation, alphanumeric = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_BLANK, _PUNCTUATION, _ALPHANUMERIC)
    )
    # Non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    non_whitespace = data > 0x20
    non_whitespace[1:] &= data[:-1] != 0xC2
    non_whitespace[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (blank[1:] & non_whitespace[:-1]) | (
        punctuation[1:] & alphanumeric[:-1]
    )
    return is_boundary


def _piece_offsets(
    data: np.ndarray, offsets: np.ndarray, skip_split: np.ndarray
) -> np.ndarray:
    """Return offsets that split texts at token boundaries, leaving ``skip_split`` texts whole."""
    is_boundary = _guaranteed_token_boundaries(data)
    for text_idx in np.flatnonzero(skip_split):
        is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that tokens cover a text's bytes exactly and never cross standard word boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not model.ignore_merges
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and not any(token.content.replace(" ", "a").isalpha() for token in added_tokens)
        and not any(
            _BARRIER_TOKEN in token for token in tokenizer.get_vocab() if len(token) > 1
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
    )


class _PieceCache:
    """Fixed-size hash table that maps short text pieces to their token ids.

    Each slot stores a key (the piece's bytes and length) and the location of its ids in ``ids``.
    A collision evicts the existing entry, and the whole cache is cleared when ``ids`` is full.
    """

    def __init__(self, id_dtype: np.dtype):
        self._slots = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8 + 1), np.uint64)
        self._masks = (0xFF * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(
            np.uint64
        )
        self._used = 0
        self.ids = np.empty(_REMEMBERED_IDS, id_dtype)

    def make_room(self, count: int) -> None:
        """Ensure capacity for ``count`` more ids, clearing the cache if necessary."""
        if self._used + count > len(self.ids):
            self._slots[:], self._used = 0, 0
            self.ids = np.empty(max(count, _REMEMBERED_IDS), self.ids.dtype)

    def keys(self, data: np.ndarray, piece_offsets: np.ndarray) -> np.ndarray:
        """Build a cache key for each piece. The last byte is the length, capped at the key size."""
        lengths = np.minimum(np.diff(piece_offsets), _KEY_BYTES)
        padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
        keys = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))[
            piece_offsets[:-1]
        ]
        keys = keys.view(np.uint64).reshape(-1, _KEY_BYTES // 8)
        keys &= self._masks.take(lengths, axis=0)
        keys.view(np.uint8)[:, -1] = lengths
        return keys

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the start offset and count of each piece's ids. The count is 0 on a miss."""
        *stored_key_parts, locations = self._slots.take(self._slot(keys), axis=0).T
        for stored_part, key_part in zip(stored_key_parts, keys.T):
            locations = locations * (stored_part == key_part)
        return np.divmod(locations.astype(np.int64), _KEY_BYTES)

    def add(self, ids: np.ndarray) -> int:
        """Append ids to the buffer and return their start offset."""
        start, self._used = self._used, self._used + len(ids)
        self.ids[start : self._used] = ids
        return start

    def remember(
        self, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Cache the location of each piece's ids, skipping pieces too long to fit in a key."""
        fits_in_key = keys.view(np.uint8)[:, -1] < _KEY_BYTES
        locations = (starts * _KEY_BYTES + counts).astype(np.uint64)
        self._slots[self._slot(keys[fits_in_key])] = np.column_stack([keys, locations])[
            fits_in_key
        ]

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        hashes = np.uint64(0)
        for key_part in keys.T:
            hashes = (hashes ^ (hashes >> 29) ^ key_part) * STRIDE
        return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


class TextEncoder:
    """Tokenize texts exactly as the tokenizers library does, without adding special tokens.

    ``file`` is the path to a tokenizer JSON file. It defaults to ``DEFAULT_VOCABULARY`` in the
    directory set by the ``TOKENIZER_DIR`` environment variable and is only needed on the driver.

    Byte-level BPE encodes a word the same way in any context, so results are cached per word,
    which is several times faster. Other tokenizers are called on every text.
    """

    def __init__(self, file: str | None = None):
        file = file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._tokenizer = Tokenizer.from_file(str(file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._byte_level = _is_plain_byte_level(self._tokenizer)

        vocabulary = self._tokenizer.get_vocab()
        added = self._tokenizer.get_added_tokens_decoder()
        self.size = max(vocabulary.values()) + 1
        self._markers = [token.content for token in added.values()]
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._token_bytes[list(added)] = [
            len(token.encode()) for token in self._markers
        ]

    @cached_property
    def _memory(self) -> _PieceCache:
        return _PieceCache(np.min_scalar_type(self.size))

    @cached_property
    def _unsplitting(self) -> Tokenizer:
        """A tokenizer with the same model but with the slow pre-tokenizer regex disabled."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of non-null texts and each text's offset into them."""
        if not self._byte_level:
            return _encode_with_tokenizer(self._tokenizer, texts)
        data, offsets = flatten_bytes(texts)
        has_added_token = np.zeros(len(texts), bool)
        for token in self._markers:
            has_added_token |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        piece_offsets = _piece_offsets(data, offsets, has_added_token)
        cache = self._memory
        cache.make_room(len(data))
        keys = cache.keys(data, piece_offsets)
        starts, counts = cache.find(keys)

        misses = np.flatnonzero(counts == 0)
        distinct = binary_array(data, piece_offsets).take(misses).dictionary_encode()
        ids, new_starts, new_counts = self._encode_pieces(distinct.dictionary)
        indices = distinct.indices.to_numpy()
        starts[misses], counts[misses] = (
            cache.add(ids) + new_starts[indices],
            new_counts[indices],
        )
        cache.remember(keys[misses], starts[misses], counts[misses])

        ids, token_offsets = gather_ranges(cache.ids, starts, counts)
        return ids, token_offsets[np.searchsorted(piece_offsets, offsets)]

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end positions of all tokens and each text's offset into them.

        Positions are character offsets into the concatenated texts. A token that contains only
        part of a multi-byte character spans the whole character.
        """
        data, offsets = flatten_bytes(texts)
        char_offsets = byte_to_char_offsets(data)
        if self._byte_level:
            ids, token_offsets = self.encode(texts)
            byte_offsets = lengths_to_offsets(self._token_bytes[ids])
            return (
                char_offsets[byte_offsets[:-1] + 1] - 1,
                char_offsets[byte_offsets[1:]],
                token_offsets,
            )
        encodings = self._tokenizer.encode_batch(
            texts.to_pylist(), add_special_tokens=False
        )
        token_offsets = lengths_to_offsets([len(encoding) for encoding in encodings])
        spans = np.array(
            [span for encoding in encodings for span in encoding.offsets], np.int64
        )
        starts, ends = (
            spans.reshape(-1, 2).T
            + char_offsets[offsets[offsets_to_segment_ids(token_offsets)]]
        )
        return starts, ends, token_offsets

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, with each piece's start offset and token count.

        The tokenizer has more overhead per text than per word, so single words are batched into
        longer texts, joined by a separator byte that is never part of a BPE merge.
        """
        pieces = pieces.cast(pa.string())
        is_word = pc.match_substring_regex(pieces, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = pieces.filter(is_word)
        others = pieces.filter(~is_word)
        groups = list_array(words, np.r_[: len(words) : _WORDS_PER_TEXT, len(words)])
        ids, offsets = _encode_with_tokenizer(
            self._unsplitting, pc.binary_join(groups, _BARRIER)
        )
        sep_idx = np.flatnonzero(ids == self._tokenizer.token_to_id(_BARRIER_TOKEN))
        other_ids, other_offsets = _encode_with_tokenizer(self._tokenizer, others)

        spans = np.empty((2, len(pieces)), np.int64)
        spans[:, is_word] = np.sort(
            [np.r_[offsets[:-1], sep_idx + 1], np.r_[offsets[1:], sep_idx]]
        )
        spans[:, ~is_word] = len(ids) + np.stack(
            [other_offsets[:-1], other_offsets[1:]]
        )
        return np.concatenate([ids, other_ids]), spans[0], spans[1] - spans[0]


def _encode_with_tokenizer(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    # Spark already runs one task per core, so tokenizer threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    texts = texts.to_numpy(zero_copy_only=False).tolist()
    ids = []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL]
        ids += [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
        list(map(len, ids))
    )
