"""Wavelet matrix encoding of token id sequences, and the shard file format that stores it.

Based on Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). A shard file
has the following layout, with all numbers little-endian:

1. a header: the magic ``TOKWAVE1``, the number of tokens (64 bits) and of bit planes (32 bits);
2. the compressed size of each of the following frames (64 bits each);
3. a zstd frame with the document table, as an Arrow stream of ``(doc_id, n_tokens)``;
4. a zstd frame with the alphabet, the shard's distinct ids in ascending order (32 bits each);
5. a zstd frame for each bit plane, most significant first.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from jobtrail.llm.batches import lengths_to_offsets

_MAGIC = b"TOKWAVE1"
_HEADER_FORMAT = "<8sQI"
_BLOCK_WORDS = 8
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A vector of ``length`` bits with rank and select, using prefix popcounts every 512 bits."""

    def __init__(self, packed: bytes, length: int):
        padded = packed + bytes(8 * _BLOCK_WORDS - len(packed) % (8 * _BLOCK_WORDS))
        self.packed = np.frombuffer(padded, np.uint8, len(packed))
        self._length = length
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_WORDS)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1)
        )
        self.zeros = length - int(self._ones_before[-1])

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the permutation that stably sorts by this plane, in chunks that fit the CPU cache.

        Each item is ``(source slice, indices within it, target slice in the next plane)``.
        """
        write_offsets = [0, self.zeros]
        for start in range(0, self._length, _CHUNK_SIZE):
            remaining = self.packed[start // 8 :]
            count = min(_CHUNK_SIZE, self._length - start)
            bits = np.unpackbits(remaining, count=count, bitorder="little").view(bool)
            for bit, indices in enumerate(map(np.flatnonzero, (~bits, bits))):
                target = slice(write_offsets[bit], write_offsets[bit] + len(indices))
                write_offsets[bit] = target.stop
                yield slice(start, start + count), indices, target

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, 64 * _BLOCK_WORDS)
        prefix_bits = (
            (bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        words = self._blocks[block] << (64 - prefix_bits)
        return self._ones_before[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = 64 * _BLOCK_WORDS * np.arange(len(block_ranks)) - block_ranks
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        counts = np.bitwise_count(words).astype(np.int64)
        ranks = ranks - block_ranks[block]
        skipped = counts.cumsum(axis=1) <= ranks[:, None]
        word_idx = skipped.sum(axis=1)
        ranks = ranks - (counts * skipped).sum(axis=1)
        word_bits = words[np.arange(len(ranks)), word_idx]
        positions = 64 * (_BLOCK_WORDS * block + word_idx)
        for width in (32, 16, 8, 4, 2, 1):
            low_counts = np.bitwise_count(word_bits & ((1 << width) - 1))
            skip = low_counts <= ranks
            word_bits = np.where(skip, word_bits >> width, word_bits)
            ranks = ranks - low_counts * skip
            positions = positions + width * skip
        return positions

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bits to the next plane, where zeros sort first."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """Dictionary-encoded token ids, stored as one plane per bit of their codes.

    A code is an index into ``alphabet``, the distinct ids in ascending order. Each plane is stably
    sorted by the bits of the previous plane.
    """

    alphabet: np.ndarray
    planes: Sequence[BitPlane]
    length: int

    @classmethod
    def of(cls, *sequences: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from the concatenation of token id sequences."""
        present = np.zeros(max(int(seq.max()) for seq in sequences) + 1, bool)
        for seq in sequences:
            present[seq.astype(np.intp)] = True
        alphabet = np.flatnonzero(present).astype("<i4")
        indices = (present.cumsum() - 1).astype(np.min_scalar_type(len(alphabet)))
        codes = np.concatenate([indices.take(seq) for seq in sequences])
        planes = []
        num_levels = (len(alphabet) - 1).bit_length()
        buffer = np.empty_like(codes)
        bits = np.empty(len(codes), bool)
        for level in reversed(range(num_levels)):
            np.not_equal(np.bitwise_and(codes, 1 << level, out=buffer), 0, out=bits)
            plane = BitPlane(np.packbits(bits, bitorder="little").tobytes(), len(codes))
            for source, indices, target in plane.moves():
                codes[source].take(indices, out=buffer[target], mode="clip")
            planes.append(plane)
            codes, buffer = buffer, codes
        return cls(alphabet, planes, len(codes))

    def decode(self, bounds: Sequence[int]) -> Iterator[np.ndarray]:
        """Decode the token ids between consecutive ``bounds`` by inverting each plane's sort."""
        codes = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        buffer = np.empty_like(codes)
        for level, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << level
            for source, indices, target in plane.moves():
                buffer[source][indices] = codes[target]
            codes, buffer = buffer, codes
        return (
            self.alphabet.take(codes[start:stop]) for start, stop in pairwise(bounds)
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes].astype(np.int64)

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        leaf_positions = self._bottom(token, np.concatenate([[0], positions]))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order, each using one select per plane."""
        leaf_start, leaf_end = self._bottom(token, np.array([0, self.length]))
        chunks = []
        code = int(np.searchsorted(self.alphabet, token))
        for start in range(leaf_start, leaf_end + 1, _CHUNK_SIZE):
            positions = np.arange(start, min(start + _CHUNK_SIZE, leaf_end))
            for level, plane in enumerate(reversed(self.planes)):
                bit = code >> level & 1
                positions = plane.select(bit, positions - bit * plane.zeros)
            chunks.append(positions)
        return np.concatenate(chunks)

    def _bottom(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Map positions by ``token``'s bits to the leaf level, where equal ids are contiguous."""
        code = int(np.searchsorted(self.alphabet, token))
        if token not in self.alphabet[code : code + 1]:
            return np.zeros_like(positions)
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.descend(positions, code >> level & 1)
        return positions


@dataclass(frozen=True)
class Shard:
    """The tokens of consecutive documents. ``documents`` has their ``doc_id`` and ``n_tokens``."""

    documents: pa.RecordBatch
    matrix: WaveletMatrix

    @property
    def bounds(self) -> np.ndarray:
        """The start offset of each document, followed by the total token count."""
        return lengths_to_offsets(self.documents["n_tokens"].to_numpy())

    def write(self, stream: BinaryIO) -> None:
        """Serialize the shard to ``stream``."""
        doc_table = pa.BufferOutputStream()
        with pa.ipc.new_stream(doc_table, self.documents.schema) as writer:
            writer.write(self.documents)
        compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        planes = (plane.packed for plane in self.matrix.planes)
        frames = list(
            map(compress, [doc_table.getvalue(), self.matrix.alphabet, *planes])
        )
        stream.write(
            struct.pack(
                _HEADER_FORMAT, _MAGIC, self.matrix.length, len(self.matrix.planes)
            )
        )
        stream.write(struct.pack(f"<{len(frames)}Q", *map(len, frames)))
        stream.writelines(frames)

    @classmethod
    def read(cls, stream: BinaryIO) -> "Shard":
        """Deserialize a shard from ``stream``. Raises ``ValueError`` if it is corrupt."""
        try:
            magic, length, num_levels = struct.unpack(
                _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
            )
            if magic != _MAGIC:
                raise ValueError("not a token shard")
            frame_sizes = struct.unpack(
                f"<{num_levels + 2}Q", stream.read(8 * (num_levels + 2))
            )
            doc_table, alphabet, *planes = (
                zstandard.decompress(stream.read(size)) for size in frame_sizes
            )
        except (struct.error, zstandard.ZstdError) as error:
            raise ValueError(f"damaged token shard: {error}") from error
        planes = [BitPlane(packed, length) for packed in planes]
        matrix = WaveletMatrix(np.frombuffer(alphabet, "<i4"), planes, length)
        shard = cls(pa.ipc.open_stream(doc_table).read_next_batch(), matrix)
        if shard.bounds[-1] != length:
            raise ValueError(
                "damaged token shard: its documents do not add up to its length"
            )
        return shard
