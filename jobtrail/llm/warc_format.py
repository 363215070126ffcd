"""Serialize and parse WARC 1.1 records, stored one per Zstandard frame.

An archive may start with a skippable frame containing the dictionary for all other frames, as
specified in the IIPC's "Zstandard Compression for WARC Files". The frame format follows RFC 8878.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, dictionaries and the skippable frame that contains a dictionary.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_FRAME_MAGICS = {
    struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)
}

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_REQUIRING_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DATE_RE = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_HEADER_FIELD_RE = re.compile(r"([!#-'*+.^-z|~0-9A-Z-]+):(.*)")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20

MAX_RECORD_BYTES = 256 << 20


class InvalidArchive(ValueError):
    """Raised when a frame or record is malformed."""


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the leading frame for an archive whose records are compressed with ``dictionary``."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed


@dataclass(frozen=True)
class Record:
    """A WARC record, with headers keyed by lowercase name and a content block."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, or just the message body if the block is an HTTP message."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        body_start = re.search(rb"\r?\n\r?\n|\Z", self.block).end() if is_http else 0
        return self.block[body_start:]

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse and validate ``data``, which must contain exactly one record."""
        raw_headers, separator, body = data.partition(_BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
        ).split("\r\n")
        if version not in _VERSIONS or not separator:
            raise InvalidArchive("no WARC header")
        headers: dict[str, str] = {}
        for line in lines:
            if not (match := _HEADER_FIELD_RE.fullmatch(line)):
                raise InvalidArchive(f"malformed header line {line[:60]!r}")
            name = match[1].lower()
            value = match[2].strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        _validate_headers(headers)
        length = int(headers["content-length"])
        if body[length:] != _BLANK_LINE:
            raise InvalidArchive(
                f"the record does not end after its content-length of {length}"
            )
        record = cls(headers, body[:length])
        _validate_digest(headers.get("warc-block-digest", ""), record.block)
        return record


def _validate_headers(headers: dict[str, str]) -> None:
    record_type = headers.get("warc-type")
    required = [
        *_REQUIRED_HEADERS,
        *["warc-target-uri"] * (record_type in _TYPES_REQUIRING_TARGET_URI),
    ]
    required += ["warc-profile"] * (record_type == "revisit")
    if missing := [name for name in required if not headers.get(name)]:
        raise InvalidArchive(f"missing header {', '.join(missing)}")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise InvalidArchive("malformed content-length")
    if not _DATE_RE.fullmatch(headers["warc-date"]):
        raise InvalidArchive("malformed warc-date")
    if not re.fullmatch(r"<[^\s<>]+>", headers["warc-record-id"]):
        raise InvalidArchive("malformed warc-record-id")


def _validate_digest(digest_header: str, block: bytes) -> None:
    """Validate a base32 or hex block digest. Unknown algorithms are accepted without checking."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encoded_digests:
            raise InvalidArchive("wrong warc-block-digest")


class _FrameReader:
    """Split a stream into Zstandard frames by scanning block headers, without decompressing."""

    def __init__(self, stream: BinaryIO, max_bytes: int):
        self._stream, self._max_bytes = stream, max_bytes
        self._ahead = bytearray()
        self.offset = 0

    def peek(self, start: int, count: int) -> bytes:
        """Return ``count`` bytes at ``start``, relative to the current offset, or fewer at EOF."""
        while len(self._ahead) < start + count and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            self._ahead += chunk
        return bytes(self._ahead[start : start + count])

    def take(self) -> bytes:
        """Read the next frame. If it is invalid, skip to the next magic number and raise."""
        try:
            length = self._length()
            if length > self._max_bytes or len(frame := self.peek(0, length)) < length:
                raise InvalidArchive("the frame is cut off or too large")
        except (InvalidArchive, zstandard.ZstdError):
            self._advance(1)
            while (magic_pos := self._ahead.find(_FRAME_MAGIC)) < 0 and self.peek(
                len(self._ahead), 1
            ):
                self._advance(
                    max(0, len(self._ahead) - _READ_BYTES - len(_FRAME_MAGIC))
                )
            self._advance(len(self._ahead) if magic_pos < 0 else magic_pos)
            raise
        self._advance(length)
        return frame

    def _advance(self, count: int) -> None:
        del self._ahead[:count]
        self.offset += count

    def _length(self) -> int:
        prefix = self.peek(0, 18)
        if prefix[:4] in _SKIPPABLE_FRAME_MAGICS:
            return 8 + int.from_bytes(prefix[4:8], "little")
        if prefix[:4] != _FRAME_MAGIC:
            raise InvalidArchive("no Zstandard frame")
        length = zstandard.frame_header_size(prefix)
        is_last_block = False
        while not is_last_block and length <= self._max_bytes:
            if len(block_header := self.peek(length, 3)) < 3:
                raise InvalidArchive("the frame is cut off")
            bits = int.from_bytes(block_header, "little")
            is_last_block = bits & 1
            is_rle_block = bits >> 1 & 3 == 1
            length += 3 + (1 if is_rle_block else bits >> 3)
        return length + 4 * zstandard.get_frame_parameters(prefix).has_checksum


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise InvalidArchive(f"the record is larger than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _build_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the leading frame's dictionary, which may itself be compressed."""
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary, max_bytes)
    if not dictionary.startswith(_DICTIONARY_MAGIC):
        raise InvalidArchive("the leading frame holds no dictionary")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_archive(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, int, Record | InvalidArchive]]:
    """Yield ``(offset, length, record)`` per frame, with the error in place of a corrupt record.

    Frames are streamed one at a time, and reading continues after an error.
    """
    reader = _FrameReader(stream, max_record_bytes)
    decompressor = zstandard.ZstdDecompressor()
    while reader.peek(0, 1):
        offset = reader.offset
        try:
            frame = reader.take()
            if offset == 0 and frame.startswith(_DICTIONARY_FRAME_MAGIC):
                decompressor = _build_decompressor(frame[8:], max_record_bytes)
            if not frame.startswith(_FRAME_MAGIC):
                continue
            result = Record.parse(_decompress(decompressor, frame, max_record_bytes))
        except (InvalidArchive, zstandard.ZstdError) as error:
            result = InvalidArchive(str(error))
        yield offset, reader.offset - offset, result
