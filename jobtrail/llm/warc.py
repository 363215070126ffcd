"""Read and write web pages as ``.warc.zst`` archives."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from jobtrail.functions.sql import parse_exprs
from jobtrail.llm.batches import limit_arrow_batch_size, slice_rows_by_bytes
from jobtrail.llm.files import create_file, open_file, require_empty_folder
from jobtrail.llm.warc_format import (
    MAX_RECORD_BYTES,
    InvalidArchive,
    Record,
    dictionary_frame,
    format_record,
    labelled_digest,
    read_archive,
)
from jobtrail.operators.joins import skew_join
from jobtrail.sources.workspace import materialize

PAGE_ID_HEADER = "WARC-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20

# Maps output columns to the WARC headers they are copied from.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    sample_bytes: int = 2 << 20,
    dictionary_bytes: int = 64 << 10,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder, one archive per task.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest id is
    written as a ``response`` and the rest as ``revisit`` records that refer to it. Records are
    timestamped with ``captured_at`` (default: now) and store the page id in the ``WARC-Page-ID``
    header. Each archive's compression dictionary is trained on its first ``sample_bytes``, or
    omitted if there are too few records. Returns a ``(file, records)`` manifest, which is also
    saved under ``_manifest`` once all archives are complete.

    A null html is written as an empty payload. A null or empty url becomes ``about:blank``, and
    characters not allowed in a URI are percent-encoded. Duplicate rows produce identical records,
    a page with a null id is always a response, and other columns are ignored.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    folder = require_empty_folder(spark, folder)
    pages = pages.selectExpr(
        "bigint(page_id)", "url", "binary(nvl(html, '')) AS payload"
    )
    hashed_pages = pages.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    duplicate_payloads = materialize(
        hashed_pages.where(f"length(payload) >= {revisit_from_bytes:d}")
        .groupBy("content")
        .agg(*parse_exprs("min(page_id) AS first_id", "max(page_id) AS response_id"))
        .where("first_id < response_id")
        .drop("first_id")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, folder, date, sample_bytes, dictionary_bytes
    )
    pages_with_response_id = skew_join(
        hashed_pages, duplicate_payloads, "content", how="left"
    )
    manifest = pages_with_response_id.mapInArrow(
        write_partition, "file string, records long"
    )
    manifest.write.parquet(f"{folder}/_manifest/archives")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/_manifest/archives")


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    whole_files: bool = False,
) -> DataFrame:
    """Read ``.warc.zst`` files from a folder or glob into one row per record, without a shuffle.

    Each row has its frame's ``file``, ``offset`` and ``length``; ``record_type``, ``record_id``,
    ``url`` and ``refers_to``; all ``headers`` keyed by lowercase name; and the raw ``payload``.

    Validates each frame's checksum and each record's version, required headers, length and block
    digest. If ``strict``, a corrupt record or one larger than ``max_record_bytes`` fails the job.
    Otherwise it produces a row with ``error`` set, and reading resumes at the next frame. An empty
    file or folder produces no rows.

    Tasks stream files by default. For storage that only Spark can access, set ``whole_files`` to
    load each file through Spark instead. Each file must then fit in memory.
    """
    files = spark.read.load(path, format="binaryFile", pathGlobFilter="*.warc.zst")
    content = (
        col("content") if whole_files else lit(None).cast("binary").alias("content")
    )
    read_partition = partial(_read_archives, strict, max_record_bytes)
    return files.select("path", content).mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _train_dictionary(
    samples: list[bytes], dictionary_bytes: int
) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples, k=512, d=8)
    except zstandard.ZstdError:
        return None


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{content_hash.hex()}').urn}>"


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    response_id: int | None,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, content),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if page_id is not None:
        headers[PAGE_ID_HEADER] = str(page_id)
    if page_id is None or response_id in (None, page_id):
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(response_id, content),
    }
    return format_record(headers | revisit_headers, http_headers)


def _write_archive(
    folder: str,
    date: str,
    sample_bytes: int,
    dictionary_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_record(date, **page)
        for batch in batches
        for row_slice in slice_rows_by_bytes(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    samples, remaining_bytes = [], sample_bytes
    while remaining_bytes >= 0 and (record := next(records, None)):
        samples.append(record)
        remaining_bytes -= len(record)
    if not samples:
        return
    dictionary = _train_dictionary(samples, dictionary_bytes)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    filename = f"pages-{TaskContext.get().partitionId():08d}.warc.zst"
    record_count = 0
    with create_file(f"{folder}/{filename}") as stream:
        if dictionary:
            stream.write(dictionary_frame(dictionary.as_bytes()))
        for record in chain(samples, records):
            stream.write(compressor.compress(record))
            record_count += 1
    yield pa.record_batch({"file": [filename], "records": [record_count]})


def _record_to_row(result: Record | InvalidArchive) -> dict:
    if isinstance(result, InvalidArchive):
        return {"error": str(result)}
    header_values = {
        column: result.headers.get(name) for column, name in _HEADER_COLUMNS.items()
    }
    return header_values | {"headers": result.headers, "payload": result.payload}


def _read_archives(
    strict: bool, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        path = path.as_py()
        with (
            pa.BufferReader(content.as_buffer())
            if content.is_valid
            else open_file(path)
        ) as file:
            for offset, length, result in read_archive(file, max_record_bytes):
                if strict and isinstance(result, InvalidArchive):
                    raise InvalidArchive(f"{path} at byte {offset}: {result}")
                rows.append(
                    {"file": path, "offset": offset, "length": length}
                    | _record_to_row(result)
                )
                buffered_bytes += length + len(rows[-1].get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
