"""Store a tokenized corpus as shard files that support full scans, token counts and search.

A shard directory holds one wavelet matrix per file and a Parquet ``manifest`` table that lists each
file with its corpus offset. The manifest is written last and is the source of truth for readers.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession

from jobtrail.llm.batches import (
    binary_array,
    select_id_and_text,
    list_array,
    broadcast_value,
    split_batches,
)
from jobtrail.llm.files import create_file, open_file, require_empty_folder
from jobtrail.llm.tokenizing import TextEncoder
from jobtrail.llm.wavelet import Shard, WaveletMatrix
from jobtrail.operators.ordered import OrderedGroups, total
from jobtrail.sources.folders import Folder

SHARD_TOKENS = 1 << 22

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_SHARDS_PER_TASK = 8
_TOKENS_PER_BATCH = 1 << 18


def write_token_shards(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize full ``(doc_id, text)`` documents and write them to a new folder in ``doc_id`` order.

    The EOS token ``end_id`` is appended to each document. A shard is flushed after the document
    that brings it to ``shard_tokens``, so a task buffers one shard at a time and no document is
    split.

    Null or empty text produces only the EOS token. Every row is written, including duplicates.
    Ties on ``doc_id`` are ordered by text, and null ids sort first. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_file)
    if not 0 <= end_id <= encoder.size:
        raise ValueError(
            f"the end id must be in the vocabulary or next after it, not {end_id}"
        )
    folder = require_empty_folder(spark, folder)
    encode = partial(
        _encode_shards, broadcast_value(spark, encoder), end_id, shard_tokens
    )
    files = (
        _partition_by_id_range(select_id_and_text(docs))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: _write_shards(folder, encode(batches)), _MANIFEST_SCHEMA
        )
    )
    manifest = OrderedGroups.as_sorted(files, []).scan(start=total("n_tokens"))
    manifest.write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


class TokenShards:
    """Reader for a shard directory. Positions are zero-based token offsets into the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder).uri()
        self.manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
            f"{folder}/manifest"
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)`` for every document, including its EOS token.

        ``ids`` is an array or, if ``packed`` is set, binary data of little-endian 32-bit integers.
        """
        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        return self._from_each(
            self.manifest, partial(_decode_documents, packed), schema
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return nonzero ``(token, doc_id, n)`` counts for ``tokens``, using only rank queries."""
        count_tokens = partial(_count_tokens, sorted(set(tokens)))
        return self._from_each(
            self.manifest, count_tokens, "token long, doc_id long, n long"
        )

    def locate(self, token: int) -> DataFrame:
        """Return ``(position, doc_id, offset)`` for every occurrence of ``token``."""
        schema = "position long, doc_id long, offset long"
        return self._from_each(self.manifest, partial(_find_occurrences, token), schema)

    def window(self, start: int, stop: int) -> DataFrame:
        """Return ``(position, token)`` for ``[start, stop)``, reading only overlapping shards."""
        overlapping = self.manifest.filter(
            f"start < {stop:d} AND start + n_tokens > {start:d}"
        )
        return self._from_each(
            overlapping,
            partial(_read_token_window, start, stop),
            "position long, token long",
        )

    def _from_each(
        self,
        files: DataFrame,
        read_shard: Callable[[Shard, int], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        folder = self._folder

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    with open_file(f"{folder}/{entry['file']}") as stream:
                        shard = Shard.read(stream)
                    yield from map(pa.record_batch, read_shard(shard, entry["start"]))

        n_files = files.count()
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(1, min(n_files, parallelism), n_files // _SHARDS_PER_TASK)
        return (
            files.select("file", "start")
            .repartition(n_partitions)
            .mapInArrow(read_partition, schema)
        )


def _partition_by_id_range(texts: DataFrame) -> DataFrame:
    """Range-partition by ``doc_id`` without the extra text scan ``repartitionByRange`` needs."""
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = texts.selectExpr("*", "nvl(double(doc_id), double('-inf')) AS key")
    probabilities = np.linspace(0, 1, n_partitions + 1)[1:-1].tolist()
    quantiles = (
        keyed.approxQuantile("key", probabilities, 0.1 / n_partitions)
        if probabilities
        else []
    )
    splits = sorted({-np.inf, *quantiles, sys.float_info.max, np.inf})
    bucketed = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(
        keyed
    )
    return bucketed.repartitionById(n_partitions, bucketed["range"].cast("int")).select(
        texts.columns
    )


def _encode_shards(
    encoder: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[pa.RecordBatch, np.ndarray]]]:
    """Tokenize batches and yield a list of (document metadata, token ids) chunks per shard."""
    chunks, remaining = [], shard_tokens
    for batch in split_batches(batches):
        ids, bounds = encoder.value.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        documents = pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": np.diff(bounds)}
        )
        start_row = 0
        while start_row < len(batch):
            stop_row = min(
                int(np.searchsorted(bounds, bounds[start_row] + remaining)), len(batch)
            )
            chunks.append(
                (
                    documents[start_row:stop_row],
                    ids[bounds[start_row] : bounds[stop_row]],
                )
            )
            start_row, remaining = stop_row, remaining - (
                bounds[stop_row] - bounds[start_row]
            )
            if remaining <= 0:
                yield chunks
                chunks, remaining = [], shard_tokens
    if chunks:
        yield chunks


def _write_shards(
    folder: str, shards: Iterator[list[tuple]]
) -> Iterator[pa.RecordBatch]:
    for shard_idx, chunks in enumerate(shards):
        doc_batches, ids = zip(*chunks)
        shard = Shard(pa.concat_batches(doc_batches), WaveletMatrix.of(*ids))
        filename = f"shard-{TaskContext.get().partitionId():08d}-{shard_idx:08d}.tokens"
        with create_file(f"{folder}/{filename}") as stream:
            shard.write(stream)
        doc_ids = shard.documents["doc_id"]
        yield pa.record_batch(
            {
                "file": [filename],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_docs": [len(doc_ids)],
                "n_tokens": [shard.matrix.length],
            }
        )


def _decode_documents(packed: bool, shard: Shard, start: int) -> Iterator[dict]:
    bounds = shard.bounds
    batch_ids = bounds[:-1] // _TOKENS_PER_BATCH
    splits = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
    for (start_row, stop_row), ids in zip(
        pairwise(splits), shard.matrix.decode(bounds[splits])
    ):
        documents = shard.documents[start_row:stop_row]
        offsets = bounds[start_row : stop_row + 1] - bounds[start_row]
        yield {
            "doc_id": documents["doc_id"],
            "start": start + bounds[start_row:stop_row],
            "n_tokens": documents["n_tokens"],
            "ids": (
                binary_array(ids, offsets).cast(pa.binary())
                if packed
                else list_array(ids, offsets)
            ),
        }


def _count_tokens(tokens: Sequence[int], shard: Shard, _start: int) -> Iterator[dict]:
    for token in tokens:
        counts = np.diff(shard.matrix.rank(token, shard.bounds))
        doc_indices = np.flatnonzero(counts)
        yield {
            "token": np.full(len(doc_indices), token),
            "doc_id": shard.documents["doc_id"].take(doc_indices),
            "n": counts[doc_indices],
        }


def _find_occurrences(token: int, shard: Shard, start: int) -> Iterator[dict]:
    positions = shard.matrix.occurrences(token)
    bounds = shard.bounds
    doc_indices = np.searchsorted(bounds, positions, "right") - 1
    yield {
        "position": start + positions,
        "doc_id": shard.documents["doc_id"].take(doc_indices),
        "offset": positions - bounds[doc_indices],
    }


def _read_token_window(
    first: int, stop: int, shard: Shard, start: int
) -> Iterator[dict]:
    local_positions = np.arange(
        max(first - start, 0), min(stop - start, shard.matrix.length)
    )
    for positions in np.array_split(
        local_positions, len(local_positions) // (1 << 16) + 1
    ):
        yield {"position": start + positions, "token": shard.matrix.access(positions)}
