"""Detect benchmark contamination by finding corpus passages that match benchmark items."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobtrail.functions.sql import parse_exprs
from jobtrail.llm.batches import (
    byte_to_char_offsets,
    select_id_and_text,
    list_array,
    broadcast_value,
    split_batches,
    text_of,
)
from jobtrail.llm.words import Words
from jobtrail.llm.wu_manber import WindowSet
from jobtrail.sources.workspace import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 16 << 20

_BOUNDARIES_TYPE = "array<struct<word: long, character: long>>"
_MATCHES_SCHEMA = f"doc_id long, n_words long, opens {_BOUNDARIES_TYPE}, closes {_BOUNDARIES_TYPE}, item_ids array<string>"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Search whole ``(doc_id, text)`` documents for all windows of the ``(item_id, text)`` items.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    window is ``window_words`` consecutive words of an item, or all of a shorter item. Returns one
    row per document with:

    - ``n_words``, the word count, and ``n_hit``, the number of words inside any matched window;
    - ``passages``, the maximal spans of matched words, as half-open word and character ranges;
    - ``item_ids``, the ids of the matched items, as sorted strings.

    No text is shuffled. The benchmark is split into shards of at most ``shard_bytes`` (or a single
    larger item). Each shard's search tables are broadcast, and the corpus is scanned once per shard.

    Null and empty texts have no words in either input. Items with a null id still match, but are
    omitted from ``item_ids``. Duplicate rows count once, and other columns are ignored. An empty
    benchmark produces no matches.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    scans = []
    for item_ids, item_texts in _iter_benchmark_shards(benchmark, shard_bytes):
        shard = broadcast_value(spark, (item_ids, WindowSet(item_texts, window_words)))
        scans.append(texts.mapInArrow(partial(_scan_batches, shard), _MATCHES_SCHEMA))
    # Merge intervals: with starts and ends sorted, a passage ends where the next start > its end.
    return (
        reduce(DataFrame.union, scans)
        .groupBy("doc_id")
        .agg(
            *parse_exprs(
                "max(n_words) AS n_words",
                "sort_array(flatten(collect_list(opens))) AS opens",
                "sort_array(flatten(collect_list(closes))) AS closes",
                "sort_array(array_compact(array_distinct(flatten(collect_set(item_ids))))) AS ids",
            )
        )
        .selectExpr(
            "doc_id",
            "n_words",
            """zip_with(
                filter(opens, (edge, i) -> nvl(edge.word > get(closes, i - 1).word, true)),
                filter(closes, (edge, i) -> nvl(edge.word < get(opens, i + 1).word, true)),
                (a, b) -> struct(
                    a.word AS start_word, b.word AS end_word,
                    a.character AS start_char, b.character AS end_char)
            ) AS passages""",
            "ids AS item_ids",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "aggregate(passages, 0L, (n, p) -> n + p.end_word - p.start_word) AS n_hit",
            "passages",
            "item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_passages` and return the rest unchanged."""
    matches = find_benchmark_passages(docs, benchmark, window_words)
    contaminated = materialize(matches.filter("n_hit > 0").select("doc_id"))
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["doc_id"]), "left_anti"
    )


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield each shard's ids and texts, fetching one partition at a time.

    Always yields at least one shard.
    """
    ids, texts, total_bytes = [], [], 0
    items = benchmark.select(col("item_id").cast("string"), text_of("text"))
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text.encode()) + len(item_id or "") + 1
        if ids and total_bytes + item_bytes > shard_bytes:
            yield pa.array(ids, pa.string()), pa.array(texts, pa.string())
            ids, texts, total_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        total_bytes += item_bytes
    yield pa.array(ids, pa.string()), pa.array(texts, pa.string())


def _scan_batches(
    shard: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, windows = shard.value
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        row_indices = np.arange(len(batch) + 1)
        doc_indices, starts, ends, matched_windows = windows.search(words)
        item_doc_indices, item_indices = windows.holders(doc_indices, matched_windows)

        doc_indices, starts, ends = np.sort([doc_indices, starts, ends])
        is_span_start = np.ones(len(doc_indices), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        doc_indices = doc_indices[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                **_match_boundaries(words, doc_indices, starts, ends),
                "item_ids": list_array(
                    item_ids.take(item_indices),
                    np.searchsorted(item_doc_indices, row_indices),
                ),
            }
        )


def _match_boundaries(
    words: Words, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    """Return each span's start and end as word and character offsets within its document."""
    char_offsets = byte_to_char_offsets(words.data)
    list_offsets = np.searchsorted(doc_indices, np.arange(len(words.bounds)))

    def build_boundary_lists(word_pos: np.ndarray, byte_pos: np.ndarray) -> pa.Array:
        positions = [
            word_pos - words.bounds[doc_indices],
            char_offsets[byte_pos] - char_offsets[words.offsets[doc_indices]],
        ]
        return list_array(
            pa.StructArray.from_arrays(positions, ["word", "character"]), list_offsets
        )

    return {
        "opens": build_boundary_lists(starts, words.starts[starts]),
        "closes": build_boundary_lists(ends, words.ends[ends - 1]),
    }
