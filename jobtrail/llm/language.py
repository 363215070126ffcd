"""Compression-based language identification using per-language zstd dictionaries."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from jobtrail.functions.sql import parse_exprs
from jobtrail.llm.batches import select_id_and_text, broadcast_value, split_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_COMPRESSION_LEVEL = 6
# Compress in segments, since back-references within a long text soon outweigh dictionary matches.
_SEGMENT_BYTES = 2048
# zstd stores very short inputs raw, regardless of dictionary; zero padding forces compression.
_PADDING = bytes(32)
_MAX_ENTRY_LENGTH = 32
_BYTES_PER_LOG_ODDS = 2.0
_PREDICTIONS_SCHEMA = (
    "doc_id long, lang string, best_guess string, score double, margin double"
)


def fit_language_dictionaries(
    docs: DataFrame, sample_docs: int = 1000, dictionary_bytes: int = 128 << 10
) -> dict[str, bytes]:
    """Build a raw dictionary per language from ``(doc_id, text, lang)``, most frequent language first.

    Each language is fitted on at most ``sample_docs`` full documents, sampled by ID hash. Its
    dictionary holds the words with the highest document frequency, up to ``dictionary_bytes``. The
    most frequent words come last, where matches are cheapest to encode.

    Rows with a null language are skipped, as are languages whose sample has no letters. Ties are
    broken by code point. To bound the model size, raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    labelled_docs = select_id_and_text(docs, "lang").filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {MAX_LANGUAGES} languages")
    # Prefilter at twice the target sampling fraction so that only a few texts are shuffled.
    sample_fractions = docs.sparkSession.createDataFrame(
        [(lang, 2 * sample_docs / count) for lang, count in doc_counts.items()],
        "lang string, share double",
    )
    sample = (
        labelled_docs.join(broadcast(sample_fractions), "lang")
        .selectExpr(
            "*", "shiftrightunsigned(xxhash64(doc_id), 11) / pow(2, 53) AS draw"
        )
        .filter("draw < share")
        .selectExpr(
            "lang",
            "text",
            "row_number() OVER (PARTITION BY lang ORDER BY draw) AS pick",
        )
        .filter(f"pick <= {sample_docs:d}")
    )
    frequency_window = "PARTITION BY lang ORDER BY count DESC, word"
    dictionaries = (
        sample.mapInArrow(_distinct_words, "lang string, word string")
        .groupBy("lang", "word")
        .count()
        .selectExpr(
            "lang",
            "word",
            f"sum(octet_length(word) + 1) OVER ({frequency_window}) AS used",
        )
        .filter(f"used < {dictionary_bytes:d}")
        .groupBy("lang")
        .agg(
            *parse_exprs(
                "array_join(sort_array(collect_list(struct(used, word)), false).word, ' ')"
            )
        )
    )
    sorted_rows = sorted(
        dictionaries.collect(), key=lambda row: (-doc_counts[row.lang], row.lang)
    )
    return {lang: f" {words} ".encode() for lang, words in sorted_rows}


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of each ``(doc_id, text)`` row from its full text, without a shuffle.

    Each text is normalized to lowercase letters and compressed with every dictionary.

    - ``best_guess`` is the language with the smallest compressed size; ties go to the first listed.
    - ``margin`` is the relative size reduction over the runner-up, or 1 if there is no runner-up.
    - ``lang`` is the best guess, or ``und`` if the margin is below ``min_margin``.
    - ``score``, from 0 to 1, is the best guess's softmax probability based on compressed size.

    Returns ``und`` with score and margin 0 if the text is null or has no letters, or if there are
    no dictionaries. Duplicate rows are each labelled, and other columns are ignored.
    """
    model = broadcast_value(docs.sparkSession, dictionaries)
    return select_id_and_text(docs).mapInArrow(
        partial(_predict_languages, model, min_margin), _PREDICTIONS_SCHEMA
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase each text, prepend a space and collapse runs of non-letters to a single space."""
    prefixed = pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    return pc.replace_substring_regex(prefixed, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct words, chunking long ones (e.g. in scripts without spaces)."""
    for batch in split_batches(batches):
        row_ids, words = [], []
        for row, text in enumerate(_normalize_texts(batch["text"]).to_pylist()):
            chunks = {
                word[start : start + _MAX_ENTRY_LENGTH]
                for word in set(text.split())
                for start in range(0, len(word), _MAX_ENTRY_LENGTH)
            }
            row_ids += [row] * len(chunks)
            words += chunks
        languages = batch["lang"].take(pa.array(row_ids, pa.int64()))
        yield pa.record_batch({"lang": languages, "word": pa.array(words, pa.string())})


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)


def _split_segments(text: bytes) -> list[bytes]:
    starts = range(0, len(text), _SEGMENT_BYTES)
    return [text[start : start + _SEGMENT_BYTES] + _PADDING for start in starts]


def _predict_languages(
    model: Broadcast, min_margin: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dictionaries = model.value or {UNDETERMINED: b" "}
    labels = pa.array([*dictionaries, UNDETERMINED])
    compressors = [
        _build_compressor(content).compress for content in dictionaries.values()
    ]
    for batch in split_batches(batches):
        segmented_texts = list(
            map(
                _split_segments,
                _normalize_texts(batch["text"]).cast(pa.large_binary()).to_pylist(),
            )
        )
        sizes = np.array(
            [
                [sum(map(len, map(compress, segments))) for segments in segmented_texts]
                for compress in compressors
            ]
        )
        is_classifiable = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = is_classifiable & bool(model.value)
        min_size, *other_sizes = np.sort(sizes, axis=0)
        margin = is_classifiable * (
            1 - min_size / other_sizes[0] if other_sizes else 1.0
        )
        best_idx = np.where(is_classifiable, sizes.argmin(axis=0), len(dictionaries))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang": labels.take(
                    np.where(margin >= min_margin, best_idx, len(dictionaries))
                ),
                "best_guess": labels.take(best_idx),
                "score": is_classifiable
                / np.exp((min_size - sizes) / _BYTES_PER_LOG_ODDS).sum(axis=0),
                "margin": margin,
            }
        )
