"""Count tokens per section or field, tokenizing each full document once.

Tokenizing sections separately changes the tokens at their boundaries, so the counts would not sum
to what a model sees. Instead, the full text's token spans are interval-joined to the sections.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, length, lit, struct

from jobtrail.llm.batches import (
    expand_ranges,
    select_id_and_text,
    lengths_to_offsets,
    broadcast_value,
    split_batches,
    text_of,
)
from jobtrail.llm.tokenizing import TextEncoder

AttributionRule = Literal["largest", "first", "proportional"]

LINE_PATTERN = r"[^\n]*\n|[^\n]+"

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "doc_id long, section_no long, name string, start long, end long, "
    "tokens double, crossing_tokens long, doc_tokens long"
)


def concat_fields(df: DataFrame, *fields: str, separator: str = "\n") -> DataFrame:
    """Concatenate ``fields`` and return ``(doc_id, text, sections)`` with one section per field.

    Null fields are treated as empty.
    """
    sections, start = [], lit(0)
    for field in fields:
        end = start + length(text_of(field))
        name = lit(field).alias("name")
        sections.append(struct(name, start.alias("start"), end.alias("end")))
        start = end + len(separator)
    text = concat_ws(separator, *map(text_of, fields))
    return df.select("doc_id", text.alias("text"), array(*sections).alias("sections"))


def count_section_tokens(
    docs: DataFrame,
    sections_col: str | None = None,
    pattern: str = LINE_PATTERN,
    rule: AttributionRule = "largest",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count tokens per section of full ``(doc_id, text)`` documents, without a shuffle.

    ``sections_col`` names an array column of ``(name, start, end)`` half-open character ranges.
    If omitted, each match of ``pattern`` is a section, by default each line including its line
    break. A token that spans multiple sections is attributed according to ``rule``:

    - ``largest``: to the section with the largest character overlap, or the earliest on a tie;
    - ``first``: to the earliest section;
    - ``proportional``: to all of them, in proportion to their character overlap.

    Returns one row per section with a zero-based ``section_no``, ``name``, ``start``, ``end``,
    ``tokens``, ``crossing_tokens`` (tokens shared with another section) and ``doc_tokens``. An extra
    row per document, with a null ``section_no``, counts the tokens outside all sections, so
    ``tokens`` always sums to ``doc_tokens``.

    Null text is treated as empty and has no tokens. Null arrays and sections with a null start or
    end are skipped. Sections are clipped to the text, and any overlap is assigned to the section
    that starts first. Duplicate rows are counted separately, and other columns are ignored.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(
            f"rule must be one of {get_args(AttributionRule)}, not {rule!r}"
        )
    extra_cols = (
        [col(sections_col).cast(_SECTIONS_TYPE).alias("sections")]
        if sections_col
        else []
    )
    encoder = broadcast_value(docs.sparkSession, TextEncoder(tokenizer_file))
    count_tokens = partial(_count_batch_tokens, encoder, re.compile(pattern), rule)
    return select_id_and_text(docs, *extra_cols).mapInArrow(
        count_tokens, _COUNTS_SCHEMA
    )


def _extract_sections(batch: pa.RecordBatch, pattern: re.Pattern) -> list[tuple]:
    """Return sorted ``(row, start, section_no, end, name)`` tuples for all sections."""
    if "sections" not in batch.column_names:
        return [
            (row, match.start(), section_no, match.end(), match.lastgroup)
            for row, text in enumerate(batch["text"].to_pylist())
            for section_no, match in enumerate(pattern.finditer(text))
        ]
    return sorted(
        (row, section["start"], section_no, section["end"], section["name"])
        for row, sections in enumerate(batch["sections"].to_pylist())
        for section_no, section in enumerate(sections or [])
        if section and section["start"] is not None and section["end"] is not None
    )


def _crossing_token_weights(
    token_idx: np.ndarray, overlap: np.ndarray, rule: AttributionRule
) -> np.ndarray:
    """Return the weight of each (section, crossing token) pair. Pairs must be in section order."""
    if rule == "proportional":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    order = np.lexsort([-overlap, token_idx] if rule == "largest" else [token_idx])
    weights = np.zeros(len(token_idx))
    weights[order[np.diff(token_idx[order], prepend=-1) != 0]] = 1
    return weights


def _attribute_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: AttributionRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join sorted tokens to sorted, disjoint sections; return token and crossing counts."""
    start_idx = np.searchsorted(token_ends, starts, "right")
    stop_idx = np.where(starts < ends, np.searchsorted(token_starts, ends), start_idx)
    section_idx, token_idx = expand_ranges(start_idx, stop_idx)
    is_crossing = np.bincount(token_idx)[token_idx] > 1
    section_idx = section_idx[is_crossing]
    token_idx = token_idx[is_crossing]
    overlap = np.minimum(token_ends[token_idx], ends[section_idx])
    overlap -= np.maximum(token_starts[token_idx], starts[section_idx])
    crossing_counts = np.bincount(section_idx, minlength=len(starts))
    attributed = np.bincount(
        section_idx, _crossing_token_weights(token_idx, overlap, rule), len(starts)
    ).astype(float)
    return stop_idx - start_idx - crossing_counts + attributed, crossing_counts


def _count_batch_tokens(
    encoder: Broadcast,
    pattern: re.Pattern,
    rule: AttributionRule,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        token_starts, token_ends, bounds = encoder.value.spans(batch["text"])
        doc_tokens = np.diff(bounds)
        lengths = pc.utf8_length(batch["text"]).to_numpy()

        sections = _extract_sections(batch, pattern)
        spans = np.array([section[:4] for section in sections], np.int64).reshape(-1, 4)
        row_ids, starts, section_numbers, ends = spans.T
        doc_offsets = lengths_to_offsets(lengths)[row_ids]
        starts = doc_offsets + starts.clip(0, lengths[row_ids])
        ends = np.maximum.accumulate(
            np.maximum(starts, doc_offsets + ends.clip(0, lengths[row_ids]))
        )
        starts[1:] = np.maximum(starts[1:], ends[:-1])

        token_counts, crossing_counts = _attribute_tokens(
            token_starts, token_ends, starts, ends, rule
        )
        section_batch = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_ids),
                "section_no": section_numbers,
                "name": pa.array([section[4] for section in sections], pa.string()),
                "start": starts - doc_offsets,
                "end": ends - doc_offsets,
                "tokens": token_counts,
                "crossing_tokens": crossing_counts,
                "doc_tokens": doc_tokens[row_ids],
            }
        )
        unattributed = {
            field.name: pa.nulls(len(batch), field.type)
            for field in section_batch.schema
        } | {
            "doc_id": batch["doc_id"],
            "tokens": doc_tokens
            - np.bincount(row_ids, token_counts, len(batch)).astype(float).round(),
            "crossing_tokens": np.zeros_like(doc_tokens),
            "doc_tokens": doc_tokens,
        }
        yield pa.concat_batches([section_batch, pa.record_batch(unattributed)])
