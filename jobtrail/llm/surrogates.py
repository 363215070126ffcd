"""Replace PII and secrets with realistic surrogates, consistently across a corpus."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from jobtrail.functions.sql import parse_exprs
from jobtrail.llm.batches import select_id_and_text, split_batches
from jobtrail.llm.entities import find_mentions, apply_original_format
from jobtrail.llm.pseudonyms import ATTEMPTS_PER_SIZE, generate_pseudonym
from jobtrail.operators.joins import skew_join
from jobtrail.sources.workspace import materialize

_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}
_MENTION_TYPE = pa.struct(_SPAN_FIELDS | {"value": pa.string(), "gender": pa.string()})
_MENTIONS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "mentions": pa.list_(_MENTION_TYPE)}
)
_REPLACEMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "replacements": pa.list_(pa.struct(_SPAN_FIELDS)),
    }
)
_CANDIDATES_SCHEMA = "kind string, value string, attempt long, surrogate string"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize full ``(doc_id, text)`` documents and return ``(doc_id, text, replacements)``.

    Replaces email addresses, phone, card, social security and IBAN numbers, IP addresses, access
    keys, passwords and names. Names are detected when they follow a title or an introduction,
    start with a common given name, or label an email address. ``replacements`` lists the
    ``(start, end, kind)`` of each surrogate in the output text.

    Surrogates preserve the original's type, format, script and check digit validity, and names
    keep their conventional gender. An entity maps to the same surrogate regardless of location or
    formatting. Given names and surnames are replaced separately, so "Maria Lopez" and "Ms Lopez"
    still refer to the same person. :func:`assign_surrogates` prevents collisions between distinct
    entities. Keep ``key`` secret.

    Only texts with a mention are shuffled. All others, including null and empty texts, are returned
    unchanged. Duplicate rows get identical replacements, and other columns are ignored.
    """
    texts = select_id_and_text(docs, *parse_exprs("text IS NULL AS no_text"))
    matched_docs = materialize(
        texts.mapInArrow(
            _docs_with_mentions, from_arrow_schema(_MENTIONS_SCHEMA)
        ).selectExpr("*", "monotonically_increasing_id() AS row")
    )
    mentions = matched_docs.selectExpr("row", "inline(mentions)")
    edits = (
        skew_join(mentions, assign_surrogates(mentions, key), "kind", "value")
        .groupBy("row")
        .agg(
            *parse_exprs(
                "sort_array(collect_list(struct(start, end, kind, surrogate))) AS edits"
            )
        )
    )
    edited_docs = (
        matched_docs.join(edits, "row")
        .select("doc_id", "text", "edits")
        .mapInArrow(_apply_batch_edits, from_arrow_schema(_REPLACEMENTS_SCHEMA))
    )
    unmatched_docs = texts.mapInArrow(_docs_without_mentions, texts.schema)
    return edited_docs.union(
        unmatched_docs.selectExpr("doc_id", "IF(no_text, NULL, text)", "array()")
    )


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Return ``(kind, value, surrogate)`` for each entity in the ``(kind, value, gender)`` rows.

    Within a kind, surrogates are unique and never equal an original value. Keyed candidates are
    generated for each entity, and those already in use are discarded. Collisions are resolved by
    earliest attempt, then smallest value, and unassigned entities are retried. Formats with too
    few unused values are lengthened, so every entity is eventually assigned a surrogate.
    """
    if not key:
        raise ValueError("the key must not be empty")
    pending = materialize(
        mentions.groupBy("kind", "value").agg(
            *parse_exprs("mode(gender, true) AS gender")
        )
    )
    reserved = pending.selectExpr("kind", "value AS surrogate")
    assignments = []
    attempts = range(2)
    while True:
        candidates = pending.mapInArrow(
            partial(_generate_candidates, key, attempts), _CANDIDATES_SCHEMA
        )
        newly_assigned = materialize(
            skew_join(candidates, reserved, "kind", "surrogate", how="left_anti")
            .groupBy("kind", "surrogate")
            .agg(*parse_exprs("min(struct(attempt, value)) AS winner"))
            .groupBy("kind", "winner.value")
            .agg(*parse_exprs("min_by(surrogate, winner.attempt) AS surrogate"))
        )
        assignments.append(newly_assigned)
        if newly_assigned.count() == pending.count():
            return reduce(DataFrame.union, assignments)
        pending = materialize(
            pending.join(newly_assigned, ["kind", "value"], "left_anti")
        )
        reserved = reserved.union(newly_assigned.select("kind", "surrogate"))
        attempts = range(attempts.stop, attempts.stop + ATTEMPTS_PER_SIZE)


def _docs_with_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        if mentions_by_row := find_mentions(batch["text"]):
            rows = batch.take(list(mentions_by_row))
            yield pa.record_batch(
                [rows["doc_id"], rows["text"], list(mentions_by_row.values())],
                _MENTIONS_SCHEMA,
            )


def _docs_without_mentions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield batch.take(
            np.delete(np.arange(len(batch)), list(find_mentions(batch["text"])))
        )


def _generate_candidates(
    key: bytes, attempts: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entities = batch.to_pylist()
        for attempt in attempts:
            candidates = [
                generate_pseudonym(key, attempt=attempt, **entity)
                for entity in entities
            ]
            yield pa.record_batch(
                {
                    "kind": batch["kind"],
                    "value": batch["value"],
                    "attempt": np.full(len(batch), attempt),
                    "surrogate": pa.array(candidates, pa.string()),
                }
            )


def _apply_batch_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield pa.RecordBatch.from_pylist(
            [_apply_edits(**row) for row in batch.to_pylist()], _REPLACEMENTS_SCHEMA
        )


def _apply_edits(doc_id: int, text: str, edits: list[dict]) -> dict:
    parts, replacements, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        formatted = apply_original_format(text[start:end], kind, surrogate)
        parts += [text[cursor:start], formatted]
        replacements.append((start + shift, start + shift + len(formatted), kind))
        cursor = end
        shift = shift + len(formatted) - (end - start)
    return {
        "doc_id": doc_id,
        "text": "".join([*parts, text[cursor:]]),
        "replacements": replacements,
    }
