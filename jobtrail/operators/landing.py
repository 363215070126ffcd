"""Validate raw JSON Lines and upsert their records into stored tables."""

from pyspark.sql import DataFrame

from jobtrail.functions.documents import parse_json_object
from jobtrail.functions.sql import with_columns_computed_once, parse_exprs, let
from jobtrail.operators.ordered import OrderedGroups, total
from jobtrail.sources.schemas import FEEDS, LANDING_LINES, Table

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_NON_NEGATIVE_COLUMNS = ("seq", "fetch_seq", "from_offset")


def _strict_cast_sql(field: str, kind: str) -> str:
    """Build SQL that casts a JSON value to column type ``kind``, or null on a type mismatch."""
    if kind == "timestamp":
        text = f"regexp_extract({_strict_cast_sql(field, 'string')}, r'{_ISO_TIMESTAMP_PATTERN}', 0)"
        return f"try_cast({text} AS TIMESTAMP)"
    json_types = {
        "string": "'STRING'",
        "array<string>": "'ARRAY<STRING>', 'ARRAY<VOID>'",
    }
    allowed_types = json_types.get(kind, "'BIGINT'")
    return f"IF(schema_of_variant({field}) IN ({allowed_types}), try_cast({field} AS {kind}), NULL)"


def _parse_record_sql(table: Table) -> str:
    """Build SQL that parses ``line`` into a table row; null for a non-object or a type mismatch.

    Fields are first read as variants, because ``from_json`` would coerce numbers to strings.
    """
    raw = parse_json_object("line", dict.fromkeys(table.columns, "variant"))
    fields = (
        f"{_strict_cast_sql(f'raw.{name}', kind)} AS {name}"
        for name, kind in table.columns.items()
    )
    has_valid_types = " AND ".join(
        f"(typed.{name} IS NOT NULL OR raw.{name} IS NULL OR is_variant_null(raw.{name}))"
        for name in table.columns
    )
    validated_record = f"IF(raw IS NOT NULL AND {has_valid_types}, typed, NULL)"
    return let(
        "raw", raw, let("typed", f"struct({', '.join(fields)})", validated_record)
    )


def _verdict_sql(table: Table) -> str:
    has_missing_field = " OR ".join(
        f"{table.name}.{name} IS NULL" for name in table.required
    )
    negative_checks = [
        f"{table.name}.{name} < 0"
        for name in _NON_NEGATIVE_COLUMNS
        if name in table.columns
    ]
    return f"""CASE WHEN {table.name} IS NULL THEN 'MALFORMED'
                    WHEN {has_missing_field} THEN 'MISSING_FIELD'
                    WHEN {" OR ".join(negative_checks) or "false"} THEN 'NEGATIVE' ELSE 'LOADED' END"""


def assign_line_ids(file_lines: DataFrame) -> DataFrame:
    """Assign increasing IDs to file lines in input order and project to the landing schema."""
    numbered = OrderedGroups(file_lines, [], ["position"], "split").scan(
        line_id=total("1")
    )
    return numbered.selectExpr(*LANDING_LINES.columns)


def validate_lines(landing_lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each line, and its typed record in the column named after its feed.

    The verdict is the first match among ``UNKNOWN_FEED``, ``MALFORMED``, ``MISSING_FIELD``,
    ``NEGATIVE`` and ``LOADED``. Supports streaming DataFrames.
    """
    record_exprs = {
        feed.name: f"IF(feed = '{feed.name}', {_parse_record_sql(feed)}, NULL)"
        for feed in FEEDS
    }
    when_clauses = " ".join(
        f"WHEN '{feed.name}' THEN {_verdict_sql(feed)}" for feed in FEEDS
    )
    return with_columns_computed_once(landing_lines, **record_exprs).selectExpr(
        "*", f"CASE feed {when_clauses} ELSE 'UNKNOWN_FEED' END AS verdict"
    )


def get_quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, unchanged, with their verdict."""
    return validated.filter("verdict != 'LOADED'").selectExpr(
        *LANDING_LINES.columns, "verdict"
    )


def get_loaded_records(validated: DataFrame, table: Table) -> DataFrame:
    """Return the loaded records of one feed, with the table's columns and ``line_id``."""
    loaded = validated.filter(f"feed = '{table.name}' AND verdict = 'LOADED'")
    return loaded.selectExpr(f"{table.name}.*", "line_id")


def merge_records(existing: DataFrame, incoming: DataFrame, table: Table) -> DataFrame:
    """Upsert by key, keeping the latest incoming record if there is one, else the existing row.

    ``change`` is ``inserted``, ``updated`` or ``unchanged``. Duplicate and superseded records are
    dropped map-side, before the single shuffle.
    """
    record_struct = f"struct({', '.join(table.columns)})"
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(
            *parse_exprs(
                f"first({record_struct}) FILTER (WHERE line_id IS NULL) AS old",
                f"max_by({record_struct}, line_id) AS new",
            )
        )
        .selectExpr(
            "coalesce(new, old) AS merged",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new != old THEN 'updated' ELSE 'unchanged' END AS change""",
        )
        .selectExpr("merged.*", "change")
    )
