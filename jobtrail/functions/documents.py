"""Expressions for HTTP responses and strict JSON parsing."""

import secrets
from collections.abc import Mapping

from jobtrail.functions.sql import let, literal

# Use random field names so that input documents cannot spoof or collide with the envelope.
_ENVELOPE, _END, _UNREADABLE = (f"_{secrets.token_hex(8)}" for _ in range(3))
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'columnNameOfCorruptRecord', '{_UNREADABLE}')"
)
_INTEGER_TYPES = ("int", "bigint")


def is_http_success(http_status: str = "http_status") -> str:
    """Check for a 2xx status. Evaluates to false, never null, if there was no response."""
    return f"coalesce({http_status} BETWEEN 200 AND 299, false)"


def parse_json_object(text: str, field_types: Mapping[str, str]) -> str:
    """Parse ``text`` into a struct of ``field_types``; null if it is not a matching JSON object."""
    casts = ", ".join(
        f"CAST(raw.`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in field_types.items()
    )
    return let(
        "raw",
        parse_validated_json_object(text, field_types),
        f"IF(raw IS NULL, NULL, struct({casts}))",
    )


def parse_validated_json_object(text: str, field_types: Mapping[str, str]) -> str:
    """Like :func:`parse_json_object`, but leave integers as variants to be cast where needed.

    ``from_json`` alone stops after the first value, so it would accept ``{} junk``. The text is
    therefore parsed as the first element of an array whose second element must be an end marker.
    Integers are validated after parsing, so only the last value of a duplicate key is checked.
    """
    int_fields = {
        name: dtype for name, dtype in field_types.items() if dtype in _INTEGER_TYPES
    }
    read_types = {
        **field_types,
        **dict.fromkeys(int_fields, "variant"),
        _END: "boolean",
    }
    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in read_types.items())
    schema = f"{_ENVELOPE} ARRAY<STRUCT<{fields}>>, {_UNREADABLE} STRING"
    wrapped = f"""concat('{{"{_ENVELOPE}":[', {text}, ',{{"{_END}":true}}]}}')"""
    payload = f"get(parsed.{_ENVELOPE}, 0)"
    checks = [
        f"parsed.{_UNREADABLE} IS NULL",
        f"size(parsed.{_ENVELOPE}) = 2",
        f"get(parsed.{_ENVELOPE}, 1).{_END}",
        *(
            _is_integer_or_null(f"{payload}.`{name}`", dtype)
            for name, dtype in int_fields.items()
        ),
    ]
    parsed = f"from_json({wrapped}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"
    return let("parsed", parsed, f"IF({' AND '.join(checks)}, {payload}, NULL)")


def _is_integer_or_null(variant: str, dtype: str) -> str:
    type_check = f"schema_of_variant({variant}) = 'BIGINT'"
    if dtype != "bigint":
        type_check += f" AND try_cast({variant} AS {dtype}) IS NOT NULL"
    return f"({variant} IS NULL OR is_variant_null({variant}) OR {type_check})"


def to_json_string(struct: str) -> str:
    """Serialize a struct as single-line JSON, omitting null fields regardless of session config."""
    return f"to_json({struct}, map('ignoreNullFields', 'true'))"
