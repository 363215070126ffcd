"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def parse_exprs(*expressions: str) -> list[Column]:
    """Parse SQL expressions for DataFrame methods that only accept columns."""
    return [expr(expression) for expression in expressions]


def literal(value: str | int) -> str:
    """Format a library constant as a SQL literal. Use ``F.lit`` for user input."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def double_array_literal(values: Iterable[float]) -> str:
    """Format numbers as a SQL ``array<double>`` literal."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` equals one of the constants in ``choices``."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def map_lookup(
    value: str, mapping: Mapping[str, str | int], otherwise: str = "NULL"
) -> str:
    """Build a ``CASE`` expression that looks up ``value`` in a constant mapping."""
    branches = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Also works inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_columns_computed_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Catalyst pushes a filter through a projection by inlining each column's expression, which
    would parse a JSON body once per reference. A generator prevents this inlining, while filters
    on the other columns are still pushed down to the scan.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return df.selectExpr("*", f"inline_outer(array(struct({fields})))")
