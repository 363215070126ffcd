"""Sliced computations match a standard window function over the whole group."""

import pytest

from jobtrail.operators.ordered import (
    OrderedGroups,
    as_of_join,
    running_max,
    running_min,
    previous_non_null,
    top_n_per_group,
    total,
)
from tests.comparing import as_tuples, assert_same_rows

ORDERED_WINDOW = "PARTITION BY key ORDER BY n"
PRECEDING_WINDOW = f"{ORDERED_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@pytest.fixture
def rows(spark):
    """Return three groups (one with a null key) with gaps in `n` and nulls in `value`."""
    return (
        spark.range(-100, 300)
        .filter("pmod(hash(id, 1), 5) > 0")
        .selectExpr(
            "nullif(least(pmod(hash(id, 2), 6), 2), 0) AS key",
            "id AS n",
            "nullif(pmod(hash(id DIV 5), 3), 0) AS value",
        )
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_aggregates(rows, width):
    result_df = OrderedGroups(rows, ["key"], ["n"], f"n DIV {width}").scan(
        below=total("value"),
        through=total("value", inclusive=True),
        high=running_max("n * value"),
        low=running_min("-n * value", inclusive=True),
        before=previous_non_null("value"),
    )
    expected_df = rows.selectExpr(
        "*",
        f"coalesce(sum(value) OVER ({PRECEDING_WINDOW}), 0) AS below",
        f"coalesce(sum(value) OVER ({ORDERED_WINDOW}), 0) AS through",
        f"max(n * value) OVER ({PRECEDING_WINDOW}) AS high",
        f"min(-n * value) OVER ({ORDERED_WINDOW}) AS low",
        f"last(value, true) OVER ({PRECEDING_WINDOW}) AS before",
    )
    assert_same_rows(result_df, expected_df)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_consecutive_runs_with_duplicate_rows(rows, width):
    groups = OrderedGroups(
        rows.union(rows), ["key"], ["n"], f"n DIV {width}", distinct=True
    )
    runs_df = groups.runs(["n", "value"], breaks="NOT previous.value <=> this.value")
    expected_df = rows.selectExpr(
        "*",
        f"lag(n) OVER ({ORDERED_WINDOW}) AS before",
        f"lag(value, 1, -1) OVER ({ORDERED_WINDOW}) <=> value AS same",
    ).selectExpr(
        "n", "before", f"max(IF(same, NULL, n)) OVER ({ORDERED_WINDOW}) AS start"
    )
    assert_same_rows(
        runs_df.selectExpr("n", "previous.n AS before", "run_start.n AS start"),
        expected_df,
    )


@pytest.mark.parametrize("prunable", [1000, -1])
def test_top_n_per_group(rows, configure, tiny_slices, prunable):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": prunable})
    ranked_df = rows.selectExpr(
        "*", f"row_number() OVER ({ORDERED_WINDOW} DESC) AS rank"
    )
    assert_same_rows(
        top_n_per_group(rows, ["key"], "n", 9), ranked_df.filter("rank <= 9")
    )


def test_as_of_join_includes_exact_timestamp_matches(spark, tiny_slices):
    facts_df = spark.range(1, 4).selectExpr(
        "'k' AS key", "timestamp_seconds(100 * id) AS at", "id fact"
    )
    probes_df = spark.sql(
        "VALUES ('k', 99), ('k', 100), ('k', 299), ('other', 300) AS t (key, s)"
    )
    joined_df = as_of_join(
        probes_df.selectExpr("*", "timestamp_seconds(s) AS at"),
        facts_df,
        ["key"],
        running_max("fact"),
    )
    assert as_tuples(joined_df.select("s", "found")) == [
        (99, None),
        (100, 1),
        (299, 2),
        (300, None),
    ]
