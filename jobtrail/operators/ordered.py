"""Skew-resistant window computations over ordered groups.

A window partitioned by job, login or name sends a whole group to one task. This module splits each
group into *slices*, contiguous ranges of its sort order, and computes results in three steps:

1. Apply a window within each slice, in parallel.
2. Apply a window over one summary row per slice to compute the carry-over from earlier slices.
3. Join the carry-over back to each slice's rows.

The rows are shuffled once. Steps 1 and 2 reuse that shuffle, and groups that fit in one slice
produce no carry-over rows for the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.sources.workspace import materialize

SLICE_ROWS_SETTING = "spark.jobtrail.sliceRows"

_POSITION_COLUMN = "_place"
_SLICE_KEYS = ["_hash", "_group", "_slice"]
_CROSS_SLICE_WINDOW = "PARTITION BY _group ORDER BY _slice"
_EXCLUSIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_INCLUSIVE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the configured slice size, in consecutive rows, sequence numbers or line numbers."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, "8192"))


@dataclass(frozen=True)
class RunningAggregate:
    """Definition of a running aggregate for :meth:`OrderedGroups.scan`.

    The frame covers all preceding rows, plus the current row and its ties if ``inclusive``.
    ``fold`` aggregates sorted values, ``summary`` aggregates unsorted values, and ``merge``
    combines the partial results of an earlier and a later range.
    """

    value: str
    inclusive: bool
    fold: str
    summary: str
    merge: str


def total(expr: str, inclusive: bool = False) -> RunningAggregate:
    """Return a running sum, which is 0 for an empty frame."""
    merge = "coalesce({earlier}, 0) + coalesce({later}, 0)"
    return RunningAggregate(expr, inclusive, "sum({value})", "sum({value})", merge)


def running_max(expr: str, inclusive: bool = False) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(
        expr, inclusive, "max({value})", "max({value})", "greatest({earlier}, {later})"
    )


def running_min(expr: str, inclusive: bool = False) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(
        expr, inclusive, "min({value})", "min({value})", "least({earlier}, {later})"
    )


def previous_non_null(expr: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    summary = "max_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)"
    return RunningAggregate(
        expr, False, "last({value}, true)", summary, "coalesce({later}, {earlier})"
    )


class OrderedGroups:
    """Rows grouped by ``keys`` (null-safe) and sorted ascending by the ``order`` expressions.

    ``slice_by`` must be a non-decreasing expression in that order. With ``distinct``, rows are
    deduplicated before the shuffle; use it only when each slice has a bounded number of distinct
    rows. Every column of ``df`` is shuffled, so select the required columns first.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slice_by: str,
        distinct: bool = False,
    ):
        self._order = ", ".join(order)
        self._within_slice = (
            f"PARTITION BY {', '.join(_SLICE_KEYS)} ORDER BY {self._order}"
        )
        # Without keys, all rows form one group. A literal key would work, but triggers Spark's
        # single-partition warning even though only one summary row per slice is moved there.
        group_expr = f"struct({', '.join(keys or [f'({slice_by}) IS NULL'])})"
        # The hash is a cheap leading sort key. Packing rows into structs prevents Catalyst from
        # pruning columns per branch, which would give each branch its own scan and shuffle.
        packed = df.selectExpr(
            f"xxhash64({group_expr}, {slice_by}) AS _hash",
            f"{group_expr} AS _group",
            f"{slice_by} AS _slice",
            "struct(*) AS _row" if distinct else "array(struct(*)) AS _rows",
        )
        if distinct:
            partitioned = packed.groupBy(*_SLICE_KEYS).agg(
                *parse_exprs("collect_set(_row) AS _rows")
            )
        else:
            partitioned = packed.repartition(*_SLICE_KEYS)
        self._columns = [column for column in df.columns if column != _POSITION_COLUMN]
        self._rows = partitioned.selectExpr(*_SLICE_KEYS, "inline_outer(_rows)")

    @classmethod
    def by_number(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_expr: str,
        *tiebreakers: str,
        distinct: bool = False,
    ) -> "OrderedGroups":
        """Order by an integer, such as a poll's ``seq`` or a line number, then by ``tiebreakers``."""
        slice_by = f"({order_expr}) DIV {get_rows_per_slice(df.sparkSession)}"
        return cls(df, keys, [order_expr, *tiebreakers], slice_by, distinct)

    @classmethod
    def by_sorting(
        cls, df: DataFrame, keys: Sequence[str], *order: str
    ) -> "OrderedGroups":
        """Order by any expressions, such as a timestamp and tiebreakers. Ties have no fixed order.

        A time range can contain any number of rows, so slices are assigned by row position after
        a global sort. This keeps slices balanced even when events arrive in bursts.
        """
        return cls.as_sorted(df.orderBy(*parse_exprs(*keys, *order)), keys)

    @classmethod
    def as_sorted(cls, df: DataFrame, keys: Sequence[str]) -> "OrderedGroups":
        """Preserve the existing row order, from the first partition to the last."""
        # Materialize so that every downstream branch sees the same generated IDs.
        indexed = materialize(
            df.selectExpr("*", f"monotonically_increasing_id() AS {_POSITION_COLUMN}")
        )
        return cls.by_number(indexed, keys, _POSITION_COLUMN)

    def rows(self) -> DataFrame:
        """Return the input rows, reusing the shuffle instead of recomputing them."""
        return self._rows.selectExpr(*self._columns)

    def scan(self, **aggregates: RunningAggregate) -> DataFrame:
        """Return the rows with an additional column for each running aggregate."""
        local_exprs = []
        summary_exprs = []
        carry_exprs = []
        merge_exprs = []
        for name, agg in aggregates.items():
            local_col = f"_own_{name}"
            carry_col = f"_carry_{name}"
            frame = _INCLUSIVE_FRAME if agg.inclusive else _EXCLUSIVE_FRAME
            fold = agg.fold.format(value=agg.value)
            summary = agg.summary.format(
                value=agg.value, order=f"struct({self._order})"
            )
            local_exprs.append(
                f"{fold} OVER ({self._within_slice} {frame}) AS {local_col}"
            )
            summary_exprs.append(f"{summary} AS {local_col}")
            carry_exprs.append(
                f"{agg.fold.format(value=local_col)} OVER ({_CROSS_SLICE_WINDOW} {_EXCLUSIVE_FRAME}) AS {carry_col}"
            )
            merge_exprs.append(
                f"{agg.merge.format(earlier=carry_col, later=local_col)} AS {name}"
            )
        carry_over = (
            self._rows.groupBy(*_SLICE_KEYS)
            .agg(*parse_exprs(*summary_exprs))
            .selectExpr(*_SLICE_KEYS, *carry_exprs)
            .filter(" OR ".join(f"_carry_{name} IS NOT NULL" for name in aggregates))
        )
        return (
            self._rows.selectExpr("*", *local_exprs)
            .join(carry_over, _SLICE_KEYS, "left")
            .selectExpr(*self._columns, *merge_exprs)
        )

    def runs(self, columns: Sequence[str], breaks: str) -> DataFrame:
        """Split each group into runs of consecutive rows. The sort order must have no ties.

        ``breaks`` is a predicate on ``previous`` and ``this``, the structs of ``columns`` for two
        adjacent rows; a new run starts where it is true. The result adds two such structs:
        ``previous``, null for a group's first row, and ``run_start``, the first row of the run.
        """
        within = self._within_slice
        sort_key = f"struct({self._order})"
        local_runs = (
            self._rows.selectExpr("*", f"struct({', '.join(columns)}) AS this")
            .selectExpr("*", f"lag(this) OVER ({within}) AS previous")
            .selectExpr(
                "*",
                f"first(this) OVER ({within} ROWS UNBOUNDED PRECEDING) AS _first",
                f"""last(IF(previous IS NOT NULL AND ({breaks}), this, NULL), true)
                    OVER ({within} ROWS UNBOUNDED PRECEDING) AS _start""",
            )
        )
        carry_over = (
            local_runs.groupBy(*_SLICE_KEYS)
            .agg(
                *parse_exprs(
                    f"max_by(struct(_first, this, _start), {sort_key}) AS _end"
                )
            )
            .selectExpr(
                *_SLICE_KEYS,
                "_end._start",
                "_end._first AS this",
                f"lag(_end.this) OVER ({_CROSS_SLICE_WINDOW}) AS previous",
            )
            .selectExpr(
                "*", f"IF(previous IS NULL OR ({breaks}), this, NULL) AS _opening"
            )
            .selectExpr(
                *_SLICE_KEYS,
                "previous AS _carried_previous",
                f"""coalesce(_opening, last(coalesce(_start, _opening), true)
                    OVER ({_CROSS_SLICE_WINDOW} {_EXCLUSIVE_FRAME})) AS _carried_start""",
            )
            .filter("_carried_previous IS NOT NULL")
        )
        return local_runs.join(carry_over, _SLICE_KEYS, "left").selectExpr(
            *self._columns,
            "coalesce(previous, _carried_previous) AS previous",
            "coalesce(_start, _carried_start, _first) AS run_start",
        )


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], agg: RunningAggregate
) -> DataFrame:
    """Add ``found`` to each left row: ``agg`` over the matching right rows at or before its time.

    Both sides have ``keys`` and a timestamp ``at``. ``right`` also has a ``fact`` column, and
    ``agg`` is ``running_max("fact")`` or ``running_min("fact")``. The two sides are unioned into
    one timeline, so the cost is linear regardless of how many rows share a join key.
    """
    timeline = left.selectExpr("*", "true AS _probe").unionByName(
        right.selectExpr(*keys, "at", "fact", "false AS _probe"),
        allowMissingColumns=True,
    )
    timeline = timeline.selectExpr("*", "xxhash64(*) AS _tie")
    scanned = OrderedGroups.by_sorting(timeline, keys, "at", "_probe", "_tie").scan(
        found=agg
    )
    return scanned.filter("_probe").drop("_probe", "_tie", "fact")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_expr: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows by a unique ``order_expr``, with a 1-based ``rank``."""
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= group_limit_threshold:
        # Up to this threshold, each task keeps only its local top rows before the shuffle.
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_expr} DESC"
        ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS rank")
    else:
        scanned = OrderedGroups.by_number(df, keys, f"-{order_expr}").scan(
            above=total("1")
        )
        ranked = scanned.selectExpr("* EXCEPT (above)", "above + 1 AS rank")
    return ranked.filter(f"rank <= {n:d}").selectExpr(
        "* EXCEPT (rank)", "int(rank) AS rank"
    )
