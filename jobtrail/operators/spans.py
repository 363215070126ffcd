"""Merge overlapping or nearby time spans using session windows."""

from pyspark.sql import DataFrame

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.times import MICROS_PER_SECOND


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, *agg_exprs: str
) -> DataFrame:
    """Merge each key's ``[started_at, ended_at]`` spans that are at most ``gap_seconds`` apart.

    All spans for a key are processed in one task. Pre-aggregate events to one span per
    ``gap_seconds`` bucket, so the span count depends on the time range rather than event volume.
    """
    micros = f"unix_micros(ended_at) - unix_micros(started_at) + {gap_seconds * MICROS_PER_SECOND:d}L"
    gap_duration = f"make_interval(0, 0, 0, 0, 0, 0, CAST({micros} AS DECIMAL(18)) / {MICROS_PER_SECOND})"
    return (
        spans.groupBy(*parse_exprs(key, f"session_window(started_at, {gap_duration})"))
        .agg(
            *parse_exprs(
                "min(started_at) AS started_at", "max(ended_at) AS ended_at", *agg_exprs
            )
        )
        .drop("session_window")
    )
