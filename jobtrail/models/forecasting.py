"""Forecast daily job submissions per queue."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import double_array_literal, parse_exprs
from jobtrail.functions.times import utc_date
from jobtrail.operators.requests import EFFECTIVE_QUEUE
from jobtrail.plans.records import Records
from jobtrail.sources.workspace import materialize

_DAYS_PER_WEEK = 7
# Half-lives, in days, of the observation weights for the trend and for each queue's share.
_TREND_HALF_LIFE = 26 * _DAYS_PER_WEEK
_SHARE_HALF_LIFE = 6 * _DAYS_PER_WEEK
# Submissions per weekday above which a queue's weekly seasonality outweighs the global one.
_PATTERN_PRIOR = 200
# Prior strengths, in days: the pseudo-count that shrinks each weekday toward the overall mean,
# and the approximate history length at which the trend gets half its full weight.
_WEEKDAY_PRIOR = 0.1
_TREND_PRIOR = 4 * _DAYS_PER_WEEK
# Floor the trend at this fraction of the mean, so an old peak cannot drive it to zero.
_MIN_TREND = 0.25


def _forecast_daily_totals(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Return fitted daily totals followed by a forecast for the next ``horizon`` days.

    The model is a linear trend with multiplicative weekly seasonality. Both components shrink
    toward the mean, so a short history gives a flatter forecast.
    """
    offsets = np.arange(-len(totals), horizon)
    past_offsets = offsets[: len(totals)]
    weekdays = offsets[: len(totals)] % _DAYS_PER_WEEK
    weights = 0.5 ** (-past_offsets / _TREND_HALF_LIFE)
    mean = np.average(totals, weights=weights)
    normalized = totals / (mean or 1)
    weekday_sums = (
        np.bincount(weekdays, weights * normalized, _DAYS_PER_WEEK) + _WEEKDAY_PRIOR
    )
    seasonality = weekday_sums / (
        np.bincount(weekdays, weights, _DAYS_PER_WEEK) + _WEEKDAY_PRIOR
    )
    baseline = seasonality[weekdays]
    mean_offset = np.average(past_offsets, weights=weights * baseline**2)
    regressor = baseline * (past_offsets - mean_offset)
    slope = (
        weights
        @ (regressor * (normalized - baseline))
        / (weights @ regressor**2 + _TREND_PRIOR**3 / 12)
    )
    trend = np.maximum(1 + slope * (offsets - mean_offset), _MIN_TREND)
    return mean * seasonality[offsets % _DAYS_PER_WEEK] * trend


def forecast_daily_submissions(
    spark: SparkSession,
    input_dir: str,
    cutoff: str = "2025-06-23",
    horizon: int = 4 * _DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast each queue's valid submissions for ``horizon`` days starting at ``cutoff``.

    Weekly seasonality and trend are fitted across all queues. Each queue gets its recent share of
    the total, adjusted toward its own seasonality according to its volume. Training uses only
    submissions before the cutoff, with older ones weighted less. ``actual`` is the observed
    count, for comparison.
    """
    cutoff_expr = f"DATE '{date.fromisoformat(cutoff)}'"
    counts = materialize(
        Records(spark, input_dir)
        .submits.selectExpr(
            f"{EFFECTIVE_QUEUE} AS queue",
            f"datediff({utc_date('invoked_at')}, {cutoff_expr}) AS ahead",
        )
        .filter(f"ahead < {horizon:d}")
        .groupBy("queue", "ahead")
        .agg(*parse_exprs("count(*) AS n"))
    )
    # Safe to collect: at most one row per day of history, for any number of submissions or queues.
    totals_by_offset = dict(
        counts.filter("ahead < 0").groupBy("ahead").sum("n").collect()
    )
    past_offsets = np.arange(min(totals_by_offset, default=-1), 0)
    totals = np.array(
        [totals_by_offset.get(offset, 0) for offset in past_offsets], dtype=float
    )
    predicted_totals = _forecast_daily_totals(totals, horizon)
    exposure = (
        float(
            predicted_totals[: len(past_offsets)]
            @ 0.5 ** (-past_offsets / _SHARE_HALF_LIFE)
        )
        or 1.0
    )
    weekday_shares = np.bincount(
        past_offsets % _DAYS_PER_WEEK, totals, _DAYS_PER_WEEK
    ) / max(totals.sum(), 1)

    weighted_count = (
        f"CAST(n * pow(0.5, -ahead / {_SHARE_HALF_LIFE}) AS DECIMAL(28, 9))"
    )
    weekday_counts = (
        f"sum(IF(ahead < 0 AND pmod(ahead, {_DAYS_PER_WEEK}) = {i}, n, 0))"
        for i in range(_DAYS_PER_WEEK)
    )
    queue_stats = (
        counts.groupBy("queue")
        .agg(
            *parse_exprs(
                "min(ahead) AS first_seen",
                "sum(IF(ahead < 0, n, 0)) AS volume",
                f"double(sum(IF(ahead < 0, {weighted_count}, 0))) / {exposure!r}D AS share",
                f"array({', '.join(weekday_counts)}) AS by_weekday",
                """map_from_entries(collect_list(struct(ahead, n)) FILTER (WHERE ahead >= 0))
                   AS actuals""",
            )
        )
        .filter("first_seen < 0")
    )
    expected_count = (
        f"volume * {double_array_literal(weekday_shares)}[ahead % {_DAYS_PER_WEEK}]"
    )
    seasonal_factor = f"(by_weekday[ahead % {_DAYS_PER_WEEK}] + {_PATTERN_PRIOR}) / ({expected_count} + {_PATTERN_PRIOR})"
    return queue_stats.selectExpr(
        "*",
        f"posexplode({double_array_literal(predicted_totals[len(past_offsets) :])}) AS (ahead, overall)",
    ).selectExpr(
        "queue",
        f"date_add({cutoff_expr}, ahead) AS day",
        "coalesce(actuals[ahead], 0) AS actual",
        f"round(overall * share * {seasonal_factor}, 6) AS forecast",
    )
