"""Cluster capacity reports: requested resources, queue wait times and concurrency."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs, let
from jobtrail.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    truncate_utc_date,
    period_index,
)
from jobtrail.operators import calls, requests
from jobtrail.operators.joins import skew_join
from jobtrail.operators.ordered import OrderedGroups, total
from jobtrail.plans.records import Records
from jobtrail.sources.workspace import materialize

_PERCENTILES = (50, 90, 99)


def queue_usage_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up monthly requested core hours and GiB hours to each queue and its ancestors.

    Dot-separated queue names form a hierarchy. A job whose resource request cannot be parsed
    counts as ``unpriced``.
    """
    records = Records(spark, input_dir)
    resources = requests.requested_resources(
        records.submissions, f"{requests.EFFECTIVE_QUEUE} AS leaf"
    ).selectExpr("submission_id", "leaf", "total_cores", "total_mib")
    queue_paths_expr = let(
        "steps",
        "split(leaf, '[.]')",
        "array_remove(transform(steps, (step, i) -> array_join(slice(steps, 1, i + 1), '.')), '')",
    )
    has_resources = "total_cores IS NOT NULL AND total_mib IS NOT NULL"
    return (
        calls.started_jobs(resources, records.responses)
        .join(records.jobs.filter("run_seconds IS NOT NULL"), "batch_id")
        .selectExpr("*", f"explode_outer({queue_paths_expr}) AS queue")
        .groupBy(
            *parse_exprs(
                f"{truncate_utc_date('started_at', 'month')} AS month", "queue"
            )
        )
        .agg(
            *parse_exprs(
                "count(*) AS jobs",
                f"count_if(NOT ({has_resources})) AS unpriced",
                f"sum(IF({has_resources}, total_cores * run_seconds / {HOUR}, 0)) AS core_hours",
                f"sum(IF({has_resources}, total_mib / 1024 * run_seconds / {HOUR}, 0)) AS gib_hours",
            )
        )
    )


def _percentile_sql(percent: int) -> str:
    """Build SQL for a linearly interpolated wait percentile, using the rank column ``shorter``."""
    position = f"(started - 1) * {percent} / 100"
    lower = f"max(wait) FILTER (WHERE shorter <= floor({position}))"
    upper = f"max(wait) FILTER (WHERE shorter <= ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position})) AS p{percent}"


def queue_wait_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact percentiles of job wait time per queue, in seconds.

    Wait times are ranked in slices, because ``percentile`` would buffer a whole queue in one task.
    """
    records = Records(spark, input_dir)
    wait_counts = materialize(
        records.origins()
        .join(records.jobs, "batch_id")
        .groupBy(*parse_exprs("queue", "wait_seconds AS wait"))
        .agg(*parse_exprs("count(*) AS n", "count(wait_seconds) AS timed"))
    )
    ranked = OrderedGroups(
        wait_counts, ["queue"], ["wait"], "floor(coalesce(wait, 0) * 10)"
    ).scan(shorter=total("timed"))
    queue_totals = wait_counts.groupBy("queue").agg(
        *parse_exprs("sum(n) AS jobs", "sum(timed) AS started")
    )
    return (
        skew_join(ranked, queue_totals, "queue")
        .groupBy("queue", "jobs", "started")
        .agg(*parse_exprs(*map(_percentile_sql, _PERCENTILES), "max(wait) AS max_wait"))
    )


def peak_concurrency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the peak number of concurrent jobs and the total job seconds for each hour.

    Job intervals are split at hour boundaries, so each hour's running count is independent.
    """
    hour_micros = f"{HOUR * MICROS_PER_SECOND}L"
    first_hour, last_hour = (
        period_index(time_col, HOUR) for time_col in ("submitted_at", "last_seen_at")
    )
    deltas = (
        Records(spark, input_dir)
        .jobs.filter("last_seen_at > submitted_at")
        .selectExpr(
            "submitted_at",
            "last_seen_at",
            f"explode(sequence({first_hour}, {last_hour})) AS hour",
        )
        .selectExpr(
            "hour",
            f"greatest(unix_micros(submitted_at), hour * {hour_micros}) AS enters",
            f"least(unix_micros(last_seen_at), (hour + 1) * {hour_micros}) AS leaves",
        )
        .filter("enters < leaves")
        .selectExpr(
            "hour",
            "stack(2, enters, 1, leaves - enters, leaves, -1, 0L) AS (at, step, busy)",
        )
        .groupBy("hour", "at")
        .agg(*parse_exprs("sum(step) AS step", "sum(double(busy)) AS busy"))
    )
    return (
        OrderedGroups(deltas, ["hour"], ["at"], f"at DIV {MICROS_PER_SECOND}")
        .scan(active=total("step", inclusive=True))
        .groupBy(*parse_exprs(f"timestamp_seconds(hour * {HOUR}) AS hour"))
        .agg(
            *parse_exprs(
                "max(active) AS peak_jobs",
                "timestamp_micros(min(struct(-active, at)).at) AS peak_at",
                f"sum(busy) / {MICROS_PER_SECOND} AS job_seconds",
            )
        )
    )
