"""Batch server health and load metrics, derived from all clients' status polls."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.documents import is_http_success
from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.times import MINUTE, period_index, seconds_between, utc_date
from jobtrail.operators.joins import skew_join
from jobtrail.operators.ordered import OrderedGroups, previous_non_null, total
from jobtrail.operators.statuses import order_polls_by_seq
from jobtrail.plans.records import Records
from jobtrail.sources.workspace import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
_TRAILING_DAYS = 28


def outage_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect server outages, counting the jobs affected by each and those that lost contact.

    An outage is a sequence of consecutive minutes in each of which at least half of the polls
    failed, across at least two jobs.
    """
    records = Records(spark, input_dir)
    polls = records.polls.filter("seq > 0").selectExpr(
        "batch_id",
        "seq",
        f"{period_index('observed_at', MINUTE)} AS minute",
        f"NOT {is_http_success()} AS failed",
    )
    unhealthy_minutes = (
        polls.distinct()
        .groupBy("minute")
        .agg(
            *parse_exprs(
                "count(*) AS polls",
                "count_if(failed) AS failed_polls",
                "count(DISTINCT IF(failed, batch_id, NULL)) AS jobs",
            )
        )
        .filter("2 * failed_polls >= polls AND jobs >= 2")
    )
    # Gaps and islands: minute - rank is constant across consecutive minutes.
    outage_minutes = materialize(
        OrderedGroups.by_number(unhealthy_minutes, [], "minute")
        .scan(rank=total("1"))
        .selectExpr("minute", "minute - rank AS outage", "polls", "failed_polls")
    )
    windows = outage_minutes.groupBy("outage").agg(
        *parse_exprs(
            f"timestamp_seconds(min(minute) * {MINUTE}) AS window_start",
            f"timestamp_seconds((max(minute) + 1) * {MINUTE}) AS window_end",
            "sum(polls) AS polls",
            "sum(failed_polls) AS failed_polls",
        )
    )
    lost_jobs = records.jobs.filter("outcome = 'LOST_CONTACT'").selectExpr(
        "batch_id", period_index("ended_at", MINUTE), "true"
    )
    affected_jobs = (
        polls.filter("failed")
        .selectExpr("batch_id", "minute", "false AS lost")
        .union(lost_jobs)
    )
    impact = (
        skew_join(
            affected_jobs, outage_minutes.selectExpr("minute", "outage"), "minute"
        )
        .groupBy("outage")
        .agg(
            *parse_exprs(
                "count(DISTINCT batch_id) AS jobs_hit", "count_if(lost) AS jobs_lost"
            )
        )
    )
    return windows.join(impact, "outage").drop("outage")


def server_instance_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily poll failure metrics for each server instance.

    A failed poll identifies no instance, so it is attributed to the one that last served the job.
    """
    return (
        order_polls_by_seq(
            Records(spark, input_dir).statuses,
            f"{utc_date('observed_at')} AS day",
            "kind",
            "server_instance AS named",
        )
        .scan(last_named=previous_non_null("named"))
        .groupBy(*parse_exprs("coalesce(named, last_named) AS server_instance", "day"))
        .agg(
            *parse_exprs(
                "count(*) AS polls",
                "count_if(kind = 'fetch_error') AS failed",
                "count_if(kind = 'malformed') AS malformed",
                "count(DISTINCT batch_id) AS jobs",
                "count_if(named != last_named) AS takeovers",
            )
        )
        .selectExpr("*", "(failed + malformed) / polls AS error_rate")
    )


def approx_active_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct job and user counts per day and over the trailing four weeks.

    Polls are scanned once to build daily sketches, which are merged for the trailing counts.
    """
    user_hash_expr = "IF(job_user IS NULL, NULL, xxhash64(job_user))"
    daily_sketches = (
        Records(spark, input_dir)
        .statuses.groupBy(*parse_exprs(f"{utc_date('observed_at')} AS seen_on"))
        .agg(
            *parse_exprs(
                f"hll_sketch_agg(xxhash64(batch_id), {_SKETCH_BITS}) AS jobs",
                f"hll_sketch_agg({user_hash_expr}, {_SKETCH_BITS}) AS users",
            )
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {_TRAILING_DAYS - 1})) AS age"
        )
        .groupBy(*parse_exprs("date_add(seen_on, age) AS day"))
        .agg(
            *parse_exprs(
                "max(hll_sketch_estimate(jobs)) FILTER (WHERE age = 0) AS jobs",
                "max(hll_sketch_estimate(users)) FILTER (WHERE age = 0) AS users",
                "hll_sketch_estimate(hll_union_agg(jobs)) AS jobs_28d",
                "hll_sketch_estimate(hll_union_agg(users)) AS users_28d",
            )
        )
        .filter("jobs IS NOT NULL")
    )


def approx_poll_gap_quantiles(
    spark: SparkSession, input_dir: str, slow_seconds: float = 4.0
) -> DataFrame:
    """Estimate daily quantiles of the time between consecutive polls, to detect a slow server.

    The counts and the largest gap are exact. Quantile rank error is at most 0.05 percent.
    """
    gaps = (
        order_polls_by_seq(Records(spark, input_dir).polls, "observed_at")
        .scan(before=previous_non_null("struct(seq, observed_at)"))
        .filter("before.seq = seq - 1")
        .selectExpr(
            f"{utc_date('observed_at')} AS day",
            f"{seconds_between('before.observed_at', 'observed_at')} AS gap",
        )
    )
    return (
        gaps.groupBy("day")
        .agg(
            *parse_exprs(
                "count(*) AS gaps",
                f"count_if(gap > {float(slow_seconds)}D) AS slow_gaps",
                "max(gap) AS max_gap",
                "percentile_approx(gap, array(0.5, 0.95, 0.99), 2000) AS quantiles",
            )
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p95",
            "quantiles[2] AS p99",
        )
    )
