"""Comparisons between runs that share a job name.

Runs can be heavily skewed toward one name, so each name's history is processed in time slices.
"""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.text import fingerprint
from jobtrail.functions.times import HOUR, elapsed_seconds, add_seconds
from jobtrail.operators import calls, graphs
from jobtrail.operators.joins import skew_join
from jobtrail.operators.ordered import (
    OrderedGroups,
    as_of_join,
    running_min,
    previous_non_null,
    get_rows_per_slice,
    total,
)
from jobtrail.operators.submissions import SIMILARITY_FEATURES
from jobtrail.plans.records import Records
from jobtrail.sources.workspace import materialize


def _order_runs_by_name(jobs: DataFrame, *columns: str) -> OrderedGroups:
    named_jobs = jobs.filter("job_name != ''").selectExpr(
        "batch_id", "job_name", "submitted_at", *columns
    )
    return OrderedGroups.by_sorting(
        named_jobs, ["job_name"], "submitted_at", "batch_id"
    )


def runtime_regressions(
    spark: SparkSession, input_dir: str, baseline_runs: int = 10, factor: float = 2.0
) -> DataFrame:
    """Find successful runs that took more than ``factor`` times their job name's baseline.

    The baseline is the median of the previous ``baseline_runs`` successes and needs at least three.
    """
    successful_runs = Records(spark, input_dir).jobs.filter(
        "outcome = 'SUCCEEDED' AND run_seconds IS NOT NULL"
    )
    # Partition runs into blocks by rank, copying each block's last rows into the next for lookback.
    block_size = max(get_rows_per_slice(spark), baseline_runs)
    blocks_expr = (
        f"sequence(rank DIV {block_size}, (rank + {baseline_runs:d}) DIV {block_size})"
    )
    return (
        _order_runs_by_name(successful_runs, "run_seconds")
        .scan(rank=total("1"))
        .selectExpr("*", f"explode({blocks_expr}) AS block")
        .selectExpr(
            "*",
            f"""sort_array(collect_list(run_seconds) OVER (
                PARTITION BY job_name, block ORDER BY rank
                ROWS BETWEEN {baseline_runs:d} PRECEDING AND 1 PRECEDING)) AS past""",
        )
        .filter(f"block = rank DIV {block_size} AND size(past) >= 3")
        .selectExpr(
            "batch_id",
            "job_name",
            "run_seconds",
            "size(past) AS baseline_runs",
            """(get(past, int((size(past) - 1) DIV 2)) + get(past, int(size(past) DIV 2))) / 2
               AS baseline_seconds""",
            "try_divide(run_seconds, baseline_seconds) AS ratio",
        )
        .filter(
            f"baseline_seconds > 0 AND run_seconds > {float(factor)}D * baseline_seconds"
        )
    )


def flaky_jobs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each job name's success/failure flip rate and mean time to recovery."""
    completed_jobs = Records(spark, input_dir).jobs.filter(
        "outcome IN ('SUCCEEDED', 'FAILED')"
    )
    # An episode is zero or more consecutive failures plus the success that ends them.
    episodes = (
        _order_runs_by_name(completed_jobs, "ended_at", "outcome = 'FAILED' AS failed")
        .scan(episode=total("int(NOT failed)"), rank=total("1"))
        .groupBy("job_name", "episode")
        .agg(
            *parse_exprs(
                "count(*) AS runs",
                "count_if(failed) AS streak",
                "min_by(ended_at, rank) FILTER (WHERE failed) AS broke_at",
                "min(ended_at) FILTER (WHERE NOT failed) AS mended_at",
            )
        )
    )
    return (
        episodes.groupBy("job_name")
        .agg(
            *parse_exprs(
                "sum(runs) AS runs",
                "sum(streak) AS failures",
                "sum(IF(streak = 0, 0, int(episode > 0) + int(mended_at IS NOT NULL))) AS flips",
                "max(streak) AS longest_streak",
                f"avg({elapsed_seconds('broke_at', 'mended_at')}) AS mean_recovery_seconds",
            )
        )
        .selectExpr(
            "job_name",
            "runs",
            "failures",
            "flips",
            "try_divide(flips, runs - 1) AS flip_rate",
            "longest_streak",
            "mean_recovery_seconds",
        )
    )


def overlapping_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find runs submitted while earlier runs with the same name were still active.

    A sweep line over start and end events counts concurrent runs without a self-join.
    """
    events = (
        Records(spark, input_dir)
        .jobs.filter("job_name != ''")
        .selectExpr("*", "int(last_seen_at > submitted_at) AS lasts")
        .selectExpr(
            "batch_id",
            "job_name",
            "last_seen_at",
            """stack(2, submitted_at, true, lasts,
                        last_seen_at, false, -lasts) AS (at, starts, step)""",
        )
    )
    blocker_sort_key = (
        "IF(starts, struct(-unix_micros(last_seen_at), batch_id, last_seen_at), NULL)"
    )
    return (
        OrderedGroups.by_sorting(events, ["job_name"], "at", "starts", "batch_id")
        .scan(blockers=total("step"), blocker=running_min(blocker_sort_key))
        .filter("starts AND blockers > 0")
        .selectExpr(
            "batch_id",
            "job_name",
            "blockers",
            "blocker.batch_id AS blocker_id",
            f"{elapsed_seconds('at', 'least(last_seen_at, blocker.last_seen_at)')} AS overlap_seconds",
        )
    )


def breaking_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List command changes for each job that failed right after a success with the same name.

    Compares the resource, class, settings and dependencies, but not the arguments.
    """
    records = Records(spark, input_dir)
    program_features = (
        "array(concat('resource:', resource), concat('class:', nullif(class_name, '')))"
    )
    commands = records.submits.selectExpr(
        "submission_id",
        "name",
        "invoked_at",
        f"concat(array_compact({program_features}), {SIMILARITY_FEATURES}) AS traits",
    )
    runs = (
        calls.started_jobs(commands, records.responses)
        .join(records.jobs.selectExpr("batch_id", "outcome"), "batch_id")
        .filter("name != '' AND outcome IN ('SUCCEEDED', 'FAILED')")
    )
    return (
        OrderedGroups.by_sorting(runs, ["name"], "invoked_at", "submission_id")
        .scan(before=previous_non_null("struct(batch_id, outcome, traits)"))
        .filter("outcome = 'FAILED' AND before.outcome = 'SUCCEEDED'")
        .selectExpr(
            "batch_id",
            "name",
            "before.batch_id AS good_batch_id",
            "sort_array(array_except(traits, before.traits)) AS added",
            "sort_array(array_except(before.traits, traits)) AS removed",
        )
    )


def retry_chains(
    spark: SparkSession, input_dir: str, within_seconds: int = HOUR
) -> DataFrame:
    """Link each retry to the failed run it repeats, and trace each chain to its first attempt.

    A job's parent is the latest failure with the same name and arguments that was invoked earlier
    and ended at most ``within_seconds`` before the job was invoked.
    """
    records = Records(spark, input_dir)
    fingerprint_expr = (
        f"IF(name != '', {fingerprint('to_json(struct(name, args))')}, NULL) AS work"
    )
    commands = records.submits.selectExpr(
        "submission_id", "invoked_at", fingerprint_expr
    )
    jobs = materialize(
        calls.started_jobs(commands, records.responses).join(
            records.jobs.selectExpr("batch_id", "outcome", "ended_at"), "batch_id"
        )
    )
    named_jobs = jobs.filter("work IS NOT NULL")
    failures = named_jobs.filter("outcome = 'FAILED'").selectExpr(
        "work",
        "greatest(ended_at, timestamp_micros(unix_micros(invoked_at) + 1)) AS at",
        "struct(-unix_micros(ended_at), batch_id, ended_at) AS fact",
    )
    attempts = named_jobs.selectExpr("batch_id", "work", "invoked_at AS at")
    edges = materialize(
        as_of_join(attempts, failures, ["work"], running_min("fact"))
        .filter(f"found.ended_at >= {add_seconds('at', -within_seconds)}")
        .selectExpr("batch_id AS node", "found.batch_id AS parent")
    )
    jobs_with_roots = (
        jobs.selectExpr("batch_id AS node", "outcome = 'SUCCEEDED' AS succeeded")
        .join(edges.join(graphs.tree_roots(edges), "node"), "node", "left")
        .selectExpr("*", "coalesce(root, node) AS root_id")
    )
    # A root with retries must have failed, so only the retries determine the chain's success.
    retry_stats = (
        jobs_with_roots.filter("root IS NOT NULL")
        .groupBy("root_id")
        .agg(*parse_exprs("count(*) AS retries", "bool_or(succeeded) AS recovered"))
    )
    return skew_join(jobs_with_roots, retry_stats, "root_id", how="left").selectExpr(
        "node AS batch_id",
        "parent AS parent_id",
        "root_id",
        "coalesce(depth, 0) + 1 AS attempt",
        "coalesce(retries, 0) + 1 AS chain_jobs",
        "coalesce(recovered, succeeded) AS chain_succeeded",
    )
