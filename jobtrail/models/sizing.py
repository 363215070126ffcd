"""Resource recommendations for recurring jobs, based on their run history."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.operators import calls, logs, requests
from jobtrail.plans.records import Records
from jobtrail.sources.workspace import materialize

OUT_OF_MEMORY_PATTERN = (
    "(?i)out ?of ?(memory|heap)|heap ?(space|exhausted|ran out)|memory limit|oom.?kill"
    "|gc overhead limit"
)


def _runs_with_resources(records: Records) -> DataFrame:
    """Return each named job's requested resources, result and ``out_of_memory`` flag."""
    jobs = materialize(
        records.jobs.selectExpr("batch_id", "outcome", "run_seconds", "diagnostic")
    )
    failed_logs = logs.log_lines_for_jobs(
        records.pages, jobs.filter("outcome = 'FAILED'")
    )
    resources = requests.requested_resources(
        records.submissions, "name", "invoked_at"
    ).selectExpr("submission_id", "name", "invoked_at", "executor_mib", "executors")
    oom_batch_ids = (
        failed_logs.filter(f"line RLIKE '{OUT_OF_MEMORY_PATTERN}'")
        .select("batch_id")
        .distinct()
    )
    oom_condition = (
        f"logged <=> true OR nvl(diagnostic, '') RLIKE '{OUT_OF_MEMORY_PATTERN}'"
    )
    return (
        calls.started_jobs(resources, records.responses)
        .filter("name != '' AND executor_mib > 0 AND executors > 0")
        .join(jobs, "batch_id")
        .join(oom_batch_ids.selectExpr("*", "true AS logged"), "batch_id", "left")
        .selectExpr(
            *resources.columns,
            "outcome = 'SUCCEEDED' AS succeeded",
            "IF(outcome = 'SUCCEEDED', run_seconds, NULL) AS run_seconds",
            f"outcome = 'FAILED' AND ({oom_condition}) AS out_of_memory",
        )
    )


def _memory_limits(runs: DataFrame, min_runs: int, tolerance: float) -> DataFrame:
    """Find each job name's largest insufficient memory size and smallest proven size above it."""
    exceeds_tolerance = f"failures > {float(tolerance)}D * (failures + successes)"
    return (
        runs.groupBy("name", "executor_mib")
        .agg(
            *parse_exprs(
                "count_if(out_of_memory) AS failures",
                "count_if(succeeded) AS successes",
                "max(invoked_at) FILTER (WHERE out_of_memory) AS failed_at",
                "max(invoked_at) FILTER (WHERE succeeded) AS succeeded_at",
            )
        )
        .selectExpr(
            "*",
            f"failures >= {min_runs:d} AND {exceeds_tolerance} AS fails",
            f"successes >= {min_runs:d} AND NOT {exceeds_tolerance} AS works",
        )
        .selectExpr(
            "*",
            """max(IF(works, succeeded_at, NULL)) OVER (PARTITION BY name ORDER BY executor_mib)
               > failed_at AS outlived""",
        )
        .selectExpr(
            "*",
            """max(IF(fails AND outlived IS NOT TRUE, executor_mib, 0)) OVER (PARTITION BY name)
               AS failing""",
        )
        .groupBy("name")
        .agg(
            *parse_exprs(
                "max(failing) AS failing_mib",
                "min(executor_mib) FILTER (WHERE works AND executor_mib > failing) AS proven_mib",
            )
        )
    )


def _min_executor_counts(runs: DataFrame, min_runs: int, slowdown: float) -> DataFrame:
    """Find the lowest executor count per name with a typical run time close to the fastest."""
    return (
        runs.groupBy("name", "executors")
        .agg(
            *parse_exprs(
                "count(run_seconds) AS timed",
                "expm1(avg(log1p(run_seconds))) AS typical",
            )
        )
        .filter(f"timed >= {min_runs:d}")
        .selectExpr("*", "min(typical) OVER (PARTITION BY name) AS fastest")
        .filter(f"typical <= fastest * {1 + float(slowdown)}D")
        .groupBy("name")
        .agg(*parse_exprs("min(executors) AS lean_executors"))
    )


def recommend_resources(
    spark: SparkSession,
    input_dir: str,
    min_runs: int = 3,
    tolerance: float = 0.1,
    slowdown: float = 0.25,
) -> DataFrame:
    """Recommend executor memory and count for each job name, alongside its latest run's settings.

    A memory size is insufficient if at least ``min_runs`` and more than a ``tolerance`` fraction of
    its runs ran out of memory, according to the diagnostic or any log line, unless a smaller size
    has worked since. A size above all insufficient sizes is proven by ``min_runs`` successes. An
    under-provisioned job is raised to the smallest proven size, or to twice the failing size if
    none is proven. An over-provisioned job is lowered to the smallest proven size.

    The executor count is the lowest observed that was at most ``slowdown`` slower than the fastest.
    Resources are never lowered to a size that has not been observed to work.
    """
    runs = materialize(_runs_with_resources(Records(spark, input_dir)))
    job_stats = runs.groupBy("name").agg(
        *parse_exprs(
            "count(*) AS runs",
            "count_if(out_of_memory) AS memory_failures",
            "max_by(executor_mib, struct(invoked_at, submission_id)) AS current_mib",
            "max_by(executors, struct(invoked_at, submission_id)) AS current_executors",
        )
    )
    return (
        job_stats.join(_memory_limits(runs, min_runs, tolerance), "name")
        .join(_min_executor_counts(runs, min_runs, slowdown), "name", "left")
        .selectExpr(
            *job_stats.columns,
            """IF(current_mib > failing_mib, least(current_mib, proven_mib),
                  coalesce(proven_mib, 2 * failing_mib)) AS recommended_mib""",
            "coalesce(lean_executors, current_executors) AS recommended_executors",
            """CASE WHEN recommended_mib > current_mib THEN 'raise_memory'
                    WHEN recommended_mib < current_mib THEN 'lower_memory'
                    WHEN recommended_executors > current_executors THEN 'add_executors'
                    WHEN recommended_executors < current_executors THEN 'remove_executors'
                    ELSE 'keep' END AS advice""",
        )
    )
