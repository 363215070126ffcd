"""Executor resource utilization per job."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.operators import calls, requests
from jobtrail.operators.joins import skew_join
from jobtrail.operators.ordered import OrderedGroups, total
from jobtrail.plans.records import Records
from jobtrail.sources.schemas import EXECUTOR_USAGE
from jobtrail.sources.workspace import materialize

_MEASURES = ("alive_ms", "tasks", "task_ms", "peak_mib")
_MIB_MS_PER_GIB_HOUR = 1024 * 3_600_000


def _compute_median_task_ms(usage: DataFrame) -> DataFrame:
    """Compute each job's exact median of positive ``task_ms``, avoiding a single-task sort."""
    active_executors = usage.filter("task_ms > 0").select("batch_id", "task_ms")
    ranked = OrderedGroups.by_sorting(active_executors, ["batch_id"], "task_ms").scan(
        below=total("1")
    )
    return (
        skew_join(ranked, active_executors.groupBy("batch_id").count(), "batch_id")
        .filter("below IN ((count - 1) DIV 2, count DIV 2)")
        .groupBy("batch_id")
        .agg(*parse_exprs("avg(task_ms) AS median_ms"))
    )


def executor_efficiency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each job's executor usage with its requested resources.

    ``unused_gib_hours`` is the requested memory above each executor's peak, times its lifetime.
    ``core_share`` is task time divided by allocated core time, and ``skew`` is the busiest
    executor's task time divided by the median among executors with positive task time. Null and
    negative measures are treated as unknown, and each metric excludes executors missing its inputs.
    """
    records = Records(spark, input_dir)
    measure_exprs = (f"IF({name} >= 0, {name}, NULL) AS {name}" for name in _MEASURES)
    usage = materialize(
        records.table(EXECUTOR_USAGE).distinct().selectExpr("batch_id", *measure_exprs)
    )
    resources = requests.requested_resources(records.submissions)
    job_resources = calls.started_jobs(
        resources.select("submission_id", "executor_mib", "executor_cores"),
        records.responses,
    )
    unused_mib_expr = "IF(peak_mib > executor_mib, 0, executor_mib - peak_mib)"
    timing_filter = "FILTER (WHERE task_ms IS NOT NULL AND alive_ms IS NOT NULL)"
    return (
        skew_join(usage, job_resources, "batch_id", how="left")
        .groupBy("batch_id")
        .agg(
            *parse_exprs(
                "count(*) AS executors",
                "count_if(tasks = 0) AS idle_executors",
                "max(peak_mib) AS peak_mib",
                "max(executor_mib) AS executor_mib",
                "max(executor_cores) AS executor_cores",
                f"sum({unused_mib_expr} * double(alive_ms)) / {_MIB_MS_PER_GIB_HOUR} AS unused_gib_hours",
                f"""try_divide(sum(double(task_ms)) {timing_filter},
                               sum(double(alive_ms) * executor_cores) {timing_filter}) AS core_share""",
                "max(task_ms) AS longest_ms",
            )
        )
        .join(_compute_median_task_ms(usage), "batch_id", "left")
        .selectExpr(
            "* EXCEPT (longest_ms, median_ms)", "longest_ms / median_ms AS skew"
        )
    )
