"""Job run outcomes and failure analysis."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.text import diagnostic_signature
from jobtrail.functions.times import truncate_utc_date, utc_date
from jobtrail.operators import calls
from jobtrail.plans.records import Records
from jobtrail.sources.outputs import Outputs


def job_runs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each job's owner, outcome, wait time and run time to the ``job_runs`` table."""
    outputs = Outputs.of(spark, "job_runs", input_dir, output_dir)
    runs = Records(spark, input_dir).jobs.selectExpr(
        "batch_id",
        "job_user",
        "job_name",
        "batch_type",
        "outcome",
        "submitted_at",
        "started_at",
        "ended_at",
        "last_seen_at",
        "wait_seconds",
        "run_seconds",
        "polls",
    )
    return outputs.table("job_runs", runs)


def outcome_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate outcomes and success rates by submission day and user, with subtotals."""
    return (
        Records(spark, input_dir)
        .jobs.selectExpr("*", f"{utc_date('submitted_at')} AS day")
        .cube("day", "job_user")
        .agg(
            *parse_exprs(
                "array('day_user', 'day', 'user', 'total')[int(grouping_id())] AS level",
                "count(*) AS jobs",
                "count_if(outcome = 'SUCCEEDED') AS succeeded",
                "count_if(outcome = 'FAILED') AS failed",
                "count_if(outcome = 'CANCELED') AS canceled",
                "count_if(outcome IN ('LOST_CONTACT', 'BAD_RESPONSE')) AS lost",
                "count_if(outcome = 'OPEN') AS still_open",
                "avg(run_seconds) FILTER (WHERE outcome = 'SUCCEEDED') AS mean_run_seconds",
            )
        )
        .selectExpr(
            "level",
            "* EXCEPT (level, mean_run_seconds)",
            "try_divide(succeeded, jobs - still_open) AS success_rate",
            "mean_run_seconds",
        )
    )


def submission_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count attempted, valid, accepted, started and successful submissions by week and type."""
    records = Records(spark, input_dir)
    attempts = records.submissions.filter(
        "action = 'submit' OR reject_reason IN ('MISSING_RESOURCE', 'MISSING_CLASS')"
    ).selectExpr(
        "submission_id",
        "action",
        f"{truncate_utc_date('invoked_at', 'week')} AS week",
        "batch_type",
    )
    attempt_counts = attempts.groupBy("week", "batch_type").agg(
        *parse_exprs("count(*) AS attempts", "count_if(action = 'submit') AS valid")
    )
    job_counts = (
        calls.started_jobs(
            attempts.filter("action = 'submit'").drop("action"), records.responses
        )
        .join(
            records.jobs.selectExpr("batch_id", "outcome", "started_at"),
            "batch_id",
            "left",
        )
        .groupBy("week", "batch_type")
        .agg(
            *parse_exprs(
                "count(*) AS accepted",
                "count_if(started_at IS NOT NULL OR outcome = 'SUCCEEDED') AS started",
                "count_if(outcome = 'SUCCEEDED') AS succeeded",
            )
        )
    )
    return attempt_counts.join(job_counts, ["week", "batch_type"], "left").fillna(0)


def false_successes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find jobs that exited with 0 although their last poll shows that the application failed.

    The client checks only the job state and ignores the application state and diagnostic.
    """
    return (
        Records(spark, input_dir)
        .jobs.filter("outcome = 'SUCCEEDED'")
        .selectExpr(
            "batch_id",
            "job_user",
            "job_name",
            "stop_seq",
            "app_state",
            "diagnostic",
            """CASE WHEN app_state IN ('FAILED', 'KILLED')
                        THEN IF(diagnostic IS NULL, 'app_state', 'both')
                    WHEN diagnostic IS NOT NULL THEN 'diagnostic' END AS evidence""",
        )
        .filter("evidence IS NOT NULL")
    )


def failure_signatures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group failed jobs by diagnostic signature, with the latest example of each."""
    return (
        Records(spark, input_dir)
        .jobs.filter("outcome = 'FAILED'")
        .groupBy(*parse_exprs(f"{diagnostic_signature('diagnostic')} AS signature"))
        .agg(
            *parse_exprs(
                "count(*) AS jobs",
                "count(DISTINCT job_user) AS users",
                "min(ended_at) AS first_seen",
                "max(ended_at) AS last_seen",
                "min(struct(-unix_micros(ended_at), batch_id)).batch_id AS example_batch_id",
            )
        )
    )
