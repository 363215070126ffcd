"""Job status history and outcomes, derived from status polls."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.operators import following, statuses
from jobtrail.operators.statuses import MAX_ERRORS
from jobtrail.plans.records import Records
from jobtrail.sources.outputs import Outputs

# A placeholder: pass the URL of your own history server.
HISTORY_URL = "http://past.batch.invalid:18080/"


def decode_statuses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode status responses into typed rows, labelling failed fetches and malformed bodies."""
    return statuses.decode_statuses(Records(spark, input_dir).polls).drop("http_status")


def latest_status(
    spark: SparkSession, input_dir: str, history_url: str = HISTORY_URL
) -> DataFrame:
    """Return the latest state, diagnostic and history link of every job with a parseable poll."""
    return statuses.latest_status(Records(spark, input_dir).statuses, history_url)


def error_streaks(
    spark: SparkSession, input_dir: str, max_errors: int = MAX_ERRORS
) -> DataFrame:
    """Return each streak of failed polls and whether it is long enough to count as lost contact."""
    return statuses.error_streaks(Records(spark, input_dir).polls, max_errors)


def job_outcomes(
    spark: SparkSession,
    input_dir: str,
    max_errors: int = MAX_ERRORS,
    history_url: str = HISTORY_URL,
) -> DataFrame:
    """Return each job's outcome as observed by the polling client, and the client's exit code."""
    return following.job_outcomes(
        Records(spark, input_dir).statuses, max_errors, history_url
    )


def state_transitions(
    spark: SparkSession, input_dir: str, max_errors: int = MAX_ERRORS
) -> DataFrame:
    """Return every state transition that the client observed while polling each job."""
    return following.state_transitions(Records(spark, input_dir).statuses, max_errors)


def compact_status_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact repeated statuses into validity intervals, and write them to ``status_intervals``.

    The intervals support point-in-time status lookups and show how long each state lasted.
    """
    outputs = Outputs.of(spark, "compact_status_history", input_dir, output_dir)
    intervals = statuses.status_intervals(Records(spark, input_dir).statuses)
    return outputs.table("status_intervals", intervals)


def job_record_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit each job's records for completeness and cross-table consistency before reporting.

    Counts duplicate, missing and mislabelled polls, clock regressions, and polls after the stop
    row, and flags whether the job has a command and log pages.
    """
    records = Records(spark, input_dir)
    presence_flags = (
        records.origins()
        .selectExpr("batch_id", "true AS is_origin")
        .union(records.pages.selectExpr("batch_id", "false"))
        .groupBy("batch_id")
        .agg(
            *parse_exprs(
                "bool_or(is_origin) AS has_origin",
                "bool_or(NOT is_origin) AS has_pages",
            )
        )
    )
    audit = following.poll_audit(statuses.decode_statuses(records.polls))
    return presence_flags.join(audit, "batch_id", "full").fillna(False).fillna(0)
