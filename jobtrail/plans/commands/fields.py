"""Reports that parse command lines into typed columns. None of them requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.settings import format_settings
from jobtrail.operators import requests, submissions
from jobtrail.plans.records import Records


def parse_submissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each command line into a typed submission and list any silently dropped tokens."""
    return Records(spark, input_dir).parsed.selectExpr(
        "submission_id",
        "name",
        "class_name",
        "resource",
        "batch_type",
        "proxy_user",
        "queue",
        "status_batch_id",
        "kill_batch_id",
        "driver_cores",
        "deploy_mode",
        "args",
        *submissions.DEPENDENCY_KINDS,
        f"{format_settings('conf')} AS conf",
        "dropped_tokens",
    )


def classify_submissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each command's action, with any rejection reason or deploy mode warning."""
    return Records(spark, input_dir).submissions.selectExpr(
        "submission_id", "action", "reject_reason", "deploy_warning"
    )


def explode_dependencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per jar, file, archive, package and repository listed in each command."""
    return submissions.explode_dependencies(Records(spark, input_dir).parsed)


def effective_conf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each request's effective settings and the origin of each value."""
    return requests.effective_conf(Records(spark, input_dir).submissions)


def requested_resources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each request's cores and memory as numbers, flagging unparseable size settings."""
    return requests.requested_resources(Records(spark, input_dir).submissions)


def canonical_commands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a normalized command line per valid submission, for resubmission or comparison."""
    return submissions.build_canonical_commands(Records(spark, input_dir).submissions)
