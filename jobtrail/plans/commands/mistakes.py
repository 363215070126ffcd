"""Reports on command-line usage errors and their impact on users."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.text import fingerprint
from jobtrail.functions.times import DAY, seconds_between
from jobtrail.operators.ordered import OrderedGroups, running_min
from jobtrail.operators.requests import REQUEST
from jobtrail.operators.submissions import looks_like_resource
from jobtrail.plans.records import Records


def dropped_option_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report usage of unsupported options.

    ``swallowed_resources`` counts the commands that were rejected because the option consumed
    their jar or script as its value.
    """
    occurrences = (
        Records(spark, input_dir)
        .submissions.filter("action != 'help'")
        .selectExpr(
            "submission_id",
            "login",
            "invoked_at",
            "reject_reason",
            "inline(unknown_options)",
        )
    )
    caused_rejection = (
        f"reject_reason = 'MISSING_RESOURCE' AND {looks_like_resource('swallowed')}"
    )
    return (
        occurrences.selectExpr("*", "substring_index(token, '=', 1) AS option")
        .groupBy("option", "submission_id", "login", "invoked_at")
        .agg(*parse_exprs("count(*) AS times", f"bool_or({caused_rejection}) AS sank"))
        .groupBy("option")
        .agg(
            *parse_exprs(
                "sum(times) AS occurrences",
                "count(*) AS commands",
                "count(DISTINCT login) AS logins",
                "count_if(sank) AS swallowed_resources",
                "max(invoked_at) AS last_seen",
            )
        )
    )


def rejection_recovery(
    spark: SparkSession, input_dir: str, within_seconds: int = DAY
) -> DataFrame:
    """Report the time from each rejected command to the same login's next valid submission."""
    attempts = (
        Records(spark, input_dir)
        .submissions.filter(
            "action = 'reject' OR (action = 'submit' AND login IS NOT NULL)"
        )
        .selectExpr("submission_id", "login", "invoked_at", "reject_reason")
    )
    # Sort by descending time, with rejections first on ties, so a fix must be strictly later.
    time_desc = "timestamp_micros(-unix_micros(invoked_at))"
    seconds_to_fix = seconds_between("invoked_at", "fix.invoked_at")
    return (
        OrderedGroups.by_sorting(
            attempts, ["login"], time_desc, "reject_reason IS NULL", "submission_id"
        )
        .scan(
            fix=running_min(
                "IF(reject_reason IS NULL, struct(invoked_at, submission_id), NULL)"
            )
        )
        .filter("reject_reason IS NOT NULL")
        .selectExpr(
            "submission_id",
            "login",
            "reject_reason",
            f"IF({seconds_to_fix} <= {within_seconds:d}, fix.submission_id, NULL) AS fixed_by",
            f"IF({seconds_to_fix} <= {within_seconds:d}, {seconds_to_fix}, NULL) AS seconds_to_fix",
        )
    )


def duplicate_submissions(
    spark: SparkSession, input_dir: str, within_seconds: int = 600
) -> DataFrame:
    """Find requests a login repeated within ``within_seconds``, with the first ID in each series."""
    request_hashes = Records(spark, input_dir).submits.selectExpr(
        "submission_id",
        "invoked_at",
        f"{fingerprint(f'to_json(struct(login, {REQUEST} AS request))')} AS request",
    )
    gap_seconds = seconds_between("previous.invoked_at", "this.invoked_at")
    return (
        OrderedGroups.by_sorting(
            request_hashes, ["request"], "invoked_at", "submission_id"
        )
        .runs(
            ["submission_id", "invoked_at"],
            breaks=f"{gap_seconds} > {within_seconds:d}",
        )
        .filter("run_start.submission_id != submission_id")
        .selectExpr(
            "submission_id",
            "previous.submission_id AS previous_id",
            "run_start.submission_id AS first_id",
            f"{seconds_between('previous.invoked_at', 'invoked_at')} AS gap_seconds",
        )
    )
