"""Failure analysis based on job logs."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.text import extract_template
from jobtrail.operators import log_events, logs, similarity
from jobtrail.operators.joins import skew_join
from jobtrail.operators.ordered import OrderedGroups, running_max, top_n_per_group
from jobtrail.plans.records import Records
from jobtrail.sources.workspace import materialize


def failed_job_log_tails(
    spark: SparkSession, input_dir: str, lines: int = 20
) -> DataFrame:
    """Return the last ``lines`` stored lines of each job with exit code 1, ranked from the end."""
    records = Records(spark, input_dir)
    failed_jobs = materialize(
        records.jobs.filter("exit_code = 1").selectExpr("batch_id", "outcome")
    )
    log_lines = logs.log_lines_for_jobs(records.pages, failed_jobs).drop("observed_at")
    return (
        top_n_per_group(log_lines, ["batch_id"], "line_no", lines)
        .join(failed_jobs, "batch_id")
        .selectExpr("batch_id", "line_no", "outcome", "rank AS from_end", "line")
    )


def failure_root_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each failed job's last logged exception: the root cause in its last stack trace."""
    records = Records(spark, input_dir)
    failed_jobs = materialize(
        records.jobs.filter("outcome = 'FAILED'").selectExpr("batch_id")
    )
    causes = log_events.get_last_exceptions(
        logs.log_lines_for_jobs(records.pages, failed_jobs)
    )
    return failed_jobs.join(causes, "batch_id", "left").fillna({"exception_lines": 0})


def log_template_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each line template's volume and the failure rate of the jobs that log it.

    A template is a line in which every word containing a digit is replaced by ``<*>``.
    """
    records = Records(spark, input_dir)
    counts_per_job = (
        records.lines.filter("line IS NOT NULL")
        .groupBy(*parse_exprs(f"{extract_template('line')} AS template", "batch_id"))
        .agg(*parse_exprs("count(*) AS lines", "sum(octet_length(line)) AS bytes"))
    )
    return (
        skew_join(
            counts_per_job,
            records.jobs.selectExpr("batch_id", "outcome"),
            "batch_id",
            how="left",
        )
        .groupBy("template")
        .agg(
            *parse_exprs(
                "sum(lines) AS lines",
                "sum(bytes) AS bytes",
                "count(*) AS jobs",
                "count_if(outcome = 'FAILED') AS failed_jobs",
                "count_if(outcome = 'SUCCEEDED') AS succeeded_jobs",
            )
        )
        .selectExpr(
            "*",
            "try_divide(failed_jobs, failed_jobs + succeeded_jobs) AS failure_share",
        )
    )


def novel_failure_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each failed run's line templates absent from the last success of the same job name."""
    records = Records(spark, input_dir)
    runs = records.jobs.filter(
        "job_name != '' AND outcome IN ('SUCCEEDED', 'FAILED')"
    ).selectExpr(
        "batch_id", "job_name", "submitted_at", "outcome = 'SUCCEEDED' AS good"
    )
    # Failures sort first on timestamp ties, because the successful run must be strictly earlier.
    run_pairs = materialize(
        OrderedGroups.by_sorting(runs, ["job_name"], "submitted_at", "good", "batch_id")
        .scan(last_good=running_max("IF(good, struct(submitted_at, batch_id), NULL)"))
        .filter("NOT good AND last_good IS NOT NULL")
        .selectExpr("batch_id", "last_good.batch_id AS good_batch_id")
    )
    batch_ids = run_pairs.selectExpr(
        "explode(array(batch_id, good_batch_id)) AS batch_id"
    ).distinct()
    templates = materialize(
        logs.log_lines_for_jobs(records.pages, batch_ids)
        .filter("line IS NOT NULL")
        .groupBy(*parse_exprs("batch_id", f"{extract_template('line')} AS template"))
        .agg(
            *parse_exprs(
                "count(*) AS lines",
                "min(line_no) AS first_line_no",
                "min_by(line, line_no) AS example",
            )
        )
    )
    failure_templates = skew_join(templates, run_pairs, "batch_id")
    baseline = templates.selectExpr("batch_id AS good_batch_id", "template")
    return skew_join(
        failure_templates, baseline, "good_batch_id", "template", how="left_anti"
    ).selectExpr(
        "batch_id", "template", "good_batch_id", "lines", "first_line_no", "example"
    )


def similar_past_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each failed job to an earlier failure with a very similar log, whose fix may apply.

    Logs are compared as sets of line templates. The search is approximate, but the reported
    similarity is exact.
    """
    records = Records(spark, input_dir)
    failed_jobs = materialize(
        records.jobs.filter("outcome = 'FAILED'").selectExpr(
            "batch_id", "ended_at AS at"
        )
    )
    template_hashes = (
        logs.log_lines_for_jobs(records.pages, failed_jobs)
        .filter("line IS NOT NULL")
        .selectExpr("batch_id AS id", f"xxhash64({extract_template('line')}) AS member")
        .distinct()
    )
    matches = similarity.find_nearest_earlier(
        failed_jobs.withColumnRenamed("batch_id", "id"), template_hashes
    )
    return matches.withColumnRenamed("id", "batch_id")
