"""Streaming queries that tail all job logs as pages arrive."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.times import MINUTE, period_start
from jobtrail.operators.log_events import parse_log_headers
from jobtrail.operators.logs import fetched_lines
from jobtrail.sources.keyed_table import earliest
from jobtrail.sources.schemas import LOG_PAGES
from jobtrail.streaming.runner import StreamJob, StreamOptions
from jobtrail.streaming.stateful import deduplicate_log_stream


def stream_log_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Append deduplicated log lines to ``log_lines`` as soon as their pages arrive."""
    job = StreamJob(spark, "stream_log_lines", input_dir, output_dir, options)
    return job.append(
        deduplicate_log_stream(job.source(LOG_PAGES), job.options.lateness), "log_lines"
    )


def _aggregate_errors_per_minute(errors: DataFrame) -> DataFrame:
    return errors.groupBy("batch_id", "minute").agg(
        *parse_exprs("sum(errors) AS errors", "min(first_line_no) AS first_line_no")
    )


def stream_log_error_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions | None = None,
    min_errors: int = 3,
) -> DataFrame:
    """Upsert each job's minutes with at least ``min_errors`` ERROR/FATAL lines into ``error_bursts``.

    Lines are bucketed by their log timestamp. The watermark uses the fetch time instead, so a job
    that logs a wrong date cannot make other jobs' lines late. Running counts for all minutes are
    stored in ``error_counts`` and incremented as more lines arrive.
    """
    job = StreamJob(spark, "stream_log_error_bursts", input_dir, output_dir, options)
    candidate_lines = fetched_lines(job.source(LOG_PAGES)).filter(
        "contains(line, ' ERROR ') OR contains(line, ' FATAL ')"
    )
    errors = (
        parse_log_headers(candidate_lines)
        .filter("level IN ('ERROR', 'FATAL')")
        .selectExpr(
            "batch_id",
            f"{period_start('logged_at', MINUTE)} AS minute",
            "line_no",
            "observed_at",
        )
    )
    new_errors = (
        job.watermarked(errors, "observed_at")
        .dropDuplicatesWithinWatermark(["batch_id", "minute", "line_no"])
        .selectExpr("batch_id", "minute", "1L AS errors", "line_no AS first_line_no")
    )
    keys = ["batch_id", "minute"]
    schema = "batch_id string, minute timestamp, errors bigint, first_line_no bigint"
    counts_table = job.keyed_table("error_counts", schema, keys, "minute")
    bursts_table = job.keyed_table("error_bursts", schema, keys, "minute")

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        since = earliest(batch_df, "minute")
        counts_table.merge(
            epoch_id, batch_df, keys, _aggregate_errors_per_minute, since
        )
        bursts = counts_table.read(since).filter(f"errors >= {min_errors:d}")
        bursts_table.upsert(
            epoch_id, bursts.join(batch_df.select(*keys).distinct(), keys, "left_semi")
        )

    job.for_each_batch(new_errors, process_batch)
    return bursts_table.read()
