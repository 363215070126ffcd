"""Streaming queries that track job status and server health as polls arrive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    period_start,
    add_seconds,
)
from jobtrail.operators.spans import merge_spans
from jobtrail.operators.statuses import MAX_ERRORS, decode_statuses
from jobtrail.sources.keyed_table import earliest
from jobtrail.sources.schemas import STATUS_POLLS
from jobtrail.streaming.runner import StreamJob, StreamOptions
from jobtrail.streaming.stateful import track_job_events


def stream_job_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions | None = None,
    expiry: timedelta = timedelta(days=7),
    max_errors: int = MAX_ERRORS,
) -> DataFrame:
    """Append every job's state transitions and outcome to ``job_events`` as its polls arrive.

    Polls may be late, duplicated or out of order, but those after a ``seq`` that never arrives are
    not applied. A job's state is evicted once it is idle for ``expiry`` beyond the allowed lateness.
    """
    job = StreamJob(spark, "stream_job_events", input_dir, output_dir, options)
    statuses = decode_statuses(job.source(STATUS_POLLS))
    events = track_job_events(statuses, job.options.lateness, expiry, max_errors)
    return job.append(events, "job_events")


def stream_current_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Upsert one row per job into ``current_status`` with its latest valid status and latest poll.

    The highest ``seq`` takes precedence and state is never evicted, so late polls are never dropped
    and replays are idempotent. Each micro-batch writes only the jobs it contains polls for.
    """
    job = StreamJob(spark, "stream_current_status", input_dir, output_dir, options)
    last_poll_expr = (
        "struct(seq AS last_seq, kind AS last_kind, observed_at AS last_seen_at)"
    )
    statuses = (
        decode_statuses(job.source(STATUS_POLLS))
        .groupBy("batch_id")
        .agg(
            *parse_exprs(
                "max_by(struct(seq, state, app_id), IF(kind = 'ok', seq, NULL)) AS readable",
                f"max_by({last_poll_expr}, seq) AS newest",
            )
        )
        .selectExpr("batch_id", "readable.*", "newest.*")
    )
    table = job.keyed_table(
        "current_status",
        """batch_id string, seq bigint, state string, app_id string,
           last_seq bigint, last_kind string, last_seen_at timestamp""",
        ["batch_id"],
        "last_seen_at",
    )
    job.for_each_batch(
        statuses,
        lambda batch_df, epoch_id: table.upsert(epoch_id, batch_df),
        mode="update",
    )
    return table.read()


def stream_poll_error_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Upsert poll error rates into ``error_rates``, over five-minute windows sliding every minute.

    A window's row is inserted on its first poll and updated as more arrive.
    """
    job = StreamJob(spark, "stream_poll_error_rates", input_dir, output_dir, options)
    polls = decode_statuses(job.source(STATUS_POLLS).filter("seq > 0")).selectExpr(
        "batch_id", "seq", "observed_at", "http_status", "kind"
    )
    rates = (
        job.watermarked(polls, "observed_at")
        .dropDuplicates(["batch_id", "seq", "observed_at"])
        .groupBy(window("observed_at", "5 minutes", "1 minute"))
        .agg(
            *parse_exprs(
                "count(*) AS polls",
                "count_if(kind = 'fetch_error') AS failed",
                "count_if(http_status IS NULL) AS unanswered",
                "count_if(kind = 'malformed') AS malformed",
            )
        )
        .selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            "(failed + malformed) / polls AS error_rate",
        )
    )
    table = job.keyed_table(
        "error_rates",
        """window_start timestamp, polls bigint, failed bigint, unanswered bigint,
           malformed bigint, error_rate double""",
        ["window_start"],
        "window_start",
    )
    job.for_each_batch(
        rates,
        lambda batch_df, epoch_id: table.upsert(epoch_id, batch_df),
        mode="update",
    )
    return table.read()


def _merge_polling_spans(
    spans: DataFrame, ends: DataFrame, quiet_seconds: int
) -> DataFrame:
    """Merge each job's continuous polling spans and add ``reach``, the end of the following gap.

    ``reach`` is when polling resumed, null if it has not, or the span's end if the job had finished.
    """
    resumed_at_expr = (
        "lead(started_at) OVER (PARTITION BY batch_id ORDER BY started_at)"
    )
    return (
        merge_spans(spans, "batch_id", quiet_seconds)
        .join(ends, "batch_id")
        .selectExpr(
            "* EXCEPT (finished_at)",
            f"IF(finished_at <= ended_at, ended_at, {resumed_at_expr}) AS reach",
        )
    )


def stream_silent_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions | None = None,
    quiet_seconds: int = MINUTE,
) -> DataFrame:
    """Record unfinished jobs' polling gaps longer than ``quiet_seconds`` in ``silences``.

    The current time is the latest ``observed_at`` across all jobs. A gap gets its ``resumed_at`` when
    polling resumes, and is deleted if late polls fill it. ``polling_spans`` holds intermediate state.
    """
    job = StreamJob(spark, "stream_silent_jobs", input_dir, output_dir, options)
    # A slot is too short to contain a reportable gap, so only its first and last poll matter. The
    # null slot aggregates over the whole job and retains its finish time.
    slot_end = period_start(add_seconds("observed_at", quiet_seconds), quiet_seconds)
    polls = decode_statuses(job.source(STATUS_POLLS)).selectExpr(
        "batch_id",
        "observed_at",
        "is_terminal",
        f"explode(array({slot_end}, NULL)) AS slot",
    )
    activity = (
        job.watermarked(polls, "slot")
        .groupBy("batch_id", "slot")
        .agg(
            *parse_exprs(
                "min(observed_at) AS started_at",
                "max(observed_at) AS ended_at",
                "min(IF(is_terminal, observed_at, NULL)) AS finished_at",
            )
        )
    )
    spans_table = job.keyed_table(
        "polling_spans",
        "batch_id string, started_at timestamp, ended_at timestamp, reach timestamp",
        ["batch_id", "started_at", "reach"],
        "reach",
    )
    silences_table = job.keyed_table(
        "silences",
        "batch_id string, silent_since timestamp, resumed_at timestamp",
        ["batch_id", "silent_since", "resumed_at"],
        "resumed_at",
    )

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        slots = batch_df.filter("slot IS NOT NULL").select(
            "batch_id", "started_at", "ended_at"
        )
        finish_times = batch_df.filter("slot IS NULL").select("batch_id", "finished_at")
        # Only spans that are open or extend into the batch's time range can change.
        since = earliest(slots, "started_at", quiet_seconds)
        merge_fn = partial(
            _merge_polling_spans, ends=finish_times, quiet_seconds=quiet_seconds
        )
        spans_table.merge(epoch_id, slots, ["batch_id"], merge_fn, since)
        active_spans = spans_table.read(since)
        now_micros = active_spans.selectExpr(
            "coalesce(max(unix_micros(ended_at)), 0)"
        ).first()[0]
        is_overdue = f"reach IS NULL AND unix_micros(ended_at) < {now_micros - quiet_seconds * MICROS_PER_SECOND}"
        current_silences = active_spans.filter(
            f"reach > ended_at OR {is_overdue}"
        ).selectExpr("batch_id", "ended_at AS silent_since", "reach AS resumed_at")
        if epoch_id == 0 or not slots.isEmpty():
            silences_table.replace(epoch_id, current_silences, since)

    job.for_each_batch(activity, process_batch, mode="update")
    return silences_table.read()
