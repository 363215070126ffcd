"""Stateful streaming transformations that work with any source and sink."""

from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, inline, unix_micros

from jobtrail.functions.sql import map_lookup
from jobtrail.functions.times import interval
from jobtrail.operators.following import EXIT_CODES, STATE_OUTCOMES
from jobtrail.operators.logs import fetched_lines
from jobtrail.operators.ordered import get_rows_per_slice
from jobtrail.operators.statuses import MAX_ERRORS
from jobtrail.streaming import job_cursor

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(job_cursor)


def track_job_events(
    statuses: DataFrame,
    lateness: timedelta,
    expiry: timedelta,
    max_errors: int = MAX_ERRORS,
) -> DataFrame:
    """Emit each job's state transitions and outcome, once each, from a stream of decoded polls.

    Polls are applied in ``seq`` order from 0: early arrivals are buffered and duplicates ignored.
    A job's state is evicted once the watermark is ``expiry`` past its latest poll, and replayed
    polls cannot restart it. To limit skew, polls are first partitioned by job and ``seq`` range and
    run-length encoded, so a hot job's task receives few rows however its polls are distributed.
    """
    expiry_ms = expiry // timedelta(milliseconds=1)
    tracker = job_cursor.JobStateTracker(STATE_OUTCOMES, max_errors, expiry_ms)
    runs = (
        statuses.selectExpr(
            "batch_id", "seq", "kind", "state", "unix_millis(observed_at) AS seen_ms"
        )
        .repartition(
            "batch_id", expr(f"seq DIV {get_rows_per_slice(statuses.sparkSession)}")
        )
        .mapInPandas(tracker.compress, job_cursor.RUNS_SCHEMA)
        .selectExpr("batch_id", "runs", "timestamp_millis(seen_ms) AS observed_at")
        .withWatermark("observed_at", interval(lateness))
    )
    return (
        _with_time_as_micros(runs, "observed_at")
        .groupBy("batch_id")
        .applyInPandasWithState(
            tracker.follow,
            "events string",
            job_cursor.STATE_SCHEMA,
            outputMode="append",
            timeoutConf="EventTimeTimeout",
        )
        .select(inline(from_json("events", job_cursor.EVENTS_TYPE)))
        .selectExpr(
            "batch_id",
            "seq",
            "IF(outcome IS NULL, 'transition', 'outcome') AS event",
            "from_state",
            "to_state",
            "outcome",
            f"{map_lookup('outcome', EXIT_CODES)} AS exit_code",
        )
    )


def _with_time_as_micros(df: DataFrame, time_col: str) -> DataFrame:
    """Convert the event-time column to microseconds, preserving its watermark metadata.

    Event-time timeouts require this column in the state function's input, where a timestamp would
    cost a pandas time zone conversion per key. Spark identifies the column by its metadata and
    compares it with the watermark in microseconds, so the same rows count as late.
    """
    micros_col = unix_micros(time_col).alias(
        time_col, metadata=df.schema[time_col].metadata
    )
    return df.select(
        *(micros_col if column == time_col else column for column in df.columns)
    )


def deduplicate_log_stream(log_pages: DataFrame, lateness: timedelta) -> DataFrame:
    """Convert a stream of raw log pages into deduplicated ``(batch_id, line_no, line)`` rows.

    Lines are emitted without waiting for missing earlier lines. State is keyed by job and line
    number, so one huge log is spread across all tasks, and is evicted after the allowed lateness.
    """
    return (
        fetched_lines(log_pages)
        .drop("fetch_seq")
        .withWatermark("observed_at", interval(lateness))
        .dropDuplicatesWithinWatermark(["batch_id", "line_no"])
        .drop("observed_at")
    )
