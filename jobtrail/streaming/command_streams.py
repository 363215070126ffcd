"""Streaming validation and monitoring of commands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.times import MINUTE, period_index, add_seconds
from jobtrail.operators.requests import REQUEST_JSON
from jobtrail.operators.spans import merge_spans
from jobtrail.operators.submissions import classify_submissions, parse_submissions
from jobtrail.sources.keyed_table import earliest
from jobtrail.sources.schemas import COMMAND_RESPONSES, COMMANDS
from jobtrail.streaming.runner import StreamJob, StreamOptions

# Maps each intake output to its filter condition and the columns it adds to the common ones.
_ROUTES = {
    "requests": ("action = 'submit'", ["request_json"]),
    "control": ("action IN ('status', 'kill')", []),
    "rejects": ("action = 'reject'", ["argv", "reject_reason"]),
}
_ROUTED_COLUMNS = [
    "submission_id",
    "invoked_at",
    "login",
    "action",
    "subject",
    "deploy_warning",
]

_SESSION_COUNTS = {
    "submits": "submit",
    "rejects": "reject",
    "lookups": "status",
    "kills": "kill",
}


def _stream_submissions(job: StreamJob) -> DataFrame:
    return classify_submissions(parse_submissions(job.source(COMMANDS)))


def stream_command_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Validate incoming commands and append each to ``requests``, ``control`` or ``rejects``.

    Each micro-batch writes one partition per output and overwrites it on replay.
    Returns the union of the outputs; ``subject`` is the resource, job ID or rejection reason.
    """
    job = StreamJob(spark, "stream_command_intake", input_dir, output_dir, options)
    commands = (
        _stream_submissions(job)
        .selectExpr(
            "*",
            "coalesce(reject_reason, status_batch_id, kill_batch_id, resource) AS subject",
        )
        .selectExpr(
            *_ROUTED_COLUMNS,
            f"IF(action = 'submit', {REQUEST_JSON}, NULL) AS request_json",
            "IF(action = 'reject', argv, NULL) AS argv",
            "reject_reason",
        )
    )

    def filter_by_route(df: DataFrame, route: str) -> DataFrame:
        condition, extra_cols = _ROUTES[route]
        return df.filter(condition).selectExpr(*_ROUTED_COLUMNS, *extra_cols)

    def process_batch(batch: DataFrame, epoch: int) -> None:
        job.outputs.tables(
            {
                f"{route}/epoch={epoch}": filter_by_route(batch, route)
                for route in _ROUTES
            }
        )

    job.for_each_batch(commands, process_batch)
    read_schema = (
        "submission_id bigint, action string, subject string, deploy_warning string"
    )
    requests, control, rejects = (
        job.outputs.read(route, read_schema).selectExpr(
            "submission_id",
            f"'{route}' AS route",
            "action",
            "subject",
            "deploy_warning",
        )
        for route in _ROUTES
    )
    return requests.union(control).union(rejects)


def stream_unanswered_commands(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions | None = None,
    within_seconds: int = MINUTE,
) -> DataFrame:
    """Maintain the ``unanswered`` table of calls with no response within ``within_seconds``.

    ``reason`` is ``no_answer`` if the call is known to have had no response, else ``no_record``.
    A call is inserted as soon as its command arrives without a response, and deleted if an on-time
    response is delivered later, so alerts never wait for the watermark.
    """
    job = StreamJob(spark, "stream_unanswered_commands", input_dir, output_dir, options)
    calls = (
        _stream_submissions(job)
        .filter("action IN ('submit', 'status', 'kill')")
        .selectExpr("submission_id", "action", "invoked_at", "invoked_at AS at")
    )
    # An on-time response's command can fall in either of two windows, so assign it to both.
    min_invoked_at = add_seconds("observed_at", -within_seconds)
    responses = job.source(COMMAND_RESPONSES).selectExpr(
        "submission_id",
        "observed_at",
        "http_status",
        f"explode(array(observed_at, {min_invoked_at})) AS at",
    )
    is_on_time = f"invoked_at BETWEEN {min_invoked_at} AND observed_at"
    agg_cols = ("action", "invoked_at", "observed_at", "http_status")
    call_statuses = (
        job.watermarked(calls, "at")
        .unionByName(job.watermarked(responses, "at"), allowMissingColumns=True)
        .groupBy("submission_id", window("at", f"{within_seconds:d} seconds"))
        .agg(*parse_exprs(*(f"max({name}) AS {name}" for name in agg_cols)))
        .filter("action IS NOT NULL")
        .selectExpr(
            "submission_id",
            "action",
            "invoked_at",
            f"IF({is_on_time}, IF(http_status IS NULL, 'no_answer', NULL), 'no_record') AS reason",
        )
    )
    table = job.keyed_table(
        "unanswered",
        "submission_id bigint, action string, invoked_at timestamp, reason string",
        ["submission_id"],
        "invoked_at",
    )
    job.for_each_batch(
        call_statuses,
        lambda batch, epoch: table.upsert(epoch, batch, keep="reason IS NOT NULL"),
        mode="update",
    )
    return table.read()


def stream_login_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions | None = None,
    gap_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Sessionize each login's commands into the ``sessions`` table, with counts by action.

    An inactivity gap of more than ``gap_seconds`` ends a session. The output includes open
    sessions, and a late-arriving command can merge two sessions.
    """
    job = StreamJob(spark, "stream_login_sessions", input_dir, output_dir, options)
    commands = (
        _stream_submissions(job)
        .filter("login IS NOT NULL")
        .selectExpr("submission_id", "login", "invoked_at", "action")
    )
    deduplicated = job.watermarked(commands, "invoked_at").dropDuplicates(
        ["submission_id", "invoked_at"]
    )
    count_cols = ["commands", *_SESSION_COUNTS]
    table = job.keyed_table(
        "sessions",
        "login string, started_at timestamp, ended_at timestamp, "
        + ", ".join(f"{name} bigint" for name in count_cols),
        ["login", "ended_at"],
        "ended_at",
    )

    def sessionize(spans: DataFrame) -> DataFrame:
        return merge_spans(
            spans, "login", gap_seconds, *(f"sum({n}) AS {n}" for n in count_cols)
        )

    def build_spans(batch: DataFrame) -> DataFrame:
        count_exprs = (
            f"count_if(action = '{action}') AS {n}"
            for n, action in _SESSION_COUNTS.items()
        )
        bound_exprs = "min(invoked_at) AS started_at", "max(invoked_at) AS ended_at"
        buckets = batch.groupBy(
            *parse_exprs("login", f"{period_index('invoked_at', gap_seconds)} AS slot")
        )
        return buckets.agg(
            *parse_exprs(*bound_exprs, "count(*) AS commands", *count_exprs)
        ).drop("slot")

    def process_batch(spans: DataFrame, epoch: int) -> None:
        since = earliest(spans, "started_at", gap_seconds)
        table.merge(epoch, spans, ["login"], sessionize, since)

    job.for_each_batch(deduplicated, process_batch, reduce=build_spans)
    return table.read()
