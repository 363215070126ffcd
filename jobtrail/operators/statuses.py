"""Decode status responses and analyse each job's polls, including those after a terminal state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from jobtrail.functions.documents import is_http_success, parse_validated_json_object
from jobtrail.functions.links import history_link
from jobtrail.functions.sql import with_columns_computed_once, parse_exprs, is_in
from jobtrail.functions.times import elapsed_seconds
from jobtrail.operators.ordered import OrderedGroups, running_max, get_rows_per_slice

# Status response JSON fields, mapped to their output column and data type.
STATUS_FIELDS = {
    "id": ("id", "string"),
    "user": ("job_user", "string"),
    "batchType": ("batch_type", "string"),
    "name": ("name", "string"),
    "appId": ("app_id", "string"),
    "appUrl": ("app_url", "string"),
    "appState": ("app_state", "string"),
    "appDiagnostic": ("app_diagnostic", "string"),
    "kyuubiInstance": ("server_instance", "string"),
    "state": ("state", "string"),
    "appStartTime": ("app_start_time", "bigint"),
    "createTime": ("create_time", "bigint"),
    "endTime": ("end_time", "bigint"),
}

# Terminal job states, and the number of consecutive failures at which the client stops polling.
TERMINAL_STATES = ("FINISHED", "ERROR", "CANCELED")
MAX_ERRORS = 5


def decode_statuses(responses: DataFrame) -> DataFrame:
    """Replace the ``body`` of each status response with typed columns. Supports streaming.

    ``kind`` is ``fetch_error`` without a 2xx response, ``malformed`` if the body is not a single,
    strictly valid status object, and otherwise ``ok``. Decoded columns are set only for ``ok`` rows.
    """
    status_expr = parse_validated_json_object(
        "body", {field: data_type for field, (_, data_type) in STATUS_FIELDS.items()}
    )
    return with_columns_computed_once(
        responses, _status=f"IF({is_http_success()}, {status_expr}, NULL)"
    ).selectExpr(
        "* EXCEPT (body, _status)",
        f"""CASE WHEN NOT {is_http_success()} THEN 'fetch_error'
                 WHEN _status IS NULL THEN 'malformed' ELSE 'ok' END AS kind""",
        *(
            f"CAST(_status.`{field}` AS {data_type}) AS {column}"
            for field, (column, data_type) in STATUS_FIELDS.items()
        ),
        f"coalesce({is_in('_status.state', TERMINAL_STATES)}, false) AS is_terminal",
    )


def decode_polls(status_polls: DataFrame) -> DataFrame:
    """Deduplicate polls and decode them with :func:`decode_statuses`. Does not support streaming.

    Consecutive polls often return the same body, and decoding dominates the cost. Identical bodies
    are therefore combined map-side and decoded once per ``seq`` bucket, which bounds group size.
    """
    bucket_expr = f"seq DIV {get_rows_per_slice(status_polls.sparkSession)} AS _block"
    # The hash is a cheap leading sort key.
    keys = parse_exprs(
        "xxhash64(batch_id, body) AS _hash",
        "batch_id",
        bucket_expr,
        "http_status",
        "body",
    )
    distinct_responses = status_polls.groupBy(*keys).agg(
        *parse_exprs("collect_set(struct(seq, observed_at)) AS _polls")
    )
    return decode_statuses(distinct_responses).selectExpr(
        "batch_id", "inline_outer(_polls)", "* EXCEPT (batch_id, _hash, _block, _polls)"
    )


def with_history_link(df: DataFrame, history_url: str | None) -> DataFrame:
    """Add ``history_link``, the URL for each row's ``app_id`` on the given history server."""
    return df.withColumn("_history_url", lit(history_url).cast("string")).selectExpr(
        "* EXCEPT (_history_url)",
        f"{history_link('_history_url', 'app_id')} AS history_link",
    )


def latest_status(statuses: DataFrame, history_url: str | None = None) -> DataFrame:
    """Return each job's latest valid status. As in a status lookup, it may follow a terminal one."""
    latest = (
        statuses.filter("kind = 'ok'")
        .groupBy("batch_id")
        .agg(
            *parse_exprs(
                "max_by(struct(seq, state, app_id, app_diagnostic), seq) AS latest"
            )
        )
        .selectExpr("batch_id", "latest.*")
    )
    return with_history_link(latest, history_url).selectExpr(
        "batch_id",
        "seq",
        "state",
        "app_id",
        "history_link",
        "nullif(app_diagnostic, '') AS diagnostic",
    )


def order_polls_by_seq(
    polls: DataFrame, *columns: str, backwards: bool = False
) -> OrderedGroups:
    """Select the given column expressions, then deduplicate and order each job's polls by ``seq``."""
    projected = polls.selectExpr("batch_id", "seq", *columns)
    order_expr = "-seq" if backwards else "seq"
    return OrderedGroups.by_number(projected, ["batch_id"], order_expr, distinct=True)


def error_streaks(polls: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Return one row per maximal run of failed polls, flagging runs that reach ``max_errors``.

    Failure depends only on ``http_status``, so ``polls`` may be raw or decoded. A missing ``seq``
    neither ends nor extends a run.
    """
    return (
        order_polls_by_seq(polls, f"{is_http_success()} AS answered")
        .scan(last_answer=running_max("IF(answered, seq, NULL)"))
        .filter("NOT answered")
        .groupBy("batch_id", "last_answer")
        .agg(
            *parse_exprs(
                "min(seq) AS first_seq", "max(seq) AS last_seq", "count(*) AS length"
            )
        )
        .selectExpr(
            "* EXCEPT (last_answer)", f"length >= {max_errors:d} AS reached_limit"
        )
    )


def status_intervals(statuses: DataFrame) -> DataFrame:
    """Merge consecutive polls that report the same status into validity intervals.

    An interval is valid from its first poll until the first poll of the job's next interval.
    """
    polls_with_state = statuses.filter("state IS NOT NULL")
    status_expr = "struct(state, app_state, app_id, server_instance) AS status"
    # In descending order, the row before an interval's last poll is the next interval's first poll.
    return (
        order_polls_by_seq(polls_with_state, "observed_at", status_expr, backwards=True)
        .runs(["seq", "observed_at", "status"], breaks="previous.status != this.status")
        .groupBy(*parse_exprs("batch_id", "run_start.seq AS last_seq", "status"))
        .agg(
            *parse_exprs(
                "min(seq) AS first_seq",
                "count(*) AS polls",
                "min_by(observed_at, seq) AS valid_from",
                "max_by(previous.observed_at, seq) AS valid_to",
            )
        )
        .selectExpr(
            "batch_id",
            "first_seq",
            "last_seq",
            "polls",
            "status.*",
            "valid_from",
            "valid_to",
            f"{elapsed_seconds('valid_from', 'valid_to')} AS seconds",
        )
    )
