"""Join commands to their server responses."""

from pyspark.sql import DataFrame

from jobtrail.functions.documents import is_http_success
from jobtrail.functions.sql import parse_exprs, map_lookup
from jobtrail.operators.following import EXIT_CODES
from jobtrail.operators.joins import skew_join
from jobtrail.operators.requests import EFFECTIVE_QUEUE
from jobtrail.operators.statuses import decode_statuses

# Client exit code for each command result. The exit code is unknown for unlisted results.
RESULT_EXIT_CODES = {
    "usage": 0,
    "STATUS_AND_KILL": 1,
    "MISSING_RESOURCE": 1,
    "MISSING_CLASS": 1,
    "ok": 0,
    "fetch_error": 1,
    "malformed": 1,
    "sent": 0,
    "failed": 1,
    "SUBMIT_FAILED": 1,
    **EXIT_CODES,
}


def join_command_responses(
    submissions: DataFrame, responses: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join classified commands to responses and add a provisional ``result`` and ``exit_code``.

    The response columns are ``answered_at``, ``http_status``, ``answer_kind``, ``reported_id``,
    ``state``, ``app_id``, ``app_diagnostic`` and any ``extra_cols``. A submission accepted by the
    server has the job ID in ``batch_id`` and the result ``OPEN``, which
    :func:`join_job_outcomes` resolves.
    """
    decoded_responses = (
        decode_statuses(responses)
        .selectExpr(
            "submission_id",
            "observed_at AS answered_at",
            "http_status",
            "kind AS answer_kind",
            "id AS reported_id",
            "state",
            "app_id",
            "app_diagnostic",
            *extra_cols,
        )
        .dropDuplicates(["submission_id"])
    )
    return submissions.join(decoded_responses, "submission_id", "left").selectExpr(
        "*",
        "IF(action = 'submit', nullif(reported_id, ''), NULL) AS batch_id",
        """CASE action
            WHEN 'help' THEN 'usage'
            WHEN 'reject' THEN reject_reason
            WHEN 'status' THEN coalesce(answer_kind, 'unrecorded')
            WHEN 'kill' THEN CASE WHEN answer_kind IS NULL THEN 'unrecorded'
                                  WHEN answer_kind = 'fetch_error' THEN 'failed' ELSE 'sent' END
            ELSE CASE WHEN answer_kind IS NULL THEN 'UNRECORDED'
                      WHEN batch_id IS NULL THEN 'SUBMIT_FAILED' ELSE 'OPEN' END
            END AS result""",
        f"{map_lookup('result', RESULT_EXIT_CODES)} AS exit_code",
    )


def join_kill_responses(kills: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``http_status``, ``result`` and ``exit_code`` to kill commands without reading bodies."""
    response_results = responses.selectExpr(
        "submission_id",
        "http_status",
        f"IF({is_http_success()}, 'sent', 'failed') AS _result",
    )
    return kills.join(response_results.distinct(), "submission_id", "left").selectExpr(
        "* EXCEPT (_result)",
        "coalesce(_result, 'unrecorded') AS result",
        f"{map_lookup('result', RESULT_EXIT_CODES)} AS exit_code",
    )


def join_job_outcomes(command_responses: DataFrame, jobs: DataFrame) -> DataFrame:
    """Resolve ``result`` and ``exit_code`` of accepted submissions from their job's ``outcome``.

    The other columns of ``jobs`` are added, and are null for commands without a polled job.
    """
    return skew_join(command_responses, jobs, "batch_id", how="left").selectExpr(
        "* EXCEPT (outcome, result, exit_code)",
        "coalesce(outcome, result) AS result",
        f"{map_lookup('coalesce(outcome, result)', RESULT_EXIT_CODES)} AS exit_code",
    )


def job_origins(
    submissions: DataFrame, responses: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Return one row per job started by a command, with that command's main fields.

    The fields are ``submission_id``, ``login``, ``invoked_at``, ``name``, ``queue`` and any
    ``extra_exprs``. If several commands received the same job ID, the lowest ``submission_id`` wins.
    """
    commands = submissions.filter("action = 'submit'").selectExpr(
        "submission_id",
        "login",
        "invoked_at",
        "nullif(name, '') AS name",
        f"{EFFECTIVE_QUEUE} AS queue",
        *extra_exprs,
    )
    return started_jobs(commands, responses)


def started_jobs(submissions: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each job's ``batch_id`` with the row of ``submissions`` that started it.

    ``submissions`` has one row per valid submission, with ``submission_id`` and any other columns.
    """
    accepted = (
        decode_statuses(responses)
        .filter("id != ''")
        .selectExpr("submission_id", "id AS batch_id")
        .dropDuplicates(["submission_id"])
    )
    return (
        submissions.join(accepted, "submission_id")
        .groupBy("batch_id")
        .agg(
            *parse_exprs(
                f"min_by(struct({', '.join(submissions.columns)}), submission_id) AS origin"
            )
        )
        .selectExpr("batch_id", "origin.*")
    )
