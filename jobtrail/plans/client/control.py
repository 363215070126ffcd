"""Reports on command routing, status lookups and kill requests."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.documents import is_http_success
from jobtrail.functions.links import history_link
from jobtrail.functions.sql import parse_exprs, is_in
from jobtrail.functions.times import seconds_between
from jobtrail.operators import calls, following, requests, statuses
from jobtrail.operators.joins import skew_semi_join, skew_join
from jobtrail.operators.ordered import as_of_join, running_max
from jobtrail.plans.records import Records
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.schemas import COMMANDS
from jobtrail.sources.workspace import materialize


def _load_control_calls(
    records: Records, action: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return an action's commands, their responses, and commands rejected as ``STATUS_AND_KILL``.

    This subset is small, so it is parsed once and materialized. Only matching responses are
    processed further.
    """
    candidates = materialize(
        records.submissions.filter(f"{action}_batch_id IS NOT NULL").selectExpr(
            *COMMANDS.columns,
            "action",
            "reject_reason",
            f"{action}_batch_id AS asked_id",
        )
    )
    commands = candidates.filter(f"action = '{action}'")
    responses = records.responses.join(commands, "submission_id", "left_semi")
    return commands, responses, requests.get_rejected_commands(candidates)


def status_lookups(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the requested job, server response and exit code for each status command.

    A parseable response exits with 0 regardless of job state. Writes ``report`` and ``rejected``.
    """
    records = Records(spark, input_dir)
    outputs = Outputs.of(spark, "status_lookups", input_dir, output_dir)
    lookups, responses, rejected = _load_control_calls(records, "status")
    report = (
        calls.join_command_responses(lookups, responses)
        .join(records.hosts, "host_id", "left")
        .selectExpr(
            "submission_id",
            "asked_id",
            "result",
            "exit_code",
            "reported_id",
            "state",
            "app_id",
            f"{history_link('history_url', 'app_id')} AS history_link",
            "nullif(app_diagnostic, '') AS diagnostic",
        )
    )
    return outputs.tables({"report": report, "rejected": rejected})["report"]


def kill_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the login, target job, result and exit code for each kill request.

    Any 2xx response counts as ``sent``, regardless of its body. Writes ``report`` and ``rejected``.
    """
    records = Records(spark, input_dir)
    outputs = Outputs.of(spark, "kill_requests", input_dir, output_dir)
    kills, responses, rejected = _load_control_calls(records, "kill")
    report = calls.join_kill_responses(kills, responses).selectExpr(
        "submission_id",
        "asked_id AS batch_id",
        "login",
        "invoked_at",
        "http_status",
        "result",
        "exit_code",
    )
    return outputs.tables({"report": report, "rejected": rejected})["report"]


def call_answers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify the server's response to every submit, status and kill call.

    ``result`` is ``unrecorded``, ``unanswered``, ``refused`` (with the full body in ``refusal``),
    ``malformed``, ``no_id`` (a submit response without a batch ID) or ``accepted``. Kill response
    bodies are not validated. Accepted submissions include the response's application ID and the
    corresponding history link.
    """
    records = Records(spark, input_dir)
    refusal_expr = (
        "IF(http_status NOT BETWEEN 200 AND 299, coalesce(body, ''), NULL) AS refusal"
    )
    server_commands = records.submissions.filter(
        "action IN ('submit', 'status', 'kill')"
    )
    return (
        skew_join(
            calls.join_command_responses(
                server_commands,
                records.responses.selectExpr("*", refusal_expr),
                "refusal",
            ),
            records.hosts.select("host_id", "history_url"),
            "host_id",
            how="left",
        )
        .selectExpr(
            "*", "IF(batch_id IS NULL, NULL, nullif(app_id, '')) AS first_app_id"
        )
        .selectExpr(
            "submission_id",
            "action",
            "http_status",
            """CASE WHEN answered_at IS NULL THEN 'unrecorded'
                    WHEN http_status IS NULL THEN 'unanswered'
                    WHEN refusal IS NOT NULL THEN 'refused'
                    WHEN action != 'kill' AND answer_kind = 'malformed' THEN 'malformed'
                    WHEN action = 'submit' AND batch_id IS NULL THEN 'no_id'
                    ELSE 'accepted' END AS result""",
            "refusal",
            "coalesce(status_batch_id, kill_batch_id, batch_id) AS batch_id",
            "first_app_id AS app_id",
            f"{history_link('history_url', 'first_app_id')} AS history_link",
        )
    )


def dispatch_commands(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route every command to its action, with its result, exit code and server URL.

    The URL is null for commands that make no server call or have an unknown host. Writes ``report``.
    """
    records = Records(spark, input_dir)
    outputs = Outputs.of(spark, "dispatch_commands", input_dir, output_dir)
    calls_server = "action NOT IN ('help', 'reject')"
    report = (
        calls.join_job_outcomes(
            records.answered, records.jobs.selectExpr("batch_id", "outcome")
        )
        .join(records.hosts, "host_id", "left")
        .selectExpr(
            "submission_id",
            "action",
            "result",
            "exit_code",
            f"IF({calls_server}, api_url, NULL) AS api_url",
            f"IF({calls_server}, url_source, NULL) AS url_source",
        )
    )
    return outputs.table("report", report)


def kill_latency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each accepted kill request stopped its job, and how long that took.

    A job ends at its first terminal poll, even if the client had already stopped monitoring it.
    ``state_before`` is the last state observed at or before the request time.
    """
    records = Records(spark, input_dir)
    kills = materialize(
        records.answered.filter("action = 'kill' AND result = 'sent'").selectExpr(
            "submission_id", "kill_batch_id AS batch_id", "invoked_at AS at"
        )
    )
    matching_polls = skew_semi_join(records.polls, kills, "batch_id", along="seq")
    polls = materialize(
        statuses.decode_polls(matching_polls).selectExpr(
            "batch_id", "seq", "observed_at AS at", "state", "is_terminal"
        )
    )
    states = polls.filter("state IS NOT NULL").selectExpr(
        "*", "struct(at, seq, state) AS fact"
    )
    poll_summary = polls.groupBy("batch_id").agg(
        *parse_exprs(
            "count(*) AS polls",
            "min(struct(seq, at, state)) FILTER (WHERE is_terminal) AS last",
        )
    )
    kills_with_state = as_of_join(kills, states, ["batch_id"], running_max("fact"))
    return skew_join(kills_with_state, poll_summary, "batch_id", how="left").selectExpr(
        "submission_id",
        "batch_id",
        """CASE WHEN polls IS NULL THEN 'unknown_job'
                WHEN last IS NULL THEN 'unconfirmed'
                WHEN last.at < at THEN 'already_ended'
                WHEN last.state = 'CANCELED' THEN 'canceled'
                ELSE 'ended_otherwise' END AS verdict""",
        "found.state AS state_before",
        f"IF(last.at >= at, {seconds_between('at', 'last.at')}, NULL) AS latency_seconds",
    )


def abandoned_job_fates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the final state of jobs the client stopped monitoring, which does not cancel them.

    Uses the earliest terminal state in any of the job's polls or status lookups.
    """
    records = Records(spark, input_dir)
    jobs = following.track_jobs(
        records.statuses,
        polled="IF(is_terminal, struct(observed_at, seq AS number, state), NULL)",
    )
    lookups = (
        records.answered.filter("action = 'status'")
        .groupBy(*parse_exprs("status_batch_id AS batch_id"))
        .agg(
            *parse_exprs(
                "count(*) AS lookups",
                f"""min(struct(answered_at AS observed_at, submission_id AS number, state))
                    FILTER (WHERE {is_in("state", statuses.TERMINAL_STATES)}) AS looked_up""",
            )
        )
    )
    abandoned_jobs = (
        jobs.filter("outcome IN ('LOST_CONTACT', 'BAD_RESPONSE', 'OPEN')")
        .join(lookups, "batch_id", "left")
        .selectExpr(
            "*",
            "polled IS NULL OR looked_up.observed_at < polled.observed_at AS by_lookup",
            "IF(by_lookup, looked_up, polled) AS sighting",
        )
    )
    return abandoned_jobs.selectExpr(
        "batch_id",
        "outcome",
        "sighting.state AS real_state",
        "IF(sighting IS NULL, NULL, IF(by_lookup, 'lookup', 'poll')) AS source",
        "sighting.observed_at AS seen_at",
        "coalesce(lookups, 0) AS lookups",
    )


def job_origins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each job back to the command, login and queue that started it."""
    return Records(spark, input_dir).origins()


def stale_status_lookups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find status lookups that returned a non-terminal state after a poll reported a terminal one.

    Stale responses cause scripts waiting on the job to hang. ``stale_seconds`` is the time from
    the job's earliest terminal poll to the lookup's invocation.
    """
    records = Records(spark, input_dir)
    first_terminal_polls = (
        records.statuses.filter("is_terminal")
        .groupBy("batch_id")
        .agg(*parse_exprs("min(struct(observed_at, seq, state)) AS ending"))
    )
    non_terminal_lookups = records.answered.filter(
        f"action = 'status' AND NOT {is_in('state', statuses.TERMINAL_STATES)}"
    ).selectExpr("submission_id", "status_batch_id AS batch_id", "invoked_at", "state")
    return (
        skew_join(non_terminal_lookups, first_terminal_polls, "batch_id")
        .filter("ending.observed_at < invoked_at")
        .selectExpr(
            "submission_id",
            "batch_id",
            "state AS told_state",
            "ending.state AS polled_state",
            f"{seconds_between('ending.observed_at', 'invoked_at')} AS stale_seconds",
        )
    )


def host_settings_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each host's effective connection settings and call statistics.

    ``shadowed`` lists settings whose value in a lower-precedence layer differs from the effective
    value. This is the usual reason that editing the settings file appears to have no effect.
    """
    records = Records(spark, input_dir)
    call_stats = (
        records.answered.filter("action NOT IN ('help', 'reject')")
        .groupBy("host_id")
        .agg(
            *parse_exprs(
                "count(*) AS calls",
                f"count_if(answered_at IS NOT NULL AND NOT {is_http_success()}) AS failed_calls",
                "max(invoked_at) AS last_call_at",
            )
        )
    )
    return records.hosts.join(call_stats, "host_id", "left").fillna(
        0, ["calls", "failed_calls"]
    )
