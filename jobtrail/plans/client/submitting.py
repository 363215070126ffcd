"""Replay job submission and monitoring through to completion."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.documents import to_json_string
from jobtrail.functions.links import history_link
from jobtrail.functions.settings import format_settings
from jobtrail.functions.sql import parse_exprs
from jobtrail.operators import calls, following, requests
from jobtrail.operators.ordered import OrderedGroups, total
from jobtrail.plans.records import Records
from jobtrail.sources.outputs import Outputs, run_concurrently
from jobtrail.sources.workspace import materialize


def _write_requests(outputs: Outputs, submissions: DataFrame) -> DataFrame:
    """Write the request payloads and rejected commands, and return the stored payloads."""
    payloads = requests.build_requests(submissions).drop("request_json")
    schema = f"submission_id bigint, request {requests.REQUEST_TYPE}"
    stored_requests, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.json_lines("requests", payloads, schema),
        lambda: outputs.table("rejected", requests.get_rejected_commands(submissions)),
    )
    return stored_requests


def build_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the JSON request payload for each valid command.

    Writes the payloads to ``requests`` as JSON Lines and invalid commands to ``rejected``. Returns
    each payload's JSON string and fields as read back from the files.
    """
    outputs = Outputs.of(spark, "build_requests", input_dir, output_dir)
    stored_requests = _write_requests(outputs, Records(spark, input_dir).submissions)
    field_exprs = {
        column: f"request.{name}"
        for name, (column, _) in requests.REQUEST_FIELDS.items()
    }
    field_exprs["conf"] = format_settings("request.conf")
    return stored_requests.selectExpr(
        "submission_id",
        f"{to_json_string('request')} AS request_json",
        *(f"{expression} AS {column}" for column, expression in field_exprs.items()),
    )


def submit_and_follow(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each valid command's request, polls and logs, and report its outcome and exit code.

    Writes ``requests``, ``rejected``, ``job_outcomes``, ``state_changes``, ``log_lines`` and the
    returned ``report``. A command without a recorded response is ``UNRECORDED``, and one whose
    response has no batch ID is ``SUBMIT_FAILED``. History links use the settings of the command's
    host. Each input table is read and decoded once.
    """
    records = Records(spark, input_dir)
    outputs = Outputs.of(spark, "submit_and_follow", input_dir, output_dir)
    responses = records.responses
    hosts = records.hosts

    def write_commands() -> DataFrame:
        submissions = materialize(records.submissions)
        _write_requests(outputs, submissions)
        return calls.join_command_responses(
            submissions.filter("action = 'submit'"), responses
        )

    def write_status_tables() -> dict[str, DataFrame]:
        statuses = materialize(records.statuses.select(*following.TRACKED_COLUMNS))
        return outputs.tables(
            {
                "job_outcomes": following.job_outcomes(statuses).drop("history_link"),
                "state_changes": following.state_transitions(statuses),
            }
        )

    submit_responses, status_tables, log_lines = run_concurrently(
        spark,
        write_commands,
        write_status_tables,
        lambda: outputs.table("log_lines", records.lines),
    )
    jobs, state_changes = status_tables.values()
    counts = (
        state_changes.selectExpr("batch_id", "true AS is_change")
        .union(log_lines.selectExpr("batch_id", "false"))
        .groupBy("batch_id")
        .agg(
            *parse_exprs(
                "count_if(is_change) AS changes", "count_if(NOT is_change) AS lines"
            )
        )
    )
    submit_results = submit_responses.select(
        "submission_id", "host_id", "batch_id", "result", "exit_code"
    )
    report = (
        calls.join_job_outcomes(
            submit_results, jobs.drop("exit_code").join(counts, "batch_id", "full")
        )
        .join(hosts, "host_id", "left")
        .selectExpr(
            "submission_id",
            "batch_id",
            "result AS outcome",
            "exit_code",
            "final_state",
            "app_id",
            f"{history_link('history_url', 'app_id')} AS history_link",
            "diagnostic",
            "coalesce(changes, 0) AS state_changes",
            "coalesce(lines, 0) AS log_lines",
        )
    )
    return outputs.table("report", report)


def job_transcripts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct the client's monitoring output for each job and write it to ``transcripts``.

    State changes and log lines are numbered in arrival order, with state changes first when
    timestamps tie. The outcome, if the job has one, always comes last.
    """
    records = Records(spark, input_dir)
    outputs = Outputs.of(spark, "job_transcripts", input_dir, output_dir)
    transition_message = (
        "concat('[Status] ', coalesce(from_state, 'null'), ' -> ', to_state)"
    )
    events = following.job_events(records.statuses).selectExpr(
        "batch_id",
        "IF(outcome IS NULL, 'status', 'outcome') AS kind",
        "observed_at AS shown_at",
        "seq AS number",
        f"coalesce(outcome, {transition_message}) AS text",
    )
    log_lines = records.lines.selectExpr(
        "batch_id", "'log'", "observed_at", "line_no", "coalesce(line, 'null')"
    )
    sort_keys = ["kind = 'outcome'", "shown_at", "kind = 'log'", "number"]
    entries = OrderedGroups.by_sorting(
        events.union(log_lines), ["batch_id"], *sort_keys
    ).scan(pos=total("1"))
    return outputs.table(
        "transcripts", entries.selectExpr("batch_id", "pos", "kind", "shown_at", "text")
    )
