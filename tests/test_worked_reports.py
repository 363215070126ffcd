"""Test reports against hand-computed expected rows, covering ties and boundary conditions."""

import pytest

from jobtrail.catalog import JOBS
from jobtrail.sources.outputs import find_latest_snapshot
from tests.building import (
    at,
    make_command,
    make_page,
    make_poll,
    polls,
    make_response,
    write_tables,
)
from tests.comparing import as_tuples

SECONDS_PER_DAY = 86_400
HOSTS = [
    (
        1,
        "set",
        None,
        {"history_url": " http://h/ "},
        {"server_url": "http://s", "username": ""},
    ),
    (2, "bare", {"history_url": ""}, None, {"history_url": "http://hidden"}),
]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables) -> list[tuple]:
        return as_tuples(
            JOBS[name](spark, write_tables(tmp_path, host_settings=HOSTS, **tables))
        )

    return run_report


def runs(*run_specs: tuple) -> dict[str, list]:
    """Build input tables from (batch_id, name, start, end, last_state, *args) tuples."""
    tables = {"commands": [], "command_responses": [], "status_polls": []}
    for submission_id, (batch_id, name, start, end, last_state, *args) in enumerate(
        run_specs
    ):
        tables["commands"].append(
            make_command(submission_id, ["--name", name, "m.py", *args], start)
        )
        tables["command_responses"].append(
            make_response(submission_id, start, id=batch_id)
        )
        tables["status_polls"].append(
            make_poll(batch_id, 0, "RUNNING", start, name=name)
        )
        tables["status_polls"].append(make_poll(batch_id, 1, last_state, end))
    return tables


def test_status_lookups(report):
    commands = [
        make_command(n, "--status j", host=host)
        for n, host in enumerate([1, 2, None, 1, 1])
    ]
    commands += [make_command(5, "--status ''"), make_command(6, "--status j --kill j")]
    responses = [
        *[make_response(0, id="k", state="ERROR", appId="a", appDiagnostic=" ")] * 2,
        make_response(1, appId="a", appDiagnostic=""),
        make_response(2, http_status=299, appId="a"),
        make_response(3, http_status=300, state="ERROR"),
        make_response(4, endTime="soon"),
    ]
    assert report("status_lookups", commands=commands, command_responses=responses) == [
        (0, "j", "ok", 0, "k", "ERROR", "a", "http://h/history/a/1/", " "),
        (1, "j", "ok", 0, None, None, "a", None, None),
        (2, "j", "ok", 0, None, None, "a", None, None),
        (3, "j", "fetch_error", 1, *[None] * 5),
        (4, "j", "malformed", 1, *[None] * 5),
        (5, "", "unrecorded", *[None] * 6),
    ]


def test_kill_requests(report):
    commands = [make_command(n, "--kill j", n, login=None) for n in range(4)]
    commands += [make_command(4, "--kill j --status j"), make_command(5, "--kill")]
    responses = [
        *[(0, at(1), 200, "{broken")] * 2,
        (1, at(1), 404, "{}"),
        (2, at(1), None, None),
    ]
    assert report("kill_requests", commands=commands, command_responses=responses) == [
        (0, "j", None, at(0), 200, "sent", 0),
        (1, "j", None, at(1), 404, "failed", 1),
        (2, "j", None, at(2), None, "failed", 1),
        (3, "j", None, at(3), None, "unrecorded", None),
    ]


def test_dispatch_commands(report):
    command_specs = [
        ("-h", 1),
        ("a.jar", 1),
        ("--status j", 2),
        ("--kill j", 9),
        *[("m.py", 1)] * 4,
    ]
    responses = [
        make_response(2),
        make_response(3),
        make_response(4, id="j"),
        make_response(5, id="k"),
    ]
    responses.append(make_response(6, id=""))
    rows = report(
        "dispatch_commands",
        commands=[
            make_command(n, line, host=host)
            for n, (line, host) in enumerate(command_specs)
        ],
        command_responses=responses,
        status_polls=polls("j", "FINISHED CANCELED"),
    )
    url_and_source = "http://s/api/v1", "conf_file"
    assert rows == [
        (0, "help", "usage", 0, None, None),
        (1, "reject", "MISSING_CLASS", 1, None, None),
        (2, "status", "ok", 0, "http://localhost:10099/api/v1", "default"),
        (3, "kill", "sent", 0, None, None),
        (4, "submit", "CANCELED", 1, *url_and_source),
        (5, "submit", "OPEN", None, *url_and_source),
        (6, "submit", "SUBMIT_FAILED", 1, *url_and_source),
        (7, "submit", "UNRECORDED", None, *url_and_source),
    ]


def test_call_answers(report):
    lines = [*["m.py"] * 6, "--kill j", "--status ''", "--status j", "-h"]
    responses = [
        *[make_response(0, id="j", appId="a")] * 2,
        make_response(1, id="", appId="a"),
        (2, at(1), 429, "slow down"),
        (3, at(1), 503, None),
        (4, at(1), None, "ignored"),
        (6, at(1), 200, "{broken"),
        (7, at(1), 200, "{broken"),
        make_response(8, id="k", appId="a"),
    ]
    commands = [make_command(n, line) for n, line in enumerate(lines)]
    assert report("call_answers", commands=commands, command_responses=responses) == [
        (0, "submit", 200, "accepted", None, "j", "a", "http://h/history/a/1/"),
        (1, "submit", 200, "no_id", None, None, None, None),
        (2, "submit", 429, "refused", "slow down", None, None, None),
        (3, "submit", 503, "refused", "", None, None, None),
        (4, "submit", None, "unanswered", None, None, None, None),
        (5, "submit", None, "unrecorded", None, None, None, None),
        (6, "kill", 200, "accepted", None, "j", None, None),
        (7, "status", 200, "malformed", None, "", None, None),
        (8, "status", 200, "accepted", None, "j", None, None),
    ]


def test_host_settings_audit_flags_hosts_using_defaults(report):
    assert [row[:7] for row in report("host_settings_audit")] == [
        (1, "set", "http://s/api/v1", "conf_file", "", "conf_file", False),
        (2, "bare", "http://localhost:10099/api/v1", "default", None, "default", True),
    ]


def test_job_transcripts(report):
    pages = [
        make_page("j", 0, 1, ["second", None], 2),
        make_page("j", 1, 0, ["first", "again"], 9),
    ]
    poll_rows = polls("j", "null A ERROR B")
    assert report("job_transcripts", status_polls=poll_rows, log_pages=pages) == [
        ("j", 0, "status", at(2), "[Status] null -> A"),
        ("j", 1, "log", at(2), "second"),
        ("j", 2, "log", at(2), "null"),
        ("j", 3, "status", at(4), "[Status] A -> ERROR"),
        ("j", 4, "log", at(9), "first"),
        ("j", 5, "outcome", at(4), "FAILED"),
    ]


def test_kill_latency(report):
    kill_requests = [
        ("j", 2),
        ("j", 4),
        ("j", 4.5),
        ("done", -1),
        ("open", 9),
        ("nobody", 0),
    ]
    rows = report(
        "kill_latency",
        commands=[
            make_command(n, f"--kill {batch_id}", seconds)
            for n, (batch_id, seconds) in enumerate(kill_requests)
        ],
        command_responses=[make_response(n) for n in range(6)],
        status_polls=polls("j", "A B CANCELED")
        + polls("done", "FINISHED")
        + polls("open", "A x"),
    )
    assert rows == [
        (0, "j", "canceled", "B", 2.0),
        (1, "j", "canceled", "CANCELED", 0.0),
        (2, "j", "already_ended", "CANCELED", None),
        (3, "done", "ended_otherwise", None, 1.0),
        (4, "open", "unconfirmed", "A", None),
        (5, "nobody", "unknown_job", None, None),
    ]


def test_retry_chains(report):
    tables = runs(
        ("b", "n", 0, 10, "ERROR"),
        ("a", "n", 5, 10, "ERROR"),
        ("c", "n", 10, 20, "ERROR"),
        ("d", "n", 3620, 3630, "FINISHED"),
        ("e", "n", 3620.5, 3630, "ERROR"),
        ("f", "n", 30, 40, "FINISHED", "other"),
    )
    assert report("retry_chains", **tables) == [
        ("a", None, "a", 1, 3, True),
        ("b", None, "b", 1, 1, False),
        ("c", "a", "a", 2, 3, True),
        ("d", "c", "a", 3, 3, True),
        ("e", None, "e", 1, 1, False),
        ("f", None, "f", 1, 1, True),
    ]


def test_overlapping_runs(report):
    tables = runs(
        ("a", "n", 0, 100, "RUNNING"),
        ("b", "n", 0, 100, "ERROR"),
        ("c", "n", 10, 20, "FINISHED"),
        ("d", "n", 20, 150, "FINISHED"),
        ("e", "n", 150, 160, "FINISHED"),
        ("f", "N", 10, 20, "FINISHED"),
    )
    assert report("overlapping_runs", **tables) == [
        ("b", "n", 1, "a", 100.0),
        ("c", "n", 2, "a", 10.0),
        ("d", "n", 2, "a", 80.0),
    ]


def test_flaky_jobs(report):
    tables = runs(
        ("a", "n", 0, 10, "ERROR"),
        ("b", "n", 20, 30, "CANCELED"),
        ("c", "n", 40, 50, "ERROR"),
        ("d", "n", 40, 70, "FINISHED"),
        ("e", "n", 80, 500, "ERROR"),
        ("f", "n", 90, 100, "FINISHED"),
        ("g", "n", 110, 120, "ERROR"),
        ("h", "once", 0, 1, "FINISHED"),
    )
    assert report("flaky_jobs", **tables) == [
        ("n", 6, 4, 4, 0.8, 2, 30.0),
        ("once", 1, 0, 0, None, 0, None),
    ]


def test_outage_windows(report):
    failure_times = {"a": [0, 60, 61, 62, 119.5, 120, 121, 240], "b": [59, 100, 299]}
    rows = [
        make_poll(batch_id, seq, "x", s)
        for batch_id in failure_times
        for seq, s in enumerate(failure_times[batch_id], start=1)
    ]
    rows += [
        make_poll("c", seq, "A", s) for seq, s in enumerate([5, 10, 20, 250, 251, 252])
    ]
    assert report("outage_windows", status_polls=rows + rows[:3]) == [
        (at(0), at(120), 9, 7, 2, 1)
    ]


def test_peak_concurrency(report):
    tables = runs(
        ("a", "n", 3000, 7300, "RUNNING"),
        ("b", "n", 3100, 3200, "FINISHED"),
        ("c", "n", 3200, 3600, "ERROR"),
        ("d", "n", 3150, 3150, "FINISHED"),
    )
    assert report("peak_concurrency", **tables) == [
        (at(0), 2, at(3100), 1100.0),
        (at(3600), 1, at(3600), 3600.0),
        (at(7200), 1, at(7200), 100.0),
    ]


def test_input_provenance(report):
    tables = runs(
        ("b", "w", 0, 10, "FINISHED", "output=p"),
        ("a", "w", 0, 10, "FINISHED", "output=p", "output=p"),
        ("c", "w", 0, 10, "ERROR", "output=p"),
        ("d", "w", 20, 30, "CANCELED", "output=p", "input=p"),
        ("early", "r", 5, 6, "FINISHED", "input=p", "input=q", "input=p", "input="),
        ("on time", "r", 10, 11, "FINISHED", "input=p"),
        ("slow clock", "r", 40, 35, "FINISHED", "input=p", "output=p"),
    )
    assert report("input_provenance", **tables) == [
        ("d", "p", "a", 10.0, 0, 0, "sound"),
        ("early", "p", None, None, 0, 3, "being_written"),
        ("early", "q", None, None, 0, 0, "no_source"),
        ("on time", "p", "a", 0.0, 0, 0, "sound"),
        ("slow clock", "p", "a", 30.0, 1, 0, "after_failure"),
    ]


def test_executor_efficiency(report):
    hour_ms = 3_600_000
    usage_rows = [
        *[(1, "j", at(0), hour_ms, 5, hour_ms, 1024)] * 2,
        (2, "j", at(0), hour_ms, 9, 3 * hour_ms, 4096),
        (3, "j", at(0), 2 * hour_ms, 0, 0, -1),
        (4, "j", at(0), None, None, -1, 0),
        (5, "orphan", at(0), 0, -1, 0, None),
    ]
    tables = runs(
        ("j", "n", 0, 9, "FINISHED", "--executor-memory", "2g", "--executor-cores", "2")
    )
    assert report("executor_efficiency", executor_usage=usage_rows, **tables) == [
        ("j", 4, 1, 4096, 2048, 2, 1.0, 0.5, 1.5),
        ("orphan", 1, 0, *[None] * 6),
    ]


def test_expiry_retains_or_archives_related_records_together(spark, tmp_path):
    old_time, cutoff = -9 * SECONDS_PER_DAY, 2 * 3600
    states = {"a": "ERROR", "b": "ERROR", "c": "RUNNING"}
    tables = runs(
        *(
            (batch_id, "n", old_time, old_time, state)
            for batch_id, state in states.items()
        )
    )
    tables["commands"] += [
        make_command(3, "--status b", cutoff),
        make_command(4, "-h", cutoff - 1),
    ]
    tables["log_pages"] = [make_page("a", 0, 0, ["x"], old_time)] * 2 + [
        make_page("4", 0, 0, [], cutoff)
    ]
    input_dir = write_tables(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")
    retention_df = JOBS["expire_job_records"](
        spark, input_dir, output_dir, cutoff="2025-06-01"
    )
    assert as_tuples(retention_df.filter("feed IN ('commands', 'log_pages')")) == [
        ("commands", "0", 1, at(old_time), "archived"),
        ("commands", "1", 1, at(cutoff), "recent"),
        ("commands", "2", 1, at(old_time), "held"),
        ("commands", "3", 1, at(cutoff), "recent"),
        ("commands", "4", 1, at(cutoff - 1), "archived"),
        ("log_pages", "4", 1, at(cutoff), "recent"),
        ("log_pages", "a", 2, at(old_time), "archived"),
    ]
    retained_rows, archived_rows = (
        as_tuples(
            spark.read.parquet(
                f"{find_latest_snapshot(spark, output_dir)}/{subdir}/log_pages.parquet"
            )
        )
        for subdir in ("kept", "archive")
    )
    assert (
        archived_rows + retained_rows == tables["log_pages"] and len(retained_rows) == 1
    )
