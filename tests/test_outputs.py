"""Test batch job outputs, reruns and handling of invalid input."""

import json
import os
from types import SimpleNamespace

import pytest

from jobtrail.__main__ import main
from jobtrail.plans.client import control, submitting
from jobtrail.plans.landing import refreshing
from jobtrail.plans.records import Records
from jobtrail.sources import workspace
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.schemas import COMMANDS
from jobtrail.sources.tables import SchemaMismatch
from tests.building import at, make_command, make_dataframe, polls, write_tables
from tests.comparing import as_dicts, as_tuples, assert_same_rows, run_reference_sql


def make_landing_poll(batch_id: str, seq: int, state: str) -> str:
    record = {
        "batch_id": batch_id,
        "seq": seq,
        "observed_at": at(2 * seq).isoformat(),
        "http_status": 200,
    }
    return json.dumps(record | {"body": json.dumps({"state": state})})


def test_requests_round_trip_through_json_lines(spark, messy_dir, tmp_path):
    submitting.build_requests(spark, messy_dir, str(tmp_path))
    requests_df = submitting.build_requests(spark, messy_dir, str(tmp_path))
    expected = run_reference_sql("request_documents", messy_dir).drop_columns(
        "request_json"
    )
    assert_same_rows(requests_df.drop("request_json"), expected)
    files = (tmp_path / "requests").glob("*.json")
    written_records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert {
        record["submission_id"]: record["request"] for record in written_records
    } == {
        row["submission_id"]: json.loads(row["request_json"])
        for row in as_dicts(requests_df)
    }


def test_submit_and_follow_can_be_rerun_after_failure(
    spark, messy_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Outputs, "json_lines", lambda *_: 1 / 0)
        submitting.submit_and_follow(spark, messy_dir, str(tmp_path))
    submitting.submit_and_follow(spark, messy_dir, str(tmp_path))

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert_same_rows(
        read_output("report"), run_reference_sql("submit_and_follow", messy_dir)
    )
    assert_same_rows(
        read_output("state_changes"), run_reference_sql("state_transitions", messy_dir)
    )
    lines = run_reference_sql("assemble_logs", messy_dir).drop_columns("missing_before")
    assert_same_rows(read_output("log_lines").drop("observed_at"), lines)
    reasons = run_reference_sql("classify_submissions", messy_dir).select(
        ["submission_id", "reject_reason"]
    )
    assert_same_rows(
        read_output("rejected").select(*reasons.column_names), reasons.drop_null()
    )


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path):
    folder = write_tables(tmp_path)
    invalid_df = make_dataframe(spark, COMMANDS, [make_command(1, "m.py")]).selectExpr(
        "* EXCEPT (login, host_id)", "string(host_id) AS host_id"
    )
    invalid_df.write.parquet(COMMANDS.path(folder), mode="overwrite")
    with pytest.raises(
        SchemaMismatch, match="commands.*login.*missing.*host_id is string"
    ):
        control.dispatch_commands(spark, folder)


def test_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    ntz_df = make_dataframe(spark, COMMANDS, [make_command(1, "m.py")]).selectExpr(
        "* EXCEPT (invoked_at)", f"TIMESTAMP_NTZ '{at(5):%F %T}' AS invoked_at"
    )
    ntz_df.write.parquet(COMMANDS.path(tmp_path))
    assert as_dicts(Records(spark, str(tmp_path)).table(COMMANDS))[0][
        "invoked_at"
    ] == at(5)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert workspace.shared_root(session) == "hdfs:/shared"


def test_late_polls_close_reopen_and_insert_jobs(spark, tmp_path):
    existing_polls = (
        polls("closed", "A A")
        + polls("reopened", "A x x _ x x x")
        + polls("kept", "A ERROR")
    )
    late_polls = [("closed", 2, "FINISHED"), ("reopened", 3, "A"), ("new", 0, "A")]
    lines = [
        (i, "status_polls", at(0), make_landing_poll(*poll))
        for i, poll in enumerate(late_polls)
    ]
    folder = write_tables(
        tmp_path / "in", status_polls=existing_polls, landing_lines=lines
    )
    for _ in range(2):
        assert as_tuples(
            refreshing.refresh_job_outcomes(spark, folder, str(tmp_path / "out"))
        ) == [
            ("closed", "SUCCEEDED", 0, 2, "OPEN", "updated"),
            ("kept", "FAILED", 1, 1, "FAILED", "unchanged"),
            ("new", "OPEN", None, None, None, "inserted"),
            ("reopened", "OPEN", None, None, "LOST_CONTACT", "updated"),
        ]


def test_incremental_loads_accumulate_and_recompute_only_affected_jobs(
    spark, tmp_path, monkeypatch
):
    output = tmp_path / "out"
    recomputed_jobs = []
    original_stored_outcomes = refreshing.stored_outcomes

    def stored_outcomes_spy(df):
        recomputed_jobs.append({row.batch_id for row in df.collect()})
        return original_stored_outcomes(df)

    def ingest_poll(name, line_id, *poll_args):
        lines = [(line_id, "status_polls", at(0), make_landing_poll(*poll_args))]
        existing_polls = polls("a", "A A") + polls("b", "A")
        folder = write_tables(
            tmp_path / name, status_polls=existing_polls, landing_lines=lines
        )
        result_df = refreshing.refresh_job_outcomes(spark, folder, str(output))
        return as_tuples(result_df.select("batch_id", "outcome", "change"))

    monkeypatch.setattr(refreshing, "stored_outcomes", stored_outcomes_spy)
    ingest_poll("first", 1, "a", 2, "FINISHED")
    assert ingest_poll("second", 2, "b", 1, "ERROR") == [
        ("a", "SUCCEEDED", "unchanged"),
        ("b", "FAILED", "updated"),
    ]
    assert ingest_poll("third", 3, "a", 3, "ERROR")[0] == (
        "a",
        "SUCCEEDED",
        "unchanged",
    )
    files_before_replay = set(output.rglob("*"))
    ingest_poll("again", 1, "a", 2, "FINISHED")
    assert set(output.rglob("*")) == files_before_replay
    assert recomputed_jobs == [{"a", "b"}, {"a"}, {"b"}, {"a"}]


def test_cli_passes_parameters_and_writes_results(spark, tmp_path):
    folder = write_tables(tmp_path / "in", status_polls=polls("j", "A x x"))
    common_args = [
        "--input",
        folder,
        "--output",
        str(tmp_path / "out"),
        "--set",
        "max_errors=2",
    ]
    main(["job_outcomes", *common_args])
    main(["stream_job_events", *common_args, "--set", "lateness=3600"])
    for table in ("job_outcomes", "job_events"):
        assert (
            spark.read.parquet(str(tmp_path / "out" / table)).first().outcome
            == "LOST_CONTACT"
        )
    with pytest.raises(SystemExit):
        main(["latest_status", *common_args])
