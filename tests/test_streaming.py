"""Test that streams match batch results regardless of order, duplicates, batching or restarts."""

import itertools
import json
import random
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import GroupedData

from jobtrail.catalog import JOBS
from jobtrail.operators.following import STATE_OUTCOMES
from jobtrail.sources.schemas import FEEDS
from jobtrail.streaming import command_streams, job_cursor, log_streams, poll_streams
from jobtrail.streaming.runner import StreamJob, StreamOptions
from tests.brute_force import replay_job_polls
from tests.building import (
    at,
    make_command,
    make_page,
    make_poll,
    polls,
    make_response,
    write_tables,
)
from tests.comparing import as_tuples, assert_same_rows, run_reference_sql
from tests.messy_records import generate_messy_tables

UPSERT_JOBS = [
    "stream_command_intake",
    "stream_current_status",
    "stream_poll_error_rates",
    "stream_unanswered_commands",
    "stream_silent_jobs",
    "stream_login_sessions",
    "stream_log_error_bursts",
]


@pytest.fixture(scope="module")
def thirds():
    """Split shuffled records round-robin into three input batches."""
    tables = generate_messy_tables(seed=11)
    return [{name: rows[i::3] for name, rows in tables.items()} for i in range(3)]


@pytest.fixture
def resume(spark, tmp_path):
    """Return a function that appends input rows and resumes a job from its checkpoint."""

    def run(job, options=StreamOptions(max_files=1), job_kwargs=None, **tables):
        input_dir = write_tables(tmp_path / "in", **tables)
        return job(
            spark, input_dir, str(tmp_path / "out"), options, **(job_kwargs or {})
        )

    return run


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_upsert_is_idempotent_after_failure_between_write_and_commit(
    resume, thirds, tmp_path, monkeypatch, name
):
    original_for_each_batch = StreamJob.for_each_batch

    def fail_in_second_batch(job, stream_df, handler, **kwargs):
        def process_then_fail(batch_df, epoch_id):
            handler(batch_df, epoch_id)
            assert epoch_id == 0, "stopped on purpose"

        original_for_each_batch(job, stream_df, process_then_fail, **kwargs)

    input_dir = write_tables(tmp_path / "in", **thirds[0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(StreamJob, "for_each_batch", fail_in_second_batch)
        resume(JOBS[name], **thirds[1])
    assert_same_rows(
        resume(JOBS[name], **thirds[2]), run_reference_sql(name, input_dir)
    )


def test_job_events_match_reference_across_batches_and_restart(
    resume, thirds, tmp_path
):
    input_dir = write_tables(tmp_path / "in", **thirds[0])
    resume(poll_streams.stream_job_events, **thirds[1])
    events_df = resume(poll_streams.stream_job_events, **thirds[2])
    assert_same_rows(events_df, run_reference_sql("stream_job_events", input_dir))


def test_log_lines_are_deduplicated_and_match_fetched_text(resume, thirds, tmp_path):
    input_dir = write_tables(tmp_path / "in", **thirds[0])
    resume(log_streams.stream_log_lines, **thirds[1])
    lines = as_tuples(resume(log_streams.stream_log_lines, **thirds[2]))
    fetched_lines = {
        row[:3] for row in as_tuples(run_reference_sql("fetched_lines", input_dir))
    }
    assert set(lines) <= fetched_lines
    assert [line[:2] for line in lines] == sorted({row[:2] for row in fetched_lines})


@pytest.mark.parametrize(
    "name", ["stream_log_lines", "stream_current_status", "stream_command_intake"]
)
def test_stream_starts_with_empty_source_directories(spark, tmp_path, name):
    for table in FEEDS:
        Path(table.path(tmp_path)).mkdir()
    assert JOBS[name](spark, str(tmp_path)).collect() == []


def test_pages_older_than_watermark_are_dropped(resume):
    options = StreamOptions(lateness=timedelta(hours=1))
    resume(
        log_streams.stream_log_lines,
        options,
        log_pages=[make_page("j", 9, 9, ["now"], 9000)],
    )
    late_pages = [
        make_page("j", 0, 0, ["too late"], 0),
        make_page("j", 5, 5, ["in time"], 8000),
    ]
    lines_df = resume(log_streams.stream_log_lines, options, log_pages=late_pages)
    assert as_tuples(lines_df) == [("j", 5, "in time"), ("j", 9, "now")]


def test_idle_job_state_expires_but_error_streak_survives_restart(resume):
    def ingest_polls(*rows):
        options = StreamOptions(lateness=timedelta(0))
        job_kwargs = {"expiry": timedelta(hours=1)}
        return resume(
            poll_streams.stream_job_events, options, job_kwargs, status_polls=list(rows)
        )

    failed_polls = [make_poll("busy", seq, "x", 9000 + seq) for seq in range(6)]
    ingest_polls(*polls("idle", "A A"), *failed_polls[:4])
    events_df = ingest_polls(make_poll("idle", 2, "FINISHED", 9100), *failed_polls[4:])
    assert as_tuples(events_df) == [
        ("busy", 5, "outcome", None, None, "LOST_CONTACT", 1)
    ]


def test_duplicate_polls_emit_no_events_after_state_expires(resume):
    def ingest_polls(*rows):
        options = StreamOptions(lateness=timedelta(hours=1))
        job_kwargs = {"expiry": timedelta(hours=1)}
        return resume(
            poll_streams.stream_job_events, options, job_kwargs, status_polls=list(rows)
        )

    finished_job_polls = polls("j", "A B FINISHED")
    ingest_polls(*finished_job_polls, make_poll("other", 0, "A", 20_000))
    assert (
        ingest_polls(*finished_job_polls, make_poll("j", 3, "FINISHED", 20_001)).count()
        == 3
    )


def test_only_polls_at_or_before_watermark_are_dropped(resume):
    def ingest_polls(*rows):
        options = StreamOptions(lateness=timedelta(hours=1))
        return resume(poll_streams.stream_job_events, options, status_polls=list(rows))

    poll_times = {"old": 10, "on the mark": 5400, "in time": 5400.001}
    ingest_polls(*(make_poll(batch_id, 0, "A", 9000) for batch_id in poll_times))
    events_df = ingest_polls(
        *(
            make_poll(batch_id, 1, "B", seconds)
            for batch_id, seconds in poll_times.items()
        )
    )
    assert as_tuples(events_df) == [("in time", 1, "transition", "A", "B", None, None)]


def test_edge_case_polls_are_tracked_without_passing_timestamps_to_pandas(
    resume, monkeypatch
):
    input_dtypes = []
    original_apply = GroupedData.applyInPandasWithState

    def apply_spy(grouped, *args, **kwargs):
        input_dtypes.extend(dtype for _, dtype in grouped._df.dtypes)
        return original_apply(grouped, *args, **kwargs)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", apply_spy)
    rows = polls("", "null A") + polls(None, "A B") + polls("gap", "A _ FINISHED")
    rows += [("bare", 0, at(0), None, None), ("bare", 1, at(2), 200, None)]
    assert as_tuples(resume(poll_streams.stream_job_events, status_polls=rows * 2)) == [
        (None, 1, "transition", "A", "B", None, None),
        ("", 1, "transition", None, "A", None, None),
        ("bare", 1, "outcome", None, None, "BAD_RESPONSE", 1),
    ]
    assert input_dtypes and "timestamp" not in input_dtypes


def test_state_is_stored_on_disk_and_session_conf_is_restored(spark, resume, tmp_path):
    resume(log_streams.stream_log_lines, log_pages=[make_page("j", 0, 0, ["a"])])
    assert list(tmp_path.glob("out/_stream_log_lines/state/0/*/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_old_polling_gaps_close_and_finished_jobs_open_no_new_gaps(resume):
    seconds_per_year = 365 * 86_400
    job = poll_streams.stream_silent_jobs
    resume(
        job,
        status_polls=polls("done", "A FINISHED")
        + polls("quiet", "A")
        + polls("lost", "A"),
    )
    later_polls = [
        make_poll("done", 2, "x", seconds_per_year),
        make_poll("quiet", 1, "A", seconds_per_year + 100),
    ]
    assert as_tuples(resume(job, status_polls=later_polls)) == [
        ("lost", at(0), None),
        ("quiet", at(0), at(seconds_per_year + 100)),
    ]


def test_late_command_merges_two_sessions(resume):
    job = command_streams.stream_login_sessions
    initial_commands = [
        make_command(1, "m.py", 0),
        make_command(2, "a.jar", 3600),
        make_command(3, "-h", 5400.000001),
    ]
    assert resume(job, commands=initial_commands).count() == 3
    assert as_tuples(
        resume(job, commands=[make_command(4, "--kill j", 1800), initial_commands[0]])
    ) == [
        ("ana", at(0), at(3600), 3, 1, 1, 0, 1),
        ("ana", at(5400.000001), at(5400.000001), 1, 0, 0, 0, 0),
    ]


def test_alert_is_retracted_when_response_arrives(resume):
    job = command_streams.stream_unanswered_commands
    assert resume(job, commands=[make_command(1, "m.py", 59)]).count() == 1
    assert resume(job, command_responses=[make_response(1, 119)]).count() == 0


class FakeGroupState:
    """In-memory test double for Spark's GroupState."""

    hasTimedOut = False
    exists = False

    def update(self, value):
        self.get, self.exists = value, True

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, timestamp_ms):
        self.timeout = timestamp_ms


def make_poll_chunk(indexed_tokens):
    special_tokens = {
        "x": ("fetch_error", None),
        "?": ("malformed", None),
        "null": ("ok", None),
    }
    rows = [
        ("j", seq, *special_tokens.get(token, ("ok", token)), seq)
        for seq, token in indexed_tokens
    ]
    return pd.DataFrame(rows, columns=["batch_id", "seq", "kind", "state", "seen_ms"])


def test_state_tracker_matches_sequential_replay():
    rng = random.Random(1)
    tracker = job_cursor.JobStateTracker(STATE_OUTCOMES, max_errors=3, expiry_ms=1000)
    fields = ["seq", "from_state", "to_state", "outcome"]
    for _ in range(300):
        tokens = rng.choices(
            ["A", "B", "x", "null", "?", "ERROR"], [18, 4, 14, 4, 1, 1], k=16
        )
        history = list(enumerate(tokens))
        batches = [
            history[:7],
            history[5:12],
            history[rng.randint(8, 12) :],
            rng.sample(history, 6),
        ]
        state, events = FakeGroupState(), []
        for batch in rng.sample(batches, len(batches)):
            for output_pdf in tracker.follow(
                ("j",), tracker.compress([make_poll_chunk(batch)]), state
            ):
                events += [
                    tuple(map(event.get, fields))
                    for event in json.loads(output_pdf.events[0])
                ]
        assert events == list(replay_job_polls(" ".join(tokens), 3))


def test_state_stays_compact_with_transient_errors_after_sequence_gap():
    tracker = job_cursor.JobStateTracker(STATE_OUTCOMES, 5, 1000)
    state = FakeGroupState()
    for start in range(1, 2000, 100):
        tokens = itertools.cycle(["RUNNING", "x", "null", "x", "RUNNING"])
        chunk = make_poll_chunk(zip(range(start, start + 100), tokens))
        assert list(tracker.follow(("j",), tracker.compress([chunk]), state)) == []
    assert job_cursor.JobCursor(*state.get).waiting == [(1, 2000, "ok", "RUNNING", 100)]


def test_out_of_order_polls_are_run_length_encoded():
    history = random.Random(2).sample(
        [(seq, "RUNNING") for seq in range(10_000)], 10_000
    )
    chunks = (make_poll_chunk(history[start::50]) for start in range(50))
    (compressed_pdf,) = job_cursor.JobStateTracker(STATE_OUTCOMES, 5, 1000).compress(
        chunks
    )
    assert [run[:2] for run in json.loads(compressed_pdf.runs[0])] == [
        [0, 0],
        [1, 9999],
    ]
