"""Per-job state tracking for a stream of status polls. This code runs on the executors.

Spark builds a pandas DataFrame for every job in every micro-batch, with per-column overhead. Runs
and events are therefore serialized as a single JSON column between Spark and pandas.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql.streaming.state import GroupState

RUNS_SCHEMA = "batch_id string, runs string, seen_ms bigint"
STATE_SCHEMA = """next_seq bigint, known_state string, errors bigint, closed boolean,
    newest_ms bigint, waiting array<struct<
        first_seq: bigint, last_seq: bigint, kind: string, state: string, seen_ms: bigint>>"""
EVENTS_TYPE = """array<struct<
    batch_id: string, seq: bigint, from_state: string, to_state: string, outcome: string>>"""


class PollRun(NamedTuple):
    """Consecutive polls of one job with the same kind and state."""

    first_seq: int
    last_seq: int
    kind: str
    state: str | None
    seen_ms: int


def _run_length_encode(pdf: pd.DataFrame) -> Iterator[tuple[str, PollRun]]:
    """Yield ``(batch_id, run)`` for each maximal run of polls, ordered by job and ``seq``.

    The submit response gets a separate run to preserve its timestamp.
    """
    polls = pdf.drop_duplicates(["batch_id", "seq"]).sort_values(["batch_id", "seq"])
    group_ids = polls.groupby(
        ["batch_id", "kind", "state"], dropna=False, sort=False
    ).ngroup()
    is_run_start = (group_ids.diff() != 0) | (
        polls.seq != polls.seq.shift(fill_value=-2) + 1
    )
    is_run_start |= polls.seq == 1
    run_ends = polls.groupby(is_run_start.cumsum())[["seq", "seen_ms"]].transform("max")
    runs = polls.assign(
        first_seq=polls.seq, last_seq=run_ends.seq, seen_ms=run_ends.seen_ms
    )[is_run_start]
    for batch_id, *run in zip(
        *(runs[column].tolist() for column in ("batch_id", *PollRun._fields))
    ):
        yield batch_id, PollRun(*run)


@dataclass
class JobCursor:
    """A job's position in its poll sequence, plus runs buffered until a missing poll arrives."""

    next_seq: int = 0
    known_state: str | None = None
    errors: int = 0
    closed: bool = False
    newest_ms: int = 0
    waiting: list[PollRun] = field(default_factory=list)

    def hold(self, run: PollRun) -> None:
        """Buffer a run, merging it into the previous one if contiguous and equal in kind and state."""
        previous = self.waiting[-1] if self.waiting else None
        is_contiguous = previous is not None and run.first_seq <= previous.last_seq + 1
        if is_contiguous and (run.kind, run.state) == (previous.kind, previous.state):
            self.waiting[-1] = previous._replace(
                last_seq=max(previous.last_seq, run.last_seq)
            )
        else:
            self.waiting.append(run)


@dataclass(frozen=True)
class JobStateTracker:
    """Applies a job's polls in ``seq`` order and emits its state transitions and outcome."""

    state_outcomes: Mapping[str, str]
    max_errors: int
    expiry_ms: int

    def compress(self, pdf_iter: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Run-length encode a partition's polls into one row per job, for ``mapInPandas``.

        Transient failures between polls with the same state are merged into one run. The data
        shuffled for a hot job thus grows with its events and gaps, not its poll count. Each task
        holds its partition of one micro-batch in memory; the source limits the micro-batch size.
        """
        if not (poll_pdfs := list(pdf_iter)):
            return
        runs_by_job = defaultdict(list)
        for batch_id, run in _run_length_encode(
            pd.concat(poll_pdfs, ignore_index=True)
        ):
            self._add(runs_by_job[batch_id], run)
        rows = [
            (batch_id, json.dumps(runs), max(run.seen_ms for run in runs))
            for batch_id, runs in runs_by_job.items()
        ]
        yield pd.DataFrame(rows, columns=["batch_id", "runs", "seen_ms"])

    def _add(self, runs: list[PollRun], run: PollRun) -> None:
        """Append a run, merging runs of the same state separated only by transient failures."""
        runs.append(run)
        if run.state is None or run.state in self.state_outcomes:
            return
        for start in reversed(range(len(runs) - 1)):
            previous = runs[start]
            if (
                previous.first_seq == 0
                or previous.last_seq + 1 != runs[start + 1].first_seq
            ):
                return
            if previous.state == run.state:
                seen_ms = max(part.seen_ms for part in runs[start:])
                runs[start:] = [
                    run._replace(first_seq=previous.first_seq, seen_ms=seen_ms)
                ]
            if not self._is_hiccup(previous):
                return

    def _is_hiccup(self, run: PollRun) -> bool:
        if run.kind == "fetch_error":
            return run.last_seq - run.first_seq + 1 < self.max_errors
        return run.kind == "ok" and run.state is None

    def follow(
        self, key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update one job's state and emit its new events, for ``applyInPandasWithState``."""
        if state.hasTimedOut:
            state.remove()
            return
        cursor = JobCursor(*state.get) if state.exists else JobCursor()
        runs = {PollRun(*run) for run in cursor.waiting}
        for pdf in pdf_iter:
            runs.update(
                PollRun(*run)
                for runs_json in pdf["runs"]
                for run in json.loads(runs_json)
            )
        watermark = state.getCurrentWatermarkMs()
        events = [
            {"batch_id": key[0], **event}
            for event in self._advance(cursor, runs, watermark)
        ]
        cursor.waiting = [tuple(run) for run in cursor.waiting]
        state.update(tuple(vars(cursor).values()))
        state.setTimeoutTimestamp(max(cursor.newest_ms + self.expiry_ms, watermark + 1))
        if events:
            yield pd.DataFrame({"events": [json.dumps(events)]})

    def _advance(
        self, cursor: JobCursor, runs: Iterable[PollRun], watermark: int
    ) -> Iterator[dict]:
        cursor.waiting = []
        for run in sorted(runs, key=lambda run: run.first_seq):
            cursor.newest_ms = max(cursor.newest_ms, run.seen_ms)
            if cursor.closed or run.last_seq < cursor.next_seq:
                continue
            # A seq 0 poll behind the watermark may be a duplicate for a job whose state was evicted.
            if run.first_seq == 0 and watermark > max(run.seen_ms, 0):
                continue
            if run.first_seq > cursor.next_seq:
                cursor.hold(run)
            else:
                yield from self._apply(cursor, run)
        # The missing poll predates the buffered runs, so it is too late once they have expired.
        if cursor.waiting and cursor.waiting[0].seen_ms + self.expiry_ms < watermark:
            cursor.closed, cursor.waiting = True, []

    def _apply(self, cursor: JobCursor, run: PollRun) -> Iterator[dict]:
        """Apply a run's polls from the cursor position onward and yield the resulting events."""
        if cursor.next_seq == 0:
            cursor.next_seq, cursor.known_state = 1, run.state
        seq, cursor.next_seq = cursor.next_seq, run.last_seq + 1
        if seq > run.last_seq:
            return
        if run.kind == "fetch_error":
            cursor.errors += run.last_seq - seq + 1
            outcome = "LOST_CONTACT" if cursor.errors >= self.max_errors else None
            seq = run.last_seq - (cursor.errors - self.max_errors)
        elif run.kind == "malformed":
            outcome = "BAD_RESPONSE"
        else:
            cursor.errors, outcome = 0, self.state_outcomes.get(run.state)
            if run.state not in (None, cursor.known_state):
                yield {
                    "seq": seq,
                    "from_state": cursor.known_state,
                    "to_state": run.state,
                }
                cursor.known_state = run.state
        if outcome:
            cursor.closed = True
            yield {"seq": seq, "outcome": outcome}
