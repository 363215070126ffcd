"""Track jobs from the client's perspective, ignoring any polls after a job's *stop row*.

The stop row is the first poll after the submit call (``seq`` 0) that reports a terminal state,
is malformed, or is the ``max_errors``-th consecutive failure.

Polls can be heavily skewed towards one job, so a job's full history is never sorted. Polls are
grouped into *blocks* of consecutive ``seq`` values. Each block has a bounded number of distinct
polls and is deduplicated map-side. Only a small summary per block is combined at the job level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobtrail.functions.sql import parse_exprs, map_lookup
from jobtrail.functions.text import null_if_blank
from jobtrail.functions.times import elapsed_seconds
from jobtrail.operators.ordered import get_rows_per_slice
from jobtrail.operators.statuses import MAX_ERRORS, with_history_link

# Client outcome for each terminal state, and the exit code for every outcome except OPEN.
STATE_OUTCOMES = {"FINISHED": "SUCCEEDED", "ERROR": "FAILED", "CANCELED": "CANCELED"}
EXIT_CODES = {
    "SUCCEEDED": 0,
    "FAILED": 1,
    "CANCELED": 1,
    "BAD_RESPONSE": 1,
    "LOST_CONTACT": 1,
}

# Decoded poll columns required for job tracking.
TRACKED_COLUMNS = """batch_id seq observed_at kind state is_terminal app_id app_state
    app_diagnostic job_user name batch_type""".split()

# Job attributes taken from the first poll with a non-null value.
_FIRST_VALUE_EXPRS = {
    "job_user": "job_user",
    "job_name": "name",
    "batch_type": "batch_type",
    "started_at": "IF(state = 'RUNNING', observed_at, NULL)",
}

# One marker per poll: 'x' for a fetch error, '!' for an immediate stop, and '.' otherwise.
_POLL_MARKER_EXPR = """CASE WHEN seq = 0 THEN '.' WHEN kind = 'fetch_error' THEN 'x'
                WHEN is_terminal OR kind = 'malformed' THEN '!' ELSE '.' END"""

_BLOCK_WINDOW = "PARTITION BY batch_id ORDER BY block"
_PRECEDING_BLOCKS_WINDOW = (
    f"{_BLOCK_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def _blocks(
    statuses: DataFrame, extra_fields: Sequence[str], aggregates: Sequence[str] = ()
) -> DataFrame:
    """Return each block's sorted ``polls``, including ``extra_fields``, and any ``aggregates``."""
    poll_struct = f"struct({', '.join(['seq', 'observed_at', 'mark', *extra_fields])})"
    block_expr = f"seq DIV {get_rows_per_slice(statuses.sparkSession)} AS block"
    return (
        statuses.filter("batch_id IS NOT NULL")
        .selectExpr("*", block_expr, f"{_POLL_MARKER_EXPR} AS mark")
        .groupBy("batch_id", "block")
        .agg(
            *parse_exprs(
                f"sort_array(collect_set({poll_struct})) AS polls", *aggregates
            )
        )
    )


def _summarize_poll_blocks(blocks: DataFrame, max_errors: int) -> DataFrame:
    """Replace each block's ``polls`` with a summary of the client's progress through them.

    ``reached`` indicates whether the client reached the block. If so, it processed ``seen`` polls
    from ``first_poll`` to ``last_poll``, and ``stopped`` is true if the latter is the stop row.
    """
    if max_errors < 1:
        raise ValueError("max_errors must be at least 1")
    # Summarize blocks independently, keeping boundary state for error streaks that span blocks.
    block_summaries = blocks.selectExpr(
        "*",
        "array_join(polls.mark, '') AS marks",
        f"length(regexp_extract(marks, '^.*?(!|x{{{max_errors}}})', 0)) AS stop_at",
        f"length(regexp_extract(marks, '^x{{0,{max_errors}}}', 0)) AS opening",
    ).selectExpr(
        "* EXCEPT (polls, marks, stop_at, opening)",
        "polls[0] AS first_poll",
        "stop_at > 0 AS stopped",
        "IF(stopped, stop_at, size(polls)) AS seen",
        "polls[seen - 1] AS last_poll",
        "slice(polls, 1, opening) AS opening_errors",
        f"right(marks, {max_errors}) AS closing_marks",
    )
    preceding_markers = f"""array_join(collect_list(closing_marks) OVER (
        {_BLOCK_WINDOW} ROWS BETWEEN {max_errors} PRECEDING AND 1 PRECEDING), '')"""
    prior_error_count = f"length(regexp_extract(right({preceding_markers}, {max_errors - 1}), 'x*$', 0))"
    error_limit_reached = "size(opening_errors) >= errors_left"
    return (
        block_summaries.selectExpr(
            "*", f"{max_errors} - {prior_error_count} AS errors_left"
        )
        .selectExpr(
            "* EXCEPT (stopped, seen, last_poll, opening_errors, closing_marks, errors_left)",
            f"stopped OR {error_limit_reached} AS stopped",
            f"IF({error_limit_reached}, errors_left, seen) AS seen",
            f"IF({error_limit_reached}, opening_errors[errors_left - 1], last_poll) AS last_poll",
        )
        .selectExpr(
            "*", f"count_if(stopped) OVER ({_PRECEDING_BLOCKS_WINDOW}) = 0 AS reached"
        )
    )


def _outcome(state_expr: str) -> str:
    """Build the outcome SQL for a job whose stop row is ``last_poll``, in state ``state_expr``."""
    reported_outcome = map_lookup(
        state_expr, STATE_OUTCOMES, otherwise="'BAD_RESPONSE'"
    )
    return f"IF(last_poll.mark = 'x', 'LOST_CONTACT', {reported_outcome})"


def track_jobs(
    statuses: DataFrame, max_errors: int = MAX_ERRORS, **min_exprs: str
) -> DataFrame:
    """Return one row per job, summarizing its polls up to and including the stop row.

    * result: ``outcome`` and ``exit_code`` (``OPEN`` and null without a stop row);
    * stop row: ``stop_seq``, ``final_state``, ``app_id``, ``app_state``, ``diagnostic``;
    * job metadata: ``job_user``, ``job_name``, ``batch_type``;
    * timings on the client's clock: ``submitted_at``, ``started_at``, ``ended_at``,
      ``last_seen_at``, ``wait_seconds``, ``run_seconds``; and the number of ``polls``.

    Each entry in ``min_exprs`` adds, in the same pass, the minimum of an expression over all of the
    job's polls, including those after the stop row.
    """
    all_min_exprs = {
        "report": "IF(mark = '!', struct(seq, state, app_id, app_state, app_diagnostic), NULL)",
        **{
            name: f"IF({expr} IS NULL, NULL, struct(seq, {expr} AS value))"
            for name, expr in _FIRST_VALUE_EXPRS.items()
        },
        **min_exprs,
    }
    blocks = _blocks(
        statuses, [], [f"min({expr}) AS {name}" for name, expr in all_min_exprs.items()]
    )
    jobs = (
        _summarize_poll_blocks(blocks, max_errors)
        .groupBy("batch_id")
        .agg(
            *parse_exprs(
                "bool_or(stopped) AS stopped",
                "sum(seen) FILTER (WHERE reached) AS polls",
                "max(last_poll) FILTER (WHERE reached) AS last_poll",
                *(f"min({name}) AS {name}" for name in ["first_poll", *all_min_exprs]),
            )
        )
        .selectExpr(
            f"* EXCEPT (report, {', '.join(_FIRST_VALUE_EXPRS)})",
            "IF(report.seq = last_poll.seq, report, NULL) AS report",
            *(
                f"IF({column}.seq <= last_poll.seq, {column}.value, NULL) AS {column}"
                for column in _FIRST_VALUE_EXPRS
            ),
        )
    )
    return jobs.selectExpr(
        "batch_id",
        f"IF(stopped, {_outcome('report.state')}, 'OPEN') AS outcome",
        f"{map_lookup('outcome', EXIT_CODES)} AS exit_code",
        "IF(stopped, last_poll.seq, NULL) AS stop_seq",
        "report.state AS final_state",
        "report.app_id",
        "report.app_state",
        f"{null_if_blank('report.app_diagnostic')} AS diagnostic",
        *_FIRST_VALUE_EXPRS,
        "first_poll.observed_at AS submitted_at",
        "IF(stopped, last_poll.observed_at, NULL) AS ended_at",
        "last_poll.observed_at AS last_seen_at",
        f"{elapsed_seconds('submitted_at', 'started_at')} AS wait_seconds",
        f"{elapsed_seconds('started_at', 'ended_at')} AS run_seconds",
        "polls",
        *min_exprs,
    )


def job_outcomes(
    statuses: DataFrame, max_errors: int = MAX_ERRORS, history_url: str | None = None
) -> DataFrame:
    """Return each job's client-side outcome, exit code and stop row details."""
    return with_history_link(track_jobs(statuses, max_errors), history_url).selectExpr(
        "batch_id",
        "outcome",
        "exit_code",
        "stop_seq",
        "final_state",
        "app_id",
        "history_link",
        "diagnostic",
    )


def job_events(statuses: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Return client events as ``(batch_id, seq, observed_at, from_state, to_state, outcome)``.

    Each row is either a state transition or the job's outcome. The submit response only
    sets the initial state, and polls without a state are skipped.
    """
    blocks = _blocks(statuses, ["state"])
    polls_with_state = "filter(polls, poll -> poll.state IS NOT NULL)"
    with_last_state = blocks.selectExpr(
        "*", f"try_element_at({polls_with_state}, -1).state AS closing_state"
    )
    progress = _summarize_poll_blocks(with_last_state, max_errors).selectExpr(
        "batch_id",
        "block",
        "reached AND stopped AS stopped",
        "IF(reached, last_poll, NULL) AS last_poll",
        f"last(closing_state, true) OVER ({_PRECEDING_BLOCKS_WINDOW}) AS known_state",
    )
    prev_state = "coalesce(get(stated, i - 1).state, known_state)"
    transition_events = f"""transform(stated, (poll, i) -> IF(
        NOT poll.state <=> {prev_state} AND poll.seq > 0 AND poll.seq <= last_poll.seq,
        struct(poll.seq, poll.observed_at, {prev_state} AS from_state, poll.state AS to_state,
               string(NULL) AS outcome),
        NULL))"""
    outcome_event = f"""IF(
        stopped,
        struct(last_poll.seq, last_poll.observed_at, string(NULL) AS from_state,
               string(NULL) AS to_state, {_outcome("last_poll.state")} AS outcome),
        NULL)"""
    # An outer join adds no filter to either side, so both sides reuse the same shuffle exchange.
    return (
        blocks.selectExpr("batch_id", "block", f"{polls_with_state} AS stated")
        .join(progress, ["batch_id", "block"], "left")
        .selectExpr(
            "batch_id",
            f"inline(array_compact(concat({transition_events}, array({outcome_event}))))",
        )
    )


def state_transitions(statuses: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Return ``(batch_id, seq, from_state, to_state)`` for each transition the client observed."""
    transitions = job_events(statuses, max_errors).filter("outcome IS NULL")
    return transitions.selectExpr("batch_id", "seq", "from_state", "to_state")


def poll_audit(statuses: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Count each job's distinct ``polls`` and their data quality issues."""
    out_of_order_polls = (
        "filter(polls, (poll, i) -> poll.observed_at < get(polls, i - 1).observed_at)"
    )
    blocks = _blocks(
        statuses, ["id != batch_id AS wrong_id"], ["count(*) AS stored"]
    ).selectExpr(
        "*",
        "size(polls) AS size",
        "element_at(polls, -1) AS closing_poll",
        f"size({out_of_order_polls}) AS reversals",
        "size(filter(polls, poll -> poll.wrong_id)) AS wrong_ids",
    )
    has_boundary_reversal = (
        f"first_poll.observed_at < lag(closing_poll.observed_at) OVER ({_BLOCK_WINDOW})"
    )
    return (
        _summarize_poll_blocks(blocks, max_errors)
        .selectExpr("*", f"{has_boundary_reversal} AS opens_early")
        .groupBy("batch_id")
        .agg(
            *parse_exprs(
                "sum(size) AS polls",
                "sum(stored - size) AS repeats",
                "max(closing_poll.seq) - sum(size) + 1 AS missing_seqs",
                "sum(reversals) + count_if(opens_early) AS clock_reversals",
                "sum(wrong_ids) AS wrong_ids",
                "sum(size - IF(reached, seen, 0)) AS after_stop",
            )
        )
    )
