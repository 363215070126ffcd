"""Brute-force reference implementations for checking the library's results."""

from collections.abc import Iterator, Sequence

TERMINAL_OUTCOMES = {
    "FINISHED": "SUCCEEDED",
    "ERROR": "FAILED",
    "CANCELED": "CANCELED",
    "?": "BAD_RESPONSE",
}


def replay_job_polls(history: str, max_errors: int) -> Iterator[tuple]:
    """Yield ``(seq, from_state, to_state, outcome)`` for a history in ``building.polls`` format."""
    known_state, seen_tokens = None, []
    for seq, token in enumerate(history.split()):
        if token not in ("_", "x", "?", "null", known_state):
            if seq > 0:
                yield seq, known_state, token, None
            known_state = token
        if seq > 0 and token != "_":
            seen_tokens.append(token)
            if (
                token in TERMINAL_OUTCOMES
                or seen_tokens[-max_errors:] == ["x"] * max_errors
            ):
                yield seq, None, None, TERMINAL_OUTCOMES.get(token, "LOST_CONTACT")
                return


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


def area_under_roc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)


def shortest_distances(edges: set[tuple], start) -> dict:
    """Return the minimum hop count from ``start`` to every reachable node, including itself."""
    distances, frontier = {start: 0}, {start}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {target for source, target in edges if source in frontier} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, hops)
    return distances
