"""Approximate reports stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from jobtrail.plans.logs import failures, reading
from jobtrail.plans.polls import server
from tests.brute_force import jaccard
from tests.building import make_page, write_tables
from tests.comparing import as_dicts, run_reference_sql


@pytest.fixture(params=["sample", "messy"])
def folder(request, sample_tables, messy_dir):
    return str(sample_tables / "sf0.01") if request.param == "sample" else messy_dir


def test_active_counts(spark, folder):
    polls = as_dicts(run_reference_sql("distinct_polls", folder))
    estimates = as_dicts(server.approx_active_counts(spark, folder))
    assert sorted(row["day"] for row in estimates) == sorted(
        {p["observed_at"].date() for p in polls}
    )
    for column, field in [("jobs", "batch_id"), ("users", "job_user")]:
        seen = {
            (p["observed_at"].date(), p[field]) for p in polls if p[field] is not None
        }
        for row in estimates:
            for name, days in [(column, 1), (f"{column}_28d", 28)]:
                exact = len(
                    {
                        value
                        for day, value in seen
                        if 0 <= (row["day"] - day).days < days
                    }
                )
                assert abs(row[name] - exact) <= max(2, 0.05 * exact)


def test_poll_gap_quantiles(spark, folder):
    polls = as_dicts(run_reference_sql("distinct_polls", folder))
    poll_times = {
        (poll["batch_id"], poll["seq"]): poll["observed_at"] for poll in polls
    }
    gaps_by_day = defaultdict(list)
    for (job, seq), time in poll_times.items():
        if (job, seq - 1) in poll_times:
            gaps_by_day[time.date()].append(
                (time - poll_times[job, seq - 1]).total_seconds()
            )
    estimates = as_dicts(server.approx_poll_gap_quantiles(spark, folder))
    assert sorted(row["day"] for row in estimates) == sorted(gaps_by_day)
    for row in estimates:
        gaps = sorted(gaps_by_day[row["day"]])
        assert (row["gaps"], row["max_gap"]) == (len(gaps), gaps[-1])
        assert row["slow_gaps"] == sum(gap > 4 for gap in gaps)
        for pct in (50, 95, 99):
            ranks = [
                rank for rank, gap in enumerate(gaps, start=1) if gap == row[f"p{pct}"]
            ]
            assert (
                min(abs(rank - len(gaps) * pct / 100) for rank in ranks)
                <= len(gaps) / 200 + 1
            )


def test_noisy_messages_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = Counter({f"common {i}": 20 * i for i in range(1, 41)})
    counts.update(f"rare {i}" for i in range(30_000))
    lines = [f"2025-06-01 10:00:00.000 INFO App: {text}" for text in counts.elements()]
    pages = [
        make_page("j", i, i, lines[i : i + 150]) for i in range(0, len(lines), 100)
    ]
    folder = write_tables(tmp_path, log_pages=pages)
    total = counts.total()
    result = as_dicts(reading.approx_noisy_messages(spark, folder, min_share=0.01))
    assert {row["message"] for row in result} >= {
        m for m, n in counts.items() if n >= 0.01 * total
    }
    for row in result:
        assert counts[row["message"]] >= 0.005 * total
        assert abs(row["events"] - counts[row["message"]]) <= 0.0025 * total
        assert row["total_events"] == total


def test_similar_past_failures_returns_near_optimal_matches(spark, folder):
    runs = as_dicts(run_reference_sql("job_runs", folder))
    ended_at = {
        run["batch_id"]: run["ended_at"] for run in runs if run["outcome"] == "FAILED"
    }
    templates = defaultdict(set)
    for line in as_dicts(run_reference_sql("templated_lines", folder)):
        if line["batch_id"] in ended_at:
            templates[line["batch_id"]].add(line["template"])
    earlier = {
        job: [other for other in templates if ended_at[other] < ended_at[job]]
        for job in templates
    }

    matches = failures.similar_past_failures(spark, folder).collect()
    assert sorted(job for job, _, _ in matches) == sorted(
        job for job in earlier if earlier[job]
    )
    near_optimal_count = 0
    for job, match, similarity in matches:
        assert match in earlier[job]
        assert similarity == jaccard(templates[job], templates[match])
        near_optimal_count += similarity + 0.1 >= max(
            jaccard(templates[job], templates[e]) for e in earlier[job]
        )
    assert near_optimal_count >= 0.95 * len(matches)
