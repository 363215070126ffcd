"""Models are evaluated on held-out data, which must not leak into training."""

import itertools
import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import date
from math import log1p

import numpy as np
import pytest

from jobtrail.functions.text import WILDCARD
from jobtrail.models import diagnostics, forecasting, log_models, predictions, sizing
from jobtrail.plans.records import Records
from tests.brute_force import area_under_roc
from tests.building import (
    START,
    make_command,
    make_page,
    make_poll,
    make_response,
    write_tables,
)
from tests.comparing import as_dicts, as_tuples, run_reference_sql

SECONDS_PER_DAY = 86_400


def make_run_tables(runs) -> dict[str, list]:
    """Build tables from (command line, start, final state, seconds, diagnostic, log) tuples."""
    tables = defaultdict(list)
    for submission_id, (
        command_line,
        start,
        state,
        seconds,
        diagnostic,
        log,
    ) in enumerate(runs):
        job = f"job-{submission_id}"
        tables["commands"].append(make_command(submission_id, command_line, start))
        tables["command_responses"].append(make_response(submission_id, start, id=job))
        tables["status_polls"].append(make_poll(job, 0, "RUNNING", start))
        tables["status_polls"].append(
            make_poll(job, 1, state, start + seconds, appDiagnostic=diagnostic)
        )
        tables["log_pages"].append(make_page(job, 0, 0, log))
    return tables


def test_failure_prediction_on_held_out_jobs(spark, sample_tables, tmp_path):
    scores_df = predictions.predict_job_failure(
        spark, str(sample_tables / "sf0.1"), str(tmp_path)
    )
    positives, negatives = (
        [row[2] for row in as_tuples(scores_df) if row[1] is label]
        for label in (True, False)
    )
    assert area_under_roc(positives, negatives) > 0.72
    assert statistics.mean(positives + negatives) == pytest.approx(
        len(positives) / len(positives + negatives), abs=0.05
    )
    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(positives, negatives), abs=0.01
    )


def test_run_time_prediction_beats_constant_baseline_on_held_out_jobs(
    spark, sample_tables
):
    scores = (
        predictions.predict_run_seconds(spark, str(sample_tables / "sf0.1"))
        .dropna()
        .collect()
    )
    baseline = statistics.median(log1p(actual) for _, actual, _ in scores)
    error = sum(
        abs(log1p(predicted) - log1p(actual)) for _, actual, predicted in scores
    )
    assert error < 0.6 * sum(abs(baseline - log1p(actual)) for _, actual, _ in scores)


def test_scores_are_independent_of_row_order_and_held_out_labels(spark, tmp_path):
    rng = random.Random(2)
    train_runs = [
        (
            f"--name {name} m.py",
            0,
            "ERROR" if rng.random() < risk else "FINISHED",
            9,
            None,
            [],
        )
        for name, risk in [("safe", 0.1), ("risky", 0.9)] * 60
    ]
    results = []
    for state in ("FINISHED", "ERROR"):
        test_runs = [
            (f"--name {name} m.py", SECONDS_PER_DAY, state, 9, None, [])
            for name in ("safe", "new", "risky")
        ]
        tables = {
            name: rng.sample(rows, len(rows))
            for name, rows in make_run_tables(train_runs + test_runs).items()
        }
        scores_df = predictions.predict_job_failure(
            spark, write_tables(tmp_path / state, **tables)
        )
        results.append([probability for _, _, probability in as_tuples(scores_df)])
    safe_score, unseen_score, risky_score = results[0]
    assert results[0] == results[1]
    assert safe_score < 0.3 < unseen_score < 0.7 < risky_score


def test_saved_model_scores_commands_before_they_run(spark, tmp_path):
    runs = [("--name quick m.py", 0, "FINISHED", 5, None, [])] * 100
    runs += [("--name slow m.py", 0, "FINISHED", 500, None, [])] * 100
    predictions.predict_run_seconds(
        spark,
        write_tables(tmp_path / "old", **make_run_tables(runs)),
        str(tmp_path / "out"),
    )
    new_commands = [
        make_command(1, "--name quick m.py"),
        make_command(2, "--name slow m.py"),
    ]
    features_df = predictions.extract_command_features(
        Records(
            spark, write_tables(tmp_path / "new", commands=new_commands)
        ).submissions
    )
    scored_df = predictions.expected_run_seconds(
        str(tmp_path / "out" / "model"), features_df
    )
    assert [row[-1] for row in as_tuples(scored_df)] == pytest.approx([5, 500], rel=0.1)


def test_constant_training_labels_yield_constant_predictions(spark, tmp_path):
    runs = [
        ("m.py", start, "FINISHED", 9, None, []) for start in (0, 1, SECONDS_PER_DAY)
    ]
    folder = write_tables(tmp_path, **make_run_tables(runs))
    assert as_tuples(predictions.predict_job_failure(spark, folder)) == [
        ("job-2", False, 0.0)
    ]
    assert as_tuples(predictions.predict_run_seconds(spark, folder)) == [
        ("job-2", 9.0, 9.0)
    ]


def test_differently_worded_diagnostics_share_a_cluster(spark, tmp_path):
    expected_clusters = [
        [
            "Worker 7 ran out of heap",
            "Heap ran out on worker 12",
            "heap exhausted on worker 3",
        ],
        ["Input folder /a/1 not found", "Nothing found in input folder /b/2"],
        ["Access refused for role r1", "Role r22 has no grant; access refused"],
    ]
    texts = [text for variants in expected_clusters for text in variants]
    runs = [("m.py", 0, "ERROR", 9, text, []) for text in [*texts, " "]]
    folder = write_tables(tmp_path / "in", **make_run_tables(runs))
    output = tmp_path / "out"
    texts_by_cluster = defaultdict(list)
    clustered_df = diagnostics.cluster_diagnostics(spark, folder, str(output), k=3)
    for job, _, cluster in as_tuples(clustered_df):
        texts_by_cluster[cluster].append(texts[int(job.removeprefix("job-"))])
    assert sorted(texts_by_cluster) == [0, 1, 2]
    assert sorted(texts_by_cluster.values()) == sorted(expected_clusters)
    largest_cluster = (
        spark.read.parquet(str(output / "clusters")).filter("jobs = 3").first()
    )
    assert largest_cluster.typical_words[:2] == ["heap", "worker"]


def test_sample_clusters_are_diverse_cohesive_and_deterministic(spark, sample_tables):
    rows, rerun_rows = (
        as_tuples(diagnostics.cluster_diagnostics(spark, str(sample_tables / "sf0.1")))
        for _ in range(2)
    )
    assert rows == rerun_rows
    cluster_sizes = Counter(cluster for _, _, cluster in rows)
    assert len(cluster_sizes) >= 5 and max(cluster_sizes.values()) <= 0.75 * len(rows)
    tokens = {text: set(re.findall("[a-z]+", text.lower())) for _, text, _ in rows}
    similarities = defaultdict(list)
    for (_, text_a, cluster_a), (_, text_b, cluster_b) in itertools.combinations(
        rows, 2
    ):
        if text_a != text_b:
            union_size = len(tokens[text_a] | tokens[text_b]) or 1
            similarities[cluster_a == cluster_b].append(
                len(tokens[text_a] & tokens[text_b]) / union_size
            )
    assert np.mean(similarities[True]) >= 2 * np.mean(similarities[False])


def test_failed_jobs_have_higher_anomaly_scores(spark, sample_tables):
    scores = as_tuples(
        log_models.log_anomaly_scores(spark, str(sample_tables / "sf0.1"))
    )
    failed_scores, succeeded_scores = (
        [s for _, o, s in scores if o == outcome] for outcome in ("FAILED", "SUCCEEDED")
    )
    assert area_under_roc(failed_scores, succeeded_scores) > 0.85


def test_anomaly_scores_depend_only_on_log_content(spark, tmp_path):
    normal_log = ["step 1", "done"]
    anomalous_log = ["step 2", "disk on fire", None]
    train_runs = [("m.py", 0, "FINISHED", 9, None, normal_log)] * 20 + [
        ("m.py", 0, "ERROR", 9, None, anomalous_log)
    ] * 20
    test_runs = [
        ("m.py", SECONDS_PER_DAY, state, 9, None, log)
        for log, state in itertools.product(
            [normal_log * 50, anomalous_log], ["FINISHED", "ERROR"]
        )
    ]
    folder = write_tables(tmp_path, **make_run_tables(train_runs + test_runs))
    scores = [
        score for _, _, score in as_tuples(log_models.log_anomaly_scores(spark, folder))
    ]
    assert 0 == scores[0] == scores[1] < scores[2] == scores[3]


def test_tokens_without_digits_are_learned_as_template_variables(spark, tmp_path):
    tables = ["stock", "visits", "routes", "ledger"]
    users = ["ana", "bo", "cy", "di", "ed"]
    lines = [f"Loaded {table} for {user} in 5 s" for table in tables for user in users]
    lines += ["Job started", "Job stopped", *users, ""]
    folder = write_tables(tmp_path, log_pages=[make_page("j", 0, 0, [*lines, None])])
    templates = [
        row["template"]
        for row in as_dicts(log_models.learn_log_templates(spark, folder))
    ]
    expected_template = "Loaded <*> for <*> in <*> s"
    assert Counter(templates) == Counter([*[expected_template] * 20, *lines[20:], None])


def test_templates_and_values_reconstruct_every_line(spark, sample_tables):
    folder = str(sample_tables / "sf0.01")
    rebuilt = []
    for row in as_dicts(log_models.learn_log_templates(spark, folder)):
        values, tokens = iter(row["values"] or []), (row["template"] or "").split(" ")
        line = " ".join(
            next(values) if token == WILDCARD else token for token in tokens
        )
        rebuilt.append(
            (row["batch_id"], row["line_no"], None if row["template"] is None else line)
        )
    assert sorted(rebuilt) == [
        row[:3] for row in as_tuples(run_reference_sql("assemble_logs", folder))
    ]


def test_forecast_beats_trailing_mean_without_data_leakage(spark, tmp_path):
    rng = np.random.default_rng(4)
    submission_ids = itertools.count()
    cutoff = (date(2025, 6, 23) - START.date()).days
    counts = {
        (queue, day): rng.poisson(
            base_rate * (1 + day / 500) * (0.35 if day % 7 > 4 else 1)
        )
        for queue, base_rate in [("big", 60), ("small", 15), ("", 25)]
        for day in range(-140, 28)
    }

    def run_forecast(name, last_day):
        commands = [
            make_command(
                next(submission_ids),
                ["--queue", queue, "m.py"],
                (cutoff + day) * SECONDS_PER_DAY,
            )
            for (queue, day), count in counts.items()
            for _ in range(count if day <= last_day else 0)
        ]
        folder = write_tables(tmp_path / name, commands=commands)
        return as_tuples(forecasting.forecast_daily_submissions(spark, folder))

    rows = run_forecast("whole", 27)
    means = {
        queue: np.mean([counts[queue, day] for day in range(-28, 0)])
        for queue, _ in counts
    }
    assert [row[2] for row in rows] == [
        counts[q, day] for q in sorted(means) for day in range(28)
    ]
    error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    assert error < 0.6 * sum(
        abs(actual - means[queue or ""]) for queue, _, actual, _ in rows
    )
    assert [row[3] for row in run_forecast("past", -1)] == [row[3] for row in rows]


def test_commands_older_than_a_year_affect_forecast(spark, tmp_path):
    def forecast_totals(**days_by_queue):
        submissions = [
            (queue, day) for queue, days in days_by_queue.items() for day in days
        ]
        commands = [
            make_command(n, f"--queue {q} m.py", day * SECONDS_PER_DAY)
            for n, (q, day) in enumerate(submissions)
        ]
        folder = write_tables(tmp_path / str(len(submissions)), commands=commands)
        forecasts_df = forecasting.forecast_daily_submissions(spark, folder)
        return dict(forecasts_df.groupBy("queue").sum("forecast").collect())

    baseline = forecast_totals(now=range(-400, 23))
    with_old_queue = forecast_totals(now=range(-400, 23), gone=[-380] * 900)
    assert baseline["now"] == pytest.approx(28)
    assert with_old_queue["gone"] > 0 and abs(with_old_queue["now"] - 28) > 1


def test_resource_recommendations(spark, tmp_path):
    def make_runs(
        name,
        start,
        memory,
        executors,
        state="FINISHED",
        seconds=100,
        diagnostic=None,
        log=(),
    ):
        command_line = (
            f"--name {name} --executor-memory {memory} --num-executors {executors} m.py"
        )
        return [
            (command_line, start + i, state, seconds, diagnostic, list(log))
            for i in range(3)
        ]

    runs = [
        *make_runs(
            "starved",
            0,
            "2g",
            2,
            "ERROR",
            log=["Caused by: java.lang.OutOfMemoryError"],
        ),
        *make_runs("shrunk", 0, "6g", 2),
        *make_runs(
            "shrunk", 10, "1g", 2, "ERROR", diagnostic="Worker 1 ran out of heap"
        ),
        *make_runs("bloated", 0, "2g", 2),
        *make_runs("bloated", 10, "32g", 2),
        *make_runs("wide", 0, "1g", 4, seconds=110),
        *make_runs("wide", 10, "1g", 50, seconds=100),
        *make_runs(
            "buried",
            0,
            "2g",
            2,
            "ERROR",
            log=["out of heap", "java.io.IOException: closed"],
        ),
        *make_runs("fluke", 0, "64g", 2, "ERROR", diagnostic="out of heap")[:1],
        *make_runs("fluke", 10, "2g", 2) * 67,
        *make_runs("mended", 0, "64g", 2, "ERROR", diagnostic="out of heap"),
        *make_runs("mended", 10, "2g", 2),
        *make_runs("unlucky", 0, "1g", 2, "ERROR", diagnostic="Input folder not found"),
    ]
    recommendations_df = sizing.recommend_resources(
        spark, write_tables(tmp_path, **make_run_tables(runs))
    )
    result_df = recommendations_df.select(
        "name", "recommended_mib", "recommended_executors", "advice"
    )
    assert as_tuples(result_df) == [
        ("bloated", 2048, 2, "lower_memory"),
        ("buried", 4096, 2, "raise_memory"),
        ("fluke", 2048, 2, "keep"),
        ("mended", 2048, 2, "keep"),
        ("shrunk", 6144, 2, "raise_memory"),
        ("starved", 4096, 2, "raise_memory"),
        ("unlucky", 1024, 2, "keep"),
        ("wide", 1024, 4, "remove_executors"),
    ]


def test_recommendations_reduce_failures_and_memory_on_held_out_runs(spark, tmp_path):
    rng, runs = random.Random(6), []
    required_gib = {f"job{number}": rng.choice([1.5, 3, 6, 12]) for number in range(60)}

    def simulate_oom(name, gib):
        return gib < required_gib[name] * rng.lognormvariate(0, 0.1)

    for name in required_gib:
        for start, gib in enumerate(
            np.repeat(rng.sample([1, 2, 4, 8, 16, 32, 64], 3), 4).tolist()
        ):
            state = "ERROR" if simulate_oom(name, gib) else "FINISHED"
            command_line = f"--name {name} --executor-memory {gib}g m.py"
            runs.append((command_line, start, state, 9, "out of heap", []))
    recommendations = as_dicts(
        sizing.recommend_resources(
            spark, write_tables(tmp_path, **make_run_tables(runs))
        )
    )
    (failures_before, mib_before), (failures_after, mib_after) = (
        np.sum(
            [
                (simulate_oom(row["name"], row[column] / 1024), row[column])
                for row in recommendations * 20
            ],
            axis=0,
        )
        for column in ("current_mib", "recommended_mib")
    )
    assert failures_after < 0.25 * failures_before and mib_after < mib_before
