"""Test that source targets are allocated by weight and met by unbiased per-document rounding."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from jobtrail.llm import mixing, queries
from tests.comparing import as_dicts, as_tuples, assert_same_rows
from tests.llm.corpus import read_sample_texts, table, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_from_capped_sources(spark):
    sizes = [("B", 880), ("a", 100), ("b", 20), ("é", 0), (None, 200)]
    sizes = table(spark, sizes, "source string, size long")
    weights = mixing.round_robin_weights(sizes, [1, 2, 3])
    assert dict(weights.collect()) == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}
    # With a budget of 1200, "é" and "b" are capped immediately; "a" only after redistribution.
    targets = mixing.source_targets(sizes, weights).drop("source_size")
    assert dict(targets.collect()) == {"B": 280, "a": 300, "b": 60, "é": 0, None: 560}

    targets = mixing.source_targets(sizes, weights.filter("source = 'a'")).drop(
        "source_size"
    )
    assert dict(targets.collect()) == {"B": 0, "a": 300, "b": 0, "é": 0, None: 0}


def test_pivotal_round_preserves_total_and_expected_values():
    rng = Random(0)
    sizes = [1, 50, 7, 7, 20, 3]
    probabilities = [0.5, 0.1, 0.9, 0.3, 0.65, 0.02]
    inclusion_rates = Counter()
    for _ in range(20_000):
        units = (
            {
                "doc_id": doc_id,
                "size": size,
                "mass": size * probability,
                "draw": rng.random(),
            }
            for doc_id, (size, probability) in enumerate(zip(sizes, probabilities))
        )
        rounded = list(mixing.pivotal_round(units))
        assert all(unit["mass"] == unit["size"] for unit in rounded[:-1])
        assert abs(sum(unit["mass"] for unit in rounded) - 26.96) < 1e-9
        inclusion_rates.update(
            {unit["doc_id"]: unit["mass"] / unit["size"] / 20_000 for unit in rounded}
        )
    assert [inclusion_rates[doc_id] for doc_id in range(6)] == pytest.approx(
        probabilities, abs=0.012
    )


def test_skewed_source_meets_target_regardless_of_partitioning(spark, configure):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "string(greatest(id % 9, 4)) AS source",
        "repeat('w ', id % 13) AS text",
    )
    weights = mixing.round_robin_weights(docs, [1, 2, 3])
    plan = mixing.plan_mix(docs, weights).toArrow()
    sampled_words = Counter()
    for row in plan.to_pylist():
        sampled_words[row["source"], row["target"]] += row["size"] * row["copies"]
        assert (
            abs(row["copies"] - row["target"] / row["source_size"]) < 1
            or row["size"] == 0
        )
    assert all(
        abs(word_count - target) < 12
        for (_, target), word_count in sampled_words.items()
    )

    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 3}
    )
    assert_same_rows(mixing.plan_mix(docs.repartition(5), weights), plan)


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(1, None, "a b\vc"), (1, None, "a b\vc"), (2, None, None), (3, "x", " \n")]
    docs = with_conflicting_columns(
        table(spark, [*rows, (4, "y", "w " * 100_000)], DOCS_SCHEMA)
    )
    plan = queries.plan_standard_mix(docs)
    assert as_tuples(plan) == [
        (1, None, 4, 4, 12, 3),
        (2, None, 0, 4, 12, 0),
        (3, "x", 0, 0, 0, 0),
        (4, "y", 100_000, 100_000, 99_992, 1),
    ]
    first, *_, last = as_tuples(docs)
    assert as_tuples(mixing.apply_mix(docs, plan)) == [first] * 6 + [last]
    assert mixing.apply_mix(docs, plan).columns == docs.columns


def test_empty_input_returns_empty_plan(spark):
    assert queries.plan_standard_mix(table(spark, [], DOCS_SCHEMA)).isEmpty()


def test_source_mix_meets_targets_on_sample_data(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    texts = read_sample_texts(spark, data_dir)
    rows_by_source = defaultdict(list)
    for row in as_dicts(queries.source_mix(spark, data_dir)):
        assert row["size"] == len(
            re.findall(r"[^\x20\x09-\x0D]+", texts.pop(row["doc_id"]))
        )
        assert row["taken"] <= 3 * row["size"]
        rows_by_source[row["source"], row["source_size"], row["target"]].append(row)
    assert not texts
    assert sum(target - size for _, size, target in rows_by_source) == pytest.approx(
        0, abs=1e-6
    )
    for (_, _, target), rows in rows_by_source.items():
        max_doc_size = max(row["size"] for row in rows)
        assert abs(sum(row["taken"] for row in rows) - target) <= max_doc_size / 2
