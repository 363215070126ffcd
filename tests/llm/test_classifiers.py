"""Tests for the quality and language classifiers on held-out data and edge cases."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from jobtrail.llm import language, quality, queries
from jobtrail.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.comparing import as_dicts, as_tuples, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    table,
    with_conflicting_columns,
    random_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


def test_text_statistics_match_hand_computed_values():
    expected = dict(
        log_words=np.log(7),
        log_word_length=np.log(1 + 14 / 6),
        capitals=(1 / 21) ** 0.5,
        digits=(1 / 21) ** 0.5,
        spaces=(4 / 21) ** 0.5,
        line_breaks=(1 / 21) ** 0.5,
        sentence_marks=(1 / 21) ** 0.5,
        symbols=(1 / 21) ** 0.5,
        short_words=(5 / 6) ** 0.5,
        echoed_words=(3 / 6) ** 0.5,
        repeated_words=(3 / 6) ** 0.5,
        top_word=(3 / 6) ** 0.5,
        repeated_triples=(1 / 6) ** 0.5,
    )
    _, empty_text_stats, actual = text_statistics(
        pa.array(["go", "", "Go go go go,\nthere #7"])
    )
    assert dict(zip(STATISTIC_NAMES, actual)) == pytest.approx(expected)
    assert not empty_text_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = quality.FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_curve_pools_adjacent_violators():
    knots, levels = quality.fit_isotonic_curve(
        [(0, 0, 4), (1, 3, 4), (2, 2, 2), (3, 0, 4), (4, 1, 1)]
    )
    curve = np.interp([-1, 0, 0.5, 1, 2, 3, 4], knots, levels)
    assert curve.tolist() == [0, 0, 0.25, 0.5, 0.5, 0.5, 1]


def test_distributed_fit_solves_normal_equations_and_is_calibrated_on_noisy_labels(
    spark,
):
    rng = np.random.default_rng(1)
    inputs = 1 + rng.random((6000, len(STATISTIC_NAMES)))
    true_probs = np.clip(2 * inputs[:, 3] - 2.5, 0.05, 0.95)
    labels = (rng.random(6000) < true_probs).astype(int)
    statistics = table(
        spark, list(enumerate(inputs.tolist())), "doc_id long, statistics array<double>"
    )
    model = quality.fit_quality_model(
        statistics, table(spark, list(enumerate(labels)), LABELS_SCHEMA), penalty=5
    )
    design_matrix = model.features(inputs)
    gradient = (
        design_matrix.T @ (design_matrix @ model.weights + labels.mean() - labels)
        + 5 * model.weights
    )
    assert np.abs(gradient).max() < 1e-6
    assert np.abs(model.probabilities(inputs) - true_probs).mean() < 0.06


def test_quality_model_handles_edge_cases(spark):
    rng = Random(2)
    good_texts = [random_prose(rng, rng.choice([20, 80, 400, 3000])) for _ in range(40)]
    spam_texts = [
        f"{word} " * rng.choice([20, 80, 400, 3000]) for word in random_words(rng, 40)
    ]
    unlabelled_texts = [
        None,
        "",
        "?!",
        random_prose(rng, 60_000),
        random_prose(rng, 200) + "spam " * 60_000,
    ]
    docs = documents(spark, good_texts + spam_texts + unlabelled_texts)
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(80)]
    labels = with_conflicting_columns(
        table(
            spark,
            [*label_rows, *label_rows, (80, None), (999, 0), (None, 1)],
            LABELS_SCHEMA,
        )
    )
    statistics = quality.document_statistics(docs.union(docs))
    model = quality.fit_quality_model(statistics, labels)
    expected_docs = docs.filter("doc_id < 40 OR doc_id = 83")
    assert_same_rows(quality.drop_low_quality(docs, model), expected_docs)
    assert quality.drop_low_quality(docs.limit(0), model).isEmpty()

    untrained_model = quality.fit_quality_model(statistics, labels.limit(0))
    scores = documents(spark, EDGE_CASE_TEXTS).select(untrained_model.score_text())
    assert [score for (score,) in scores.collect()] == [0, 0, 0, 0, 1, 1, 1, 1]


def test_quality_recall_on_held_out_data(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.1")
    scores = queries.quality_scores(spark, data_dir)
    rows = as_dicts(
        scores.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "left")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and row["quality"] == label
        ]
        assert predictions.count(label) > 0.97 * len(predictions)


def test_language_accuracy_on_held_out_data(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    rows = as_dicts(queries.document_languages(spark, data_dir).join(docs, "doc_id"))
    assert len(rows) == docs.count()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(0 < row["score"] <= 1 and row["lang_pred"] != "und" for row in rows)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )


def test_language_identification_handles_edge_cases(spark):
    rng = Random(3)

    def random_cyrillic_prose(num_words: int) -> str:
        return random_prose(rng, num_words).translate(
            str.maketrans("aeinrtos", "аеинртос")
        )

    rows = [
        (1, random_prose(rng, 900), "la"),
        (2, random_cyrillic_prose(900), "cy"),
        (3, "123", "digits"),
    ]
    rows += [(4, None, "la"), (5, random_cyrillic_prose(900), None)]
    dictionaries = language.fit_language_dictionaries(
        with_conflicting_columns(table(spark, rows + rows, LABELLED_DOCS_SCHEMA))
    )
    assert list(dictionaries) == ["la", "cy"]

    texts = [
        None,
        "",
        "12 ?!",
        random_cyrillic_prose(20).upper(),
        random_prose(rng, 500) + random_cyrillic_prose(60_000),
        "日本語",
    ]
    docs = documents(spark, texts)
    predictions = language.identify_languages(docs, dictionaries)
    assert as_tuples(
        predictions.selectExpr("doc_id", "lang", "best_guess", "round(score, 2)")
    ) == [
        *((doc_id, "und", "und", 0) for doc_id in range(3)),
        (3, "cy", "cy", 1),
        (4, "cy", "cy", 1),
        (5, "und", "la", 0.5),
    ]
    assert language.identify_languages(docs.union(docs), dictionaries).count() == 12
    assert language.identify_languages(docs.limit(0), dictionaries).isEmpty()

    empty_dictionaries = language.fit_language_dictionaries(
        table(spark, [], LABELLED_DOCS_SCHEMA)
    )
    fallback_predictions = (
        language.identify_languages(docs, empty_dictionaries).drop("doc_id").distinct()
    )
    assert as_tuples(fallback_predictions) == [("und", "und", 0, 0)]


def test_dictionary_size_and_language_count_are_bounded(spark):
    rng = Random(4)
    docs = table(
        spark,
        [(doc_id, random_prose(rng, 50), "la") for doc_id in range(200)],
        LABELLED_DOCS_SCHEMA,
    )
    dictionaries = language.fit_language_dictionaries(
        docs, sample_docs=20, dictionary_bytes=1000
    )
    assert 900 < len(dictionaries["la"]) <= 1000
    with pytest.raises(ValueError, match="languages"):
        language.fit_language_dictionaries(
            spark.range(600).selectExpr(
                "id AS doc_id", "'a' AS text", "string(id) AS lang"
            )
        )
