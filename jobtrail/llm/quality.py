"""Train a text quality classifier on labelled documents.

The model is a ridge regression on random Fourier features of each text's statistics, which
approximate a Gaussian kernel (Rahimi and Recht, 2007). Its normal equations are sums over rows, so
training uses every labelled row while collecting only fixed-size aggregates to the driver.
Isotonic regression then calibrates the raw predictions into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from jobtrail.functions.sql import parse_exprs
from jobtrail.llm.batches import (
    select_id_and_text,
    list_array,
    slice_rows_by_bytes,
    split_batches,
    text_of,
)
from jobtrail.llm.text_statistics import STATISTIC_NAMES, text_statistics
from jobtrail.sources.workspace import materialize

MIN_QUALITY_SCORE = 0.7

# Floor on the standard deviation, so scaling does not over-amplify near-constant statistics.
_MIN_STDDEV = 0.1
_CALIBRATION_STEPS = 1000
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``n_features`` features, given the kernel's standard deviation for each input."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``knots`` and ``levels`` define its piecewise linear calibration."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per row of statistics. Texts without words get 0."""
        raw_scores = self.base_rate + self.features(statistics) @ self.weights
        return np.interp(raw_scores, self.knots, self.levels) * (statistics[:, 0] > 0)

    def score_statistics(self, column: str = "statistics") -> Column:
        """Return a quality score column for the output of :func:`document_statistics`."""

        @arrow_udf("double")
        def quality(statistics: pa.Array) -> pa.Array:
            blocks = (self.probabilities(block) for _, block in _blocks(statistics))
            return pa.array(np.concatenate([[], *blocks]))

        return quality(column)

    def score_text(self, column: str = "text") -> Column:
        """Return a column that scores each full text from 0 to 1."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            blocks = (
                text_statistics(texts[rows]) for rows in slice_rows_by_bytes(texts)
            )
            return pa.array(np.concatenate([[], *map(self.probabilities, blocks)]))

        return quality(text_of(column))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, statistics)`` per ``(doc_id, text)`` row, treating null text as empty."""
    return select_id_and_text(docs).mapInArrow(
        _compute_batch_statistics, "doc_id long, statistics array<double>"
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    kernel_width: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on all :func:`document_statistics` rows with a ``(doc_id, quality)`` label of 0 or 1.

    ``kernel_width`` is measured in standard deviations of each statistic, and ``penalty`` is the
    L2 regularization strength. Calibration uses leave-one-out predictions, which avoids in-sample
    bias without a holdout set.

    Null labels and labels without a matching document are ignored. Statistics are deduplicated by
    ``doc_id``, and conflicting labels are averaged. With a single class, every text with words gets
    that label; with no labels it gets 1, so that nothing is rejected without evidence.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*parse_exprs("avg(quality) AS label"))
    )
    train_df = materialize(
        statistics.select("doc_id", "statistics")
        .dropDuplicates(["doc_id"])
        .join(mean_labels, "doc_id")
        .drop("doc_id")
    )
    stddevs = (
        f"nvl(stddev_pop(statistics[{index}]), 0)"
        for index in range(len(STATISTIC_NAMES))
    )
    base_rate, *stddevs = train_df.agg(
        *parse_exprs("nvl(avg(label), 1)", *stddevs)
    ).first()
    bandwidths = kernel_width * np.maximum(stddevs, _MIN_STDDEV).round(6)
    features = FourierFeatures.draw(bandwidths, n_features, seed)

    partial_sums = train_df.mapInArrow(
        partial(_partition_normal_equations, features, base_rate),
        "cell long, value double",
    )
    totals = (
        partial_sums.groupBy("cell").agg(*parse_exprs("sum(value) AS value")).toArrow()
    )
    gram_matrix = np.zeros((n_features + 1, n_features + 1))
    gram_matrix.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    gram_matrix += np.triu(gram_matrix, 1).T
    # Avoid LU decomposition: OpenBLAS can deadlock in it after a fork, and PySpark forks.
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix[:-1, :-1])
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ gram_matrix[:-1, -1]

    predict_leave_one_out = partial(
        _leave_one_out_predictions, features, base_rate, weights, inverse
    )
    bins = (
        train_df.mapInArrow(predict_leave_one_out, "step long, label double")
        .groupBy("step")
        .agg(*parse_exprs("sum(label)", "count(*)"))
    )
    points = [
        (step / _CALIBRATION_STEPS, positives, n)
        for step, positives, n in sorted(bins.collect())
    ]
    knots, levels = fit_isotonic_curve(points or [(base_rate, base_rate, 1)])
    return QualityModel(features, base_rate, weights, knots, levels)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to rows whose ``text`` scores at least ``min_score``, without a shuffle."""
    return docs.filter(model.score_text() >= min_score)


def fit_isotonic_curve(
    points: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots and levels of an isotonic fit to ascending ``(score, positives, count)``.

    Uses the pool adjacent violators algorithm, merging pools until their rates strictly increase.
    """
    pools: list[tuple[float, float, float, int]] = []
    for score, positives, count in points:
        pool_start = score
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            pool_start, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((pool_start, score, positives, count))
    table = np.array(pools, float)
    return table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2)


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        values = text_statistics(batch["text"]).ravel()
        offsets = np.arange(len(batch) + 1)
        statistics = list_array(values, offsets * len(STATISTIC_NAMES))
        yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})


def _blocks(statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    matrix = statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
    for start in range(0, len(matrix), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        yield rows, matrix[rows]


def _partition_normal_equations(
    features: FourierFeatures, base_rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a partition's normal equations, with labels as the last column."""
    gram_matrix = 0
    for batch in batches:
        centred_labels = batch["label"].to_numpy() - base_rate
        for rows, block in _blocks(batch["statistics"]):
            design = np.column_stack([features(block), centred_labels[rows]])
            gram_matrix += design.T @ design
    if np.ndim(gram_matrix):
        cells = np.flatnonzero(np.triu(gram_matrix))
        yield pa.record_batch({"cell": cells, "value": gram_matrix.flat[cells]})


def _leave_one_out_predictions(
    features: FourierFeatures,
    base_rate: float,
    weights: np.ndarray,
    inverse: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row's leave-one-out prediction, quantized to a calibration bin, and its label."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for rows, block in _blocks(batch["statistics"]):
            design = features(block)
            leverage = (design @ inverse * design).sum(axis=1)
            scores = (base_rate + design @ weights - leverage * labels[rows]) / (
                1 - leverage
            )
            bins = np.rint(scores.clip(-1, 2) * _CALIBRATION_STEPS).astype(np.int64)
            yield pa.record_batch({"step": bins, "label": labels[rows]})
