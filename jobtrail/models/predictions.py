"""Predict job failure and run time at submission.

Both models are linear in hashed command features, so they need no vocabulary, handle unseen
names and settings, and train in a few dozen passes over the data.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.times import HOUR, timestamp_literal, period_index
from jobtrail.models.training import CUTOFF, repartition_deterministically
from jobtrail.operators import calls, requests
from jobtrail.operators.submissions import SIMILARITY_FEATURES
from jobtrail.plans.records import Records
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.workspace import materialize

# Number of feature hashing buckets, independent of the training set size.
NUM_FEATURES = 2**17

# L2 regularization shrinks each weight toward 0 with the strength of about this many examples.
_PRIOR_EXAMPLES = 10


def _log2_bucket_features(prefix_expr: str, size_expr: str) -> str:
    """Build SQL for cumulative log2 bucket features, so that similar sizes share most features."""
    buckets = f"sequence(0, int(log2(greatest({size_expr}, 1))))"
    return f"transform({buckets}, step -> concat({prefix_expr}, '>', step))"


def extract_command_features(submissions: DataFrame) -> DataFrame:
    """Extract the model features of valid submissions as ``(submission_id, invoked_at, facts)``."""
    commands = requests.requested_resources(
        submissions,
        "name",
        "login",
        "resource",
        "invoked_at",
        f"{requests.EFFECTIVE_QUEUE} AS queue",
        f"{SIMILARITY_FEATURES} AS traits",
    )
    features_expr = f"""array_compact(concat(
        traits,
        array('name:' || name, 'resource:' || resource, 'login:' || login, 'queue:' || queue,
              'hours:' || pmod({period_index("invoked_at", 3 * HOUR)}, 8),
              'memory:' || name || ':' || executor_mib),
        {_log2_bucket_features("'memory'", "executor_mib / 1024")},
        {_log2_bucket_features("'memory:' || name", "executor_mib / 1024")},
        {_log2_bucket_features("'executors'", "executors")},
        {_log2_bucket_features("'cores'", "total_cores")}))"""
    return commands.selectExpr(
        "submission_id",
        "invoked_at",
        f"transform({features_expr}, fact -> hash(fact)) AS facts",
    )


def predict_failure_probability(model_dir: str, features_df: DataFrame) -> DataFrame:
    """Add ``probability`` to the output of :func:`extract_command_features` using a saved model.

    Supports streaming DataFrames.
    """
    scored = PipelineModel.load(model_dir).transform(features_df)
    if "probability" in scored.columns:
        scored = scored.withColumn("prediction", vector_to_array(scored.probability)[1])
    return scored.selectExpr(
        *features_df.columns, "round(prediction, 6) AS probability"
    )


def expected_run_seconds(model_dir: str, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to the output of :func:`extract_command_features`.

    Uses a saved model and supports streaming DataFrames.
    """
    seconds_expr = "round(expm1(greatest(prediction, 0)), 3) AS predicted_seconds"
    return (
        PipelineModel.load(model_dir)
        .transform(features_df)
        .selectExpr(*features_df.columns, seconds_expr)
    )


@dataclass(frozen=True)
class _PredictionTask:
    """A label expression, an estimator factory and a default prediction for empty training data."""

    label: str
    learner: Callable[..., Estimator]
    default: float


_FAILURE_TASK = _PredictionTask(
    "CASE outcome WHEN 'FAILED' THEN 1D WHEN 'SUCCEEDED' THEN 0D END",
    LogisticRegression,
    0.5,
)
_RUN_TIME_TASK = _PredictionTask(
    "IF(outcome = 'SUCCEEDED', log1p(run_seconds), NULL)",
    lambda **params: LinearRegression(solver="l-bfgs", **params),
    0.0,
)


def _fit_pipeline(
    train_df: DataFrame, task: _PredictionTask, features: int
) -> PipelineModel:
    """Fit the pipeline, or return a constant model if there are fewer than two distinct labels."""
    count, min_label, max_label = train_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        constant = task.default if min_label is None else min_label
        statement = f"SELECT *, {constant!r}D AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    hashing_tf = HashingTF(
        inputCol="facts", outputCol="features", numFeatures=features, binary=True
    )
    estimator = task.learner(
        regParam=_PRIOR_EXAMPLES / count, standardization=False, maxIter=40, tol=1e-4
    )
    return Pipeline(stages=[hashing_tf, estimator]).fit(
        repartition_deterministically(train_df, count, "batch_id")
    )


def _train_and_save(
    records: Records, task: _PredictionTask, cutoff: str, features: int, model_dir: str
) -> DataFrame:
    """Train and save a model on jobs before ``cutoff``; return the holdout jobs with features."""
    labels = records.jobs.selectExpr(
        "batch_id", "outcome", "run_seconds", f"{task.label} AS label"
    )
    jobs = materialize(
        calls.started_jobs(
            extract_command_features(records.submissions), records.responses
        ).join(labels, "batch_id", "left")
    )
    before_cutoff = f"invoked_at < {timestamp_literal(cutoff)}"
    train_df = jobs.filter(f"{before_cutoff} AND label IS NOT NULL").select(
        "batch_id", "facts", "label"
    )
    _fit_pipeline(train_df, task, features).write().overwrite().save(model_dir)
    return jobs.filter(f"NOT {before_cutoff}")


def predict_job_failure(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
    features: int = NUM_FEATURES,
) -> DataFrame:
    """Train a classifier and predict the failure probability of each job at or after ``cutoff``.

    Trains only on jobs that succeeded or failed; ``failed`` is null for other outcomes. Writes
    ``model``, the returned ``scores``, and evaluation metrics in ``quality``.

    ``features`` is the number of hash buckets; keep it well above the number of distinct features.
    """
    outputs = Outputs.of(spark, "predict_job_failure", input_dir, output_dir)
    model_dir = (outputs.root / "model").path
    holdout_df = _train_and_save(
        Records(spark, input_dir), _FAILURE_TASK, cutoff, features, model_dir
    )
    scored = predict_failure_probability(model_dir, holdout_df)
    scores = outputs.table(
        "scores", scored.selectExpr("batch_id", "label = 1 AS failed", "probability")
    )
    eval_df = scores.filter("failed IS NOT NULL").selectExpr(
        "double(failed) AS label", "probability"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        eval_df
    )
    metrics = eval_df.selectExpr(
        "count(*) AS labelled_jobs",
        "avg(label) AS failure_rate",
        "avg(probability) AS mean_probability",
        f"IF(min(label) < max(label), double('{auc}'), NULL) AS area_under_roc",
    )
    outputs.table("quality", metrics)
    return scores


def predict_run_seconds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
    features: int = NUM_FEATURES,
) -> DataFrame:
    """Train on successful jobs and predict the run time of each job at or after ``cutoff``.

    The target is log-transformed, so errors are relative. Writes ``model``, the returned
    ``scores``, and evaluation metrics in ``quality``.

    ``features`` is the number of hash buckets; keep it well above the number of distinct features.
    """
    outputs = Outputs.of(spark, "predict_run_seconds", input_dir, output_dir)
    model_dir = (outputs.root / "model").path
    holdout_df = _train_and_save(
        Records(spark, input_dir), _RUN_TIME_TASK, cutoff, features, model_dir
    )
    scored = expected_run_seconds(model_dir, holdout_df).selectExpr(
        "batch_id",
        "IF(outcome = 'SUCCEEDED', run_seconds, NULL) AS actual_seconds",
        "predicted_seconds",
    )
    scores = outputs.table("scores", scored)
    metrics = scores.selectExpr(
        "count(actual_seconds) AS timed_jobs",
        "avg(abs(log1p(predicted_seconds) - log1p(actual_seconds))) AS mean_log_error",
        "avg(abs(predicted_seconds - actual_seconds)) AS mean_error_seconds",
    )
    outputs.table("quality", metrics)
    return scores
