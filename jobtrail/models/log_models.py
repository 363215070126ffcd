"""Log template mining and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.text import WILDCARD, fingerprint, extract_template
from jobtrail.functions.times import timestamp_literal
from jobtrail.models.training import CUTOFF
from jobtrail.operators.joins import skew_join
from jobtrail.plans.records import Records
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.workspace import IterationCheckpointer, materialize

# Templates seen in at least this fraction of successful jobs add nothing to the anomaly score.
_COMMON_TEMPLATE_RATIO = 0.25


def distinct_job_templates(lines: DataFrame) -> DataFrame:
    """Return the distinct ``(batch_id, template_id)`` pairs. Null log lines share one template."""
    return lines.selectExpr(
        "batch_id", f"xxhash64({extract_template('line')}) AS template_id"
    ).distinct()


def score_logs(
    model: DataFrame, templates: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute a ``score`` per job from :func:`distinct_job_templates`, keeping ``passthrough_cols``.

    ``model`` holds the number of ``jobs`` containing each template, out of ``of_jobs`` successful
    jobs. The score sums the rarity of a log's distinct templates, so a long but normal log scores
    low.
    """
    (num_training_jobs,) = model.selectExpr("coalesce(max(of_jobs), 0)").first()
    frequency = f"(coalesce(jobs, 0) + 1) / {num_training_jobs + 1}"
    # Decimal sums are order-independent, so identical logs get identical scores.
    rarity = f"CAST(sqrt(greatest(ln({_COMMON_TEMPLATE_RATIO} / ({frequency})), 0)) AS DECIMAL(12, 6))"
    return (
        skew_join(templates, model, "template_id", how="left")
        .groupBy("batch_id", *passthrough_cols)
        .agg(*parse_exprs(f"double(sum({rarity})) AS score"))
    )


def log_anomaly_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Compute a log anomaly score for each job submitted at or after ``cutoff``.

    Trains only on the logs of earlier successful jobs. Writes the ``model`` table, which
    :func:`score_logs` can use to score new logs.
    """
    records = Records(spark, input_dir)
    outputs = Outputs.of(spark, "log_anomaly_scores", input_dir, output_dir)
    jobs = records.jobs.selectExpr(
        "batch_id", "outcome", f"submitted_at < {timestamp_literal(cutoff)} AS past"
    ).filter("NOT past OR outcome = 'SUCCEEDED'")
    job_templates = materialize(
        skew_join(distinct_job_templates(records.lines), jobs, "batch_id")
    )
    train_df = job_templates.filter("past")
    num_training_jobs = train_df.select("batch_id").distinct().count()
    model = train_df.groupBy("template_id").agg(
        *parse_exprs("count(*) AS jobs", f"{num_training_jobs}L AS of_jobs")
    )
    return score_logs(
        outputs.table("model", model), job_templates.filter("NOT past"), "outcome"
    )


def _generalise_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Replace words that vary across otherwise identical templates with wildcards.

    A word's context is the hash of all other words and their positions. XORing the word's hash
    out of the line hash computes it in constant time, regardless of line length.
    """
    word_hashes = "transform(words, (word, pos) -> xxhash64(pos, word))"
    word_contexts = (
        templates.select("words")
        .distinct()
        .selectExpr(
            "words",
            f"aggregate({word_hashes}, 0L, (whole, hash) -> whole ^ hash) AS whole",
            f"size(filter(words, word -> word NOT IN ('', '{WILDCARD}'))) AS constants",
            "xxhash64(words) AS template_id",
        )
        .selectExpr(
            "template_id", "whole", "constants", "posexplode(words) AS (pos, word)"
        )
        .filter(f"word != '' AND constants > int(word != '{WILDCARD}')")
        .selectExpr(
            "template_id", "pos", "word", "whole ^ xxhash64(pos, word) AS context"
        )
    )
    variable_contexts = (
        word_contexts.groupBy("context")
        .agg(
            *parse_exprs(
                "count(*) AS variants", f"bool_or(word = '{WILDCARD}') AS has_wildcard"
            )
        )
        .filter(f"variants >= IF(has_wildcard, 2, {min_variants:d})")
    )
    variable_positions = (
        skew_join(
            word_contexts.filter(f"word != '{WILDCARD}'"), variable_contexts, "context"
        )
        .groupBy("template_id")
        .agg(*parse_exprs("max(struct(variants, pos)).pos AS variable"))
    )
    templates_with_ids = templates.selectExpr("*", "xxhash64(words) AS template_id")
    return skew_join(
        templates_with_ids, variable_positions, "template_id", how="left"
    ).selectExpr(
        "shape",
        "lines",
        f"transform(words, (word, pos) -> IF(pos = variable, '{WILDCARD}', word)) AS words",
        "variable IS NOT NULL AS changed",
    )


def learn_log_templates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_variants: int = 4,
) -> DataFrame:
    """Learn message templates from the logs, and label each line with its template and values.

    Words containing a digit are masked as variables first. Any other word becomes a variable if
    otherwise identical lines have at least ``min_variants`` distinct words, or a variable, at its
    position. This repeats until convergence, on distinct masked lines only. Substituting
    ``values`` for the ``<*>`` placeholders in ``template`` reconstructs the line; both are null
    for a null line. Writes the ``templates`` table with line counts.
    """
    outputs = Outputs.of(spark, "learn_log_templates", input_dir, output_dir)
    lines = materialize(
        Records(spark, input_dir).lines.selectExpr(
            "batch_id", "line_no", "line", f"{extract_template('line')} AS masked"
        )
    )
    checkpointer = IterationCheckpointer(spark, "templates")
    templates = checkpointer.save(
        lines.filter("masked IS NOT NULL")
        .groupBy("masked")
        .agg(*parse_exprs("count(*) AS lines"))
        .selectExpr(
            f"{fingerprint('masked')} AS shape", "lines", "split(masked, ' ') AS words"
        )
        .selectExpr("*", "true AS changed")
    )
    while not templates.filter("changed").isEmpty():
        templates = checkpointer.save(_generalise_templates(templates, min_variants))

    template_lookup = templates.selectExpr(
        "shape",
        "lines",
        "xxhash64(words) AS template_id",
        "array_join(words, ' ') AS template",
    )
    outputs.table(
        "templates",
        template_lookup.groupBy("template_id", "template").agg(
            *parse_exprs("sum(lines) AS lines")
        ),
    )
    values_expr = f"""array_compact(zip_with(split(template, ' '), split(line, ' '),
                                        (slot, word) -> IF(slot = '{WILDCARD}', word, NULL)))"""
    keyed_lines = lines.selectExpr(
        "batch_id", "line_no", "line", f"{fingerprint('masked')} AS shape"
    )
    return skew_join(
        keyed_lines, template_lookup.drop("lines"), "shape", how="left"
    ).selectExpr(
        "batch_id", "line_no", "template_id", "template", f"{values_expr} AS values"
    )
