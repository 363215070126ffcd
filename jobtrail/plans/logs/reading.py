"""Parse, search and index job logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.text import ascii_words
from jobtrail.operators import log_events
from jobtrail.operators.joins import split_by_fingerprint, with_group_totals
from jobtrail.operators.ordered import OrderedGroups, get_rows_per_slice
from jobtrail.plans.records import Records
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.workspace import materialize

MIN_TERM_LENGTH = 3

# Maximum number of a job's consecutive lines whose terms are counted as one block.
_BLOCK_LINES = 1024

# Limits on the number and length of the terms whose job counts are broadcast.
_COMMON_TERMS = 1 << 16
_MAX_COMMON_TERM_LENGTH = 64


def parse_log_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse logs into structured events, grouping each stack trace with its originating line."""
    return log_events.group_log_events(Records(spark, input_dir).lines)


def search_logs(
    spark: SparkSession, input_dir: str, phrase: str = "timeout", context: int = 2
) -> DataFrame:
    """Return lines containing ``phrase``, ignoring ASCII case, and ``context`` lines around each.

    Consecutive result lines form a hunk, identified by its first line number in ``hunk_start``.
    """
    pattern = "(?i)" + "".join(f"\\x{{{ord(character):x}}}" for character in phrase)
    is_match = coalesce(col("line").rlike(pattern), lit(False))
    lines = (
        Records(spark, input_dir)
        .lines.drop("observed_at")
        .withColumn("is_match", is_match)
    )
    context_keys = lines.filter("is_match").selectExpr(
        "batch_id",
        f"explode(sequence(line_no - {context:d}, line_no + {context:d})) AS line_no",
    )
    result_lines = lines.join(context_keys, ["batch_id", "line_no"], "left_semi")
    return (
        OrderedGroups.by_number(result_lines, ["batch_id"], "line_no")
        .runs(["line_no"], breaks="previous.line_no + 1 != this.line_no")
        .selectExpr(
            "batch_id", "line_no", "line", "is_match", "run_start.line_no AS hunk_start"
        )
    )


def log_term_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an inverted index of all logs to ``term_index``, with one row per term and job.

    A term is a lowercased sequence of at least three ASCII letters. The table is sorted by term,
    so :func:`find_jobs_by_term` reads only the row groups that can contain the requested term.
    """
    outputs = Outputs.of(spark, "log_term_index", input_dir, output_dir)
    postings = _aggregate_job_postings(
        materialize(_build_block_postings(Records(spark, input_dir).lines))
    )
    return outputs.table(
        "term_index", _with_term_jobs(postings).orderBy("term", "batch_id")
    )


def _build_block_postings(lines: DataFrame) -> DataFrame:
    """Count terms per ``block`` of a job's lines, so a very large log is spread across all tasks.

    Each line is shuffled once as a string of its terms, which is far cheaper than a row per term.
    """
    spark = lines.sparkSession
    block_expr = f"line_no DIV {min(get_rows_per_slice(spark), _BLOCK_LINES)}"
    # Fix the partition count: these strings compress so well that AQE would over-coalesce them.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text_expr = f"array_join(sort_array({ascii_words('line', MIN_TERM_LENGTH)}), ' ')"
    # A line's terms are sorted, so only a term's last occurrence differs from its successor.
    term_pairs_expr = "arrays_zip(terms, slice(terms, 2, size(terms)))"
    return (
        lines.selectExpr(
            "batch_id", f"{block_expr} AS block", "line_no", f"{text_expr} AS text"
        )
        .repartition(num_partitions, "batch_id", "block")
        .selectExpr("*", "split(nullif(text, ''), ' ') AS terms")
        .selectExpr("*", f"inline({term_pairs_expr}) AS (term, successor)")
        .groupBy("term", "batch_id", "block")
        .agg(
            *parse_exprs(
                "count(*) AS occurrences",
                "count_if(NOT term <=> successor) AS lines",
                "min(line_no) AS first_line_no",
            )
        )
    )


def _aggregate_job_postings(blocks: DataFrame) -> DataFrame:
    """Aggregate materialized block postings per job. Logs that fit in block 0 skip the shuffle."""
    long_logs, short_logs = split_by_fingerprint(
        blocks, blocks.filter("block != 0"), "batch_id"
    )
    aggregated = long_logs.groupBy("term", "batch_id").agg(
        *parse_exprs(
            "sum(occurrences) AS occurrences",
            "sum(lines) AS lines",
            "min(first_line_no) AS first_line_no",
        )
    )
    return materialize(aggregated).unionByName(short_logs.drop("block"))


def _with_term_jobs(postings: DataFrame) -> DataFrame:
    """Add ``term_jobs`` to materialized postings, shuffling only those of rare or very long terms.

    The vocabulary grows with the logs, but at most n terms can each account for 1/n of all
    postings. The counts of these common terms are therefore small enough to broadcast at any scale.
    """
    term_jobs_expr = "count(*) AS term_jobs"
    common_terms = materialize(
        postings.filter(f"length(term) <= {_MAX_COMMON_TERM_LENGTH}")
        .groupBy("term")
        .agg(*parse_exprs(term_jobs_expr))
        .filter(f"term_jobs * {_COMMON_TERMS} >= {postings.count()}")
    )
    common_postings = postings.join(broadcast(common_terms), "term")
    other_postings = postings.join(broadcast(common_terms), "term", "left_anti")
    return common_postings.unionByName(
        with_group_totals(other_postings, "term", term_jobs_expr)
    )


def find_jobs_by_term(spark: SparkSession, output_dir: str, term: str) -> DataFrame:
    """Read one term's postings from the index written by ``log_term_index``."""
    return spark.read.parquet(f"{output_dir}/term_index").filter(
        col("term") == term.lower()
    )


def approx_noisy_messages(
    spark: SparkSession, input_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the verbatim messages that each make up at least ``min_share`` of all log events.

    A frequent-items sketch finds them without shuffling the distinct messages. It has no false
    negatives, and its count error is below a quarter of ``min_share * total_events``, so it may
    also report messages with a share as low as half of ``min_share``.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must be between 0.0001 and 1")
    # The sketch's error is below 3.5 / max_tracked of all events.
    max_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    headers = log_events.parse_log_headers(Records(spark, input_dir).lines).filter(
        "message IS NOT NULL"
    )
    # Merge the per-task sketches in two stages, so that no single task has to merge them all.
    return (
        headers.selectExpr("message", "spark_partition_id() % 64 AS shard")
        .groupBy("shard")
        .agg(
            *parse_exprs(
                f"approx_top_k_accumulate(message, {max_tracked}) AS sketch",
                "count(*) AS events",
            )
        )
        .groupBy(*parse_exprs("shard >= 0 AS every_shard"))
        .agg(
            *parse_exprs(
                f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
                "sum(events) AS total",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (message, events)",
            "total AS total_events",
        )
        .filter(f"events >= {0.75 * min_share}D * total_events")
    )
