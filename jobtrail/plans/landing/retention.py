"""Data retention: archive expired records from the working tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.times import timestamp_literal
from jobtrail.operators.joins import (
    skew_anti_join,
    skew_semi_join,
    skew_join,
    with_group_totals,
)
from jobtrail.plans.records import Records
from jobtrail.sources import schemas
from jobtrail.sources.folders import Folder
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.workspace import new_workspace_path, materialize

# Tables subject to retention, each with the key that links a row to its command or job.
_OWNER_KEYS = [
    (schemas.COMMANDS, "submission_id"),
    (schemas.COMMAND_RESPONSES, "submission_id"),
    (schemas.STATUS_POLLS, "batch_id"),
    (schemas.LOG_PAGES, "batch_id"),
    (schemas.EXECUTOR_USAGE, "batch_id"),
]
# The per-job sequence column, for tables that have one.
_SEQUENCE_COLUMNS = {
    schemas.STATUS_POLLS.name: "seq",
    schemas.LOG_PAGES.name: "fetch_seq",
}


def _compute_retention_decisions(records: Records, cutoff: str) -> DataFrame:
    """Return a row per table and command or job, with its group's latest time and decision."""
    record_stats = reduce(
        DataFrame.union,
        (
            records.table(table)
            .groupBy(
                *parse_exprs(
                    f"'{table.name}' AS feed", f"string({owner_key}) AS record_id"
                )
            )
            .agg(
                *parse_exprs(
                    "count(*) AS row_count", f"max({table.event_time}) AS last_at"
                )
            )
            .selectExpr("*", f"'{owner_key}' AS owner")
            for table, owner_key in _OWNER_KEYS
        ),
    )
    command_jobs = records.answered.filter(
        "action IN ('submit', 'status', 'kill')"
    ).selectExpr(
        "'submission_id' AS owner",
        "string(submission_id) AS record_id",
        "nullif(coalesce(status_batch_id, kill_batch_id, batch_id), '') AS job",
    )
    grouped = materialize(
        record_stats.join(command_jobs, ["owner", "record_id"], "left").selectExpr(
            "* EXCEPT (owner, job)",
            "struct(nvl2(job, 'batch_id', owner) AS owner, nvl(job, record_id) AS id) AS unit",
        )
    )
    possibly_running = records.jobs.filter(
        "outcome IN ('OPEN', 'LOST_CONTACT', 'BAD_RESPONSE')"
    ).selectExpr(
        "struct('batch_id' AS owner, batch_id AS id) AS unit", "true AS may_run"
    )
    with_latest_time = with_group_totals(grouped, "unit", "max(last_at) AS latest_at")
    return skew_join(with_latest_time, possibly_running, "unit", how="left").selectExpr(
        "feed",
        "record_id",
        "row_count",
        "latest_at",
        f"""CASE WHEN latest_at >= {timestamp_literal(cutoff)} THEN 'recent'
                 WHEN may_run THEN 'held' ELSE 'archived' END AS fate""",
    )


def _check_row_counts(
    decisions: DataFrame, written_tables: dict[str, DataFrame]
) -> None:
    """Raise if a written table's row count differs from the count expected from the input."""
    name_expr = (
        "concat(IF(fate = 'archived', 'archive/', 'kept/'), feed, '.parquet') AS name"
    )
    negated_counts = (
        df.selectExpr(f"'{table}'", "-count(*)") for table, df in written_tables.items()
    )
    counts_by_table = reduce(
        DataFrame.union, negated_counts, decisions.selectExpr(name_expr, "row_count")
    ).groupBy("name")
    if (
        mismatches := counts_by_table.agg(*parse_exprs("sum(row_count) AS missing"))
        .filter("missing != 0")
        .collect()
    ):
        raise RuntimeError(
            f"rows are missing from the written tables: {dict(mismatches)}"
        )


def expire_job_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-04-01",
) -> DataFrame:
    """Archive records older than ``cutoff``, keeping all of a job's records together.

    A job's polls, log pages and executor usage are grouped with its submit, status and kill
    commands and their responses. Any other command is grouped with its responses. A group is
    ``recent`` if it has a row at or after the cutoff, ``held`` if its job may still be running,
    and otherwise ``archived``.

    Each run adds a snapshot with the unchanged rows split into ``kept`` and ``archive``. It becomes
    visible to ``find_latest_snapshot`` only once its row counts reconcile with the input, which is
    never modified. Returns the row count, latest event time and retention decision (``fate``) of
    each command or job in each table.
    """
    records = Records(spark, input_dir)
    outputs = Outputs(
        Folder(spark, output_dir or new_workspace_path(spark, "expire_job_records"))
    )
    decisions = materialize(_compute_retention_decisions(records, cutoff))
    tables = {}
    for table, owner_key in _OWNER_KEYS:
        df = records.table(table)
        sequence_col = _SEQUENCE_COLUMNS.get(table.name)
        expired_keys = decisions.filter(
            f"feed = '{table.name}' AND fate = 'archived'"
        ).selectExpr(f"CAST(record_id AS {table.columns[owner_key]}) AS {owner_key}")
        tables[table.path("kept")] = skew_anti_join(
            df, expired_keys, owner_key, along=sequence_col
        )
        tables[table.path("archive")] = skew_semi_join(
            df, expired_keys, owner_key, along=sequence_col
        )
    with outputs.snapshot() as snapshot:
        _check_row_counts(decisions, snapshot.tables(tables))
        return snapshot.table("fates", decisions)
