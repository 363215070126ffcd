"""Incremental refresh of the stored job outcomes table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from jobtrail.functions.sql import parse_exprs
from jobtrail.operators import landing
from jobtrail.operators.following import track_jobs
from jobtrail.operators.joins import skew_semi_join
from jobtrail.operators.statuses import decode_polls
from jobtrail.plans.records import Records
from jobtrail.sources.folders import Folder
from jobtrail.sources.keyed_table import KeyedTable
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.schemas import STATUS_POLLS
from jobtrail.sources.workspace import materialize

_COLUMNS = {
    "batch_id": "string",
    "outcome": "string",
    "exit_code": "int",
    "stop_seq": "bigint",
    "final_state": "string",
    "app_id": "string",
    "diagnostic": "string",
    "submitted_at": "timestamp",
}


def outcome_table(folder: Folder, period: str = "month") -> KeyedTable:
    """Return the job outcomes table, partitioned by submission time."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    return KeyedTable(folder, schema, ["batch_id"], "submitted_at", period)


def stored_outcomes(polls: DataFrame) -> DataFrame:
    """Compute the rows of :func:`outcome_table` from raw polls."""
    return track_jobs(decode_polls(polls)).selectExpr(*_COLUMNS)


def _landed_polls_table(folder: Folder, period: str) -> KeyedTable:
    """Return the table that stores the latest landed poll per key across all deliveries."""
    schema = (
        f"{STATUS_POLLS.ddl}, line_id struct<landed_at: timestamp, line_id: bigint>"
    )
    return KeyedTable(folder, schema, STATUS_POLLS.key, "observed_at", period)


def _get_latest_landed_polls(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest poll per key for the incoming jobs, flagging new ones with ``is_news``."""
    existing = skew_semi_join(stored, incoming, "batch_id", along="seq").selectExpr(
        "*", "false AS is_news"
    )
    latest_expr = f"max_by(struct({', '.join(existing.columns)}), struct(line_id, NOT is_news)) AS poll"
    return (
        existing.unionByName(incoming.selectExpr("*", "true AS is_news"))
        .groupBy(*STATUS_POLLS.key)
        .agg(*parse_exprs(latest_expr))
        .select("poll.*")
    )


def refresh_job_outcomes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lines_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Upsert job outcomes from a delivery of late and corrected polls, and report the changes.

    These polls can close a job, reopen it or move its stop row. The first call for an output folder
    builds ``job_outcomes`` from all jobs. Later calls recompute only the jobs in the delivery,
    including their polls from earlier deliveries, which are stored in ``landed_polls``. Previous
    outcomes are recorded in ``changes``. A delivery with no new polls writes nothing.
    """
    records = Records(spark, input_dir)
    outputs = Outputs.of(spark, "refresh_job_outcomes", input_dir, output_dir)
    target_table = outcome_table(outputs.root / "job_outcomes", period)
    landed_table = _landed_polls_table(outputs.root / "landed_polls", period)
    # Line IDs from files restart in each delivery, so order versions by file timestamp first.
    version_expr = (
        f"struct(IF({lines_dir is not None}, received_at, NULL) AS landed_at, line_id)"
    )
    lines = records.landing_lines(lines_dir).withColumn("line_id", expr(version_expr))
    if not target_table.next_epoch:
        target_table.upsert(0, stored_outcomes(records.polls))

    incoming = materialize(
        landing.get_loaded_records(landing.validate_lines(lines), STATUS_POLLS)
    )
    latest_polls = materialize(_get_latest_landed_polls(incoming, landed_table.read()))
    new_polls = latest_polls.filter("is_news").drop("is_news")
    if not new_polls.isEmpty():
        affected_polls = skew_semi_join(
            records.polls, latest_polls, "batch_id", along="seq"
        )
        recomputed = materialize(
            stored_outcomes(
                landing.merge_records(affected_polls, latest_polls, STATUS_POLLS)
            )
        )
        previous = target_table.read().selectExpr(
            "batch_id", "outcome AS was", "stop_seq AS stopped_at"
        )
        outputs.table(
            "changes",
            recomputed.join(
                skew_semi_join(previous, recomputed, "batch_id"), "batch_id", "left"
            )
            .filter("NOT (outcome <=> was AND stop_seq <=> stopped_at)")
            .selectExpr(
                "batch_id", "was", "IF(was IS NULL, 'inserted', 'updated') AS change"
            ),
        )
        target_table.upsert(target_table.next_epoch, recomputed)
        # Write this last: until then the delivery counts as new, so a rerun reapplies it.
        landed_table.upsert(landed_table.next_epoch, new_polls)

    changes = outputs.read("changes", "batch_id string, was string, change string")
    return (
        target_table.read()
        .join(skew_semi_join(changes, incoming, "batch_id"), "batch_id", "left")
        .selectExpr(
            "batch_id",
            "outcome",
            "exit_code",
            "stop_seq",
            "IF(change IS NULL, outcome, was) AS previous_outcome",
            "coalesce(change, 'unchanged') AS change",
        )
    )
