"""Provenance of each run's input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.times import seconds_between
from jobtrail.operators.joins import skew_join
from jobtrail.operators.lineage import READS, WRITES
from jobtrail.operators.ordered import OrderedGroups, total
from jobtrail.plans.records import Records
from jobtrail.sources.workspace import materialize

_FAILED = "outcome IN ('FAILED', 'CANCELED')"


def _build_access_timeline(runs: DataFrame) -> DataFrame:
    """Build a per-path timeline of read and write events, with running counts of prior writes.

    On timestamp ties, reads sort last, directly after successes in descending ``batch_id`` order.
    """
    events_expr = f"""stack(4,
        'read', reads, invoked_at,
        'start', writes, IF(started_at < last_seen_at, started_at, NULL),
        'stop', writes, IF(started_at < last_seen_at, last_seen_at, NULL),
        CASE WHEN outcome = 'SUCCEEDED' THEN 'success' WHEN {_FAILED} THEN 'failure' END,
            writes, ended_at
    ) AS (kind, paths, at)"""
    is_own_output = "kind = 'read' AND array_contains(writes, path)"
    sorted_events = (
        runs.selectExpr("*", events_expr)
        .filter("kind IS NOT NULL AND at IS NOT NULL")
        .selectExpr("*", "explode(paths) AS path")
        .selectExpr(
            "path",
            "at",
            "kind",
            "batch_id",
            f"IF({is_own_output} AND {_FAILED} AND ended_at <= at, ended_at, NULL) AS own_failure",
            f"({is_own_output} AND started_at <= at AND at < last_seen_at) IS TRUE AS own_write",
        )
        .orderBy(
            *parse_exprs("path", "at", "kind = 'read'", "kind = 'success'"),
            desc("batch_id"),
        )
    )
    return OrderedGroups.as_sorted(sorted_events, ["path"]).scan(
        successes=total("int(kind = 'success')"),
        failures=total("int(kind = 'failure')"),
        writing=total("int(kind = 'start') - int(kind = 'stop')"),
    )


def input_provenance(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each path a run reads, find its latest writer as of the time the command was invoked.

    ``source_id`` is the latest other run that wrote the path successfully. ``failed_writers``
    counts runs that failed or were canceled since then, and ``active_writers`` those still running.
    ``verdict`` is the first match among ``being_written``, ``after_failure``, ``no_source`` and
    ``sound``. Reads and writes are merged into one timeline per path to avoid a pairwise join.
    """
    records = Records(spark, input_dir)
    commands = records.origins(f"{READS} AS reads", f"{WRITES} AS writes")
    timeline = materialize(
        _build_access_timeline(commands.join(records.jobs, "batch_id"))
    )
    reads = timeline.filter("kind = 'read'")
    successes = timeline.filter("kind = 'success'")
    for offset, alias in enumerate(["last", "second_last"], start=1):
        prior_successes = successes.selectExpr(
            "path",
            f"successes + {offset} AS successes",
            f"struct(batch_id, at, failures) AS {alias}",
        )
        reads = skew_join(reads, prior_successes, "path", "successes", how="left")
    includes_self = (
        "own_failure IS NOT NULL AND (source IS NULL OR own_failure > source.at)"
    )
    return reads.selectExpr(
        "*", "IF(last.batch_id = batch_id, second_last, last) AS source"
    ).selectExpr(
        "batch_id",
        "path",
        "source.batch_id AS source_id",
        f"{seconds_between('source.at', 'at')} AS age_seconds",
        f"failures - coalesce(source.failures, 0) - int({includes_self}) AS failed_writers",
        "writing - int(own_write) AS active_writers",
        """CASE WHEN active_writers > 0 THEN 'being_written'
                WHEN failed_writers > 0 THEN 'after_failure'
                WHEN source IS NULL THEN 'no_source' ELSE 'sound' END AS verdict""",
    )
