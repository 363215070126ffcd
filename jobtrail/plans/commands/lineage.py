"""Job lineage inferred from ``input=PATH`` and ``output=PATH`` arguments."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators.lineage import (
    READS,
    WRITES,
    find_downstream_jobs,
    compute_job_pagerank,
)
from jobtrail.operators.submissions import get_latest_by_name
from jobtrail.plans.records import Records


def _get_latest_job_paths(records: Records) -> DataFrame:
    return get_latest_by_name(records.submits, reads=READS, writes=WRITES)


def downstream_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the downstream job names affected by each job's failure, with the distance in hops."""
    return find_downstream_jobs(_get_latest_job_paths(Records(spark, input_dir)))


def job_criticality(
    spark: SparkSession, input_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank job names by downstream impact, using PageRank from consumers to producers."""
    return compute_job_pagerank(
        _get_latest_job_paths(Records(spark, input_dir)), iterations
    )
