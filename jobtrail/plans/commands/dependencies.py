"""Reports on job dependencies and the jobs that share them."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.operators import calls, graphs, similarity
from jobtrail.operators.joins import with_group_totals
from jobtrail.operators.ordered import OrderedGroups, running_max
from jobtrail.operators.submissions import (
    DEPENDENCIES,
    SIMILARITY_FEATURES,
    get_latest_by_name,
)
from jobtrail.plans.records import Records
from jobtrail.sources.workspace import materialize

_PACKAGE_PATTERN = r"\A[^:]+:[^:]+:[^:]+\z"
_NUMERIC_VERSION_PACKAGE_PATTERN = r"\A[^:]+:[^:]+:[0-9]{1,9}(?:\.[0-9]{1,9})*+\z"


def dependency_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report usage counts, first and last use, and job failure rate for each dependency."""
    records = Records(spark, input_dir)
    outcomes = (
        calls.started_jobs(records.submits.select("submission_id"), records.responses)
        .join(records.jobs, "batch_id")
        .selectExpr("submission_id", "outcome")
    )
    distinct_deps = f"array_distinct(transform({DEPENDENCIES}, need -> struct(need.kind, need.item)))"
    return (
        records.submits.selectExpr(
            "submission_id",
            "nullif(name, '') AS name",
            "login",
            "invoked_at",
            f"{distinct_deps} AS needs",
        )
        .join(outcomes, "submission_id", "left")
        .selectExpr("*", "inline_outer(needs)")
        .filter("item IS NOT NULL")
        .groupBy("kind", "item")
        .agg(
            *parse_exprs(
                "count(*) AS submissions",
                "count(DISTINCT name) AS names",
                "count(DISTINCT login) AS logins",
                "min(invoked_at) AS first_used",
                "max(invoked_at) AS last_used",
                "count_if(outcome = 'SUCCEEDED') AS succeeded",
                "count_if(outcome = 'FAILED') AS failed",
            )
        )
        .selectExpr("*", "try_divide(failed, succeeded + failed) AS failure_rate")
    )


def package_version_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find submissions that request multiple versions of a package or omit the newest seen so far.

    Only dot-separated numeric versions are considered. They are compared component by component.
    """
    version = "substring_index(item, ':', -1)"
    requested_versions = (
        Records(spark, input_dir)
        .submits.selectExpr(
            "submission_id",
            "invoked_at",
            f"explode(filter(packages, item -> item RLIKE r'{_NUMERIC_VERSION_PACKAGE_PATTERN}')) AS item",
        )
        .selectExpr(
            "*",
            "substring_index(item, ':', 2) AS package",
            f"struct(CAST(split({version}, '[.]') AS ARRAY<INT>), {version} AS text) AS version",
        )
        .groupBy("submission_id", "invoked_at", "package")
        .agg(*parse_exprs("sort_array(collect_set(version)) AS versions"))
    )
    # Duplicate each row so the running max covers all requests with the same timestamp before
    # any of them is evaluated.
    scan_rows = requested_versions.selectExpr(
        "*", "explode(array(false, true)) AS judged"
    )
    return (
        OrderedGroups.by_sorting(
            scan_rows, ["package"], "invoked_at", "judged", "submission_id"
        )
        .scan(newest=running_max("element_at(versions, -1)"))
        .filter("judged")
        .selectExpr(
            "submission_id",
            "package",
            "versions.text AS versions",
            "newest.text AS newest_known",
            "size(versions) > 1 AS conflict",
            "NOT array_contains(versions.text, newest.text) AS outdated",
        )
        .filter("conflict OR outdated")
    )


def frequent_package_sets(
    spark: SparkSession, input_dir: str, min_support: float = 0.02
) -> DataFrame:
    """Find sets of packages often requested together, as candidates for a shared base image.

    Versions are ignored. An itemset must appear in at least two submissions, and in at least the
    ``min_support`` fraction of submissions that request any package.
    """
    valid_packages = f"filter(packages, item -> item RLIKE r'{_PACKAGE_PATTERN}')"
    baskets = materialize(
        Records(spark, input_dir)
        .submits.selectExpr(
            f"array_distinct(transform({valid_packages}, item -> substring_index(item, ':', 2))) AS items"
        )
        .filter("size(items) > 0")
    )
    basket_count = baskets.count()
    min_count = max(2, math.ceil(Fraction(str(min_support)) * basket_count))
    if basket_count < min_count:
        itemsets = baskets.limit(0).selectExpr("items", "0L AS freq")
    else:
        # Subtract 0.5 from the minimum count so floating-point rounding cannot shift the threshold.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / basket_count,
            numPartitions=spark.sparkContext.defaultParallelism,
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter("size(items) > 1").selectExpr(
        "sort_array(items) AS packages",
        "size(items) AS size",
        "freq AS submissions",
        f"try_divide(freq, {basket_count}) AS support",
    )


def dependency_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group job names into connected components by the files their latest submissions share.

    Jobs in a cluster must be upgraded or migrated together. The cluster ID is its smallest job name.
    """
    files = "array_distinct(concat(jars, py_files, files, archives))"
    job_files = materialize(
        get_latest_by_name(Records(spark, input_dir).submits, files=files)
    )
    # Linking each job to the smallest job name per file gives the same components as all pairs.
    file_usage = job_files.selectExpr("name AS node", "explode(files) AS file")
    components = graphs.connected_components(
        with_group_totals(file_usage, "file", "min(node) AS other")
    )
    members = (
        job_files.selectExpr("name AS node")
        .join(components, "node", "left")
        .selectExpr("node AS name", "coalesce(component, node) AS cluster")
    )
    return with_group_totals(members, "cluster", "count(*) AS cluster_size")


def similar_job_configs(
    spark: SparkSession, input_dir: str, threshold: float = 0.8, min_traits: int = 5
) -> DataFrame:
    """Find all pairs of job names whose latest submissions have similar settings and
    dependencies, and so could share a template. The similarity search is exact."""
    job_features = get_latest_by_name(
        Records(spark, input_dir).submits, members=SIMILARITY_FEATURES
    )
    eligible_jobs = job_features.filter(f"size(members) >= {max(min_traits, 1):d}")
    pairs = similarity.find_similar_sets(
        eligible_jobs.selectExpr("name AS id", "members"), threshold
    )
    return pairs.toDF("name_a", "name_b", "similarity")
