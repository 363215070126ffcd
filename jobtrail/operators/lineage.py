"""Job lineage graph, built from the ``reads`` and ``writes`` path lists of each job ``name``.

A job is upstream of another if it writes a path that the other reads. Self-loops are excluded.
"""

from pyspark.sql import DataFrame

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.text import fingerprint
from jobtrail.operators import graphs
from jobtrail.operators.joins import skew_join, tiled_join, with_group_totals
from jobtrail.sources.workspace import materialize


def _extract_paths_sql(prefix: str) -> str:
    path_args = (
        f"filter(args, arg -> startswith(arg, '{prefix}') AND arg != '{prefix}')"
    )
    return (
        f"array_distinct(transform({path_args}, arg -> substr(arg, {len(prefix) + 1})))"
    )


# Input and output paths extracted from a parsed command's arguments.
READS = _extract_paths_sql("input=")
WRITES = _extract_paths_sql("output=")


def find_downstream_jobs(jobs: DataFrame) -> DataFrame:
    """Return ``(name, downstream, hops)`` for each job's direct and transitive downstream jobs."""
    jobs = materialize(jobs)
    writers = jobs.selectExpr("name AS source", "explode(writes) AS path")
    readers = jobs.selectExpr("name AS target", "explode(reads) AS path")
    edges = tiled_join(writers, readers, "path").drop("path")
    return graphs.shortest_paths(edges).toDF("name", "downstream", "hops")


def _with_path_group_keys(jobs: DataFrame) -> DataFrame:
    """Limit each job's lists to paths with both a reader and a writer, and add a key per list."""
    path_usage = jobs.selectExpr(
        "name", "stack(2, false, reads, true, writes) AS (written, paths)"
    )
    path_usage = path_usage.selectExpr(
        "name", "written", "explode_outer(paths) AS path"
    )
    return (
        with_group_totals(
            path_usage, "path", "bool_or(written) AND NOT bool_and(written) AS feeds"
        )
        .groupBy("name")
        .agg(
            *parse_exprs(
                "sort_array(collect_list(path) FILTER (WHERE feeds AND NOT written)) AS reads",
                "sort_array(collect_list(path) FILTER (WHERE feeds AND written)) AS writes",
            )
        )
        .selectExpr(
            "*",
            f"{fingerprint('to_json(writes)')} AS crew",
            f"{fingerprint('to_json(reads)')} AS audience",
        )
    )


def _build_group_edges(jobs: DataFrame) -> DataFrame:
    """Join writer and reader groups on path, returning ``(source, writers, audience, readers)``."""

    def count_by_path(group_expr: str, paths_col: str, count_col: str) -> DataFrame:
        exploded = jobs.selectExpr(group_expr, f"explode({paths_col}) AS path")
        return exploded.groupBy(*exploded.columns).agg(
            *parse_exprs(f"count(*) AS {count_col}")
        )

    writer_groups = count_by_path("crew AS source", "writes", "writers")
    reader_groups = count_by_path("audience", "reads", "readers")
    return tiled_join(writer_groups, reader_groups, "path").drop("path").distinct()


def _with_supplier_counts(jobs: DataFrame, group_edges: DataFrame) -> DataFrame:
    """Add each job's ``suppliers`` count and a ``node`` key for jobs that must score equally."""
    writer_counts = group_edges.groupBy("audience").agg(
        *parse_exprs("sum(writers) AS writers")
    )
    self_loops = group_edges.selectExpr("audience", "source AS crew", "1 AS looped")
    jobs_with_counts = skew_join(jobs, writer_counts, "audience", how="left")
    return skew_join(
        jobs_with_counts, self_loops, "audience", "crew", how="left"
    ).selectExpr(
        "name",
        "crew",
        "audience",
        "coalesce(looped, 0) AS itself",
        "coalesce(writers, 0) - itself AS suppliers",
        "struct(crew, itself * suppliers AS own_split) AS node",
    )


def compute_job_pagerank(jobs: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute consumer-to-supplier PageRank, returning ``(name, suppliers, consumers, score)``.

    A path with many writers and readers would produce an edge for every pair, so job-level edges
    are never enumerated. Ignoring paths that lack a reader or a writer, jobs that write the same
    paths form a writer group (``crew``) and jobs that read the same paths form a reader group
    (``audience``). A consumer contributes equally to each member of a writer group. Members differ
    only in that a job reading its own group's paths contributes nothing to itself, so PageRank
    runs on the few resulting equivalence classes instead of on individual jobs.
    """
    jobs = materialize(_with_path_group_keys(materialize(jobs)))
    group_edges = materialize(_build_group_edges(jobs))
    members = materialize(_with_supplier_counts(jobs, group_edges))
    nodes = members.groupBy("node").agg(*parse_exprs("count(*) AS copies"))
    consumer_weights = (
        members.filter("suppliers > 0")
        .groupBy("node", "audience")
        .agg(*parse_exprs("sum(1 / suppliers) AS share"))
    )
    contributions = (
        skew_join(consumer_weights, group_edges, "audience")
        .groupBy("node", "source")
        .agg(*parse_exprs("sum(share) AS share"))
    )
    target_nodes = nodes.selectExpr("node.crew AS source", "node AS target")
    self_loop_weight = "IF(node = target AND node.own_split > 0, 1 / node.own_split, 0)"
    transitions = skew_join(contributions, target_nodes, "source").selectExpr(
        "node", "target", f"share - {self_loop_weight} AS share"
    )
    scored = skew_join(
        members, graphs.page_rank(nodes, transitions, iterations), "node"
    )
    reader_counts = group_edges.groupBy(*parse_exprs("source AS crew")).agg(
        *parse_exprs("sum(readers) AS readers")
    )
    return skew_join(scored, reader_counts, "crew", how="left").selectExpr(
        "name", "suppliers", "coalesce(readers, 0) - itself AS consumers", "score"
    )
