"""Test graph and similarity operators against brute-force implementations."""

import itertools
import random

import pandas as pd
import pytest

from jobtrail.operators import graphs, lineage, similarity
from tests.brute_force import shortest_distances, jaccard
from tests.comparing import as_tuples


def table(spark, rows, *columns):
    return spark.createDataFrame(pd.DataFrame(list(rows), columns=columns))


@pytest.fixture(scope="module")
def edges():
    """Return edges for a long shuffled chain, a star, and a random graph with cycles and loops."""
    rng = random.Random(3)
    chain = set(itertools.pairwise(rng.sample(range(40), 40)))
    star = {(leaf, 120) for leaf in range(100, 130) if leaf != 120}
    return (
        chain
        | star
        | {(rng.randrange(200, 230), rng.randrange(200, 230)) for _ in range(40)}
    )


def test_connected_components(spark, edges):
    undirected = edges | {(b, a) for a, b in edges}
    component_ids = {
        node: min(shortest_distances(undirected, node)) for node, _ in undirected
    }
    result_df = graphs.connected_components(table(spark, edges, "node", "other"))
    assert as_tuples(result_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_shortest_paths(spark, edges):
    expected = {
        (a, b, hops)
        for a, _ in edges
        for b, hops in shortest_distances(edges, a).items()
        if hops
    }
    result_df = graphs.shortest_paths(table(spark, edges, "source", "target"))
    assert as_tuples(result_df) == sorted(expected)


def test_tree_roots(spark):
    links = [(node, node - 1) for node in range(1, 70)] + [
        (node, 100) for node in range(101, 110)
    ]
    expected = [(node, 0, node) if node < 100 else (node, 100, 1) for node, _ in links]
    assert (
        as_tuples(graphs.tree_roots(table(spark, links, "node", "parent"))) == expected
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_job_pagerank_matches_power_iteration_over_all_edges(spark, iterations):
    rng = random.Random(9)

    def sample_paths():
        return sorted(
            set(rng.choices(range(12), [9, 5] + [1] * 10, k=rng.randint(0, 3)))
        )

    jobs = {name: (sample_paths(), sample_paths()) for name in range(60)} | {
        60: ([99], [99])
    }
    job_edges = {
        (a, b)
        for a, b in itertools.permutations(jobs, 2)
        if {*jobs[a][1]} & {*jobs[b][0]}
    }
    upstream_jobs = {name: [a for a, b in job_edges if b == name] for name in jobs}
    scores = dict.fromkeys(jobs, 1 / len(jobs))
    for _ in range(iterations):
        next_scores = dict.fromkeys(jobs, 0.15 / len(jobs))
        for name, score in scores.items():
            for target in upstream_jobs[name] or jobs:
                next_scores[target] += 0.85 * score / len(upstream_jobs[name] or jobs)
        scores = next_scores

    rows = [(name, *io_paths) for name, io_paths in jobs.items()]
    jobs_df = spark.createDataFrame(
        rows, "name int, reads array<int>, writes array<int>"
    )
    ranks = as_tuples(lineage.compute_job_pagerank(jobs_df, iterations))
    assert [row[:3] for row in ranks] == [
        (name, len(upstream_jobs[name]), sum(a == name for a, _ in job_edges))
        for name in jobs
    ]
    assert [row[3] for row in ranks] == pytest.approx(list(scores.values()), rel=1e-11)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_find_similar_sets_returns_all_matching_pairs(spark, threshold):
    rng = random.Random(5)
    sets = [set(rng.sample(range(12), rng.randint(1, 11))) for _ in range(250)]
    expected = [
        (a, b, jaccard(sets[a], sets[b]))
        for a, b in itertools.combinations(range(len(sets)), 2)
        if jaccard(sets[a], sets[b]) >= threshold
    ]
    sets_df = table(spark, enumerate(map(list, sets)), "id", "members")
    assert as_tuples(similarity.find_similar_sets(sets_df, threshold)) == expected


def test_find_nearest_earlier_returns_exact_similarity_for_large_sets(spark):
    sets = {
        "old": range(3000),
        "twin": range(3000),
        "apart": range(5000, 5003),
        "new": range(99, 3300),
    }
    times_df = table(
        spark, [("old", 1), ("twin", 1), ("apart", 2), ("new", 3)], "id", "at"
    )
    members_df = table(
        spark, ((name, m) for name, members in sets.items() for m in members), "id", "m"
    )
    hashed_df = members_df.selectExpr("id", "xxhash64(m) AS member")
    assert as_tuples(similarity.find_nearest_earlier(times_df, hashed_df)) == [
        ("apart", "old", 0.0),
        ("new", "old", 2901 / 3300),
    ]


@pytest.mark.parametrize("size", [1000, 10_000])
def test_find_nearest_earlier_ranks_by_jaccard_not_intersection_size(spark, size):
    # "subset" shares fewer members with "new" than "rival" does, but has higher Jaccard similarity.
    ranges = {"new": (0, 1000), "subset": (0, 512), "rival": (440, 1440)}
    sets = [
        (
            f"{kind} {group}",
            int(kind == "new"),
            group,
            low * size // 1000,
            high * size // 1000 - 1,
        )
        for kind, (low, high) in ranges.items()
        for group in range(3)
    ]
    sets = table(spark, sets, "id", "at", "family", "low", "high")
    members_df = sets.selectExpr("id", "family", "explode(sequence(low, high)) AS m")
    hashed_df = members_df.selectExpr("id", "xxhash64(family, m) AS member")
    assert as_tuples(
        similarity.find_nearest_earlier(sets.select("id", "at"), hashed_df)
    ) == [(f"new {group}", f"subset {group}", 0.512) for group in range(3)]


def test_job_pagerank_does_not_materialize_job_pairs_for_shared_path(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = lineage.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(lineage, "materialize", materialize_spy)
    jobs_df = spark.range(1000).selectExpr("id", "array(-1L)", "array(-1, id)")
    ranks_df = lineage.compute_job_pagerank(
        jobs_df.toDF("name", "reads", "writes"), iterations=2
    )
    ranks_df = ranks_df.selectExpr("suppliers", "consumers", "round(score, 9)")
    assert as_tuples(ranks_df.distinct()) == [(999, 999, 0.001)]
    assert max(row_counts) == 1000
