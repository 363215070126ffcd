"""Jaccard similarity search over sets, without an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.text import fingerprint
from jobtrail.operators.joins import skew_join, tiled_join, with_group_totals
from jobtrail.operators.ordered import top_n_per_group
from jobtrail.sources.workspace import materialize

_SET_KEY = f"{fingerprint('to_json(sort_array(members))')} AS set_key"

# Signature prefix lengths that define the LSH buckets, from least to most selective.
_BUCKET_DEPTHS = (1, 2, 3, 4, 6, 8, 11, 15, 20, 28)


def _with_overlap_counts(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each pair's intersection size (``shared``) and union size (``either``)."""
    other_sets = sets.selectExpr("set_key AS other_key", "members AS other_members")
    pairs_with_members = skew_join(
        pairs, sets.selectExpr("set_key", "members"), "set_key"
    )
    return skew_join(pairs_with_members, other_sets, "other_key").selectExpr(
        "* EXCEPT (members, other_members)",
        "size(array_intersect(members, other_members)) AS shared",
        "size(members) + size(other_members) - shared AS either",
    )


def _meets_threshold_sql(count_expr: str, threshold: Fraction, total_expr: str) -> str:
    return f"({count_expr}) * {threshold.denominator}L >= ({total_expr}) * {threshold.numerator}L"


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs of distinct sets by prefix filtering, with no false negatives.

    With members sorted by ascending frequency, two sets that meet the threshold have overlapping
    prefixes. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    memberships = sets.selectExpr("set_key", "explode(members) AS member")
    prefixes = materialize(
        with_group_totals(memberships, "member", "count(*) AS holders")
        .groupBy("set_key")
        .agg(
            *parse_exprs("sort_array(collect_list(struct(holders, member))) AS ranked")
        )
        .selectExpr(
            "set_key", "size(ranked) AS size", "posexplode(ranked) AS (pos, entry)"
        )
        .filter(
            f"entry.holders > 1 AND {_meets_threshold_sql('size - pos', threshold, 'size')}"
        )
        .selectExpr(
            "xxhash64(entry.member) AS member", "set_key", "size", "size - pos AS rest"
        )
    )
    min_overlap = threshold / (1 + threshold)
    index_prefixes = prefixes.filter(
        _meets_threshold_sql("rest", min_overlap, "2 * size")
    ).selectExpr(
        "member", "set_key AS other_key", "size AS other_size", "rest AS other_rest"
    )
    return (
        tiled_join(prefixes, index_prefixes, "member")
        .filter("other_size < size OR (other_size = size AND other_key < set_key)")
        .filter(
            _meets_threshold_sql(
                "least(rest, other_rest)", min_overlap, "size + other_size"
            )
        )
        .selectExpr("set_key", "other_key")
        .distinct()
    )


def find_similar_sets(items: DataFrame, threshold: float) -> DataFrame:
    """Return all ``(id_a, id_b, similarity)`` pairs with ``id_a < id_b`` that meet the threshold.

    ``items`` has a unique ``id`` and ``members``, a non-empty array of distinct values. The search
    is exact. Identical sets are deduplicated first and mapped back to their IDs in the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    items = materialize(items.selectExpr("id", "members", _SET_KEY))
    sets = materialize(
        items.groupBy("set_key").agg(
            *parse_exprs("first(members) AS members", "count(*) AS copies")
        )
    )
    similar_pairs = (
        _with_overlap_counts(_generate_candidate_pairs(sets, min_similarity), sets)
        .filter(_meets_threshold_sql("shared", min_similarity, "either"))
        .selectExpr("set_key", "other_key", "shared / either AS similarity")
        .union(sets.filter("copies > 1").selectExpr("set_key", "set_key", "1D"))
    )
    left_items = skew_join(items.selectExpr("id", "set_key"), similar_pairs, "set_key")
    right_items = items.selectExpr("set_key AS other_key", "id AS other_id")
    return (
        tiled_join(left_items, right_items, "other_key")
        .filter("set_key != other_key OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id_a",
            "greatest(id, other_id) AS id_b",
            "similarity",
        )
    )


def _find_earlier_neighbours(members: DataFrame, num_trees: int) -> DataFrame:
    """Find candidate neighbours for each set among the sets first seen before it.

    Each tree defines a random permutation of members and buckets sets by signature prefix. See
    Bawa et al., "LSH Forest" (2005). In each tree, a set is paired with the earliest set in its
    deepest bucket that contains an earlier one, so a bucket of any size needs only a min aggregate.
    The depth-0 bucket contains all sets and serves as a fallback.
    """
    hashed_members = members.selectExpr(
        "*", f"explode(sequence(1, {num_trees:d})) AS tree"
    ).selectExpr("set_key", "at", "tree", "xxhash64(tree, member) AS draw")
    signatures = (
        top_n_per_group(hashed_members, ["set_key", "tree"], "draw", _BUCKET_DEPTHS[-1])
        .groupBy("set_key", "tree", "at")
        .agg(*parse_exprs("sort_array(collect_list(draw), false) AS ranked"))
    )
    depths = ", ".join(map(str, (0, *_BUCKET_DEPTHS)))
    buckets = (
        signatures.selectExpr("*", f"explode(array({depths})) AS depth")
        .filter("depth <= size(ranked) AND (depth > 0 OR tree = 1)")
        .selectExpr("* EXCEPT (ranked)", "xxhash64(slice(ranked, 1, depth)) AS bucket")
    )
    return (
        with_group_totals(
            buckets, "bucket", "min(at) AS since", "min_by(set_key, at) AS leader"
        )
        .filter("since < at")
        .groupBy("set_key", "tree")
        .agg(*parse_exprs("max_by(leader, depth) AS other_key"))
        .drop("tree")
        .distinct()
    )


def _select_best_neighbours(
    candidates: DataFrame, sets: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``(set_key, best)`` with each set's top candidate by exact Jaccard similarity."""
    left_members = skew_join(
        members.selectExpr("set_key", "size", "member"), candidates, "set_key"
    )
    right_members = members.selectExpr(
        "set_key AS other_key", "member", "true AS is_shared"
    )
    overlap_counts = (
        skew_join(left_members, right_members, "other_key", "member", how="left")
        .groupBy("set_key", "size", "other_key")
        .agg(*parse_exprs("count(is_shared) AS shared"))
    )
    other_sets = sets.selectExpr(
        "set_key AS other_key", "size AS other_size", "earliest.id"
    )
    return (
        skew_join(overlap_counts, other_sets, "other_key")
        .groupBy("set_key")
        .agg(
            *parse_exprs(
                "max(struct(shared / (size + other_size - shared) AS similarity, id)) AS best"
            )
        )
    )


def find_nearest_earlier(
    items: DataFrame, memberships: DataFrame, num_trees: int = 24
) -> DataFrame:
    """Find each set's approximate nearest neighbour among sets with a strictly earlier ``at``.

    Returns ``(id, match_id, similarity)``. ``items`` has each ``id`` and its ``at``. ``memberships``
    has distinct ``(id, member)`` rows, where ``member`` is a 64-bit hash. The probability of a
    near-optimal match increases with ``num_trees``, and the cost is linear in the number of sets.

    Both the search and the similarity use every member, without collecting a whole set in one
    task. Identical sets are deduplicated before the search.
    """
    memberships = materialize(memberships)
    keyed_items = materialize(
        memberships.groupBy("id")
        .agg(*parse_exprs("bit_xor(xxhash64(member)) AS set_key", "count(*) AS size"))
        .join(items, "id")
    )
    sets = keyed_items.groupBy("set_key", "size").agg(
        *parse_exprs("min(struct(at, id)) AS earliest")
    )
    earliest_items = sets.select("set_key", "size", "earliest.*")
    members = materialize(skew_join(memberships, earliest_items, "id"))
    best_neighbours = _select_best_neighbours(
        _find_earlier_neighbours(members, num_trees), sets, members
    )
    matches = sets.drop("size").join(best_neighbours, "set_key", "left")
    return (
        skew_join(keyed_items, matches, "set_key")
        .selectExpr(
            "id",
            "IF(earliest.at < at, earliest.id, best.id) AS match_id",
            "IF(earliest.at < at, 1D, best.similarity) AS similarity",
        )
        .filter("match_id IS NOT NULL")
    )
