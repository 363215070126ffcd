"""Exact cosine similarity search for near-duplicate embeddings within each label.

Vectors are deduplicated first. Spark then builds the top levels of each label's tree: oversized
cells are split around sampled centres, and cell pairs are pruned by their covering radii. Each
leaf cell gets a cover tree, and each remaining pair (a tile) is searched by dual-tree traversal.

Pruning is effective on clustered vectors. No exact method can prune uniformly distributed,
high-dimensional vectors, so the work per label becomes quadratic, though task size stays bounded.
"""

import pickle
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from jobtrail.functions.sql import with_columns_computed_once, parse_exprs
from jobtrail.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_node_pairs,
    normalize_rows,
    union_sets,
)
from jobtrail.operators.graphs import connected_components
from jobtrail.operators.joins import skew_join
from jobtrail.sources.workspace import materialize

COSINE_THRESHOLD = 0.93
CELL_ROWS = 2048

_MAX_CHILDREN = 64


def vector_components(
    vectors: DataFrame, threshold: float = COSINE_THRESHOLD, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id)`` for each ``(vec_id, embedding, label)`` row.

    Two vectors are linked if they share a label and their cosine similarity, in double precision,
    is at least ``threshold``. ``n_links`` is a vector's link count, and ``component_id`` is the
    smallest id in its connected component. Links are counted per tree node rather than enumerated,
    so large duplicate groups stay cheap. No task holds more than ``2 * cell_rows`` vectors.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite element. Vectors of different dimensions are never linked. Duplicate rows
    produce one output row, rows with a null id are dropped, and other columns are ignored.
    """
    members, representatives = _deduplicate_vectors(vectors)

    def summarize(tile: pa.Table) -> pa.Table:
        return _summarize_tile(threshold, tile)

    tiles = _build_tiles(representatives, threshold, cell_rows)
    tile_links = materialize(
        tiles.applyInArrow(summarize, "original long, links long, anchor long")
    )
    components = connected_components(
        tile_links.selectExpr("original AS node", "anchor AS other")
    )
    summaries = (
        representatives.selectExpr("direction", "vec_id AS original", "copies")
        .join(
            tile_links.groupBy("original").agg(*parse_exprs("sum(links) AS links")),
            "original",
            "left",
        )
        .join(components.toDF("original", "component"), "original", "left")
    )
    return skew_join(members, summaries, "direction", how="left").selectExpr(
        "vec_id",
        "nvl(copies - 1, 0) + nvl(links, 0) AS n_links",
        "coalesce(component, original, vec_id) AS component_id",
    )


def similar_vector_pairs(
    vectors: DataFrame, threshold: float = COSINE_THRESHOLD, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return ``(vec_id, other_id, cosine)`` for linked vectors, with the larger id first.

    Exact duplicates are represented by the vector with the smallest id, and the rest are paired
    only with that representative. Invalid and duplicate rows are handled as in
    :func:`vector_components`.
    """
    members, representatives = _deduplicate_vectors(vectors)
    representative_ids = representatives.selectExpr("direction", "vec_id AS other_id")
    duplicates = skew_join(members, representative_ids, "direction").filter(
        "vec_id != other_id"
    )

    def find_pairs(tile: pa.Table) -> pa.Table:
        return _find_tile_pairs(threshold, tile)

    tiles = _build_tiles(representatives, threshold, cell_rows)
    pairs = tiles.applyInArrow(find_pairs, "vec_id long, other_id long, cosine double")
    return pairs.union(duplicates.selectExpr("vec_id", "other_id", "1D"))


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all ``(vec_id, direction)`` rows and one valid representative per direction.

    Each representative's ``copies`` column counts the vectors that share its direction.
    """
    rows = vectors.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id)", "embedding", "label"
    )
    max_abs = "array_max(transform(embedding, x -> nvl(abs(double(x)), double('inf'))))"
    is_valid = "label IS NOT NULL AND peak > 0 AND peak < double('inf')"
    rows = with_columns_computed_once(rows.dropDuplicates(["vec_id"]), peak=max_abs)
    rows = with_columns_computed_once(
        rows, scaled=f"IF({is_valid}, transform(embedding, x -> x / peak), NULL)"
    )
    members = materialize(
        rows.selectExpr(
            "vec_id",
            "embedding",
            f"IF({is_valid}, to_json(struct(label, size(embedding) AS size)), NULL) AS cell",
            "struct(xxhash64(cell, scaled) AS high, xxhash64(scaled, cell) AS low) AS direction",
        )
    )
    representatives = (
        members.filter("cell IS NOT NULL")
        .groupBy("direction")
        .agg(
            *parse_exprs(
                "min(struct(vec_id, embedding, cell)) AS first", "count(*) AS copies"
            )
        )
        .select("direction", "first.*", "copies")
    )
    return members.select("vec_id", "direction"), materialize(representatives)


def _build_tiles(
    representatives: DataFrame, threshold: float, cell_rows: int
) -> GroupedData:
    """Build a cover tree per leaf cell and group the trees by candidate cell pair."""
    if not -1 <= threshold <= 1 or cell_rows < 1:
        raise ValueError("the threshold must be a cosine and cell_rows positive")
    points = representatives.drop("direction")
    leaf_dfs = []
    cells = points.selectExpr(
        "cell", "NULL::array<double> AS centre", "2D AS radius"
    ).distinct()
    pairs = cells.selectExpr("cell AS one", "cell AS other")
    while True:
        oversized = points.groupBy("cell").count().filter(f"count > {cell_rows:d}")
        if oversized.isEmpty():
            break
        leaf_dfs.append(skew_join(points, oversized, "cell", how="left_anti"))
        reassigned = materialize(
            _split_cells(skew_join(points, oversized, "cell"), cell_rows)
        )
        cells = materialize(
            reassigned.groupBy("cell", "parent")
            .agg(
                *parse_exprs("first(centre, true) AS centre", "max(distance) AS radius")
            )
            .unionByName(
                cells.join(oversized, "cell", "left_anti").selectExpr(
                    "*", "cell AS parent"
                )
            )
        )
        pairs = materialize(_expand_cell_pairs(pairs, cells, threshold))
        points = reassigned.select(points.columns)
        cells = cells.drop("parent")
    tile_cells = pairs.selectExpr(
        "*", "explode(array_distinct(array(one, other))) AS cell"
    )
    leaf_cells = reduce(DataFrame.union, leaf_dfs, points).groupBy("cell")
    trees = leaf_cells.applyInArrow(_build_cell_tree, "cell string, tree binary")
    return skew_join(trees, tile_cells, "cell").groupBy("one", "other")


def _split_cells(points: DataFrame, cell_rows: int) -> DataFrame:
    """Split cells by assigning each point to the nearest centre sampled from its cell.

    Each cell is salted into buckets of about ``cell_rows`` points, and its centres are replicated
    to every bucket.
    """
    num_buckets = f"ceil(count / {cell_rows:d})"
    row_hash = "xxhash64(cell, vec_id)"
    slot = f"pmod({row_hash}, least(2 * {num_buckets}, {_MAX_CHILDREN})) AS slot"
    centres = (
        points.groupBy(*parse_exprs("cell", "count", slot))
        .agg(*parse_exprs(f"min_by(embedding, {row_hash}) AS embedding"))
        .selectExpr(
            "cell AS parent",
            "slot",
            "embedding",
            f"explode(sequence(1, {num_buckets})) AS hand",
        )
    )
    salted = points.selectExpr(
        "*", f"pmod({row_hash}, {num_buckets}) + 1 AS hand"
    ).drop("count")
    point_schema = points.drop("count").schema.toNullable().toDDL()
    return (
        salted.groupBy("cell", "hand")
        .cogroup(centres.groupBy("parent", "hand"))
        .applyInArrow(
            _assign_nearest_centres,
            f"{point_schema}, parent string, distance double, centre array<double>",
        )
    )


def _expand_cell_pairs(
    pairs: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Expand cell pairs into child pairs, pruning those too far apart to contain a link."""
    for side in ("one", "other"):
        children = cells.selectExpr(
            f"parent AS {side}", "struct(cell, centre, radius) AS child"
        )
        pairs = (
            skew_join(pairs, children, side).drop(side).withColumnRenamed("child", side)
        )
    squared_diffs = "zip_with(one.centre, other.centre, (x, y) -> (x - y) * (x - y))"
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square))"
    in_range = f"{distance} <= one.radius + other.radius + {chord_distance(threshold) + TOLERANCE}D"
    return (
        pairs.filter(f"one.cell = other.cell OR {in_range}")
        .selectExpr(
            "least(one.cell, other.cell) AS one",
            "greatest(one.cell, other.cell) AS other",
        )
        .distinct()
    )


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _assign_nearest_centres(points: pa.Table, centres: pa.Table) -> pa.Table:
    centres, parent = centres.sort_by("slot"), centres["parent"][0].as_py()
    unit_centres = normalize_rows(_embedding_matrix(centres))
    unit_points = (
        normalize_rows(_embedding_matrix(points)) if len(points) else unit_centres[:0]
    )
    # Use one centre as the origin for numerical stability, so even very tight cells still split.
    shifted = unit_centres - unit_centres[0]
    nearest = (
        (shifted * shifted).sum(axis=1)
        - 2 * (unit_points - unit_centres[0]) @ shifted.T
    ).argmin(axis=1)
    child_names = pa.array([f"{parent}/{slot}" for slot in centres["slot"].to_pylist()])
    # Store the centre on only one row per child cell.
    null_mask = np.ones(len(points), bool)
    null_mask[np.unique(nearest, return_index=True)[1]] = False
    return pa.table(
        {
            **{name: points[name] for name in ("vec_id", "embedding", "copies")},
            "cell": child_names.take(nearest),
            "parent": points["cell"],
            "distance": np.linalg.norm(unit_points - unit_centres[nearest], axis=1),
            "centre": pa.array(list(unit_centres)).take(
                pa.array(nearest, mask=null_mask)
            ),
        }
    )


class _Cell(NamedTuple):
    ids: np.ndarray
    copies: np.ndarray
    tree: CoverTree


def _build_cell_tree(rows: pa.Table) -> pa.Table:
    """Serialize a cell and its cover tree into one row, so all its tiles reuse the same tree."""
    rows = rows.sort_by("vec_id")
    vectors = _embedding_matrix(rows)
    layout = CoverTree(normalize_rows(vectors)).layout
    cell_data = rows["vec_id"].to_numpy(), rows["copies"].to_numpy(), vectors, layout
    return pa.table({"cell": rows["cell"][:1], "tree": [pickle.dumps(cell_data)]})


def _load_tile_cells(tile: pa.Table) -> Iterator[_Cell]:
    """Deserialize the one or two cells in a tile."""
    for ids, copies, vectors, layout in map(
        pickle.loads, tile.sort_by("cell")["tree"].to_pylist()
    ):
        yield _Cell(ids, copies, CoverTree(normalize_rows(vectors), layout))


def _summarize_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return each linked vector's link count and component root within this tile."""
    ids, copies, trees = zip(*_load_tile_cells(tile))
    ids = np.concatenate(ids)
    copies = np.concatenate(copies)
    left = trees[0]
    right = trees[-1]
    right_offset = len(ids) - len(right.points)
    left_sizes = left.totals(copies)
    right_sizes = right.totals(copies[right_offset:])
    left_links = np.zeros_like(left_sizes)
    right_links = np.zeros_like(right_sizes)
    roots = np.arange(len(ids))
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        np.add.at(left_links, left_nodes, right_sizes[right_nodes])
        np.add.at(right_links, right_nodes, left_sizes[left_nodes])
        union_sets(
            roots, left.centre[left_nodes], right_offset + right.centre[right_nodes]
        )
    # Every point in a linked node links to the other node's centre, so it is in the same component
    # as its own node's centre.
    for tree, links, offset in (
        (left, left_links, 0),
        (right, right_links, right_offset),
    ):
        nodes = np.flatnonzero(links)
        node_idx, point_idx = tree.members(nodes)
        union_sets(roots, offset + point_idx, offset + tree.centre[nodes[node_idx]])

    links = left.handed_down(left_links)
    # A cell compared with itself sees each link from both ends and matches each vector to itself.
    links = (
        np.concatenate([links, right.handed_down(right_links)])
        if right_offset
        else links - copies
    )
    return pa.table({"original": ids, "links": links, "anchor": ids[roots]}).filter(
        links > 0
    )


def _find_tile_pairs(threshold: float, tile: pa.Table) -> pa.Table:
    cells = list(_load_tile_cells(tile))
    (left_ids, _, left), (right_ids, _, right) = cells[0], cells[-1]

    def iter_batches() -> Iterator[list[np.ndarray]]:
        for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
            for node in np.unique(left_nodes):
                left_idx = left.members(node[None])[1]
                right_idx = right.members(right_nodes[left_nodes == node])[1]
                ids = np.meshgrid(
                    left_ids[left_idx], right_ids[right_idx], indexing="ij"
                )
                dedup_mask = (ids[0] > ids[1]) | (left is not right)
                cosines = left.points[left_idx] @ right.points[right_idx].T
                yield [
                    np.maximum(*ids)[dedup_mask],
                    np.minimum(*ids)[dedup_mask],
                    cosines[dedup_mask],
                ]

    schema = pa.schema({"vec_id": "int64", "other_id": "int64", "cosine": "double"})
    return pa.Table.from_batches(
        (pa.record_batch(batch, schema) for batch in iter_batches()), schema
    )
