"""Cover trees over unit vectors, with a dual-tree traversal for cosine similarity joins.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). On unit vectors a
cosine of at least *t* is a distance of at most sqrt(2 - 2 *t*), so the triangle inequality applies.
"""

import math
from collections.abc import Iterator

import numpy as np

from jobtrail.llm.batches import expand_ranges, lengths_to_offsets

# Rounding tolerance for distance bounds. It is not applied when comparing individual vectors.
TOLERANCE = 1e-6

_CENTRES_PER_BATCH = 128
_PAIRS_PER_BATCH = 1 << 15
_MATMUL_PAIR_THRESHOLD = 256
_SMALL_NODE_POINTS = 8


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def chord_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _build_greedy_net(
    points: np.ndarray, sq_norms: np.ndarray, sq_radius: float
) -> np.ndarray:
    """Return each point's centre, greedily selecting uncovered points as new centres."""
    assignments = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        batch = uncovered[:_CENTRES_PER_BATCH]
        sq_dists = (
            sq_norms[batch, None]
            + sq_norms[uncovered]
            - 2 * points[batch] @ points[uncovered].T
        )
        covers = sq_dists < sq_radius
        np.fill_diagonal(covers, True)
        is_centre = np.ones(len(batch), bool)
        for row in np.flatnonzero(covers[:, : len(batch)].sum(axis=1) > 1):
            if is_centre[row]:
                is_centre[row + 1 :] &= ~covers[row, row + 1 : len(batch)]
        covered = covers[is_centre].any(axis=0)
        assignments[uncovered[covered]] = batch[is_centre][
            covers[is_centre][:, covered].argmax(axis=0)
        ]
        uncovered = uncovered[~covered]
    return assignments


class CoverTree:
    """An array-backed cover tree with node 0 as its root.

    Node *n* covers the points ``order[start[n]:stop[n]]``. The first is its centre, and all lie
    within ``radius[n]`` of it. Its children cover them with the next lower power of two as their
    radius, their centres are at least that far apart, and the first child inherits the parent's
    centre. A single-point node is its own only child.
    """

    def __init__(
        self, points: np.ndarray, layout: tuple[np.ndarray, ...] | None = None
    ):
        """Build the tree, or restore it from a precomputed ``layout``."""
        self.points, self.layout = points, layout or self._build(points)
        self.order, self.start, self.stop, self.radius, self._children = self.layout
        self.centre, self.fan_out = (
            self.order[self.start],
            np.diff(self._children).ravel(),
        )
        self.size = self.stop - self.start

    @staticmethod
    def _build(points: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        children = []
        for node, (start, stop) in enumerate(spans):
            if stop - start == 1:
                radii.append(0.0)
                children.append((node, node + 1))
                continue
            members = order[start:stop]
            # Use coordinates relative to the centre to preserve precision in tight clusters.
            offsets = points[members] - points[members[0]]
            sq_norms = np.einsum("ij,ij->i", offsets, offsets)
            sq_radius = sq_norms.max()
            child_sq_radius = (
                4.0 ** ((math.frexp(sq_radius)[1] - 1) // 2) if sq_radius else 0.0
            )
            assignments = _build_greedy_net(offsets, sq_norms, child_sq_radius)
            members[:] = members[np.argsort(assignments, kind="stable")]
            boundaries = (
                start
                + lengths_to_offsets(np.unique(assignments, return_counts=True)[1])
            ).tolist()
            radii.append(math.sqrt(sq_radius))
            children.append((len(spans), len(spans) + len(boundaries) - 1))
            spans.extend(zip(boundaries, boundaries[1:]))
        return order, *np.array(spans).T, np.array(radii), np.array(children)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of all the given nodes."""
        return expand_ranges(*self._children[nodes].T)[1]

    def frontier(self, nodes: np.ndarray, max_distance: float) -> np.ndarray:
        """Return the nodes' children, expanding small ones whose radius exceeds ``max_distance``.

        Such nodes are rarely pruned, and pruning one would save only a few comparisons.
        """
        nodes = self.children(nodes)
        while True:
            to_expand = (self.radius[nodes] > max_distance) & (
                self.size[nodes] <= _SMALL_NODE_POINTS
            )
            if not to_expand.any():
                return nodes
            nodes = np.concatenate([nodes[~to_expand], self.children(nodes[to_expand])])

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(index into nodes, point index)`` for every point that each node covers."""
        node_indices, positions = expand_ranges(self.start[nodes], self.stop[nodes])
        return node_indices, self.order[positions]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each node, sum the values of the points it covers."""
        prefix_sums = lengths_to_offsets(values[self.order])
        return prefix_sums[self.stop] - prefix_sums[self.start]

    def handed_down(self, values: np.ndarray) -> np.ndarray:
        """For each point, sum the values of the nodes that cover it."""
        nodes = np.flatnonzero(values)
        sums = np.zeros(len(self.order), np.int64)
        node_indices, point_indices = self.members(nodes)
        np.add.at(sums, point_indices, values[nodes[node_indices]])
        return sums


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs covering each point pair with cosine >= ``threshold`` exactly once.

    A node pair is pruned if its covering radii show that no points can match, and is emitted
    without expansion if they show that all points match. Only the remaining pairs are expanded,
    so a tight cluster costs about one step regardless of how many point pairs it contains.
    """
    max_distance = chord_distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [iter([(root, root, left.points[:1] @ right.points[0])])]
    while stack:
        if (pairs := next(stack[-1], None)) is None:
            stack.pop()
            continue
        left_nodes, right_nodes, cosines = pairs
        if left is right:
            cosines[left.centre[left_nodes] == right.centre[right_nodes]] = 1
        radii = left.radius[left_nodes] + right.radius[right_nodes]
        distances = chord_distance(cosines)
        all_match = np.where(
            radii == 0,
            cosines >= threshold,
            distances + radii + TOLERANCE <= max_distance,
        )
        if all_match.any():
            yield left_nodes[all_match], right_nodes[all_match]
        to_expand = (
            ~all_match & (radii > 0) & (distances <= radii + max_distance + TOLERANCE)
        )
        stack.append(
            _expand_node_pairs(
                left, right, left_nodes[to_expand], right_nodes[to_expand], max_distance
            )
        )


def _expand_node_pairs(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Expand node pairs into batches of child pairs, with the cosine similarity of their centres.

    Pairs with high fan-out use a matrix product and are pruned immediately. The remaining pairs
    are batched together.
    """
    use_matmul = (
        left.fan_out[left_nodes] * right.fan_out[right_nodes] > _MATMUL_PAIR_THRESHOLD
    )
    for left_ids, right_ids in zip(
        left_nodes[use_matmul, None], right_nodes[use_matmul, None]
    ):
        left_frontier = left.frontier(left_ids, max_distance)
        right_frontier = right.frontier(right_ids, max_distance)
        left_balls = left.points[left.centre[left_frontier]], left.radius[left_frontier]
        padded_balls = (
            right.points[right.centre[right_frontier]],
            right.radius[right_frontier] + max_distance + TOLERANCE,
        )
        for rows, columns, cosines in find_intersecting_balls(
            *left_balls, *padded_balls
        ):
            yield left_frontier[rows], right_frontier[columns], cosines
    small_pairs = np.flatnonzero(~use_matmul)
    for start in range(0, len(small_pairs), _PAIRS_PER_BATCH // _MATMUL_PAIR_THRESHOLD):
        batch = small_pairs[start : start + _PAIRS_PER_BATCH // _MATMUL_PAIR_THRESHOLD]
        left_ids = left.children(left_nodes[batch])
        right_ids = right_nodes[batch].repeat(left.fan_out[left_nodes[batch]])
        left_ids = left_ids.repeat(right.fan_out[right_ids])
        right_ids = right.children(right_ids)
        centres = (
            left.points[left.centre[left_ids]],
            right.points[right.centre[right_ids]],
        )
        yield left_ids, right_ids, np.einsum("ij,ij->i", *centres)


def find_intersecting_balls(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(ball, other ball, cosine)`` batches of all intersecting pairs, with few false positives.

    Balls around unit vectors intersect if cosine + (r + s)^2 / 2 - 1 >= 0. Encoding the radii as
    three extra coordinates makes this one dot product, computed in single precision with a margin
    for worst-case rounding error. Double-precision cosines are computed only for balls that pass.
    """
    error_bound = 8 * (centres.shape[1] + 8) * np.finfo(np.float32).eps
    lhs = [centres, radii, radii**2 / 2 - 1, np.ones_like(radii)]
    rhs = [other_centres.T, other_radii, np.ones_like(other_radii), other_radii**2 / 2]
    lhs = np.column_stack(lhs).astype(np.float32)
    rhs = np.vstack(rhs).astype(np.float32)
    for start in range(0, len(lhs), _CENTRES_PER_BATCH):
        is_candidate = lhs[start : start + _CENTRES_PER_BATCH] @ rhs >= -error_bound
        if len(rows := np.flatnonzero(is_candidate.any(axis=1))):
            row_indices, columns = np.nonzero(is_candidate[rows])
            cosines = centres[start + rows] @ other_centres.T
            yield start + rows[row_indices], columns, cosines[row_indices, columns]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps each element to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
