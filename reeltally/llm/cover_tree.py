"""Exact maximum inner product search between two blocks of integer vectors, using a dual cover-tree traversal.

The pruning bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64
NO_SCORE = np.iinfo(np.int64).min

# The covering radius shrinks by at least this factor from a node to its children.
_SCALE_BASE = 1.3
# Below this average child size, traversal overhead outweighs the savings from pruning.
_MIN_MEAN_CHILD_SIZE = 8
_MAX_SCORES_PER_BATCH = 1 << 20
# Relative to the maximum possible score, and well above any rounding error in a bound.
_BOUND_TOLERANCE = 1e-6


class Node(NamedTuple):
    """A cover tree node: a ball centred on one of its points. ``members`` holds row indices in ascending order."""

    centre: np.ndarray
    centre_norm: float
    radius: float
    max_norm: float
    members: np.ndarray
    children: list["Node"]

    def best_possible(self, other: "Node") -> float:
        """Return an upper bound on the inner product between any point in this node and any point in ``other``."""
        radius_term = (
            self.radius * other.centre_norm
            + other.radius * self.centre_norm
            + self.radius * other.radius
        )
        norm_bound = self.max_norm * other.max_norm
        return (
            min(self.centre @ other.centre + radius_term, norm_bound)
            + _BOUND_TOLERANCE * norm_bound
        )


def build_cover_tree(vectors: np.ndarray, leaf_size: int = LEAF_SIZE) -> Node:
    """Build a cover tree top-down.

    A node's children form an epsilon-net of its points at the next smaller scale: their centres are further apart
    than that scale, every point is within that scale of its nearest centre, and the first centre is the parent's.
    """
    points = vectors.astype(np.float64)
    norms = np.linalg.norm(points, axis=1)

    def build_node(members: np.ndarray, centre: int) -> Node:
        deltas = points[members] - points[centre]
        sq_dists = np.einsum("ij,ij->i", deltas, deltas)
        children = []
        if len(members) > leaf_size and (
            split := _select_child_centres(deltas, sq_dists)
        ):
            new_centres, labels = split
            children = [
                build_node(members[labels == i], row)
                for i, row in enumerate([centre, *members[new_centres]])
            ]
        return Node(
            points[centre],
            norms[centre],
            np.sqrt(sq_dists.max()),
            norms[members].max(),
            members,
            children,
        )

    return build_node(np.arange(len(points)), 0)


def _select_child_centres(
    deltas: np.ndarray, sq_dists: np.ndarray
) -> tuple[list[int], np.ndarray] | None:
    """Select additional centres by farthest-first traversal and label each point with its nearest centre.

    Label 0 is the parent's centre, at the origin. Return None if all points coincide, or if they are so uniformly
    far apart that the children would be too small.
    """
    scale_squared = sq_dists.max() / _SCALE_BASE**2
    centres = []
    labels = np.zeros(len(deltas), np.int64)
    min_sq_dists = sq_dists.copy()
    while min_sq_dists[farthest := min_sq_dists.argmax()] > scale_squared:
        if len(centres) >= max(1, len(deltas) // _MIN_MEAN_CHILD_SIZE):
            return None
        centres.append(farthest)
        new_sq_dists = sq_dists - 2 * (deltas @ deltas[farthest]) + sq_dists[farthest]
        labels[new_sq_dists < min_sq_dists] = len(centres)
        np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
    return (centres, labels) if centres else None


class DualTreeSearch:
    """Finds the top ``k`` ``scores`` and ``ids`` per query, by descending score with ties broken by smaller id.

    ``candidate_ids`` must be sorted in ascending order. Candidates with the same id as the query are excluded, and
    unfilled slots hold ``NO_SCORE``. ``scored`` counts the pairs that were not pruned.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        candidate_ids: np.ndarray,
        candidates: np.ndarray,
        k: int,
        leaf_size: int = LEAF_SIZE,
    ):
        query_tree = build_cover_tree(queries, leaf_size)
        candidate_tree = build_cover_tree(candidates, leaf_size)
        score_bound = query_tree.max_norm * candidate_tree.max_norm
        if score_bound >= 2.0**63 * (1 - _BOUND_TOLERANCE):
            raise OverflowError(
                "Inner products of these vectors may not fit in 64 bits"
            )
        # Prefer float64: multiplication is much faster and still exact for integers in this range.
        exact_dtype = np.float64 if score_bound < 2.0**52 else np.int64
        self._query_ids = query_ids
        self._queries = queries.astype(exact_dtype)
        self._candidate_ids = candidate_ids
        self._candidates = candidates.astype(exact_dtype)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scored = 0
        self._visit(query_tree, candidate_tree)

    def _visit(self, query_node: Node, candidate_node: Node) -> None:
        # Do not prune on a tie: the candidate node may contain a smaller id.
        if (
            query_node.best_possible(candidate_node)
            < self.scores[query_node.members, -1].min()
        ):
            return
        if query_node.children and (
            not candidate_node.children
            or _SCALE_BASE * query_node.radius >= candidate_node.radius
        ):
            for child in query_node.children:
                self._visit(child, candidate_node)
        elif candidate_node.children:
            for child in sorted(
                candidate_node.children,
                key=lambda node: -(query_node.centre @ node.centre),
            ):
                self._visit(query_node, child)
        else:
            batch_size = max(1, _MAX_SCORES_PER_BATCH // len(query_node.members))
            for start in range(0, len(candidate_node.members), batch_size):
                self._score(
                    query_node.members,
                    candidate_node.members[start : start + batch_size],
                )

    def _score(self, query_rows: np.ndarray, candidate_rows: np.ndarray) -> None:
        products = (
            self._queries[query_rows] @ self._candidates[candidate_rows].T
        ).astype(np.int64)
        candidate_ids = self._candidate_ids[candidate_rows]
        products[self._query_ids[query_rows, None] == candidate_ids] = NO_SCORE
        self.scored += products.size

        can_improve = products.max(axis=1) >= self.scores[query_rows, -1]
        query_rows = query_rows[can_improve]
        products = products[can_improve]
        row_idx = np.arange(len(query_rows))
        k = self.scores.shape[1]
        scores = [self.scores[query_rows]]
        ids = [self.ids[query_rows]]
        for _ in range(min(k, len(candidate_rows))):
            best_idx = products.argmax(axis=1)
            scores.append(products[row_idx, best_idx])
            ids.append(candidate_ids[best_idx])
            products[row_idx, best_idx] = NO_SCORE
        scores = np.column_stack(scores)
        ids = np.column_stack(ids)
        top_k_idx = row_idx[:, None], np.lexsort((ids, ~scores))[:, :k]
        self.scores[query_rows], self.ids[query_rows] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )
