"""Entity resolution for film codes that are linked by shared or changed titles."""

import math
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from reeltally.operators.skew import skew_aware_join
from reeltally.session import register_pickle_by_value
from reeltally.sources.scratch import checkpoint, materialize

register_pickle_by_value(__name__)

LINKS_PER_TASK = 200_000


def resolve_film_identities(
    item_titles: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``item_id`` with its group's smallest code and distinct code and title counts.

    ``item_titles`` must contain ``item_id`` and ``title``. Each code is linked only to the smallest code
    (the hub) of each of its titles, so a title with n codes produces O(n) edges instead of O(n^2).
    """
    pairs = materialize(item_titles.select("item_id", "title").dropna().distinct())
    hubs = pairs.groupBy("title").agg(
        F.min("item_id").alias("hub"), F.count("*").alias("codes")
    )
    shared_titles = skew_aware_join(pairs, hubs.filter("codes > 1"), ["title"])
    edges = checkpoint(
        shared_titles.filter("item_id <> hub").selectExpr("item_id AS a", "hub AS b")
    )

    # Count a shared title only at its hub: each edge subtracts one from the non-hub code's title count.
    count_deltas = pairs.selectExpr("item_id", "1 AS titles").union(
        edges.selectExpr("a", "-1")
    )
    title_counts = count_deltas.groupBy("item_id").agg(F.sum("titles").alias("titles"))
    roots = connected_components(edges, edges_per_task)
    members = checkpoint(
        _replace_with_roots(
            title_counts.withColumn("group", col("item_id")), "group", roots
        )
    )
    groups = members.groupBy("group").agg(
        F.min("item_id").alias("group_id"),
        F.count("*").alias("codes"),
        F.sum("titles").alias("titles"),
    )
    return skew_aware_join(members.drop("titles"), groups, ["group"]).drop("group")


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to the ``root`` of its connected component.

    Edges are partitioned evenly, regardless of node degree. Each task runs union-find on its partition,
    each node is replaced with its local root, and the process repeats on the contracted graph. Roots are
    chosen by pseudorandom priority, which removes at least a quarter of the nodes per iteration on
    average, so even a long chain needs only O(log n) iterations.

    A root mapping has one row per node, so it is joined with a sort-merge hint. Otherwise Spark would
    estimate its size from the compressed file and collect many times that size on the driver to broadcast it.
    """
    root_mappings = []
    for iteration in count():
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        local_roots = edges.repartition(num_partitions).mapInArrow(
            partial(_find_local_roots, seed=iteration),
            "node STRING, root STRING, lot BINARY",
        )
        root_mapping = materialize(
            local_roots.groupBy("node").agg(min_by("root", "lot").alias("root"))
        )
        root_mappings.append(root_mapping)
        if num_partitions == 1:
            break
        lookup = root_mapping.hint("merge")
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", lookup), "b", lookup
        ).filter(col("a") != col("b"))
        edges = materialize(
            contracted.select(least("a", "b"), greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )

    roots = root_mappings.pop()
    for root_mapping in reversed(root_mappings):
        roots = materialize(
            _replace_with_roots(root_mapping, "root", roots.hint("merge"))
        )
    return roots


def _replace_with_roots(
    df: DataFrame, column: str, root_mapping: DataFrame
) -> DataFrame:
    """Replace each value in ``column`` with its root, leaving unmapped values unchanged."""
    lookup = root_mapping.select(col("node").alias(column), col("root").alias("_root"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_root", column))
        .select(df.columns)
    )


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges. The node with the lowest seeded hash (``lot``) becomes the root."""
    parent: dict[str, str] = {}

    def hash_node(node: str) -> bytes:
        return blake2b(f"{seed}:{node}".encode(), digest_size=16).digest()

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            new_root, child = sorted((find_root(a), find_root(b)), key=hash_node)
            parent[child] = new_root
    if parent:
        roots = [find_root(node) for node in parent]
        yield pa.record_batch(
            {
                "node": list(parent),
                "root": roots,
                "lot": [hash_node(root) for root in roots],
            }
        )
