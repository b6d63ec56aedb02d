"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in at least one of ``m`` segments.
Each distinct fingerprint is therefore indexed in one hash table per segment. The tables are probed with the small
Hamming ball around each segment value, and the resulting candidates are verified on all 64 bits.

Fingerprints are deduplicated before the search. Oversized buckets are split into blocks, and each task reduces its
verified edges to a spanning forest, so the full set of pairs within a group is never shuffled.

Tables that grow with the corpus use sort-merge joins. Otherwise Spark would estimate their size from the compressed
files, miss that each fingerprint expands to dozens of probes, and collect them on the driver for a
broadcast join.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reeltally.llm.columns import document_key, with_document_key, text_or_empty
from reeltally.operators.identity import connected_components
from reeltally.operators.ranking import top_k_per_group
from reeltally.operators.skew import skew_aware_join
from reeltally.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

_FINGERPRINT_BITS = 64
_SHINGLES_PER_BATCH = 1 << 16
_MAX_BROADCAST_KEYS = 200_000


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z are lowercased. Every occurrence of a shingle counts. Text with fewer
    than ``shingle_words`` words forms a single shingle. Text that is null or has no words has fingerprint zero.
    """

    @arrow_udf("BIGINT")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        unsigned_fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(np.array(unsigned_fingerprints, np.uint64).view(np.int64))

    return simhash_udf(text.cast("binary"))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the connected component) per row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows are preserved. Rows with a null id are grouped
    too, but ``component_id`` is null only if the group has no other id.
    """
    fingerprints_df = documents_df.select(
        "doc_id", simhash(text_or_empty(), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints_df), max_distance)


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Exactly one row per group is kept, even if ids are null or duplicated. Null ids sort last, and ties are broken by
    a hash of the text and then of the row. Only the keys of duplicate rows are joined back to the documents.
    """
    sort_key = struct(isnull("doc_id").alias("unnamed"), document_key())
    groups_df = find_near_duplicate_groups(
        documents_df.select(sort_key.alias("doc_id"), "text"),
        shingle_words,
        max_distance,
    )
    key_counts_df = (
        groups_df.selectExpr("doc_id.key", "doc_id = component_id AS stays")
        .groupBy("key", "stays")
        .count()
    )
    duplicate_keys_df = materialize(
        key_counts_df.filter("NOT stays OR count > 1").drop("count")
    )

    keyed_df = with_document_key(documents_df)
    tied_keys_df = duplicate_keys_df.filter("stays")
    unique_df = keyed_df.join(
        _hint_merge_join_if_large(duplicate_keys_df), "key", "left_anti"
    ).select("document.*")
    if tied_keys_df.isEmpty():
        return unique_df
    tied_df = keyed_df.join(_hint_merge_join_if_large(tied_keys_df), "key", "left_semi")
    tied_df = tied_df.withColumn("row_hash", xxhash64(to_json("document")))
    return unique_df.union(
        top_k_per_group(tied_df, ["key"], ["row_hash"], 1).select("document.*")
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    num_segments: int | None = None,
    block_size: int = 256,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    ``num_segments`` and ``block_size`` affect performance but not the result. The default is the smallest number
    of segments that keeps the Hamming ball radius at most one.
    """
    num_segments = num_segments or max_distance // 2 + 1
    if not (
        0 <= max_distance < _FINGERPRINT_BITS and 1 <= num_segments <= _FINGERPRINT_BITS
    ):
        raise ValueError(
            f"Cannot search {max_distance} bits with {num_segments} segments"
        )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    neighbours_df = _find_neighbours(
        distinct_df, max_distance, num_segments, block_size
    )
    forest_df = neighbours_df.mapInArrow(
        _reduce_to_spanning_forest, "a BIGINT, b BIGINT"
    ).distinct()
    roots_df = connected_components(
        materialize(forest_df.selectExpr("string(a) AS a", "string(b) AS b"))
    )

    roots_df = roots_df.selectExpr(
        "bigint(node) AS fingerprint", "bigint(root) AS root"
    ).hint("merge")
    with_root_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids_df = with_root_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components_df = skew_aware_join(
        with_root_df.hint("merge"), component_ids_df, ["root"]
    )
    return fingerprints_df.join(components_df.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _hint_merge_join_if_large(keys_df: DataFrame) -> DataFrame:
    """Force a sort-merge join for a large materialized key set.

    A small key set may still be broadcast, which avoids shuffling the document text.
    """
    return keys_df.hint("merge") if keys_df.count() > _MAX_BROADCAST_KEYS else keys_df


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingle_count = len(words) - shingle_size + 1
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, shingle_count, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[offset : offset + _SHINGLES_PER_BATCH]
            for offset in range(start, start + shingle_size)
        )
        hashes = np.fromiter(
            map(
                xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
            ),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little"
    )


def _find_neighbours(
    distinct_df: DataFrame, max_distance: int, num_segments: int, block_size: int
) -> DataFrame:
    """Return rows of a ``fingerprint`` and a subset of its verified ``neighbours``. Every edge appears at least once."""
    bit_ranges = [
        range(*bounds)
        for bounds in pairwise(
            _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    segment_masks = array(*(_bit_mask(bits) for bits in bit_ranges))
    flip_masks = array(
        *(
            _hamming_ball_masks(bits, max_distance // num_segments)
            for bits in bit_ranges
        )
    )
    segments_df = distinct_df.select(
        "fingerprint", posexplode(segment_masks).alias("segment", "mask")
    ).selectExpr("fingerprint", "segment", "fingerprint & mask AS value")

    bucket_keys = ["segment", "value"]
    large_buckets_df = (
        segments_df.groupBy(*bucket_keys)
        .agg(ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    index_df = (
        skew_aware_join(segments_df, large_buckets_df, bucket_keys, "left")
        .groupBy(*bucket_keys, pmod(xxhash64("fingerprint"), "blocks").alias("block"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    # Edges are undirected, so it is enough to probe from the larger segment value to the smaller.
    probes_df = (
        segments_df.withColumn("flips", explode(flip_masks[col("segment")]))
        .filter("(value ^ flips) <= value")
        .selectExpr("fingerprint", "segment", "value ^ flips AS value")
        .hint("merge")
    )
    neighbours_expr = f"filter(members, other -> bit_count(other ^ fingerprint) BETWEEN 1 AND {max_distance}) AS neighbours"
    return (
        skew_aware_join(probes_df, index_df, bucket_keys)
        .selectExpr("fingerprint", neighbours_expr)
        .filter("size(neighbours) > 0")
    )


def _hamming_ball_masks(bits: range, radius: int) -> Column:
    """Return all XOR masks that flip at most ``radius`` of the given bits."""
    return array(
        *(
            _bit_mask(flipped_bits)
            for count in range(radius + 1)
            for flipped_bits in combinations(bits, count)
        )
    )


def _bit_mask(bits: range | tuple[int, ...]) -> Column:
    unsigned_mask = sum(1 << bit for bit in bits)
    return lit(int(np.uint64(unsigned_mask).view(np.int64))).cast("bigint")


def _reduce_to_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to at most one edge per fingerprint while preserving its connected components."""
    for batch in batches:
        sources = batch["fingerprint"].take(pc.list_parent_indices(batch["neighbours"]))
        endpoints = np.stack(
            [sources.to_numpy(), batch["neighbours"].flatten().to_numpy()]
        )
        nodes, edges = np.unique(endpoints, return_inverse=True)
        roots = _find_component_roots(len(nodes), *edges.reshape(2, -1))
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorised union-find with path compression."""
    parents = np.arange(node_count)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents
