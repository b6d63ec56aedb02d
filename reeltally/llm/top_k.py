"""Exact top-k search by inner product.

Queries and candidates are hash-partitioned by ID into blocks of bounded size, so duplicate or clustered vectors
do not cause skew. Each task searches one query block against one candidate block with cover trees, and returns
``k`` rows per query. These are reduced to the global top ``k`` before and after a final shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, transform, when

from reeltally.llm.cover_tree import NO_SCORE, DualTreeSearch
from reeltally.operators.ranking import top_k_per_group
from reeltally.sources.scratch import materialize

BLOCK_ROWS = 8192


def quantise(embedding: Column | str, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``. Return null if the vector is null or has a null or non-finite component."""
    doubles = (col(embedding) if isinstance(embedding, str) else embedding).cast(
        "array<double>"
    )
    is_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(doubles, lambda x: floor(scale * x)))


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. Ties are broken by the smaller ID, and a query never
    matches the candidate with its own ID. Rows with a null ID, vector or component are dropped, and the result is
    empty if either input is. Rows are deduplicated by ID, keeping the maximum vector. Shorter vectors are
    zero-padded. Vectors large enough that a score could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    query_blocks, candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )

    def replicate_to_cells(df: DataFrame, is_query: bool) -> DataFrame:
        own_blocks, other_blocks = (
            (query_blocks, candidate_blocks)
            if is_query
            else (candidate_blocks, query_blocks)
        )
        block_exprs = [
            f"pmod(xxhash64(vec_id), {own_blocks}) AS own",
            f"explode(sequence(0, {other_blocks - 1})) AS other",
        ]
        cell_expr = (
            f"own * {other_blocks} + other"
            if is_query
            else f"other * {own_blocks} + own"
        )
        replicated = df.selectExpr("*", *block_exprs)
        return replicated.selectExpr(
            *df.columns, f"{is_query} AS is_query", f"int({cell_expr}) AS cell"
        )

    grid = (
        replicate_to_cells(queries, True)
        .union(replicate_to_cells(candidates, False))
        .repartitionById(query_blocks * candidate_blocks, "cell")
    )
    local_top_k = grid.mapInArrow(
        partial(_search_block_pair, k=k), "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    global_top_k = top_k_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k
    )
    return global_top_k.select("query_id", col("pos").alias("rank"), "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return materialize(valid.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _search_block_pair(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = _vectors_to_matrix(table["vector"])
    is_query = table["is_query"].to_numpy()
    if is_query.any() and not is_query.all():
        search = DualTreeSearch(
            ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query], k
        )
        has_score = search.scores != NO_SCORE
        query_ids = np.repeat(ids[is_query], has_score.sum(axis=1))
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": search.ids[has_score],
                "score": search.scores[has_score],
            }
        )


def _vectors_to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
