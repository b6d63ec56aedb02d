import math
from itertools import combinations

import numpy as np
import pytest

from reeltally.llm.cover_tree import NO_SCORE, DualTreeSearch, build_cover_tree
from reeltally.llm.queries import nearest_embeddings
from reeltally.llm.queries_sql import NEAREST_EMBEDDINGS
from reeltally.llm.top_k import find_top_inner_products
from tests.llm.support import read_sample_rows, with_clashing_columns, write_corpus
from tests.support import assert_matches_sql, make_df, sample_dir, values


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in sorted(queries.items()):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def make_clustered_vectors(count, dimensions, noise_std):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(0, 1000, (12, dimensions))
    return (
        centres[rng.integers(0, 12, count)]
        + rng.normal(0, noise_std, (count, dimensions))
    ).astype(int)


def make_vectors_df(spark, vectors):
    rows = [{"vec_id": vec_id, "vector": vector} for vec_id, vector in vectors]
    return with_clashing_columns(
        make_df(spark, rows, "vec_id BIGINT, vector ARRAY<BIGINT>")
    )


def search_every_tenth(vectors, k):
    ids = np.arange(len(vectors))
    search = DualTreeSearch(ids[::10], vectors[::10], ids, vectors, k, leaf_size=4)
    vectors_by_id = dict(enumerate(vectors.tolist()))
    actual = [
        (10 * row, rank + 1, search.ids[row, rank], search.scores[row, rank])
        for row, rank in zip(*np.nonzero(search.scores != NO_SCORE))
    ]
    assert actual == brute_force_top_k(
        {n: vectors_by_id[n] for n in ids[::10]}, vectors_by_id, k
    )
    return search


def test_cover_tree_satisfies_nesting_covering_and_separation():
    vectors = make_clustered_vectors(2000, 3, 60)
    stack = [build_cover_tree(vectors, leaf_size=8)]
    leaves = []
    while stack:
        node = stack.pop()
        assert np.linalg.norm(
            vectors[node.members] - node.centre, axis=1
        ).max() == pytest.approx(node.radius)
        if node.children:
            max_child_radius = max(child.radius for child in node.children)
            assert (
                max_child_radius < node.radius
                and (node.children[0].centre == node.centre).all()
            )
            assert all(
                np.linalg.norm(a.centre - b.centre) > max_child_radius
                for a, b in combinations(node.children, 2)
            )
        stack += node.children
        leaves += [] if node.children else [node.members]
    assert len(leaves) > 30 and sorted(np.concatenate(leaves)) == list(range(2000))


def test_clusters_are_pruned_without_changing_the_result():
    assert (
        search_every_tenth(make_clustered_vectors(1500, 8, 20), k=5).scored
        < 0.25 * 150 * 1500
    )


@pytest.mark.parametrize(
    "vectors",
    [
        np.random.default_rng(1).integers(-2, 3, (600, 2)),
        np.random.default_rng(2).integers(-99, 99, (300, 40)),
        np.random.default_rng(3).integers(2**30, 2**30 + 4, (200, 4)),
        np.ones((200, 3), int),
        np.zeros((50, 0), int),
        np.array([[1], [-4], [2]]),
    ],
    ids=[
        "many ties",
        "no structure",
        "beyond doubles",
        "all equal",
        "no components",
        "fewer than k",
    ],
)
def test_edge_case_vectors_match_brute_force(vectors):
    search_every_tenth(vectors, k=7)


def test_int64_score_overflow_raises():
    with pytest.raises(OverflowError):
        search_every_tenth(np.full((3, 2), 2**40), k=1)


def test_nearest_embeddings_matches_brute_force(spark, tmp_path):
    rows = read_sample_rows("embeddings")
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    invalid_vectors = [None, [9.0, None], [math.nan], [math.inf], [-math.inf, 1.0]]
    rows += [
        {"vec_id": -50 * i, "embedding": vector}
        for i, vector in enumerate(invalid_vectors, 1)
    ]
    result = nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert values(result) == brute_force_top_k(
        {n: vectors[n] for n in vectors if n % 50 == 0}, vectors, 5
    )


def test_nearest_embeddings_matches_reference_sql(spark):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir("sf0.01")),
        NEAREST_EMBEDDINGS,
        sample_dir("sf0.01"),
    )


def test_multi_block_search_ignores_duplicate_and_null_rows(spark):
    vectors = dict(
        enumerate(
            [[1, 1]] * 12
            + np.random.default_rng(5).integers(-3, 4, (20, 3)).tolist()
            + [[]]
        )
    )
    queries = {n: vectors[n] for n in range(0, 33, 2)}
    edge_case_rows = [(3, vectors[3]), (None, [9, 9]), (40, None), (41, [9, None])]
    candidates_df = make_vectors_df(spark, [*vectors.items(), *edge_case_rows])
    result = find_top_inner_products(
        make_vectors_df(spark, queries.items()), candidates_df, k=4, block_rows=12
    )
    assert values(result) == brute_force_top_k(queries, vectors, 4)


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        find_top_inner_products(single_row_df, empty_df, 3).isEmpty()
        and find_top_inner_products(empty_df, single_row_df, 3).isEmpty()
    )
