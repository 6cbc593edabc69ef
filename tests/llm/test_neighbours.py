import numpy as np
import pytest

from tests.llm.corpora import read_table_rows, add_conflicting_columns
from tests.support import INF, NAN, assert_same_rows
from wakeline.llm import neighbours, queries
from wakeline.llm.kdtree import KdTree

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def assert_high_recall(results, vectors: np.ndarray) -> None:
    """Assert exact cosine scores in rank order and recall@5 of at least 0.9, with every 50th vector as a query."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in range(0, len(vectors), 50):
        cosines, top_k = unit_vectors @ unit_vectors[query_id], sorted(
            row for row in results if row.query_id == query_id
        )
        cosines[query_id] = -2
        assert [row.rank for row in top_k] == [1, 2, 3, 4, 5] and top_k == sorted(
            top_k, key=lambda row: -row.score
        )
        assert [row.score for row in top_k] == pytest.approx(
            cosines[[row.vec_id for row in top_k]], abs=1e-14
        )
        hits += [row.vec_id in np.argsort(-cosines)[:5] for row in top_k]
    assert len(hits) == len(results) and np.mean(hits) >= 0.9


def test_chi_square_quantiles_match_reference_values():
    assert neighbours.chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert neighbours.chi_square_quantile(0.99, 8) == pytest.approx(20.090, abs=1e-3)


def test_kdtree_walk_yields_each_point_within_radius_once():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1000, 3))
    probes = rng.normal(size=(20, 3))
    pairs = [
        pair
        for batch in KdTree(points).walk(probes, np.full(20, 0.7))
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(
        zip(*np.nonzero(((probes[:, None] - points) ** 2).sum(axis=2) <= 0.7))
    )


def test_search_stops_early_on_clustered_vectors():
    rng = np.random.default_rng(1)
    ids = np.arange(8000)
    vectors = np.repeat(rng.normal(size=(400, 64)), 20, axis=0) + rng.normal(
        0, 0.1, (8000, 64)
    )
    index = neighbours.ProjectedIndex(ids, vectors, projections=8, confidence=0.98)
    results = index.search(ids[::100], vectors[::100], 5).to_pylist()
    assert len(results) == 400 and all(
        row["query_id"] // 20 == row["vec_id"] // 20 for row in results
    )
    assert index.verified < 0.01 * 80 * 8000


def test_query_recall_against_brute_force(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert_high_recall(queries.nearest_vectors(spark, sample_dir).collect(), vectors)


def test_recall_over_several_shards_and_blocks(spark):
    vectors = np.random.default_rng(2).normal(size=(8000, 16))
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    assert_high_recall(
        neighbours.find_nearest_neighbours(
            vectors_df.filter("vec_id % 50 = 0"), vectors_df, tile=150
        ).collect(),
        vectors,
    )


def test_handles_ties_invalid_vectors_and_duplicate_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [-INF, 1.0]]
    rows = [
        *enumerate(invalid_vectors, 500),
        (None, [1.0, 0.0]),
        (-1, [1.0, 1.0, 0.0]),
        (-2, [-1e300, -1e300, 0.0]),
    ]
    rows += [(i, [2.0**-i, 0.0]) for i in range(200)] * 2
    vectors_df = add_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result_df = neighbours.find_nearest_neighbours(
        vectors_df.filter("vec_id IN (-1, 2) OR vec_id >= 500 OR vec_id IS NULL"),
        vectors_df,
        k=3,
    )
    assert_same_rows(
        result_df, [(-1, 1, -2, -1.0), (2, 1, 0, 1.0), (2, 2, 1, 1.0), (2, 3, 3, 1.0)]
    )
    assert not neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.limit(0)
    ).collect()
