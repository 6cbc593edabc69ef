"""Approximate nearest-neighbour search by cosine similarity, using Gaussian random projections and a kd-tree.

A Gaussian projection scales each squared distance by a chi-square variable. Candidates are retrieved incrementally
in the low-dimensional projected space and scored against the original vectors. The search stops once the radius
covered is large enough to contain a true neighbour with the requested confidence.

Each vector is indexed in one shard and each query block is searched against every shard, which bounds task size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from wakeline.llm.arrays import runs
from wakeline.llm.kdtree import LEAF_SIZE, KdTree
from wakeline.session import materialize_with_metrics, get_shuffle_partitions

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_ELEMENTS_PER_BATCH = 1 << 20
# Keeps exact duplicates of a query inside the search radius despite rounding error.
_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability``. The degrees of freedom, ``dof``, must be even."""
    if dof < 2 or dof % 2 or not 0 < probability < 1:
        raise ValueError(
            "needs a positive even number of degrees of freedom and a probability between 0 and 1"
        )
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        half_mid = (low + high) / 4
        tail_prob = math.exp(-half_mid) * sum(
            half_mid**i / math.factorial(i) for i in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail_prob < probability else (low, 2 * half_mid)
        )
    return high


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their L2 norms. Power-of-two scaling is exact and keeps the squares in range."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


class ProjectedIndex:
    """Index for one shard. ``ids`` must be unique and ascending, and ``vectors`` must be finite and non-zero."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        confidence: float,
        seed: int = 0,
    ):
        self._ids, (self._vectors, self._norms) = ids, _rescale_with_norms(vectors)
        self._projection = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], projections)
        )
        self._stretch = chi_square_quantile(confidence, projections)
        self._tree = KdTree(self._vectors / self._norms[:, None] @ self._projection)
        self.verified = 0

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
        """Return up to ``k`` rows of ``query_id``, ``vec_id`` and ``score`` per query, excluding its own id."""
        vectors, norms = _rescale_with_norms(vectors)
        top_scores = np.full((len(ids), k), -np.inf)
        top_points = np.zeros((len(ids), k), np.int64)
        radius_sq = np.full(len(ids), np.inf)
        for query, point in self._tree.walk(
            vectors / norms[:, None] @ self._projection, radius_sq
        ):
            dot_products = np.einsum(
                "ij,ij->i",
                vectors.take(query, axis=0),
                self._vectors.take(point, axis=0),
            )
            score = dot_products / (norms[query] * self._norms[point])
            self.verified += len(score)
            qualifies = (score >= top_scores[query, -1]) & (
                ids[query] != self._ids[point]
            )
            updated_queries = query[qualifies][runs(query[qualifies])[0]]
            query = np.concatenate([np.repeat(updated_queries, k), query[qualifies]])
            point = np.concatenate(
                [top_points[updated_queries].ravel(), point[qualifies]]
            )
            score = np.concatenate(
                [top_scores[updated_queries].ravel(), score[qualifies]]
            )
            order = np.lexsort((point, -score, query))
            top_k = order[runs(query[order])[0][:, None] + np.arange(k)]
            top_scores[updated_queries], top_points[updated_queries] = (
                score[top_k],
                point[top_k],
            )
            # The squared distance between unit vectors is 2 - 2 * cosine similarity.
            radius_sq[updated_queries] = self._stretch * (
                2 - 2 * top_scores[updated_queries, -1] + _TOLERANCE
            )
        query, pos = np.nonzero(np.isfinite(top_scores))
        return pa.table(
            [ids[query], self._ids[top_points[query, pos]], top_scores[query, pos]],
            schema=_RESULT_SCHEMA,
        )


def _prepare_vectors(df: DataFrame, tile_size: int) -> tuple[DataFrame, int]:
    """Drop invalid vectors and deduplicate by id. Return the materialized result and its number of tiles."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    deduped = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    prepared, metrics = materialize_with_metrics(
        deduped.withColumn("width", size("embedding")), count=count("*")
    )
    return prepared, max(-(-metrics["count"] // tile_size), 1)


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    projections: int = 8,
    confidence: float = 0.98,
    tile: int = 16_384,
) -> DataFrame:
    """Find the approximate ``k`` nearest candidates for each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine similarity ``score``. Both inputs must have
    ``vec_id`` and ``embedding``; other columns are ignored.

    Each true neighbour is found with probability at least ``confidence``. Ties are broken by the smaller id, and a
    query never matches its own id or a vector of a different dimension. Rows are dropped if the id is null, or the
    vector is null, zero, or has a null or non-finite component. Duplicate ids keep only their lexicographically
    smallest vector. Each task holds about ``tile`` vectors from each input.
    """
    (queries, n_blocks), (candidates, n_shards) = _prepare_vectors(
        queries, tile
    ), _prepare_vectors(candidates, tile)

    def search_shard(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [_RESULT_SCHEMA.empty_table()]
        if len(block) and len(shard):
            index = ProjectedIndex(
                *_as_matrix(shard), projections, confidence, seed=key[0].as_py()
            )
            ids, vectors = _as_matrix(block)
            batch_size = min(
                max(_ELEMENTS_PER_BATCH // (LEAF_SIZE * vectors.shape[1]), 16), 256
            )
            for start in range(0, len(ids), batch_size):
                results.append(
                    index.search(
                        ids[start : start + batch_size],
                        vectors[start : start + batch_size],
                        k,
                    )
                )
        return pa.concat_tables(results)

    def assign_tile(n_tiles: int) -> Column:
        return pmod(F.hash("vec_id"), lit(n_tiles))

    def explode_tiles(n_tiles: int) -> Column:
        return explode(sequence(lit(0), lit(n_tiles - 1)))

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        # An explicit partition count stops AQE from coalescing these groups, which are small but expensive to process.
        group_keys = ("shard", "block", "width")
        tiled_df = df.select("*", shard.alias("shard"), block.alias("block"))
        return tiled_df.repartition(
            get_shuffle_partitions(df.sparkSession), *group_keys
        ).groupBy(*group_keys)

    cogrouped = group_by_tile(
        queries, explode_tiles(n_shards), assign_tile(n_blocks)
    ).cogroup(group_by_tile(candidates, assign_tile(n_shards), explode_tiles(n_blocks)))
    matches = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
