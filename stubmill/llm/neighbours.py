"""Exact top-k inner product search, implemented as a Voronoi-partitioned k-nearest-neighbour join.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). An extra dimension
maps all candidates onto a sphere, where a higher inner product means a shorter distance. Queries and candidates
are assigned to the cell of their nearest pivot. Per-cell statistics bound the search radius of each query group,
and a candidate is replicated only to groups whose results it could appear in. Tasks then score bounded blocks
exactly. Pruning is effective on clustered vectors but saves nothing on uniformly random ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from stubmill.llm.batches import map_batches
from stubmill.llm.corpus import read_table
from stubmill.operators.ordering import top_n_per_group
from stubmill.operators.scratch import materialize, materialize_with_metrics, release
from stubmill.operators.sizing import get_shuffle_partitions
from stubmill.session import run_concurrently, create_local_df

TOP_K = 5
MAX_PIVOTS = 1024
QUERIES_PER_TASK = 2048
CANDIDATES_PER_TASK = 50_000
# High-dimensional vectors are split across more tasks so that task memory does not grow with the dimension.
COMPONENTS_PER_TASK = 1 << 22
QUANTIZATION_SCALE = 256
QUERY_STRIDE = 50

_SAMPLE_PER_PIVOT = 8
_SCORES_PER_STEP = 1 << 20
_EXCLUDED_SCORE = np.iinfo(np.int64).min
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class VoronoiPartitioner:
    """Assigns vectors to pivots in the space where candidates lie on the unit sphere.

    ``radius`` is the largest candidate norm.
    """

    width: int
    radius: float
    pivots: np.ndarray | None = None

    def lift(self, vectors: pa.Array | pa.ChunkedArray, is_query: bool) -> np.ndarray:
        """Add a coordinate that gives candidates unit norm. Queries are normalized, which preserves their rankings."""
        points = _to_matrix(vectors, self.width + 1) / self.radius
        norms = np.linalg.norm(points, axis=1)
        if is_query:
            return points / np.where(norms > 0, norms, 1)[:, None]
        points[:, -1] = np.sqrt(np.maximum(1 - norms**2, 0))
        return points

    def fitted(self, candidates_df: DataFrame, num_cells: int) -> VoronoiPartitioner:
        """Fit pivots with a few k-means iterations on eight sampled rows per cell. Pivots do not affect results."""
        sample = (
            candidates_df.orderBy(xxhash64("vec_id"))
            .limit(num_cells * _SAMPLE_PER_PIVOT)
            .toArrow()
        )
        points = np.random.default_rng(0).permutation(
            np.unique(self.lift(sample["vector"], False), axis=0)
        )
        pivots = points[:num_cells]
        for _ in range(3):
            assignments = _pairwise_distances(points, pivots).argmin(axis=1)
            pivots = np.array(
                [
                    points[assignments == cell].mean(axis=0)
                    for cell in np.unique(assignments)
                ]
            )
        return replace(self, pivots=pivots)

    def locate(self, rows: DataFrame, is_query: bool) -> DataFrame:
        """Materialize the rows with their assigned ``cell`` and their ``distance`` from its pivot."""

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = _SCORES_PER_STEP // len(self.pivots)
            for chunk in (
                batch[start : start + step]
                for batch in batches
                for start in range(0, len(batch), step)
            ):
                distances = _pairwise_distances(
                    self.lift(chunk["vector"], is_query), self.pivots
                )
                columns = [
                    *chunk.columns,
                    distances.argmin(axis=1),
                    distances.min(axis=1),
                ]
                yield pa.record_batch(columns, ["vec_id", "vector", "cell", "distance"])

        return materialize(
            map_batches(
                rows,
                assign_cells,
                "vec_id bigint, vector array<bigint>, cell bigint, distance double",
            )
        )


@dataclass(frozen=True)
class CellStats:
    """Row count and maximum distance from the pivot for each cell."""

    rows: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, assigned_df: DataFrame, num_cells: int) -> CellStats:
        row_counts = np.zeros(num_cells, np.int64)
        max_distances = np.zeros(num_cells)
        for cell, count, max_distance in (
            assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            row_counts[cell], max_distances[cell] = count, max_distance
        return cls(row_counts, max_distances)


def compute_pruning_bounds(
    pivot_distances: np.ndarray,
    query_stats: CellStats,
    pivot_neighbours: pa.Table,
    k: int,
) -> np.ndarray:
    """For query cell i and candidate cell j, return the distance from pivot j below which candidates are pruned.

    ``pivot_neighbours`` holds the ``k`` candidates in each cell nearest to its pivot. By the triangle inequality,
    they give a search radius within which every query in a cell finds ``k`` candidates. A candidate too close to
    a distant pivot is outside that radius. A tolerance covers rounding error, so ties are never pruned.
    """
    cells = pivot_neighbours["cell"].to_numpy()
    distances = pivot_neighbours["distance"].to_numpy()
    if len(cells) < k:
        return np.full(pivot_distances.shape, -1.0)
    search_radius = query_stats.spread + np.array(
        [np.partition(row[cells] + distances, k - 1)[k - 1] for row in pivot_distances]
    )
    return pivot_distances - (query_stats.spread + search_radius)[:, None] - 1e-5


def group_cells(
    pivot_distances: np.ndarray, query_stats: CellStats, max_queries: int
) -> Iterator[np.ndarray]:
    """Yield groups of neighbouring cells with at most ``max_queries`` queries. A larger cell forms its own group."""
    remaining = np.flatnonzero(query_stats.rows)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[-1], remaining], kind="stable")
        ]
        group_size = max(
            int(
                np.searchsorted(
                    np.cumsum(query_stats.rows[remaining]), max_queries, "right"
                )
            ),
            1,
        )
        group = remaining[:group_size]
        remaining = remaining[group_size:]
        yield group


def _top_k_in_block(
    queries: pa.Table, candidates: pa.Table, dim: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates within one block, breaking ties by lowest id."""
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        query_matrix = _to_matrix(queries["vector"], dim)
        candidate_matrix = _to_matrix(candidates["vector"], dim)
        step = max(_SCORES_PER_STEP // len(candidate_ids), 1)
        candidates_f64 = candidate_matrix.T.astype(np.float64)
        max_abs = np.abs(candidate_matrix, dtype=np.float64).max(initial=0)
        for start in range(0, len(query_ids), step):
            chunk_ids = query_ids[start : start + step]
            chunk_vectors = query_matrix[start : start + step]
            # float64 multiplication is much faster, and is exact as long as every sum stays below 2^53.
            scores = chunk_vectors @ candidates_f64
            is_self_match = chunk_ids[:, None] == candidate_ids
            if (
                np.abs(chunk_vectors, dtype=np.float64).max(initial=0) * max_abs * dim
                >= 2.0**53
            ):
                if (np.abs(scores[~is_self_match]) >= 2.0**63).any():
                    raise OverflowError("An inner product does not fit in 64 bits.")
                scores = chunk_vectors @ candidate_matrix.T
            scores[is_self_match] = _EXCLUDED_SCORE
            for _ in range(min(k, len(candidate_ids))):
                best = np.arange(len(chunk_ids)), scores.argmax(axis=1)
                results.append(
                    np.stack(
                        [
                            chunk_ids,
                            candidate_ids[best[1]],
                            scores[best].astype(np.int64),
                        ]
                    )[:, scores[best] > _EXCLUDED_SCORE]
                )
                scores[best] = _EXCLUDED_SCORE
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _get_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    valid_df = vectors_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    grouped_by_id = valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return grouped_by_id.agg(F.max("vector").cast("array<bigint>").alias("vector"))


def prune_duplicate_candidates(candidates_df: DataFrame, k: int) -> DataFrame:
    """Drop duplicate candidate vectors that cannot appear in any query's top ``k``.

    Identical vectors tie for every query, so only their ``k`` lowest ids can be returned, plus one more in case
    the query itself is among them. Any number of duplicates therefore costs each query only a few scores.
    """
    return top_n_per_group(
        _get_valid_vectors(candidates_df), ["vector"], ["vec_id"], k + 1
    ).select("vec_id", "vector")


def _materialize_with_stats(vectors_df: DataFrame) -> tuple[DataFrame, dict]:
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2)))"
    metric_exprs = (
        "count(*) AS rows",
        "max(size(vector)) AS width",
        f"max({norm_expr}) AS length",
    )
    return materialize_with_metrics(vectors_df, *map(expr, metric_exprs))


def _downcast_vectors(rows: DataFrame, length: float) -> DataFrame:
    """Cast vectors with norm at most ``length`` to the smallest type that fits, to reduce replication cost."""
    element_type = (
        "smallint" if length < 2**15 else "int" if length < 2**31 else "bigint"
    )
    return rows.withColumn("vector", col("vector").cast(f"array<{element_type}>"))


def route(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    pivots: np.ndarray,
    k: int,
    queries_per_task: int,
    candidates_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Route queries and candidates from their assigned cells to tasks keyed by ``group``, ``block`` and ``slice``.

    Within a group, queries are hash-partitioned into blocks and candidates into slices, so task size stays bounded
    even if one vector dominates the table. The broadcast tables have at most one row per pair of pivots.
    """
    spark = queries_df.sparkSession
    num_cells = len(pivots)
    # Take k + 1, since the query's own row may be among them.
    pivot_neighbours = top_n_per_group(
        candidates_df.select("cell", "distance"), ["cell"], ["distance"], k + 1
    )
    query_stats, candidate_stats, pivot_neighbours = run_concurrently(
        spark,
        [
            lambda: CellStats.of(queries_df, num_cells),
            lambda: CellStats.of(candidates_df, num_cells),
            pivot_neighbours.toArrow,
        ],
    )
    pivot_distances = _pairwise_distances(pivots, pivots)
    bounds = compute_pruning_bounds(
        pivot_distances, query_stats, pivot_neighbours, k + 1
    )
    groups = list(group_cells(pivot_distances, query_stats, queries_per_task))
    query_routes, candidate_routes = [], []
    for group_id, query_cells in enumerate(groups):
        min_distances = bounds[query_cells].min(axis=0)
        candidate_cells = np.flatnonzero(
            (candidate_stats.rows > 0) & (min_distances <= candidate_stats.spread)
        )
        num_blocks = math.ceil(query_stats.rows[query_cells].sum() / queries_per_task)
        num_slices = math.ceil(
            max(
                candidate_stats.rows[candidate_cells].sum() / candidates_per_task,
                get_shuffle_partitions(spark) / len(groups),
            )
        )
        query_routes += [
            (cell, group_id, num_blocks, num_slices) for cell in query_cells.tolist()
        ]
        candidate_routes += [
            (cell, group_id, num_blocks, num_slices, float(min_distances[cell]))
            for cell in candidate_cells.tolist()
        ]

    def assign_tasks(rows: DataFrame, hash_col: str, replicate_col: str) -> DataFrame:
        rows = rows.withColumn(
            hash_col, expr(f"CAST(pmod(xxhash64(vec_id), {hash_col}s) AS INT)")
        )
        rows = rows.withColumn(
            replicate_col, expr(f"explode(sequence(0, {replicate_col}s - 1))")
        )
        return rows.select("group", "block", "slice", "vec_id", "vector")

    schema = "cell bigint, group int, blocks int, slices int"
    routed_queries_df = queries_df.join(
        broadcast(create_local_df(spark, query_routes, schema)), "cell"
    )
    routed_candidates_df = candidates_df.join(
        broadcast(create_local_df(spark, candidate_routes, f"{schema}, least double")),
        "cell",
    )
    return assign_tasks(routed_queries_df, "block", "slice"), assign_tasks(
        routed_candidates_df.filter("distance >= least"), "slice", "block"
    )


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = TOP_K,
    max_pivots: int = MAX_PIVOTS,
    queries_per_task: int = QUERIES_PER_TASK,
    candidates_per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, one-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id, and ties are broken by lowest id. Rows with a null id, vector or component are dropped, rows are
    deduplicated by id keeping the greatest vector, and shorter vectors are zero-padded. The result is empty if
    there are no queries or no candidates. A score that overflows 64 bits raises an error.
    """
    spark = queries_df.sparkSession
    (valid_queries_df, query_metrics), (pruned_candidates_df, candidate_metrics) = (
        run_concurrently(
            spark,
            [
                lambda: _materialize_with_stats(_get_valid_vectors(queries_df)),
                lambda: _materialize_with_stats(
                    prune_duplicate_candidates(candidates_df, k)
                ),
            ],
        )
    )
    if not (query_metrics["rows"] and candidate_metrics["rows"]):
        return create_local_df(spark, [], _RESULT_SCHEMA)
    dim = max(query_metrics["width"], candidate_metrics["width"])
    partitioner = VoronoiPartitioner(dim, candidate_metrics["length"] or 1.0).fitted(
        pruned_candidates_df, min(max_pivots, math.isqrt(candidate_metrics["rows"]))
    )
    assigned_dfs = run_concurrently(
        spark,
        [
            lambda: partitioner.locate(valid_queries_df, True),
            lambda: partitioner.locate(pruned_candidates_df, False),
        ],
    )
    release(valid_queries_df)
    release(pruned_candidates_df)

    def score_block(query_block: pa.Table, candidate_slice: pa.Table) -> pa.Table:
        return _top_k_in_block(query_block, candidate_slice, dim, k)

    downcast_dfs = map(
        _downcast_vectors,
        assigned_dfs,
        (query_metrics["length"], candidate_metrics["length"]),
    )
    max_vectors = math.ceil(COMPONENTS_PER_TASK / max(dim, 1))
    routed_dfs = route(
        *downcast_dfs,
        partitioner.pivots,
        k,
        min(queries_per_task, max_vectors),
        min(candidates_per_task, max_vectors),
    )
    grouped_queries, grouped_candidates = (
        df.groupBy("group", "block", "slice") for df in routed_dfs
    )
    local_top_k_df = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        score_block, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked_df = top_n_per_group(
        local_top_k_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def quantize_embeddings(
    embeddings_df: DataFrame, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Return ``vec_id`` and each ``embedding`` as a ``vector`` of floor(scale * x). Non-finite values become null."""
    quantize_expr = f"transform(embedding, x -> IF(abs(x) < double('inf'), floor({scale} * double(x)), NULL))"
    return embeddings_df.selectExpr("vec_id", f"{quantize_expr} AS vector")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = QUERY_STRIDE
) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is a multiple of ``query_stride``."""
    vectors_df = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors_df.filter(col("vec_id") % query_stride == 0), vectors_df
    )
