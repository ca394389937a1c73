"""Exact top-k maximum inner product search (MIPS).

Based on FEXIPRO (Li, Chan, Yiu and Mamoulis, 2017). Vectors are scanned in descending norm order,
and a query terminates early once no remaining vector can improve its results. After rotation onto
the singular vectors, the leading components account for most of an inner product, and
Cauchy-Schwarz bounds the rest. Only pairs that pass this bound are scored, using exact integer
arithmetic.

Spark partitions the vectors into blocks by norm. The largest-norm vectors give each query an
initial score threshold, and the query is sent only to blocks that could meet it. Each task compares
one block of vectors with one block of queries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.documents import deduplicate_by_id
from claimloom.llm.tasks import OutputSchema, share, aggregate_array
from claimloom.operators.joins import lookup_join
from claimloom.operators.ranking import rank_rows
from claimloom.sources.scratch import materialize

_NO_FLOOR = np.iinfo(np.int64).min
# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-9
# Fraction of the vectors' total energy captured by the leading components.
_HEAD_ENERGY = 0.8
_VECTORS_PER_BATCH = 256
_CELLS_PER_BATCH = 1 << 20
_NORM_SAMPLES = 1024


@dataclass(frozen=True)
class BlockSizes:
    """Number of queries and vectors a task holds at once. Does not affect the results."""

    queries: int = 4_096
    vectors: int = 16_384


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id, a null vector, or a null or non-finite component. Also drops vectors
    with a scaled norm of 2 ** 31 or more, since their inner products could overflow 64 bits.
    Duplicate ids keep the vector that sorts last.
    """
    squared_norm_bound = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale}D * x) + 1, 2))"
    )
    valid_embeddings = embeddings.select("vec_id", "embedding").filter(
        f"{squared_norm_bound} < {2**62}D"
    )
    return deduplicate_by_id(valid_embeddings, "vec_id", "embedding").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale}D * x)) AS vector",
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs must be in the format returned by ``quantize``. Matches with the query's own id are
    excluded, and ties are broken by the smaller ``vec_id``. If there are fewer than ``k``
    candidates, all are returned. Vectors with fewer dimensions are zero-padded. The result is empty
    if either input is empty.
    """
    spark = vectors.sparkSession
    output = OutputSchema("query_id long, vec_id long, score long")
    ranked = materialize(_rank_by_norm(vectors, k), "vectors-by-length")
    num_vectors, dim = ranked.agg(F.count("*"), F.max(F.size("vector"))).first()
    rotation = share(spark, _Rotation(*_singular_vectors(ranked, max(dim or 0, 1))))
    bounded_queries = materialize(
        _with_search_bounds(queries, ranked, num_vectors, k), "queries"
    )
    num_groups = max(1, math.ceil(bounded_queries.count() / block_sizes.queries))
    bounded_queries = bounded_queries.selectExpr(
        "vec_id AS query_id",
        "vector",
        "floor",
        f"pmod(xxhash64(vec_id), {num_groups}) AS group",
        f"explode(sequence(0L, (reach - 1) DIV {block_sizes.vectors})) AS block",
    )
    vector_blocks = ranked.withColumn(
        "block", F.expr(f"(position - 1) DIV {block_sizes.vectors}")
    )
    block_groups = bounded_queries.selectExpr("block", "group AS visitors").distinct()
    replicated_vectors = lookup_join(vector_blocks, block_groups, ["block"], "inner")

    def search_block(query_block, vector_block):
        return output.table(
            *_scan(query_block, vector_block.sort_by("position"), k, rotation.value)
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        bounded_queries.groupBy("block", "group")
        .cogroup(replicated_vectors.groupBy("block", "visitors"))
        .applyInArrow(search_block, output.schema)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _rank_by_norm(vectors: DataFrame, k: int) -> DataFrame:
    """Add ``length`` (L2 norm) and ``position`` (rank by descending norm).

    Only the first ``k + 1`` copies of an identical vector can appear in any result, so the rest are
    dropped. Spark applies this limit before the shuffle.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    norm_expr = "sqrt(aggregate(vector, 0L, (total, x) -> total + x * x)) AS length"
    candidates = vectors.select(
        "vec_id", "vector", duplicate_rank.alias("copy")
    ).filter(F.col("copy") <= k + 1)
    with_norms = candidates.selectExpr("vec_id", "vector", norm_expr)
    return rank_rows(with_norms, [], [F.desc("length"), "vec_id"]).drop("group_size")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dim`` components."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    value_mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _singular_vectors(vectors: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading and remaining right singular vectors of the matrix of all vectors."""

    def accumulate_gram(batch, gram):
        matrix = _to_matrix(batch["vector"], dim).astype(np.float64)
        gram += matrix.T @ matrix

    basis, energy, _ = np.linalg.svd(
        aggregate_array(vectors.select("vector"), accumulate_gram, dim, dim)
    )
    num_leading = 1 + np.searchsorted(np.cumsum(energy), _HEAD_ENERGY * energy.sum())
    return basis[:, :num_leading], basis[:, num_leading:]


class _Rotation(NamedTuple):
    head: np.ndarray
    tail: np.ndarray

    def bounding(self, matrix: np.ndarray) -> np.ndarray:
        """Project rows so that their inner products are upper bounds on the exact ones.

        Each bound sums the leading components' product, the residual bound and the tolerance.
        """
        residual_norms = np.linalg.norm(matrix @ self.tail, axis=1)
        norms = np.linalg.norm(matrix, axis=1)
        return np.column_stack(
            [matrix @ self.head, residual_norms, norms * math.sqrt(_BOUND_TOLERANCE)]
        )


def _with_search_bounds(
    queries: DataFrame, ranked: DataFrame, num_vectors: int, k: int
) -> DataFrame:
    """Add ``floor`` (lower bound on the k-th best score) and ``reach`` (last position to scan)."""
    largest_vectors = ranked.filter(
        F.col("position") <= _VECTORS_PER_BATCH + k
    ).toArrow()["vector"]
    seeds = _to_matrix(
        largest_vectors, pc.max(pc.list_value_length(largest_vectors)).as_py() or 1
    )
    stride = max(1, math.ceil(num_vectors / _NORM_SAMPLES))
    norm_samples = (
        ranked.filter((F.col("position") - 1) % stride == 0).select("length").toArrow()
    )
    norms = np.sort(norm_samples["length"].to_numpy()) * (1 + _BOUND_TOLERANCE)
    output = OutputSchema("floor long, reach long")

    def compute_bounds(vectors):
        matrix = _to_matrix(
            vectors, max(seeds.shape[1], pc.max(pc.list_value_length(vectors)).as_py())
        )
        thresholds = np.full(len(matrix), _NO_FLOOR)
        # Use the (k + 1)-th best score, because the query itself may be among the seeds.
        if len(seeds) > k:
            thresholds = np.sort(matrix[:, : seeds.shape[1]] @ seeds.T, axis=1)[
                :, -k - 1
            ]
        min_norms = thresholds / np.maximum(np.linalg.norm(matrix, axis=1), 1)
        max_positions = (len(norms) - np.searchsorted(norms, min_norms)) * stride
        return output.batch(
            thresholds, max_positions.clip(1, max(num_vectors, 1))
        ).to_struct_array()

    bounds = F.arrow_udf(compute_bounds, output.schema)("vector").alias("look")
    return queries.select("vec_id", "vector", bounds).select(
        "vec_id", "vector", "look.*"
    )


def _scan(
    query_block: pa.Table, vector_block: pa.Table, k: int, rotation: _Rotation
) -> tuple:
    """Return the query ids, vector ids and scores of each query's top ``k`` within one block."""
    dim = len(rotation.head)
    queries = _to_matrix(query_block["vector"], dim)
    query_ids = query_block["query_id"].to_numpy()
    projected_queries = rotation.bounding(queries)
    thresholds = query_block["floor"].to_numpy().copy()
    query_norms = np.linalg.norm(queries, axis=1) * (1 + _BOUND_TOLERANCE)
    top_k = np.empty((3, 0), np.int64)
    for start in range(0, len(vector_block), _VECTORS_PER_BATCH):
        batch = vector_block.slice(start, _VECTORS_PER_BATCH)
        active_idx = np.flatnonzero(
            query_norms * batch["length"][0].as_py() >= thresholds
        )
        if not len(active_idx):
            break
        vectors, vector_ids = (
            _to_matrix(batch["vector"], dim),
            batch["vec_id"].to_numpy(),
        )
        passes_bound = (
            projected_queries[active_idx] @ rotation.bounding(vectors).T
            >= thresholds[active_idx, None]
        )
        query_idx, vector_idx = np.nonzero(
            passes_bound & (query_ids[active_idx, None] != vector_ids)
        )
        query_idx, num_chunks = (
            active_idx[query_idx],
            1 + len(query_idx) * dim // _CELLS_PER_BATCH,
        )
        pairs = zip(
            np.array_split(query_idx, num_chunks),
            np.array_split(vector_idx, num_chunks),
        )
        scores = np.concatenate(
            [np.einsum("ij,ij->i", queries[q], vectors[v]) for q, v in pairs]
        )
        top_k = np.hstack(
            [
                top_k,
                np.array([query_idx, vector_ids[vector_idx], scores])[
                    :, scores >= thresholds[query_idx]
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    return query_ids[top_k[0]], top_k[1], top_k[2]
