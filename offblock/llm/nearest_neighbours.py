"""Approximate cosine nearest-neighbour search using a k-means tree, with leaf visits calibrated to a target recall.

Only the tree, whose size is bounded by the training sample, is sent to every task. Adjacent leaves are packed into
cells, and each query is routed to the cells that contain its leaves. Oversized leaves are split into shards, and cells
with too many queries into query buckets (lanes), so that each task handles a bounded number of vectors and queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.arrays import (
    first_per_group,
    to_list_column,
    column_to_matrix,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    run_starts,
    to_contiguous_array,
)
from offblock.llm.batches import with_batch_columns
from offblock.llm.kmeans_tree import KMeansTree
from offblock.llm.samples import bounded_sample
from offblock.llm.tiles import replicate_to_buckets, hash_bucket
from offblock.llm.vectors import rank_neighbours, get_valid_vectors
from offblock.sources.scratch import materialize, temporary_steps

_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"
_MIN_SAMPLES_PER_LEAF = 4
_VISIT_GROWTH_FACTOR = 1.1
_ROW_BATCH_SIZE = 4096
_QUERY_BATCH_SIZE = 64


class VectorIndex(NamedTuple):
    """A k-means tree, all valid vectors with their assigned ``leaf``, and the vector count of each leaf."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the resulting recall measured against brute-force search."""

    visits: int
    recall: float


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, target_recall: float = 0.95
) -> DataFrame:
    """Build, calibrate and search an index. Both inputs need ``vec_id`` and ``embedding``; other columns are ignored.

    Returns ``k`` approximate nearest neighbours per query (or all if there are fewer), excluding the query's own id:
    ``query_id``, ``rank``, ``vec_id``, the exact cosine similarity as ``score``, and ``calibrated_recall``. Ties go to
    the smaller id. Only rows that pass ``get_valid_vectors`` and have the most common dimension are used. Empty inputs
    return no rows.
    """
    with temporary_steps(embeddings.sparkSession) as persist:
        index = build_index(embeddings)
        visits, recall = calibrate(index, queries, k, target_recall)
        return persist(search(index, queries, k, visits)).withColumn(
            "calibrated_recall", F.lit(recall)
        )


def build_index(
    embeddings: DataFrame,
    branching_factor: int = 16,
    leaf_rows: int = 32,
    sample_rows: int = 50_000,
    seed: int = 0,
) -> VectorIndex:
    """Fit a tree on at most ``sample_rows`` vectors and assign every vector to a leaf.

    Nodes are split to target at most ``leaf_rows`` vectors per leaf, or as finely as the sample allows.
    """
    with temporary_steps(embeddings.sparkSession) as persist:
        vectors, dim_col = materialize(get_valid_vectors(embeddings)), F.size(
            "embedding"
        ).alias("size")
        dim, count = vectors.groupBy(dim_col).count().orderBy(
            F.desc("count"), "size"
        ).first() or (0, 0)
        vectors = vectors.filter(dim_col == dim)
        sample = bounded_sample(vectors, "vec_id", sample_rows, count).toArrow()
        points = _normalize_vectors(sample["embedding"]) if count else np.empty((0, 0))
        samples_per_leaf = max(
            _MIN_SAMPLES_PER_LEAF, leaf_rows * len(points) / max(count, 1)
        )
        tree = KMeansTree.fit(points, branching_factor, samples_per_leaf, seed)
        indexed = persist(
            with_batch_columns(
                vectors,
                lambda batch: [tree.assign(_normalize_vectors(batch))],
                F.col("embedding"),
                "leaf int",
            )
        )
    leaf_counts = indexed.groupBy("leaf").count().toArrow()
    leaf_sizes = np.bincount(
        leaf_counts["leaf"].to_numpy(),
        leaf_counts["count"].to_numpy(),
        len(tree.leaf_of),
    )
    return VectorIndex(tree, indexed, leaf_sizes.astype(np.int64))


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    probes: int = 256,
) -> Calibration:
    """Increase the number of leaf visits until a sample of up to ``probes`` queries reaches the target recall.

    The ground truth comes from brute-force search. The recall must exceed the target by two standard errors, so that
    it generalizes to the remaining queries.
    """
    valid_queries = _filter_valid_queries(index, queries)
    sample = bounded_sample(
        valid_queries, "query_id", probes, valid_queries.count()
    ).toArrow()
    if not sample.num_rows:
        return Calibration(1, 1.0)
    ground_truth = rank_neighbours(
        index.rows.mapInArrow(
            partial(_brute_force_search, sample, k), _NEIGHBOURS_SCHEMA
        ),
        k,
        F.desc("score"),
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    true_leaves = ground_truth["leaf"].to_numpy()
    leaf_ranks = np.concatenate(
        [
            np.argsort(list(index.tree.best_bins(point)))[
                true_leaves[query_ids == query_id]
            ]
            for query_id, point in zip(
                sample["query_id"].to_numpy(), _normalize_vectors(sample["embedding"])
            )
        ]
    )
    visits = 1
    while len(leaf_ranks) and (recall := float(np.mean(leaf_ranks < visits))) < 1:
        if (
            recall - 2 * math.sqrt(recall * (1 - recall) / len(leaf_ranks))
            >= target_recall
        ):
            return Calibration(visits, recall)
        visits = math.ceil(visits * _VISIT_GROWTH_FACTOR)
    return Calibration(visits, 1.0)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    visits: int,
    cell_rows: int = 4096,
    lane_queries: int = 1024,
) -> DataFrame:
    """Find each query's ``k`` nearest vectors in its best ``visits`` leaves, visiting more if they contain too few."""
    cell_spans = list(batch_slices(index.leaf_sizes, cell_rows))
    cell_of = parent_indices([span.stop - span.start for span in cell_spans]).astype(
        np.int32
    )
    shards = np.ceil(np.bincount(cell_of, index.leaf_sizes) / cell_rows).astype(
        np.int32
    )
    route = partial(
        _route_queries,
        index.tree,
        index.leaf_sizes.tolist(),
        cell_of,
        shards,
        visits,
        k,
    )
    routed_schema = "query_id bigint, embedding array<double>, cell int, shards int, leaves array<int>"
    # Queries are small but tree traversal is expensive, so repartition to stop Spark packing too many into one task.
    repartitioned = _filter_valid_queries(index, queries).repartition(
        queries.sparkSession.sparkContext.defaultParallelism, "query_id"
    )
    routed = materialize(repartitioned.mapInArrow(route, routed_schema))

    # Both tables have at most one row per leaf, so they are safe to broadcast.
    cells = routed.groupBy("cell", "shards").agg(
        F.ceil(F.count("*") / lane_queries).alias("lanes")
    )
    leaves = queries.sparkSession.createDataFrame(
        pa.table({"leaf": np.arange(len(cell_of)), "cell": cell_of})
    )
    bucketed_vectors = (
        index.rows.join(F.broadcast(leaves), "leaf")
        .join(F.broadcast(cells), "cell")
        .select(
            "vec_id",
            "embedding",
            "leaf",
            "cell",
            hash_bucket(F.col("shards"), "vec_id"),
            replicate_to_buckets(F.col("lanes")),
        )
        .toDF("vec_id", "embedding", "leaf", "cell", "shard", "lane")
    )
    bucketed_queries = (
        routed.join(F.broadcast(cells.drop("shards")), "cell")
        .select(
            "query_id",
            "embedding",
            "leaves",
            "cell",
            replicate_to_buckets(F.col("shards")),
            hash_bucket(F.col("lanes"), "query_id"),
        )
        .toDF("query_id", "embedding", "leaves", "cell", "shard", "lane")
    )
    tiles = bucketed_queries.groupBy("cell", "shard", "lane").cogroup(
        bucketed_vectors.groupBy("cell", "shard", "lane")
    )
    candidates = tiles.applyInArrow(
        lambda tile_queries, tile_vectors: _search_leaves(
            tile_queries, tile_vectors, k
        ),
        _NEIGHBOURS_SCHEMA,
    )
    return rank_neighbours(candidates.drop("leaf"), k, F.desc("score"))


def _filter_valid_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    valid_queries = get_valid_vectors(queries).filter(
        F.size("embedding") == index.tree.centres.shape[1]
    )
    return valid_queries.withColumnRenamed("vec_id", "query_id")


def _rescale_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    vectors = column_to_matrix(column)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _rescale_vectors(column)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _route_queries(
    tree: KMeansTree,
    leaf_sizes: list[int],
    cell_of: np.ndarray,
    shards: np.ndarray,
    visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Traverse the tree for each query and emit one row per cell, listing the leaves to visit in that cell."""

    def select_leaves(point: np.ndarray) -> list[int]:
        selected, num_candidates = [], 0
        for leaf in tree.best_bins(point):
            if len(selected) >= visits and num_candidates > k:
                break
            selected.append(leaf)
            num_candidates += leaf_sizes[leaf]
        return sorted(leaf for leaf in selected if leaf_sizes[leaf])

    for batch in batches:
        for queries in (
            batch.slice(offset, _QUERY_BATCH_SIZE)
            for offset in range(0, len(batch), _QUERY_BATCH_SIZE)
        ):
            query_leaves = [
                select_leaves(point)
                for point in _normalize_vectors(queries["embedding"])
            ]
            leaves = np.concatenate(query_leaves, dtype=np.int32)
            query_idx = parent_indices(list(map(len, query_leaves)))
            starts = run_starts(query_idx, cell_of[leaves])
            rows = queries.take(query_idx[starts])
            cells = cell_of[leaves[starts]]
            routing_columns = [
                cells,
                shards[cells],
                to_list_column(leaves, np.append(starts, len(leaves))),
            ]
            yield pa.record_batch(
                [*rows.columns, *routing_columns],
                [*rows.schema.names, "cell", "shards", "leaves"],
            )


def _search_leaves(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Score each leaf's vectors against the queries that visit it and return the top ``k`` per query."""
    if not queries.num_rows or not rows.num_rows:
        return pa.table({})
    rows = rows.sort_by("leaf")
    query_leaves = to_contiguous_array(queries["leaves"])
    query_vectors = _normalize_vectors(queries["embedding"])
    index_vectors = _normalize_vectors(rows["embedding"])
    leaf_ids = rows["leaf"].to_numpy()
    leaves = query_leaves.flatten().to_numpy()
    queries_by_leaf = parent_indices(query_leaves.value_lengths().to_numpy())[
        np.argsort(leaves, kind="stable")
    ]
    query_offsets = lengths_to_offsets(np.bincount(leaves, minlength=leaf_ids[-1] + 1))

    scores = np.full((len(query_vectors), len(index_vectors)), -np.inf)
    boundaries = np.append(run_starts(leaf_ids), len(index_vectors))
    for start, stop in zip(boundaries[:-1], boundaries[1:]):
        query_idx = queries_by_leaf[
            query_offsets[leaf_ids[start]] : query_offsets[leaf_ids[start] + 1]
        ]
        scores[query_idx, start:stop] = (
            query_vectors[query_idx] @ index_vectors[start:stop].T
        )
    return _select_top_k(scores, queries, rows, k)


def _brute_force_search(
    queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_vectors = _normalize_vectors(queries["embedding"])
    for batch in batches:
        for rows in (
            batch.slice(offset, _ROW_BATCH_SIZE)
            for offset in range(0, len(batch), _ROW_BATCH_SIZE)
        ):
            yield from _select_top_k(
                query_vectors @ _normalize_vectors(rows["embedding"]).T,
                queries,
                rows,
                k,
            ).to_batches()


def _select_top_k(
    scores: np.ndarray, queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return the top ``k`` rows per query. Candidates are rescored pair by pair so that equal vectors tie exactly."""
    query_ids = queries["query_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    scores[query_ids[:, None] == vec_ids] = -np.inf
    kth = max(len(vec_ids) - k, 0)
    thresholds = np.maximum(np.partition(scores, kth, axis=1)[:, kth], -1) - 1e-9
    query_idx, row_idx = np.nonzero(scores >= thresholds[:, None])

    query_vectors = _rescale_vectors(queries["embedding"])
    index_vectors = _rescale_vectors(rows["embedding"])
    exact_scores = np.empty(len(row_idx))
    for offset in range(0, len(row_idx), _ROW_BATCH_SIZE):
        batch = slice(offset, offset + _ROW_BATCH_SIZE)
        exact_scores[batch] = (
            query_vectors[query_idx[batch]] * index_vectors[row_idx[batch]]
        ).sum(axis=1)
    exact_scores /= (
        np.linalg.norm(query_vectors, axis=1)[query_idx]
        * np.linalg.norm(index_vectors, axis=1)[row_idx]
    )
    top_k = first_per_group(k, query_idx, -exact_scores, vec_ids[row_idx])
    columns = [
        query_ids[query_idx[top_k]],
        vec_ids[row_idx[top_k]],
        exact_scores[top_k],
        rows["leaf"].to_numpy()[row_idx[top_k]],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "leaf"])
