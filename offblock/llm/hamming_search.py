"""Exact k-NN search over binary codes using incremental multi-index hashing (Norouzi, Punjani and Fleet 2012).

Each code is split into m 16-bit segments, each with its own hash table. Step s probes segment s mod m at radius
s div m. Any code not found by step s differs from the query in more than s bits, so a query can terminate as soon
as the step reaches its kth verified distance.

Codes are partitioned into shards and queries into buckets (lanes), both of bounded size. The steps run in a few
passes. After each pass, results are merged across shards and completed queries are removed. The remaining queries
use their current kth distance as an upper bound in every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.arrays import (
    to_binary_column,
    get_binary_buffers,
    first_per_group,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from offblock.llm.batches import with_batch_columns
from offblock.llm.tiles import replicate_to_buckets, hash_bucket
from offblock.llm.vectors import rank_neighbours, get_valid_vectors
from offblock.operators.ordering import top_k_per_group
from offblock.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_steps,
)

_SEGMENT_BITS = 16
# Maximum segment radius searched in each pass.
_PASS_RADII = (2, 3, 4, _SEGMENT_BITS)
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, distance int"
_LOOKUP_BATCH_SIZE = 1 << 18


def sign_codes(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a binary ``code`` for each valid vector, with one bit per component, set if positive."""

    def pack_sign_bits(vectors: pa.Array) -> list[pa.Array]:
        lengths = vectors.value_lengths().to_numpy()
        offsets = lengths_to_offsets((lengths + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[concat_ranges(8 * offsets[:-1], lengths)] = (
            vectors.flatten().to_numpy() > 0
        )
        return [to_binary_column(np.packbits(bits), offsets)]

    return with_batch_columns(
        get_valid_vectors(embeddings), pack_sign_bits, F.col("embedding"), "code binary"
    ).drop("embedding")


def nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << _SEGMENT_BITS,
    lane_queries: int = 1024,
) -> DataFrame:
    """Find each query's ``k`` nearest codes by Hamming distance. Both inputs need ``vec_id`` and a binary ``code``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``distance``, excluding the query's own ID. If there are fewer than
    ``k`` other codes, all are returned. Ties are broken by the smaller ID. Rows are skipped if their ID is null or
    their code is null, empty or not of the most common length. Duplicate IDs keep the smallest code. Other columns
    are ignored, and empty inputs produce no rows.
    """
    spark = codes.sparkSession
    code_length = F.length("code").alias("length")
    with temporary_steps(spark) as persist_result:
        codes = materialize(_deduplicate_by_id(codes))
        num_bytes, _ = codes.groupBy(code_length).count().orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        # Keep k + 1 rows per code because one may be the query itself. Further duplicates could never win a tie.
        candidates = top_k_per_group(
            codes.filter(code_length == num_bytes), k + 1, ["code"], ["vec_id"]
        ).drop("position")
        corpus, corpus_metrics = materialize_with_metrics(candidates, rows="count(*)")
        search_k = min(k + 1, corpus_metrics["rows"])
        num_shards = math.ceil(corpus_metrics["rows"] / shard_rows)
        num_segments = (num_bytes + 1) // 2

        active_queries = (
            _deduplicate_by_id(queries)
            .filter(code_length == num_bytes)
            .withColumnRenamed("vec_id", "query_id")
        )
        active_queries, neighbours, steps = (
            active_queries.withColumn("bound", F.lit(8 * num_bytes)),
            spark.createDataFrame([], _NEIGHBOURS_SCHEMA),
            range(0),
        )
        for radius in _PASS_RADII:
            active_queries, query_metrics = materialize_with_metrics(
                active_queries.filter(F.col("bound") >= steps.stop), rows="count(*)"
            )
            if not query_metrics["rows"]:
                break
            steps = range(steps.stop, (radius + 1) * num_segments)
            new_neighbours = _search_pass(
                corpus,
                num_shards,
                active_queries,
                math.ceil(query_metrics["rows"] / lane_queries),
                search_k,
                steps,
            )
            neighbours = materialize(
                rank_neighbours(
                    new_neighbours.unionByName(neighbours), search_k, F.asc("distance")
                ).drop("rank")
            )
            kth_distances = neighbours.groupBy("query_id").agg(
                F.when(F.count("*") == search_k, F.max("distance")).alias("kth")
            )
            active_queries = active_queries.join(
                kth_distances, "query_id", "left"
            ).selectExpr("query_id", "code", "nvl(kth, bound) AS bound")
        return persist_result(
            rank_neighbours(
                neighbours.filter("query_id != vec_id"), k, F.asc("distance")
            )
        )


def _deduplicate_by_id(codes: DataFrame) -> DataFrame:
    valid_codes = codes.filter("vec_id IS NOT NULL AND length(code) > 0")
    return valid_codes.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("code").alias("code")
    )


def _search_pass(
    codes: DataFrame,
    num_shards: int,
    queries: DataFrame,
    num_lanes: int,
    k: int,
    steps: range,
) -> DataFrame:
    bucketed_queries = queries.select(
        "*",
        replicate_to_buckets(num_shards).alias("shard"),
        hash_bucket(num_lanes, "query_id").alias("lane"),
    )
    bucketed_codes = codes.select(
        "*",
        hash_bucket(num_shards, "vec_id").alias("shard"),
        replicate_to_buckets(num_lanes).alias("lane"),
    )
    cogrouped = bucketed_queries.groupBy("shard", "lane").cogroup(
        bucketed_codes.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        lambda query_table, code_table: _search_shard(
            query_table, code_table, k, steps
        ),
        _NEIGHBOURS_SCHEMA,
    )


def _search_shard(queries: pa.Table, codes: pa.Table, k: int, steps: range) -> pa.Table:
    """Return each query's ``k`` nearest codes in a shard, considering only codes first found during ``steps``."""
    if not queries.num_rows or not codes.num_rows:
        return pa.table({})
    query_segments = _split_segments(queries)
    code_segments = _split_segments(codes)
    vec_ids = codes["vec_id"].to_numpy()
    bounds = queries["bound"].to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)
    num_segments = len(code_segments)
    popcounts = np.bitwise_count(np.arange(1 << _SEGMENT_BITS))
    hash_tables = [
        (
            keys.argsort(kind="stable"),
            lengths_to_offsets(np.bincount(keys, minlength=len(popcounts))),
        )
        for keys in code_segments
    ]

    for step in steps:
        active_queries, (radius, segment) = np.flatnonzero(bounds >= step), divmod(
            step, num_segments
        )
        for query_rows, code_rows in _probe_buckets(
            *hash_tables[segment],
            query_segments[segment],
            active_queries,
            np.flatnonzero(popcounts == radius),
        ):
            segment_distances = np.bitwise_count(
                query_segments.take(query_rows, axis=1)
                ^ code_segments.take(code_rows, axis=1)
            )
            within_bound = np.flatnonzero(
                segment_distances.sum(axis=0, dtype=np.int32) <= bounds[query_rows]
            )
            segment_distances = segment_distances[:, within_bound].astype(np.int64)
            is_new = (
                segment_distances * num_segments + np.arange(num_segments)[:, None]
            ).min(axis=0) == step
            top_k = np.hstack(
                (
                    top_k,
                    np.stack(
                        (
                            query_rows[within_bound],
                            segment_distances.sum(axis=0),
                            vec_ids[code_rows[within_bound]],
                        )
                    )[:, is_new],
                )
            )
            top_k = top_k[:, first_per_group(k, *top_k)]
            is_kth = concat_ranges(0, np.bincount(top_k[0])) == k - 1
            bounds[top_k[0, is_kth]] = top_k[1, is_kth]
    return pa.table(
        {
            "query_id": queries["query_id"].take(top_k[0]),
            "vec_id": top_k[2],
            "distance": np.int32(top_k[1]),
        }
    )


def _probe_buckets(
    code_rows: np.ndarray,
    bucket_offsets: np.ndarray,
    query_keys: np.ndarray,
    query_rows: np.ndarray,
    masks: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query row, code row) pairs whose segments differ by one of the XOR masks."""
    for query_batch in batch_slices(
        np.full(len(query_rows), len(masks)), _LOOKUP_BATCH_SIZE
    ):
        probe_keys = (query_keys[query_rows[query_batch], None] ^ masks).ravel()
        probe_query_rows = np.repeat(query_rows[query_batch], len(masks))
        starts = bucket_offsets[probe_keys]
        sizes = bucket_offsets[probe_keys + 1] - starts
        for probe_batch in batch_slices(sizes, _LOOKUP_BATCH_SIZE):
            yield np.repeat(
                probe_query_rows[probe_batch], sizes[probe_batch]
            ), code_rows[concat_ranges(starts[probe_batch], sizes[probe_batch])]


def _split_segments(table: pa.Table) -> np.ndarray:
    """Split codes into 16-bit segments of shape (segment, row), zero-padding codes with an odd number of bytes."""
    data = get_binary_buffers(table["code"])[0].reshape(table.num_rows, -1)
    return np.pad(data, ((0, 0), (0, data.shape[1] % 2))).view(np.uint16).T.copy()
