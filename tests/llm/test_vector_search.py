"""Test cosine and Hamming nearest-neighbour search against brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from offblock.llm import queries
from offblock.llm.hamming_search import nearest_codes, sign_codes
from offblock.llm.nearest_neighbours import (
    build_index,
    calibrate,
    nearest_neighbours,
    search,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
CODES_SCHEMA = "vec_id bigint, code binary"


def nearest_by_cosine(vectors: dict[int, np.ndarray], query_ids, k: int) -> list[tuple]:
    unit_vectors = {n: vector / np.linalg.norm(vector) for n, vector in vectors.items()}
    neighbours = []
    for query_id in query_ids:
        scored = sorted(
            (-math.fsum(unit_vectors[query_id] * unit_vector), n)
            for n, unit_vector in unit_vectors.items()
            if n != query_id
        )
        neighbours += [
            (query_id, rank, n, pytest.approx(-score, abs=1e-12))
            for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return neighbours


def recall(actual_df, expected) -> float:
    return len(
        {*sorted_rows(actual_df, "query_id", "vec_id")} & {row[::2] for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def clustered(spark):
    """Return the index, queries and exact neighbours for 40 clusters of vectors. A third of the vectors are identical."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 12))[rng.integers(0, 40, 1500)] + rng.normal(
        0, 0.3, (1500, 12)
    )
    points[::3] = points[0]
    embeddings = with_conflicting_columns(
        table(spark, enumerate(points), VECTORS_SCHEMA), "leaf", "score", "query_id"
    )
    expected = nearest_by_cosine(dict(enumerate(points)), range(0, 1500, 10), 5)
    return (
        build_index(embeddings, 4, 16, sample_rows=900),
        embeddings.where("vec_id % 10 = 0"),
        expected,
    )


def test_searching_all_leaves_is_exact_with_split_cells(clustered):
    index, queries_df, expected = clustered
    assert index.leaf_sizes.sum() == 1500 and index.leaf_sizes.max() >= 500
    assert (
        sorted_rows(
            search(
                index,
                queries_df,
                5,
                len(index.leaf_sizes),
                cell_rows=200,
                lane_queries=60,
            )
        )
        == expected
    )


def test_calibration_reaches_target_recall_with_few_leaves(clustered):
    index, queries_df, expected = clustered
    leaves_to_search, measured_recall = calibrate(
        index, queries_df, 5, target_recall=0.95, probes=80
    )
    assert measured_recall >= 0.95 and leaves_to_search < len(index.leaf_sizes) / 4
    assert recall(search(index, queries_df, 5, leaves_to_search), expected) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0]),
        (2, [3e300, 4e300]),
        (3, [-1e-300, 0]),
        (4, [2.0, 0]),
        (4, [2.0, 0]),
        (4, [5.0, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 2, 3],
    ]
    embeddings = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1])],
        VECTORS_SCHEMA,
    )
    neighbours_df = nearest_neighbours(
        embeddings, embeddings.where("vec_id NOT IN (2, 3, 4)")
    )
    assert sorted_rows(neighbours_df) == [
        (1, 1, 4, 1, 1),
        (1, 2, 2, pytest.approx(0.6), 1),
        (1, 3, 3, -1, 1),
    ]
    assert sorted_rows(sign_codes(embeddings)) == [
        (1, b"\x80"),
        (2, b"\xc0"),
        (3, b"\0"),
        (4, b"\x80"),
        (16, b"\xe0"),
    ]


def test_empty_tables_have_no_neighbours(spark):
    for search_fn, schema, value in (
        (nearest_neighbours, VECTORS_SCHEMA, [1.0]),
        (nearest_codes, CODES_SCHEMA, b"a"),
    ):
        empty_df = table(spark, [], schema)
        single_row_df = table(spark, [(1, value)], schema)
        assert (
            search_fn(empty_df, single_row_df).count()
            == search_fn(single_row_df, empty_df).count()
            == search_fn(single_row_df, single_row_df).count()
            == 0
        )


def test_recall_on_embeddings_dataset(spark, data_root):
    embeddings = pd.read_parquet(data_root / "sf0.1/embeddings.parquet")
    vectors = {
        n: vector.astype(float)
        for n, vector in zip(embeddings.vec_id, embeddings.embedding)
    }
    expected = nearest_by_cosine(vectors, [n for n in vectors if n % 50 == 0], 5)
    assert (
        recall(queries.cosine_neighbours(spark, str(data_root / "sf0.1")), expected)
        >= 0.9
    )


@pytest.mark.parametrize(("width", "count"), [(8, 600), (3, 600), (16, 4)])
def test_hamming_neighbours_are_exact_across_shards_and_query_batches(
    spark, width, count
):
    rng = np.random.default_rng(width)
    codes = [rng.bytes(width) if n % 3 else bytes(width) for n in range(count)]
    int_codes = list(map(int.from_bytes, codes))
    expected = []
    for query_id in range(0, count, 7):
        scored = sorted(
            ((int_codes[query_id] ^ code).bit_count(), n)
            for n, code in enumerate(int_codes)
            if n != query_id
        )
        expected += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(scored[:6], 1)
        ]

    edge_case_rows = [
        (1, codes[1]),
        (None, codes[0]),
        (7000, None),
        (7007, b""),
        (7014, bytes(width + 1)),
    ]
    codes_df = with_conflicting_columns(
        table(spark, [*enumerate(codes), *edge_case_rows], CODES_SCHEMA),
        "distance",
        "bound",
        "shard",
    )
    neighbours_df = nearest_codes(
        codes_df, codes_df.where("vec_id % 7 = 0"), 6, shard_rows=150, lane_queries=40
    )
    assert sorted_rows(neighbours_df) == expected
