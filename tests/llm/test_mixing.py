"""Test source mixing against targets computed from per-source token counts."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from offblock.llm import queries
from offblock.llm.mixing import MixTarget, mix_sources
from tests.llm.support import table, with_conflicting_columns
from tests.support import sorted_rows
from tests.test_query_plans import explain_plan

DOC_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
MAX_DOC_SIZE = 50


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(["web", "books", "code", None], [80, 12, 5, 3], k=3000)
    return [
        (n, source, rng.randint(1, MAX_DOC_SIZE)) for n, source in enumerate(sources)
    ]


def mixed(spark, rows, **target_options) -> pd.DataFrame:
    sampled_df = mix_sources(
        table(spark, rows, DOC_SIZES_SCHEMA),
        MixTarget(block_rows=20, **target_options),
        F.col("size"),
    )
    return sampled_df.toPandas().fillna({"source": "none"})


def total_size_by_source(rows) -> pd.Series:
    return (
        pd.DataFrame(rows, columns=["doc_id", "source", "size"])
        .fillna("none")
        .groupby("source")["size"]
        .sum()
    )


def test_meets_target_entropy_and_source_quotas(spark, tight_spark, rows):
    sampled = mixed(spark, rows, entropy=0.85, budget=0.8)
    source_sizes = total_size_by_source(rows)
    raw_weights = source_sizes ** sampled.exponent[0]
    weights = raw_weights / raw_weights.sum()
    assert -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(
        0.85, abs=1e-6
    )
    np.testing.assert_allclose(sampled.groupby("source").weight.first(), weights)
    quotas = (0.8 * source_sizes.sum() * weights).round()
    assert (
        (quotas - sampled.groupby("source")["size"].sum())
        .between(0, MAX_DOC_SIZE - 1)
        .all()
    )

    assert not sampled.duplicated(["doc_id", "epoch"]).any()
    for source, group in sampled.groupby("source"):
        assert (group.groupby("epoch")["size"].sum()[:-1] == source_sizes[source]).all()
        blocks = (
            group.groupby(["progress", "epoch", "block"])["size"].sum().reset_index()
        )
        np.testing.assert_allclose(
            blocks.progress * quotas[source], blocks["size"].cumsum() - blocks["size"]
        )
    code_blocks_by_epoch = (
        sampled[sampled.source == "code"]
        .sort_values("progress")
        .groupby("epoch")
        .block.unique()
    )
    assert list(code_blocks_by_epoch[0]) != list(code_blocks_by_epoch[1]) and set(
        code_blocks_by_epoch[0]
    ) == set(code_blocks_by_epoch[1])

    resampled = mixed(tight_spark, rows[::-1], entropy=0.85, budget=0.8)
    assert {*zip(resampled.doc_id, resampled.epoch)} == {
        *zip(sampled.doc_id, sampled.epoch)
    }


def test_max_epochs_caps_upsampling(spark, rows):
    sampled = mixed(spark, rows, entropy=1.0, max_epochs=2.0)
    assert sampled.doc_id.value_counts().max() == 2
    assert (
        sampled.groupby("source")["size"].sum() / total_size_by_source(rows)
    ).max() == 2


def test_mix_meeting_target_entropy_is_unchanged_and_uses_no_python_udfs(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, "d " * 99_999, None),
    ]
    docs = table(
        spark, [*rows, (4, "", "void")], "doc_id bigint, text string, source string"
    )
    sampled_df = mix_sources(
        with_conflicting_columns(docs, "epoch", "key", "row", "origin"),
        MixTarget(entropy=0),
    )
    assert sorted_rows(sampled_df, "doc_id", "epoch", "exponent", "key") == [
        (n, 0, 1, ["stale"]) for n in (1, 1, 2, 3, None)
    ]
    assert not any(
        operator in explain_plan(sampled_df)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_handles_empty_input_and_rejects_infeasible_target(spark):
    assert mixed(spark, []).empty
    with pytest.raises(ValueError, match="at most max_epochs"):
        MixTarget(budget=3, max_epochs=2)


def test_mixture_token_count_matches_corpus_size(spark, data_root):
    word_counts = (
        pd.read_parquet(data_root / "sf0.001/documents.parquet")
        .text.str.split()
        .str.len()
    )
    sampled = queries.source_mixture(spark, str(data_root / "sf0.001")).toPandas()
    shortfall = (
        sampled.groupby("source").weight.first() * word_counts.sum()
        - sampled.groupby("source").n_tokens.sum()
    )
    assert sampled.groupby("source").weight.first().sum() == pytest.approx(1)
    assert shortfall.between(-0.5, word_counts.max()).all()
