"""Test tree-reduction BPE encoding against tiktoken, and round-trip decoding to bytes."""

from __future__ import annotations

import hashlib
import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import queries
from offblock.llm.bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_tokens,
    encode_texts,
    join,
    merge_pairs,
    segment_recursively,
)
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import sorted_rows


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return queries.load_multilingual_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("'lrevs \n\t1é!", max_size=40), st.integers(1, 8))
def test_recursive_segmentation_matches_regex_for_any_leaf_size(text, leaf_size):
    split = regex.compile(SPLIT_PATTERN).findall
    assert segment_recursively(text, split, leaf_size, margin=2) == split(text)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.tuples(*[st.text("ab", max_size=20)] * 3),
)
def test_join_is_associative_and_matches_direct_merge_for_any_ranks(tokens, parts):
    merge = partial(
        merge_pairs, {token.encode(): rank for rank, token in enumerate(tokens)}
    )
    combine, (a, b, c) = partial(join, segment=merge, margin=1), (
        merge(part.encode()) for part in parts
    )
    assert (
        combine(combine(a, b), c)
        == combine(a, combine(b, c))
        == merge("".join(parts).encode())
    )


def test_encoding_matches_tiktoken_across_character_classes(ranks, library):
    code_points = [
        *range(0x600),
        *range(0x1680, 0x1690),
        *range(0x1800, 0x1810),
        *range(0x2000, 0x20A0),
        0x3000,
        0xFEFF,
    ]
    text = "".join(f"a{chr(code)}1 {chr(code)}{chr(code)}!" for code in code_points)
    assert np.frombuffer(Encoder(ranks).text(text), np.int32).tolist() == library(text)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, ranks, library):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "we'll\r\n\r\n  x\0",
        "<|endoftext|>",
        "東京🛫" * 500,
        "a" * 10_001,
    ]
    texts += [
        " " * 5000 + "x",
        "=" * 3333,
        generate_text(rng, 30_000),
        generate_text(rng, 2000, "east").replace(" ", ""),
        " ",
    ]
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    result = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    assert len(result) == len(texts)
    for row in result:
        assert (row.token_ids, row.decoded) == (
            library(row.text or ""),
            (row.text or "").encode(),
        )
    assert decode_tokens(encode_texts(table(spark, []), ranks), ranks).count() == 0


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [
        None,
        [],
        [ranks[b"a"]] * 3,
        [0, None],
        [-1],
        [0] * 600 + [len(ranks)],
    ]
    decoded = decode_tokens(
        table(spark, enumerate(token_id_lists), "n int, token_ids array<int>"), ranks
    )
    assert sorted_rows(decoded, "n", "decoded") == list(
        enumerate([b"", b"", b"aaa", None, None, None])
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 single bytes"):
        Encoder({b"a": 0})


def test_round_trip_digests_match_reference_for_all_documents(
    spark, data_root, library
):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pd.read_parquet(data_root / "sf0.001/documents.parquet")
    encoded = zip(docs.doc_id, docs.text, map(library, docs.text))
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert sorted_rows(
        queries.bpe_round_trip(spark, str(data_root / "sf0.001"))
    ) == sorted(expected)
