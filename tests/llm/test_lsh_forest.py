"""Test the LSH forest similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest
import regex

from offblock.llm.components import component_roots
from offblock.llm.lsh_forest import (
    LshForestConfig,
    drop_near_duplicates,
    cluster_similar_documents,
)
from offblock.llm.minhash import shingle_sets, signatures
from offblock.llm.words import hash_words
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import sorted_rows

WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def brute_force_similarity_classes(
    texts: list[str | None],
) -> list[tuple[int, int, int]]:
    def get_shingles(text: str) -> set:
        words = WORD_PATTERN.findall(text.lower())
        return {
            tuple(words[start : start + 5]) or text
            for start in range(max(len(words) - 4, 1))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in enumerate(texts) if text}
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for left, right in combinations(shingles, 2):
        if 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            root_id, merged_id = sorted((class_ids[left], class_ids[right]))
            class_ids = [
                root_id if class_id == merged_id else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, link_counts))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_and_links_match_brute_force_when_groups_span_blocks(tight_spark):
    rng = random.Random(0)
    base_text = generate_text(rng, 100)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    chain_words = generate_text(rng, 400).split()
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(90)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(3, 40))}" for _ in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [generate_text(rng, 50) for _ in range(20)] + [
        long_text,
        apply_random_edits(rng, long_text, 200),
        long_text[: len(long_text) // 2],
    ]
    texts += [None, None, "", "", "?!", "?!", "!?", "Ka, tuk", "ka TUK!", "tuk ka"]
    # This pair's Jaccard similarity is exactly at the threshold.
    texts += ["a b c d e f g h", "a b c d e f g h i"]
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        table(tight_spark, enumerate(texts)), "id", "labels", "class_id"
    )
    result = cluster_similar_documents(docs, LshForestConfig(block_rows=16))
    assert sorted_rows(
        result, "doc_id", "class_id", "n_links"
    ) == brute_force_similarity_classes(texts)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    rows = [
        (5, "ka tuk"),
        (3, "ka tuk"),
        (3, "ka tuk"),
        (7, "rik"),
        (7, "sko"),
        (None, "ka tuk"),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows).select("text", "doc_id"), "row", "variant", "n_rows"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated, "doc_id") == [(3,), (7,), (8,), (9,), (None,)]


def test_empty_input_returns_no_classes(spark):
    assert cluster_similar_documents(table(spark, [])).count() == 0


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        "Über über—ÜBER 12 x\0y",
        "",
        "…",
        "abcdefgh abcdefghabcdefgh abcdefgh1 1abcdefgh 東京 x" + "é" * 999,
    ]
    hashes, counts = hash_words(pa.array(texts))
    words = [WORD_PATTERN.findall(text.lower()) for text in texts]
    assert counts.tolist() == list(map(len, words))
    assert (
        len({*zip(sum(words, []), hashes)}) == len({*sum(words, [])}) == len({*hashes})
    )


def test_prefix_collision_rate_matches_expected_probability():
    config, rng = LshForestConfig(), random.Random(1)
    word_lists = [
        [f"w{rng.random()}".replace(".", "") for _ in range(104)] for _ in range(300)
    ]
    full_signatures, truncated_signatures = (
        signatures(
            shingle_sets(pa.array([" ".join(words[:size]) for words in word_lists]), 5),
            320,
        )
        for size in (104, 84)
    )
    assert (full_signatures == truncated_signatures).mean() == pytest.approx(
        config.threshold, abs=0.01
    )
    assert (full_signatures == truncated_signatures).reshape(-1, 8).all(
        axis=1
    ).mean() == pytest.approx(config.threshold**8, abs=0.015)
    assert (
        config.shortest_prefix == 6
        and LshForestConfig(threshold=0.95).shortest_prefix == 8
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshForestConfig(trees=2)


def test_long_path_forms_single_connected_component(spark):
    nodes = random.Random(2).sample(range(40), 40)
    edges = table(
        spark,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(51, 50)],
        "id long, root long",
    )
    assert sorted_rows(component_roots(edges)) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
    ]
