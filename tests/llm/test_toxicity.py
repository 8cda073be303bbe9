"""Test deobfuscation against brute-force search and the toxicity classifier on unseen texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from offblock.llm import queries, toxicity
from offblock.llm.deobfuscation import deobfuscate, readings
from offblock.llm.minhash import min_hash_shingles, signatures
from offblock.llm.toxicity import (
    fit_logistic_regression,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    insert_insults,
    generate_text,
    generate_rare_insult_corpus,
    table,
    with_conflicting_columns,
)
from tests.support import sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Hand-written obfuscations of the synthetic insults, mapped to their plain spellings.
OBFUSCATED_INSULTS = {
    "N1TW1T": "nitwit",
    "bl0ckh3@d!": "blockhead",
    "d o l t": "dolt",
    "o.a.f.i.s.h": "oafish",
    "niiiiitwittt": "nitwit",
    "block head": "blockhead",
    "d-0-l-7": "dolt",
    "0af!$h": "oafish",
    "d\N{CYRILLIC SMALL LETTER O}l\N{ZERO WIDTH SPACE}t": "dolt",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(300)]
    texts = [
        insert_insults(rng, text) if n % 5 == 0 else text
        for n, text in enumerate(texts)
    ]
    near_duplicates = [(1000 + 5 * n, f"{texts[0]} harmless {n}") for n in range(40)]
    docs = [
        *enumerate(texts),
        *near_duplicates,
        (1, texts[1]),
        (301, None),
        (302, ""),
        (None, "x"),
        (303, "y"),
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in docs[:-2]] + [
        (None, 1),
        (303, None),
        (999_999, 1),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(table(spark, docs), "toxic", "restored"),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_deobfuscation_restores_insults_and_preserves_plain_words(spark, model):
    plain_text = generate_text(random.Random(1), 300)
    texts = [
        *(f"katuk {obfuscated} rikbre" for obfuscated in OBFUSCATED_INSULTS),
        plain_text.title() + "...",
        None,
        " \n",
        "12 + 345",
    ]
    expected = [
        *(f"katuk {word} rikbre" for word in OBFUSCATED_INSULTS.values()),
        plain_text,
        "",
        "",
        "",
    ]
    deobfuscated_df = deobfuscate(table(spark, enumerate(texts)), model.characters)
    assert sorted_rows(deobfuscated_df, "doc_id", "restored") == list(
        enumerate(expected)
    )


def test_viterbi_finds_minimum_cost_path(model):
    char_model = model.characters
    rng = random.Random(2)

    def compute_path_cost(path) -> int:
        state = char_model.successors[0, char_model.symbol(" ")]
        total = 0
        for candidate, emission_cost in (*path, (" ", 0)):
            total += emission_cost + int(
                char_model.costs[state, char_model.symbol(candidate)]
            )
            state = char_model.successors[state, char_model.symbol(candidate)]
        return total

    segments = [
        "".join(rng.choices("dolltka01 .$*q", k=rng.randint(1, 6))) for _ in range(200)
    ]
    for segment, decoded in zip(segments, char_model.decode(pa.array(segments))):
        repeat_counts = [
            i - len(segment[:i].rstrip(character))
            for i, character in enumerate(segment)
        ]
        paths = product(*map(readings, segment, repeat_counts))
        scored_paths = [
            (
                compute_path_cost(path),
                " ".join("".join(candidate for candidate, _ in path).split()),
            )
            for path in paths
        ]
        assert (min(scored_paths)[0], decoded) in scored_paths


def test_detects_obfuscated_insults_including_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    clean = [
        None,
        "",
        "?!",
        "x" * 100_000,
        "harmless " * 9,
        generate_text(rng, 100),
        generate_text(rng, 50_000),
    ]
    toxic = [
        f"{generate_text(rng, 60)} {obfuscated} {generate_text(rng, 20)} d0lt n i t w i t"
        for obfuscated in OBFUSCATED_INSULTS
    ]
    rows = [
        *enumerate(clean + toxic),
        (None, toxic[0]),
        (7, toxic[0]),
        (99, f"{clean[-1]} {' ka '.join(OBFUSCATED_INSULTS)}"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(table(spark, rows), "score"), model
    )

    assert scored_df.columns == [
        "doc_id",
        "text",
        "score",
        "computed",
        "odd.name",
        "suspect_words",
    ]
    actual = scored_df.collect()
    assert [row.score >= 0.5 for row in actual] == [False] * len(clean) + [True] * (
        len(toxic) + 3
    )
    assert (
        all(0 < row.score < 1 for row in actual)
        and actual[0].score == actual[1].score == actual[5].score
    )
    assert actual[-1].suspect_words == ["blockhead", "dolt", "nitwit", "oafish"]


def test_model_without_training_data_predicts_non_toxic(spark):
    empty_model = fit_toxicity_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert (
        score_toxicity(table(spark, [(1, "nitwit d0lt")]), empty_model).first().score
        < 0.5
    )
    assert score_toxicity(table(spark, []), empty_model).count() == 0


def test_trains_on_all_labelled_documents(spark):
    docs, labels, insults = generate_rare_insult_corpus()
    fitted_model = fit_toxicity_model(
        table(spark, docs), table(spark, labels, LABELS_SCHEMA)
    )
    assert (
        len({fitted_model.lexicon.get(f" {insult} ") for insult in insults} | {None})
        == 2
    )
    assert (fitted_model.score(pa.array(insults))[0] >= 0.5).all()


def test_training_set_deduplication_keeps_distinct_examples(tight_spark):
    rng = random.Random(6)
    footer = generate_text(rng, 20)
    repeated_text = generate_text(rng, 200)
    distinct = [
        *(f"{generate_text(rng, 30)} {footer}" for _ in range(100)),
        footer,
        repeated_text,
        "",
    ]
    duplicates = [footer, "", *(f"{repeated_text} {n}" for n in range(600))]
    rows = [
        *((n, text, 0) for n, text in enumerate(distinct + duplicates)),
        (9999, repeated_text, 1),
    ]
    deduplicated_df = toxicity._drop_near_duplicates(
        table(tight_spark, rows, "doc_id bigint, text string, toxic int")
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        *range(len(distinct)),
        9999,
    ]


def test_calibration_matches_full_data_fit_regardless_of_partitioning(spark, model):
    rng = random.Random(5)
    texts = [
        (
            insert_insults(rng, generate_text(rng, n % 90))
            if n % 3 == 0
            else generate_text(rng, 9)
        )
        for n in range(600)
    ]
    labels = [int((n % 3 == 0) != (rng.random() < 0.1)) for n in range(600)]
    features, _ = toxicity._extract_features(model.lexicon, pa.array([*texts, ""]))
    examples_df = table(spark, zip(texts, labels), "restored string, toxic int")
    single_partition_fit, multi_partition_fit = (
        toxicity._calibrate(
            examples_df.repartition(num_partitions), model.lexicon
        ).tolist()
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_fit
        == multi_partition_fit
        == pytest.approx(
            fit_logistic_regression(features, np.array([*labels, 0]), np.ones(601)),
            abs=1e-6,
        )
    )


def test_distinguishes_shingles_with_colliding_truncated_hashes():
    shingle_sets = [np.array([shingle], np.uint64) for shingle in (7, 7 + (1 << 40), 7)]
    assert len(np.unique(signatures(shingle_sets, 3), axis=0)) == 1
    assert min_hash_shingles(shingle_sets, 3).tolist() == [
        [7] * 3,
        [7 + (1 << 40)] * 3,
        [7] * 3,
    ]


def test_logistic_regression_converges_on_heavy_tailed_and_separable_data():
    rng = np.random.default_rng(4)
    for noise in (0, 0.2):
        features = np.column_stack([np.ones(500), rng.standard_cauchy((500, 2)) ** 2])
        labels = ((features[:, 1] > 3) ^ (rng.random(500) < noise)).astype(int)
        coefficients = fit_logistic_regression(features, labels, np.ones(500))
        residuals = (1 + np.tanh(features @ coefficients / 2)) / 2 - labels
        assert features.T @ residuals + 0.1 * coefficients == pytest.approx(
            np.zeros(3), abs=0.01
        )


def test_accuracy_on_held_out_labels(spark, data_root):
    scores = queries.toxicity(spark, str(data_root / "sf0.01")).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(data_root / "sf0.01/labels.parquet")
    )
    assert len(scores) == 1000 and len(held_out) > 50
    assert (held_out.predicted == held_out.toxic).mean() >= 0.97
