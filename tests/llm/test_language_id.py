"""Test the GRU's gradients and its predictions on synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from offblock.llm import queries
from offblock.llm.gru import PADDING_ID, ByteGru
from offblock.llm.language_id import (
    fit_language_model,
    identify_languages,
    segment_languages,
)
from tests.llm.support import SYLLABLES, generate_text, table, with_conflicting_columns
from tests.support import sorted_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 50, language), language)
        for language in ["north"] * 200 + ["south", "east"] * 10
    ]
    edge_cases = [
        (None, "north"),
        ("", "south"),
        ("1234", "digits"),
        ("katuk", None),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(
            table(spark, rows + edge_cases, LABELLED_SCHEMA), "rate", "pos"
        ),
        300,
        steps=100,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 2, rng))
    )
    windows = rng.integers(0, 4, (9, 5))
    labels = rng.integers(0, 2, (9, 5))
    windows[6:, 0] = PADDING_ID

    def compute_loss(perturbed_network: ByteGru) -> float:
        label_probs = np.take_along_axis(
            perturbed_network.probabilities(windows), labels[None], 0
        )[0]
        return -np.log(label_probs[windows != PADDING_ID]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * perturbation})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, perturbation), rel=1e-5
        )


def test_padding_does_not_affect_predictions(model):
    window = np.frombuffer(b"katuk mipe", np.uint8).astype(int)[:, None]
    padded_probs = model.network.probabilities(
        np.vstack([window, np.full((7, 1), PADDING_ID)])
    )
    np.testing.assert_allclose(
        padded_probs[:, : len(window)], model.network.probabilities(window), atol=1e-6
    )


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    rng = random.Random(1)
    cases = [
        (generate_text(rng, 12, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    cases += [
        (
            generate_text(rng, 2000, "north") + generate_text(rng, 30_000, "south"),
            "south",
        ),
        cases[0],
    ]
    cases += [(text, "und") for text in (None, "", " 12 + 3 €", "🛫")]
    predictions = identify_languages(
        with_conflicting_columns(
            table(spark, cases, LABELLED_SCHEMA), "score", "lang_pred"
        ),
        model,
    ).collect()
    assert model.languages == ("east", "north", "south")
    assert [row.lang_pred for row in predictions] == [
        row.lang for row in predictions
    ] and len(predictions) == len(cases)
    assert all(
        row.score == 0 if row.lang == "und" else 0.7 < row.score <= 1
        for row in predictions
    )


def test_segments_text_at_language_boundary(spark, model):
    rng = random.Random(2)
    north_text = generate_text(rng, 60, "north")
    east_text = generate_text(rng, 60, "east")
    mixed, empty = segment_languages(
        table(spark, [(1, f"{north_text} {east_text}"), (2, None)]), model
    ).collect()
    assert [span.lang for span in mixed.spans] == [
        "north",
        "east",
    ] and empty.spans == []
    assert (
        mixed.spans[0].end
        == mixed.spans[1].start
        == pytest.approx(len(north_text.encode()), abs=4)
    )
    assert mixed.spans[1].end == len(mixed.text.encode())


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert sorted_rows(
        identify_languages(table(spark, [(1, "katuk")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert sorted_rows(
        segment_languages(table(spark, [(1, "katuk")]), empty_model), "spans"
    ) == [([],)]
    assert identify_languages(table(spark, []), empty_model).count() == 0


def test_accuracy_on_held_out_documents(spark, data_root):
    predictions = queries.language_id(spark, str(data_root / "sf0.01")).toPandas()
    held_out_docs = predictions[predictions.held_out].merge(
        pd.read_parquet(data_root / "sf0.01/documents.parquet")
    )
    assert len(predictions) == 1000 and len(held_out_docs) > 300
    assert (held_out_docs.lang_pred == held_out_docs.lang).mean() >= 0.99
