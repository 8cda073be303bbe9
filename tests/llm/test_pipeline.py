"""Per-stage and end-to-end pipeline tests on a synthetic corpus."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from offblock.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    insert_insults,
    generate_text,
    generate_rare_insult_corpus,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support import sorted_rows

TOXIC_IDS = set(range(0, 240, 6))
DUPLICATE_IDS = {300, 301}
NON_ALPHABETIC_IDS = {400, 401, 402}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, rows = random.Random(0), []
    for n in range(240):
        language = rng.choice(["north", "south"])
        source = rng.choices(["web", "books", None], [8, 1, 1])[0]
        text = generate_text(rng, rng.randint(60, 120), language)
        rows.append(
            (
                n,
                insert_insults(rng, text) if n in TOXIC_IDS else text,
                language,
                source,
                len(text),
            )
        )
    rows += [
        (300, *rows[1][1:]),
        (301, rows[2][1].upper() + " ka", *rows[2][2:]),
        rows[3],
        (None, generate_text(rng, 3000)),
    ]
    return rows + [(400, None), (401, ""), (402, "12 34", "north", "web", 5)]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory) -> str:
    labels = [(n, int(n in TOXIC_IDS)) for n in range(180)], "doc_id bigint, toxic int"
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=(rows, DOCUMENTS_SCHEMA),
        labels=labels,
    )


def test_each_stage_consumes_previous_stage_output(spark, rows, data_dir):
    docs, id_counts = table(spark, rows, DOCUMENTS_SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(spark, [], DOCUMENTS_SCHEMA).dtypes
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "epoch", "token_ids"),
                data_dir,
            )
        )
        id_counts[name] = Counter(doc_id for (doc_id,) in sorted_rows(docs, "doc_id"))

    assert id_counts["toxicity"] == Counter(
        row[0] for row in rows if row[0] not in TOXIC_IDS
    )
    assert id_counts["toxicity"] - id_counts["language_id"] == Counter(
        NON_ALPHABETIC_IDS
    )
    assert id_counts["language_id"] - id_counts["near_duplicates"] == Counter(
        {3, *DUPLICATE_IDS}
    )
    assert (
        set(id_counts["source_mixing"]) < set(id_counts["near_duplicates"])
        and max(id_counts["source_mixing"].values()) > 1
    )
    assert id_counts["bpe_encoding"] == id_counts["source_mixing"]
    assert set(sorted_rows(docs.selectExpr("round_trip AND n_tokens > 0"))) == {(True,)}
    assert sorted_rows(corpus_pipeline.run(spark, data_dir)) == sorted_rows(docs)


def test_toxicity_stage_trains_on_all_labels(spark, tmp_path):
    docs, labels, insults = generate_rare_insult_corpus()
    data_dir = write_tables(
        tmp_path,
        documents=(docs, DOCUMENTS_SCHEMA),
        labels=(labels, "doc_id bigint, toxic int"),
    )
    unseen_df = table(spark, enumerate(["harmless", *insults]), DOCUMENTS_SCHEMA)
    assert sorted_rows(
        corpus_pipeline.drop_toxic(spark, unseen_df, data_dir), "text"
    ) == [("harmless",)]


def test_toxicity_stage_trains_on_distinct_texts_with_shared_footer(spark, tmp_path):
    # The insults and the footer are synthetic test data.
    rng = random.Random(1)
    insults = generate_rare_insult_corpus()[2][:40]
    footer = generate_text(rng, 20)
    prefixes = insults * 6 + [""] * 1500
    docs = [
        (n, f"{prefix} {generate_text(rng, 20)} {footer}")
        for n, prefix in enumerate(prefixes)
    ]
    labels = [(n, int(prefix != "")) for n, prefix in enumerate(prefixes)]
    data_dir = write_tables(
        tmp_path,
        documents=(docs, DOCUMENTS_SCHEMA),
        labels=(labels, "doc_id bigint, toxic int"),
    )
    unseen_df = table(spark, enumerate([footer, *insults]), DOCUMENTS_SCHEMA)
    assert sorted_rows(
        corpus_pipeline.drop_toxic(spark, unseen_df, data_dir), "text"
    ) == [(footer,)]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=([], DOCUMENTS_SCHEMA),
        labels=([], "doc_id bigint, toxic int"),
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0
