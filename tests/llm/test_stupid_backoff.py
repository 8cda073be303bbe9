"""Test Stupid Backoff scores against a recursive in-memory reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from offblock.llm.stupid_backoff import backoff_scores
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import sorted_rows


def reference_ngram_counts(texts, order: int) -> Counter:
    tokenized_texts = [(text or "").split() for text in texts]
    spans = (
        (words, end, n)
        for words in tokenized_texts
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )
    return Counter(tuple(words[end - n : end]) for words, end, n in spans)


def reference_backoff_score(doc_id, text, counts: Counter, order: int) -> tuple:
    def score_ngram(ngram: tuple) -> tuple[float, int]:
        if not ngram:
            return 1 / max(counts[()], 1), 0
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]], 0
        lower_order_score, backoffs = score_ngram(ngram[1:])
        return 0.4 * lower_order_score, backoffs + 1

    words = (text or "").split()
    scores = [
        score_ngram(tuple(words[max(0, end - order) : end]))
        for end in range(1, len(words) + 1)
    ]
    log_score = sum(math.log10(value) for value, _ in scores)
    oov_count = sum(not counts[word,] for word in words)
    perplexity = pytest.approx(10 ** (-log_score / len(words))) if words else None
    return (
        doc_id,
        len(words),
        sum(backoffs for _, backoffs in scores),
        oov_count,
        pytest.approx(log_score),
        perplexity,
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randint(1, 80)) + " ka tuk rik" * (n % 3 == 0) * 20
        for n in range(60)
    ]
    docs = list(
        enumerate([*texts, None, "", "unheard", "ka " * 700, generate_text(rng, 5000)])
    )
    return [*docs, docs[-1], (None, texts[0])]


def test_scores_use_leave_one_out_counts(spark, rows):
    corpus_counts = reference_ngram_counts((text for _, text in rows), 3)
    expected = [
        reference_backoff_score(
            doc_id, text, corpus_counts - reference_ngram_counts([text], 3), 3
        )
        for doc_id, text in rows
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "block", "n_words", "perplexity"
    )
    assert sorted_rows(backoff_scores(docs, block_words=500)) == expected


def test_scores_use_counts_from_separate_corpus(spark, rows):
    counts = reference_ngram_counts((text for _, text in rows[:30]), 4)
    scores_df = backoff_scores(
        table(spark, rows[25:]), table(spark, rows[:30]).drop("doc_id"), order=4
    )
    assert sorted_rows(scores_df) == [
        reference_backoff_score(doc_id, text, counts, 4) for doc_id, text in rows[25:]
    ]


def test_handles_empty_input_and_documents_without_words(spark):
    assert backoff_scores(table(spark, [])).count() == 0
    no_words_df = table(spark, [(1, None), (2, "?")])
    assert sorted_rows(backoff_scores(no_words_df)) == [
        (1, 0, 0, 0, 0, None),
        (2, 0, 0, 0, 0, None),
    ]
