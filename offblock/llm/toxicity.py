"""Toxicity scoring of deobfuscated text.

The classifier learns a lexicon of terms: whole words and prefixes that are significantly more frequent in toxic texts
than in clean ones. A passage's score is the sum, over its distinct deobfuscated words, of the log odds of each word's
strongest matching term. A text takes its maximum passage score, so surrounding benign text cannot dilute toxic
content. Logistic regression maps that score and its density to a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.arrays import column_to_matrix, matrix_to_column
from offblock.llm.batches import prepare_text_batches, sanitize_text, with_batch_columns
from offblock.llm.deobfuscation import CharacterModel, deobfuscate, fit_character_model
from offblock.llm.minhash import jaccard, min_hash_shingles, shingle_sets
from offblock.operators.joins import join_lookup
from offblock.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_steps,
)

# Minimum and maximum prefix length, and maximum whole-word length, in characters.
_SHORTEST_STEM = 3
_LONGEST_STEM = 8
_LONGEST_WORD = 40
# Minimum odds ratio and log-likelihood ratio for a term to be included in the lexicon.
_LEAST_ODDS, _LEAST_SIGNIFICANCE = 8.0, 8.0
_MAX_FEATURES = 50_000
# Passage length in characters. The padding keeps a single match in a very short text from inflating the density.
_PASSAGE, _PASSAGE_PADDING = 2500, 300
# Number of MinHash values (any match makes a candidate pair), and minimum Jaccard similarity for a near-duplicate.
_COPY_TESTS, _COPY_SIMILARITY = 3, 0.5
_SHINGLE_WORDS = 5
_CANDIDATE_BATCH_SIZE = 256
_RIDGE_PENALTY = 0.1
_MIN_STEP_SIZE = 1e-9

# Maps coefficients to the logistic loss, gradient and Hessian over the training examples.
_LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, per-term log odds (spaces mark word boundaries) and logistic regression coefficients."""

    characters: CharacterModel
    lexicon: Mapping[str, float]
    coefficients: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's toxicity probability and its deobfuscated words that match the lexicon."""
        features, suspect_words = _extract_features(
            self.lexicon, self.characters.restore(texts)
        )
        return _sigmoid((features * self.coefficients).sum(axis=1)), suspect_words


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the full text of all labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Other labels and null IDs
    are ignored, conflicting labels resolve to toxic, and exact and near-duplicates are counted once. With no toxic
    examples, the lexicon is empty and every text is classified as clean.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", sanitize_text().alias("text"))

    with temporary_steps(docs.sparkSession):
        with temporary_steps(docs.sparkSession) as keep:
            labelled = materialize(
                join_lookup(
                    texts, valid_labels, ["doc_id"], "inner", spread_by=["text"]
                )
            )
            examples = _deduplicate_by_doc_id(labelled)
            character_model = fit_character_model(prepare_text_batches(examples))
            deobfuscated = keep(
                deobfuscate(_drop_near_duplicates(examples), character_model).select(
                    "restored", "toxic"
                )
            )
        lexicon = _learn_lexicon(deobfuscated)
        return ToxicityModel(
            character_model, lexicon, _calibrate(deobfuscated, lexicon)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and the sorted ``suspect_words``.

    All rows are kept, including duplicates, and existing columns with those names are replaced. Identical texts get
    identical scores. Null or empty text scores the same as text with no lexicon matches. Requires no shuffle.
    """
    return with_batch_columns(
        prepare_text_batches(docs),
        model.score,
        sanitize_text(),
        "score double, suspect_words array<string>",
    )


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression coefficients using Newton's method with step halving."""

    def loss_fn(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        log_odds = features @ coefficients
        probabilities = _sigmoid(log_odds)
        loss = weights @ np.logaddexp(0, (1 - 2 * labels) * log_odds)
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
        )
        return loss, features.T @ (weights * (probabilities - labels)), hessian

    return _minimize_ridge_loss(loss_fn, np.zeros(features.shape[1]))


def _minimize_ridge_loss(
    loss_fn: _LossFunction, coefficients: np.ndarray
) -> np.ndarray:
    """Minimize ``loss_fn`` plus the ridge penalty, starting from ``coefficients``."""

    def compute_loss_and_step(candidate: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient, hessian = loss_fn(candidate)
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(gradient)),
            gradient + _RIDGE_PENALTY * candidate,
        )
        return loss + _RIDGE_PENALTY / 2 * candidate @ candidate, step

    best_loss, step = compute_loss_and_step(coefficients)
    while np.abs(step).max() > _MIN_STEP_SIZE:
        loss, next_step = compute_loss_and_step(coefficients - step)
        if loss < best_loss:
            coefficients, best_loss, step = coefficients - step, loss, next_step
        else:
            step /= 2
    return coefficients


def _extract_features(
    lexicon: Mapping[str, float], deobfuscated: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's logistic regression features and the words that match the lexicon."""
    automaton = ahocorasick.Automaton()
    for term, log_odds in lexicon.items():
        automaton.add_word(term, (len(term), log_odds))
    automaton.make_automaton()

    features = np.ones((len(deobfuscated), 3))
    suspect_words = []
    for row, text in enumerate(deobfuscated.to_pylist()):
        text, last_counted_at, hits = f" {text} ", {}, {}
        for end, (length, log_odds) in automaton.iter(text) if lexicon else ():
            start = end - length + 2
            word = text[start : text.index(" ", end)]
            if not 0 < start - last_counted_at.get(word, start) < _PASSAGE:
                last_counted_at[word], hits[start] = start, max(
                    log_odds, hits.get(start, 0)
                )
        passage_score = _max_passage_score(hits) if hits else 0
        features[row, 1:] = passage_score, 1000 * passage_score / (
            min(len(text), _PASSAGE) + _PASSAGE_PADDING
        )
        suspect_words.append(sorted(last_counted_at))
    return np.sqrt(features), pa.array(suspect_words, pa.list_(pa.string()))


def _max_passage_score(hits: Mapping[int, float]) -> float:
    """Return the maximum sum of log odds in a passage-length sliding window. ``hits`` must be sorted by position."""
    positions = np.array(list(hits))
    prefix_sums = np.cumsum([0, *hits.values()])
    return (
        prefix_sums[1:]
        - prefix_sums[np.searchsorted(positions, positions - _PASSAGE, "right")]
    ).max()


def _deduplicate_by_doc_id(labelled: DataFrame) -> DataFrame:
    """Keep the lexicographically greatest text per ``doc_id``. Only texts with duplicate IDs are shuffled."""
    duplicate_ids = materialize(
        labelled.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return labelled
    unique_docs = join_lookup(
        labelled, duplicate_ids, ["doc_id"], "left_anti", spread_by=["text"]
    )
    duplicate_docs = join_lookup(
        labelled, duplicate_ids, ["doc_id"], "left_semi", spread_by=["text"]
    )
    return unique_docs.unionByName(
        materialize(
            duplicate_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates of lower-ID examples, so that their rare benign words are not learned as toxic terms.

    Texts that only share a phrase can still share a MinHash value, so candidates are verified by exact Jaccard
    similarity.
    """

    def compute_similarity(pairs: pa.Array) -> list[np.ndarray]:
        shingles = shingle_sets(pairs.flatten(), _SHINGLE_WORDS)
        return [np.fromiter(map(jaccard, shingles[::2], shingles[1::2]), float)]

    candidates = materialize(_find_duplicate_candidates(examples))
    texts = examples.select("doc_id", "text")
    original_ids = candidates.selectExpr("original AS doc_id", "portion").distinct()
    candidate_texts, original_texts = (
        join_lookup(texts, ids, ["doc_id"], "inner", spread_by=["doc_id"])
        for ids in (candidates, original_ids)
    )
    # Force a sort-merge join: full texts are too large to broadcast, even when their file size suggests otherwise.
    originals = original_texts.selectExpr(
        "doc_id AS original", "portion", "text AS original_text"
    ).hint("merge")
    pairs = candidate_texts.join(originals, ["original", "portion"])
    scored_pairs = with_batch_columns(
        pairs, compute_similarity, F.array("text", "original_text"), "similarity double"
    )
    duplicate_ids = materialize(
        scored_pairs.filter(F.col("similarity") >= _COPY_SIMILARITY).select("doc_id")
    )
    return join_lookup(
        prepare_text_batches(examples),
        duplicate_ids,
        ["doc_id"],
        "left_anti",
        spread_by=["doc_id"],
    )


def _find_duplicate_candidates(examples: DataFrame) -> DataFrame:
    """For each of a document's hashes, pair its ``doc_id`` with ``original``, the lowest ID with that hash and label.

    Candidates are salted with a ``portion`` column so that a large duplicate group is spread across many tasks.
    """

    def compute_signatures(texts: pa.Array) -> list[pa.Array]:
        return [
            matrix_to_column(
                min_hash_shingles(
                    shingle_sets(texts, _SHINGLE_WORDS), _COPY_TESTS
                ).view(np.int64)
            )
        ]

    signatures = with_batch_columns(
        prepare_text_batches(examples),
        compute_signatures,
        F.col("text"),
        "signature array<bigint>",
    )
    # Also hash the full signature and text, so duplicates match even if each MinHash first occurs in an unrelated text.
    hashes = F.concat("signature", F.array(F.xxhash64("signature"), F.xxhash64("text")))
    doc_hashes = materialize(signatures.select("doc_id", "toxic", F.posexplode(hashes)))
    bucket_keys = ["toxic", "pos", "col"]
    buckets = (
        doc_hashes.groupBy(*bucket_keys)
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    candidates = join_lookup(
        doc_hashes, buckets, bucket_keys, "inner", spread_by=["doc_id"]
    ).filter("doc_id != original")
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.max("size") / _CANDIDATE_BATCH_SIZE))
    return candidates.groupBy("doc_id", "original").agg(salt.alias("portion"))


def _learn_lexicon(deobfuscated: DataFrame) -> dict[str, float]:
    """Count candidate terms per class, and keep those that pass a G-test and have a high odds ratio."""
    words = deobfuscated.select(
        F.explode(F.array_distinct(F.split("restored", " "))).alias("word"), "toxic"
    )
    words = words.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    words, metrics = materialize_with_metrics(
        words.filter("word != ''"), share="(sum(toxic) + 1) / (sum(toxic + clean) + 2)"
    )
    base_rate = metrics["share"] or 0.5

    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")
    prefixes = [
        F.when(F.length(word) >= n, F.left(word, F.lit(n)))
        for n in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    ]
    whole_word = F.when(F.length(word) <= _LONGEST_WORD, F.concat(word, F.lit(" ")))
    toxic_rate = toxic / (toxic + clean)
    significance = toxic * F.log(toxic_rate / base_rate) + F.zeroifnull(
        clean * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    odds_ratio = (toxic / base_rate + 1) / (clean / (1 - base_rate) + 1)
    terms = (
        words.select(
            F.explode(F.array_compact(F.array(*prefixes, whole_word))).alias("cue"),
            "toxic",
            "clean",
        )
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((odds_ratio >= _LEAST_ODDS) & (significance >= _LEAST_SIGNIFICANCE))
    )
    top_terms = terms.orderBy(significance.desc(), "cue").limit(_MAX_FEATURES)
    return {
        f" {term}": log_odds
        for term, log_odds in top_terms.select("cue", F.log(odds_ratio)).collect()
    }


def _calibrate(deobfuscated: DataFrame, lexicon: Mapping[str, float]) -> np.ndarray:
    """Fit the logistic regression on all examples, running one aggregation per Newton step."""

    def featurize(texts: pa.Array) -> list[pa.Array]:
        return [matrix_to_column(_extract_features(lexicon, texts)[0])]

    featurized = with_batch_columns(
        deobfuscated, featurize, F.col("restored"), "features array<double>"
    ).drop("restored")
    # Always include one clean example with no matches, so that a model fitted on empty input predicts clean.
    clean_example = deobfuscated.sparkSession.range(1).selectExpr(
        "0 AS toxic", "array(1D, 0D, 0D) AS features"
    )
    examples = materialize(
        featurized.unionByName(clean_example).groupBy("toxic", "features").count()
    )

    # Warm-start from a histogram to skip most Newton steps. It is small because the passage length bounds the features.
    bins = examples.groupBy(
        "toxic",
        F.transform("features", lambda feature: F.round(4 * feature) / 4).alias("cell"),
    )
    histogram = (
        bins.agg(F.sum("count").alias("count")).orderBy("toxic", "cell").toArrow()
    )
    initial_coefficients = fit_logistic_regression(
        column_to_matrix(histogram["cell"]),
        histogram["toxic"].to_numpy(),
        histogram["count"].to_numpy(),
    )
    return _minimize_ridge_loss(
        lambda coefficients: _aggregate_loss(examples, coefficients),
        initial_coefficients,
    )


def _aggregate_loss(
    examples: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the logistic loss, gradient and Hessian over ``examples``, weighting each row by ``count``."""
    num_features = len(coefficients)
    feature_exprs = [f"features[{i}]" for i in range(len(coefficients))]
    log_odds = " + ".join(
        f"{value!r}D * {x}" for value, x in zip(coefficients.tolist(), feature_exprs)
    )
    scored = examples.selectExpr("*", f"{log_odds} AS log_odds").selectExpr(
        "*", "1 / (1 + exp(-log_odds)) AS chance"
    )
    exprs = [
        "greatest((1 - 2 * toxic) * log_odds, 0) + log1p(exp(-abs(log_odds)))",
        *(f"(chance - toxic) * {x}" for x in feature_exprs),
        *(
            f"chance * (1 - chance) * {x} * {y}"
            for x in feature_exprs
            for y in feature_exprs
        ),
    ]
    # Decimal sums are exact, so the fitted coefficients are bit-identical regardless of partitioning.
    sums = scored.selectExpr(
        *(f"sum(CAST(count * ({expr}) AS decimal(38, 20)))" for expr in exprs)
    ).first()
    totals = np.array(sums, float)
    return (
        totals[0],
        totals[1 : num_features + 1],
        totals[num_features + 1 :].reshape(num_features, num_features),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
