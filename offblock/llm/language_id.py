"""Language identification with a recurrent network that classifies every byte of a text.

The network is trained on a bounded sample of short passages. Each task then runs inference on its full texts, split
into windows so that the cost per byte is the same for long and short texts. Only the training sample is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.arrays import (
    get_binary_buffers,
    chunk_sequences,
    to_list_column,
    parent_indices,
    run_starts,
    to_contiguous_array,
)
from offblock.llm.batches import prepare_text_batches, sanitize_text, with_batch_columns
from offblock.llm.gru import PADDING_ID, ByteGru, train
from offblock.llm.samples import uniform_hash
from offblock.operators.ordering import top_k_per_group

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_PASSAGE_BYTES = 64
_WINDOW_BYTES = 128
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its language labels, sorted by code point."""

    languages: tuple[str, ...]
    network: ByteGru | None

    def pool(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the language with the highest mean probability for each text, along with that probability."""
        totals = np.zeros((len(texts), 1 + len(self.languages)))
        for text_indices, valid_mask, probabilities in self._label(texts):
            np.add.at(
                totals[:, 1:], text_indices, (probabilities * valid_mask).sum(axis=1).T
            )
        totals[
            ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        ] = 0
        scores = totals.max(axis=1) / np.maximum(
            totals.sum(axis=1), np.finfo(float).tiny
        )
        return (
            pa.array([UNDETERMINED, *self.languages]).take(totals.argmax(axis=1)),
            scores,
        )

    def spans(self, texts: pa.Array) -> tuple[pa.Array]:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        batch_labels = [
            probabilities.argmax(axis=0).T[valid_mask.T]
            for _, valid_mask, probabilities in self._label(texts)
        ]
        labels = np.concatenate([np.empty(0, np.int16), *batch_labels], dtype=np.int16)
        offsets = get_binary_buffers(texts)[1]
        text_indices = parent_indices(np.diff(offsets))[: len(labels)]
        starts = run_starts(text_indices, labels)
        relative_starts = starts - offsets[text_indices[starts]]
        lengths = np.diff(starts, append=len(labels))
        span_languages = pa.array(self.languages, pa.string()).take(labels[starts])
        spans = pa.StructArray.from_arrays(
            [relative_starts, relative_starts + lengths, span_languages],
            ["start", "end", "lang"],
        )
        return (to_list_column(spans, np.searchsorted(starts, offsets)),)

    def _label(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, non-padding mask and class probabilities for each batch of windows."""
        if self.network is None:
            return
        data, offsets = get_binary_buffers(texts)
        text_indices, starts, lengths = chunk_sequences(offsets, _WINDOW_BYTES)
        for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _build_padded_windows(data, starts[batch], lengths[batch])
            yield text_indices[
                batch
            ], windows != PADDING_ID, self.network.probabilities(windows)


def fit_language_model(
    docs: DataFrame,
    passages_per_language: int = 5000,
    units: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling at most ``passages_per_language`` 64-byte passages per language.

    Passages are sampled at any offset in the texts of the 256 most common languages. Unlabelled rows and passages with
    no letters are skipped, and duplicate texts count once. If the sample is empty, the model has no languages.
    Eight ``units`` per direction are enough for a few languages; more languages need more units and ``steps``.
    """
    sample = _sample_passages(docs, passages_per_language).toArrow()
    if not sample.num_rows:
        return LanguageModel((), None)
    sample = sample.sort_by([("lang", "ascending"), ("passage", "ascending")])
    languages = to_contiguous_array(sample["lang"]).dictionary_encode()
    data, offsets = get_binary_buffers(sample["passage"])
    network = train(
        _build_padded_windows(data, offsets[:-1], np.diff(offsets)),
        languages.indices.to_numpy(),
        units,
        steps,
        seed,
    )
    return LanguageModel(tuple(languages.dictionary.to_pylist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean probability over all bytes of ``text``, and its ``score``.

    All rows are preserved, including duplicates, and existing columns with those names are replaced. Ties go to the
    first language. The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages.
    """
    return with_batch_columns(
        prepare_text_batches(docs),
        model.pool,
        sanitize_text(),
        "lang_pred string, score double",
    )


def segment_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans``: the byte ranges [``start``, ``end``) of ``text`` with the same predicted ``lang``.

    The array is empty if the text is null or empty, or the model has no languages. An existing ``spans`` is replaced.
    """
    spans_schema = "spans array<struct<start: bigint, end: bigint, lang: string>>"
    return with_batch_columns(
        prepare_text_batches(docs), model.spans, sanitize_text(), spans_schema
    )


def _sample_passages(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct passages per language, oversampling rare languages and downsampling common ones."""
    labelled_docs = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), sanitize_text().cast("binary").alias("text")
    )
    language_counts = (
        labelled_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(_MAX_LANGUAGES)
    )
    hashed_docs = labelled_docs.join(F.broadcast(language_counts), "lang").withColumn(
        "luck", uniform_hash("text")
    )
    sample_indices = F.posexplode(
        F.array_repeat(
            F.lit(0), F.floor(limit / F.col("count") + F.col("luck")).cast("int")
        )
    )
    num_start_positions = F.greatest(F.length("text") - _PASSAGE_BYTES, F.lit(0)) + 1
    passage = F.substring(
        "text",
        (uniform_hash("luck", "pos") * num_start_positions).cast("int") + 1,
        _PASSAGE_BYTES,
    )
    passages = (
        hashed_docs.select("*", sample_indices)
        .select("lang", passage.alias("passage"))
        .distinct()
    )
    valid_passages = passages.filter(F.col("passage").cast("string").rlike(r"\p{L}"))
    return top_k_per_group(
        valid_passages, limit, ["lang"], [uniform_hash("passage"), "passage"]
    )


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Stack slices of ``data`` into an array of shape (position, window), padded to the longest slice."""
    positions = np.arange(lengths.max())[:, None]
    return np.where(
        positions < lengths,
        data.take(starts + positions, mode="clip"),
        np.int16(PADDING_ID),
    )
