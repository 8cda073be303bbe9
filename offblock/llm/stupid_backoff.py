"""Stupid Backoff scoring (Brants et al. 2007), as a join of exploded n-grams with hash-partitioned count tables.

1. Documents are materialized once, as blocks of about a million dictionary-encoded words.
2. For each n, every block is exploded into its n-grams, which are pre-aggregated within the block and then
   hash-partitioned. Pre-aggregation keeps frequent n-grams from skewing the shuffle.
3. The partial counts are summed into a count table, which is joined to the exploded n-grams one partition at a time.
4. The joined counts are shuffled back to their blocks, where words are scored with backoff and summed per document.

All n-grams for a (block, partition) pair are shuffled as one row of packed arrays; a row per n-gram would be several
times larger. No task holds more than one block or one table partition at a time, and nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.arrays import (
    to_binary_column,
    get_binary_buffers,
    to_list_column,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_starts,
)
from offblock.llm.batches import prepare_text_batches, sanitize_text
from offblock.llm.words import CHUNK_BYTES, hash_ngrams, hash_words
from offblock.operators.unions import union_all
from offblock.session import overridden
from offblock.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_steps,
)

_BLOCKS_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, words binary, n_words bigint"
_COUNTS_SCHEMA = "small binary, large binary"
_EXPLODED_SCHEMA = f"partition int, block int, ngrams binary, {_COUNTS_SCHEMA}"
_COUNT_TABLE_SCHEMA = f"partition int, ngrams binary, {_COUNTS_SCHEMA}"
_JOINED_SCHEMA = f"partition int, block int, {_COUNTS_SCHEMA}"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log10_score double"
# Counts are stored in one byte. Those at or above this value are also stored at full width in the "large" column.
_LARGE_COUNT_THRESHOLD = 255
# If a count table has more partitions than this, a task processes several of them sequentially.
_MAX_TASKS = 200_000
# Clean up the shuffle files for each n-gram order before exploding the next.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _DocumentBlocks(NamedTuple):
    """Materialized documents, one row per ``block``. Block IDs are below ``numbers``; ``words`` is the word count."""

    rows: DataFrame
    numbers: int
    words: int


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_words: int = 1 << 20,
) -> DataFrame:
    """Score each row's full ``text`` using n-gram counts from ``corpus``.

    Without a corpus, scoring is leave-one-out over ``docs``, so a row's own n-grams cannot inflate its score.
    A word's score is the relative frequency of the longest observed n-gram ending at that word, multiplied by
    ``backoff`` for each longer unseen one. An out-of-vocabulary word backs off once more, to a count of one.

    Returns one row per input row, including duplicates and null IDs, with ``doc_id``, ``n_words``, ``n_backoffs``,
    ``n_unknown``, the summed ``log10_score``, and ``perplexity`` (lower for more typical text). A text that is null or
    has no words gets zeros and a null perplexity. Other input columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff factor above 0 and at most 1"
        )
    spark = docs.sparkSession
    leave_out = corpus is None
    # In leave-one-out mode every n-gram occurs at least once, so the count tables can omit singletons.
    default_count = int(leave_out)

    with temporary_steps(spark) as keep, overridden(spark, _SHUFFLE_CLEANUP_CONF):
        blocks = _store_blocks(docs, block_words)
        corpus_blocks = (
            blocks
            if leave_out
            else _store_blocks(corpus.withColumn("doc_id", F.lit(0)), block_words)
        )
        max_words = max(blocks.words, corpus_blocks.words)
        partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(max_words / (2 * block_words)),
        )
        joined = []
        for n in range(order, 0, -1):
            exploded = _explode_ngrams(blocks, n, partitions)
            counts = _build_count_table(
                (
                    exploded
                    if leave_out
                    else _explode_ngrams(corpus_blocks, n, partitions)
                ),
                default_count,
            )
            joined.append(
                materialize(
                    _join_counts(
                        exploded, _repartition_by_id(counts, partitions), default_count
                    ).withColumn("n", F.lit(n))
                )
            )
        score_block = partial(
            _score_block,
            order=order,
            backoff=backoff,
            total=corpus_blocks.words,
            leave_out=leave_out,
        )
        blocks_df, counts_df = (
            _repartition_by_id(df, blocks.numbers, "block")
            for df in (blocks.rows, union_all(joined))
        )
        cogrouped = blocks_df.groupBy("block").cogroup(counts_df.groupBy("block"))
        scores = keep(
            cogrouped.applyInArrow(
                lambda block, counts: score_block(block, counts), _SCORES_SCHEMA
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, F.try_divide(-F.col("log10_score"), "n_words"))
    )


def _store_blocks(docs: DataFrame, block_words: int) -> _DocumentBlocks:
    texts = prepare_text_batches(docs).select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    blocks = texts.mapInArrow(partial(_gather_blocks, block_words), _BLOCKS_SCHEMA)
    indexed = blocks.withColumns(
        {
            "task": F.spark_partition_id(),
            "turn": F.monotonically_increasing_id() % (1 << 33),
        }
    )
    materialized, metrics = materialize_with_metrics(
        indexed, words="sum(n_words)", tasks="max(task) + 1", turns="max(turn) + 1"
    )
    max_blocks_per_task = metrics["turns"] or 1
    num_tasks = metrics["tasks"] or 1
    with_block_ids = materialized.withColumn(
        "block", F.expr(f"int(task * {max_blocks_per_task} + turn)")
    )
    return _DocumentBlocks(
        with_block_ids, num_tasks * max_blocks_per_task, metrics["words"] or 0
    )


def _repartition_by_id(
    df: DataFrame, num_ids: int, id_col: str = "partition"
) -> DataFrame:
    """Partition directly by ``id_col``, in ``[0, num_ids)``, to avoid the collisions of hash partitioning."""
    return df.repartitionById(min(num_ids, _MAX_TASKS), id_col)


def _explode_ngrams(blocks: _DocumentBlocks, n: int, partitions: int) -> DataFrame:
    return _repartition_by_id(
        blocks.rows.mapInArrow(
            partial(_explode_batches, n, partitions), _EXPLODED_SCHEMA
        ),
        partitions,
    )


def _build_count_table(exploded: DataFrame, default_count: int) -> DataFrame:
    """Return one row of sorted n-grams and counts per partition, keeping only counts above ``default_count``."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        ngrams = _unpack_ngrams(rows)[0]
        sort_indices = np.argsort(ngrams, kind="stable")
        starts = run_starts(ngrams[sort_indices])
        counts = np.add.reduceat(_unpack_counts(rows)[sort_indices], starts)
        ngrams = ngrams[sort_indices[starts[counts > default_count]]]
        counts = counts[counts > default_count]
        offsets = np.array([0, len(ngrams)])
        packed = {
            "ngrams": to_binary_column(ngrams, offsets),
            **_pack_counts(counts, offsets),
        }
        return pa.table({"partition": rows["partition"][:1], **packed})

    return exploded.groupBy("partition").applyInArrow(sum_counts, _COUNT_TABLE_SCHEMA)


def _join_counts(
    exploded: DataFrame, count_table: DataFrame, default_count: int
) -> DataFrame:
    """Left-join exploded n-grams to the count table, dropping the n-grams and keeping their counts in order."""

    def lookup_counts(rows: pa.Table, table: pa.Table) -> pa.Table:
        (ngrams, offsets), (table_ngrams, _) = _unpack_ngrams(rows), _unpack_ngrams(
            table
        )
        counts = np.full(len(ngrams), default_count)
        if len(table_ngrams):
            indices = np.minimum(
                np.searchsorted(table_ngrams, ngrams), len(table_ngrams) - 1
            )
            np.copyto(
                counts,
                _unpack_counts(table)[indices],
                where=table_ngrams[indices] == ngrams,
            )
        return pa.table(
            {
                "partition": rows["partition"],
                "block": rows["block"],
                **_pack_counts(counts, offsets),
            }
        )

    # Re-alias the columns to avoid an ambiguous self-join when both sides share the same lineage.
    left_df = exploded.toDF(*exploded.columns)
    return (
        left_df.groupBy("partition")
        .cogroup(count_table.groupBy("partition"))
        .applyInArrow(lookup_counts, _JOINED_SCHEMA)
    )


def _gather_blocks(
    block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), min(CHUNK_BYTES, block_words)
        ):
            words, lengths = hash_words(batch["text"][row_slice])
            # Copy the IDs so that the batch, including its text buffers, can be freed.
            buffer.append(
                (pa.concat_arrays([batch["doc_id"][row_slice]]), words, lengths)
            )
            size += len(words) + len(lengths)
            if size >= block_words:
                yield _pack_block(*zip(*buffer))
                buffer, size = [], 0
    if buffer:
        yield _pack_block(*zip(*buffer))


def _pack_block(
    doc_ids: tuple[pa.Array], words: tuple[np.ndarray], lengths: tuple[np.ndarray]
) -> pa.RecordBatch:
    """Dictionary-encode a block's words, then split the indices into byte planes and compress them."""
    encoded = pa.array(np.concatenate(words)).dictionary_encode()
    lengths = np.concatenate(lengths)
    byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.record_batch(
        {
            "doc_ids": to_list_column(pa.concat_arrays(doc_ids), [0, len(lengths)]),
            "lengths": to_list_column(lengths, [0, len(lengths)]),
            "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
            "words": [pa.compress(byte_planes, "zstd", asbytes=True)],
            "n_words": [len(encoded)],
        }
    )


def _unpack_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word hashes and each word's zero-based position in its document."""
    byte_planes = np.frombuffer(
        pa.decompress(block["words"], 4 * block["n_words"], "zstd"), np.uint8
    )
    word_ids = np.stack(byte_planes.reshape(4, -1), axis=1).view(np.int32).ravel()
    return np.frombuffer(block["vocabulary"], np.uint64)[word_ids], concat_ranges(
        0, block["lengths"]
    )


def _unpack_ngrams(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_binary_buffers(rows["ngrams"])
    return data.view(np.uint64), offsets // 8


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    return {
        "small": to_binary_column(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
        ),
        "large": to_binary_column(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = get_binary_buffers(rows["small"])[0].astype(np.int64)
    counts[counts == _LARGE_COUNT_THRESHOLD] = get_binary_buffers(rows["large"])[
        0
    ].view(np.int64)
    return counts


def _explode_batches(
    n: int, partitions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their counts in that block, as one row per hash-range partition."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        words, positions = _unpack_block(block)
        ngrams = np.sort(
            hash_ngrams(words, np.flatnonzero(positions >= n - 1) - (n - 1), n)
        )
        starts = run_starts(ngrams)
        ngrams, counts = ngrams[starts], np.diff(starts, append=len(ngrams))
        partition_ids = ((ngrams >> 32) * np.uint64(partitions) >> 32).astype(np.int32)
        offsets = np.append(run_starts(partition_ids), len(ngrams))
        positions = {
            "partition": partition_ids[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block["block"], np.int32),
        }
        yield pa.record_batch(
            {
                **positions,
                "ngrams": to_binary_column(ngrams, offsets),
                **_pack_counts(counts, offsets),
            }
        )


def _score_block(
    blocks: pa.Table,
    joined: pa.Table,
    order: int,
    backoff: float,
    total: int,
    leave_out: bool,
) -> pa.Table:
    """Score each word in a block using the joined counts, then sum the scores per document."""
    (block,), joined = blocks.to_pylist(), joined.sort_by("partition")
    (words, positions), lengths = _unpack_block(block), np.array(block["lengths"])
    doc_indices = parent_indices(lengths).astype(np.int32)

    # An n-gram's context is the (n-1)-gram ending one word earlier. For unigrams, the context count is the corpus size.
    context_counts = np.maximum(total - lengths * leave_out, 1)[doc_indices]
    frequency = 1 / context_counts
    matched_order = np.zeros(len(words), np.int8)
    for n in range(1, order + 1):
        corpus_counts = _unpack_counts(joined.filter(pc.equal(joined["n"], n)))
        counts = _counts_per_word(
            words,
            np.flatnonzero(positions >= n - 1),
            n,
            corpus_counts,
            doc_indices if leave_out else None,
        )
        np.divide(counts, context_counts, out=frequency, where=counts > 0)
        matched_order += counts > 0
        context_counts = np.roll(counts, 1)

    backoffs = np.minimum(positions + 1, order) - matched_order
    word_metrics = (
        backoffs,
        matched_order == 0,
        np.log10(frequency) + backoffs * math.log10(backoff),
    )
    n_backoffs, n_unknown, score = (
        np.bincount(doc_indices, values, len(lengths)) for values in word_metrics
    )
    columns = [
        lengths,
        n_backoffs.astype(np.int64),
        n_unknown.astype(np.int64),
        score.astype(float),
    ]
    names = [column.split()[0] for column in _SCORES_SCHEMA.split(", ")]
    return pa.table([pa.array(block["doc_ids"], pa.int64()), *columns], names)


def _counts_per_word(
    words: np.ndarray,
    end_indices: np.ndarray,
    n: int,
    corpus_counts: np.ndarray,
    doc_indices: np.ndarray | None,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word.

    ``corpus_counts`` must be aligned with the sorted, distinct n-grams. If ``doc_indices`` is given, occurrences in
    the word's own document are subtracted.
    """
    ngrams = hash_ngrams(words, end_indices - (n - 1), n)
    sort_indices = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[sort_indices]
    end_indices = end_indices[sort_indices]
    ngram_counts = np.repeat(
        corpus_counts, np.diff(run_starts(ngrams), append=len(ngrams))
    )
    if doc_indices is not None:
        in_doc_counts = np.diff(
            run_starts(ngrams, doc_indices[end_indices]), append=len(ngrams)
        )
        ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.zeros(len(words), np.int64)
    counts[end_indices] = ngram_counts
    return counts
