"""A Jaccard similarity self-join on word shingles using a MinHash LSH forest (Bawa, Condie and Ganesan 2005).

Each tree in the forest labels a text with eight MinHash digits. The sorted labels act as a prefix trie, in which the
texts under a node are contiguous. The more similar two texts are, the longer the prefix they share in some tree.

1. Deduplicate texts by shingle set, so that any number of exact duplicates becomes a single entry.
2. Keep the trie nodes shared by multiple texts at the minimum prefix length, and partition related texts into the
   same bounded-size blocks. Only these texts are read a second time.
3. Each task processes one block, or two blocks whose texts share nodes. It matches full labels first, then shortens
   the prefix until the target recall is reached, computing the exact similarity of each new candidate pair.
4. Each task emits a link count and one edge per text, never the full pair list. The connected components of these
   edges are the clusters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.arrays import (
    to_binary_column,
    get_binary_buffers,
    column_to_matrix,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    matrix_to_column,
)
from offblock.llm.batches import (
    prepare_text_batches,
    unique_column_name,
    sanitize_text,
    with_batch_columns,
)
from offblock.llm.components import component_roots
from offblock.llm.minhash import shingle_sets, signatures
from offblock.llm.tiles import replicate_to_buckets, hash_bucket
from offblock.operators.joins import join_lookup
from offblock.operators.ordering import top_k_per_group
from offblock.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_steps,
)

# A label packs _DEPTH digits of _DIGIT_BITS bits each, with the tree index in the high bits.
_DEPTH, _DIGIT_BITS = 8, 7
# When sizing blocks, a text counts as one row plus one more per this many shingles.
_SHINGLES_PER_ROW = 1000
_MIN_BLOCK_SIZE = 64
_CELL_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and search parameters for the LSH forest.

    ``target_recall`` is the expected fraction of links (similar pairs) found. Fewer ``trees`` still reach it, but need
    shorter prefixes and so more candidates. Each task compares two blocks of up to about ``block_rows`` texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 1 - 1e-8
    trees: int = 64
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.trees <= 128:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a forest has 1 to 128 trees"
            )
        if self.chance(self.threshold, 1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall} at this threshold"
            )

    def chance(self, similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
        """Return the probability that two texts with this similarity share a ``depth``-digit prefix in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The prefix length that reaches the target recall even if every link is exactly at the threshold."""
        return max(
            depth
            for depth in range(1, _DEPTH + 1)
            if self.chance(self.threshold, depth) >= self.target_recall
        )

    def labels(self, sets: list[np.ndarray]) -> pa.Array:
        digits = signatures(sets, self.trees * _DEPTH).reshape(
            len(sets), self.trees, _DEPTH
        ) >> (32 - _DIGIT_BITS)
        packed = (digits << _DIGIT_BITS * np.arange(_DEPTH)).sum(axis=2)
        return matrix_to_column(packed | np.arange(self.trees) << _DIGIT_BITS * _DEPTH)

    def summarize(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return the labels, 128-bit shingle set fingerprint and shingle count of each text."""
        sets = shingle_sets(texts, self.shingle_words)
        fingerprints = pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            pa.binary(),
        )
        return self.labels(sets), fingerprints, pa.array(map(len, sets), pa.int64())

    def expand(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the labels and shingles of each text."""
        sets = shingle_sets(texts, self.shingle_words)
        return self.labels(sets), to_binary_column(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
        )

    def link(self, blocks: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        """Find similar pairs within one block or across two. Return each linked text's link count and component root."""
        ids, unique_indices = np.unique(tile["id"].to_numpy(), return_index=True)
        tile = tile.take(unique_indices)
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block.as_py())
            for block in blocks
        )
        left_matches, right_matches = self._ascend(tile, left, right)

        src = np.concatenate((left_matches, right_matches))
        dst = np.concatenate((right_matches, left_matches))
        link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(ids)).astype(
            np.int64
        )
        roots = np.arange(len(ids))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, roots[src], roots[dst])
            roots = roots[roots]
        return pa.table(
            {
                "id": ids[link_counts > 0],
                "links": link_counts[link_counts > 0],
                "root": ids[roots[link_counts > 0]],
            }
        )

    def _ascend(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe the right-side tries with left-side labels at decreasing prefix lengths; return the similar row pairs."""
        labels, (data, offsets) = column_to_matrix(tile["labels"]), get_binary_buffers(
            tile["shingles"]
        )
        order = np.argsort(labels[right], axis=None)
        tries = labels[right].ravel()[order]
        trie_rows = order // self.trees
        unchecked = (
            left[:, None] < right
            if np.array_equal(left, right)
            else np.ones((len(left), len(right)), bool)
        )
        similarity = np.zeros(unchecked.shape)

        for depth in range(_DEPTH, self.shortest_prefix - 1, -1):
            candidates = (
                _match_prefixes(labels[left], tries, trie_rows, depth) & unchecked
            )
            unchecked &= ~candidates
            rows = np.flatnonzero(candidates.any(axis=1))
            columns = np.flatnonzero(candidates.any(axis=0))
            if len(rows):
                exact_scores = _jaccard(
                    data.view(np.uint64), offsets // 8, left[rows], right[columns]
                )
                similarity[candidates] = exact_scores[candidates[np.ix_(rows, columns)]]
            # Estimate recall by weighting each link by 1 / P(found). An extra link at the threshold covers the worst case.
            match_scores = np.append(
                similarity[similarity >= self.threshold], self.threshold
            )
            if (
                not unchecked.any()
                or len(match_scores)
                >= self.target_recall * (1 / self.chance(match_scores, depth)).sum()
            ):
                break
        rows, columns = np.nonzero(similarity >= self.threshold)
        return left[rows], right[columns]


def cluster_similar_documents(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Link documents by full-text similarity and cluster them into connected components.

    Returns one row per ``doc_id`` with ``class_id``, the smallest id in its cluster, and ``n_links``, the number of
    other documents whose exact similarity is at or above the threshold, including exact duplicates. Null or empty
    texts match nothing. Rows with a null id are dropped. Rows that share an id are treated as one document using one
    of their texts, and ``n_rows`` counts them. Other columns are ignored.
    """
    rows = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint").alias("id"), "text"
    )
    rows = rows.withColumn("variant", _dedup_tiebreaker())
    with temporary_steps(docs.sparkSession) as persist:
        output_schema = "labels array<bigint>, fingerprint binary, size bigint"
        summarized = with_batch_columns(
            prepare_text_batches(rows), forest.summarize, sanitize_text(), output_schema
        )
        summaries = materialize(summarized.drop("text"))
        unique_texts = materialize(
            _deduplicate_by_id(summaries, "fingerprint", "size", "labels")
            .filter("size > 0")
            .groupBy("fingerprint", "size", "labels")
            .agg(
                F.min("id").alias("id"),
                F.min_by("variant", "id").alias("variant"),
                F.count("*").alias("copies"),
            )
        )
        edges = materialize(_link_blocks(rows, unique_texts, forest))
        roots = component_roots(edges.filter("id != root"))
        clusters = (
            unique_texts.join(
                edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(roots, "id", "left")
            .selectExpr(
                "fingerprint",
                "coalesce(root, id) AS class_id",
                "copies - 1 + zeroifnull(links) AS n_links",
            )
            .filter("n_links > 0")
        )
        members = join_lookup(
            _deduplicate_by_id(summaries, "fingerprint"),
            clusters,
            ["fingerprint"],
            spread_by=["id"],
        )
        return persist(
            members.selectExpr(
                "id AS doc_id",
                "nvl(class_id, id) AS class_id",
                "nvl(n_links, 0) AS n_links",
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest ``doc_id``. Rows with a null id are retained."""
    clusters = cluster_similar_documents(docs, forest)
    row_col = unique_column_name(docs, "row")
    duplicate_ids = clusters.filter("doc_id != class_id OR n_rows > 1").select("doc_id")
    unique_docs = join_lookup(
        docs, duplicate_ids, ["doc_id"], "left_anti", spread_by=["text"]
    ).select(docs["*"])
    repeated_root_ids = clusters.filter("doc_id = class_id AND n_rows > 1").select(
        "doc_id"
    )
    if repeated_root_ids.isEmpty():
        return unique_docs
    packed_rows = docs.select(
        "doc_id", _dedup_tiebreaker().alias("variant"), F.struct("*").alias(row_col)
    )
    repeated_rows = join_lookup(
        packed_rows, repeated_root_ids, ["doc_id"], "left_semi", spread_by=["variant"]
    )
    return unique_docs.union(
        top_k_per_group(repeated_rows, 1, ["doc_id"], ["variant"]).select(
            f"{row_col}.*"
        )
    )


def _dedup_tiebreaker() -> Column:
    """Return a deterministic tiebreaker for choosing a text among rows with the same id."""
    return F.xxhash64("text")


def _deduplicate_by_id(summaries: DataFrame, *columns: str) -> DataFrame:
    first_row = F.min(F.struct("variant", *columns)).alias("first")
    return (
        summaries.groupBy("id")
        .agg(first_row, F.count("*").alias("n_rows"))
        .select("id", "n_rows", "first.*")
    )


def _link_blocks(
    rows: DataFrame, unique_texts: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Replicate each text's shingles to one task per candidate block, and find the similar pairs in each task."""
    assignments = materialize(_plan_block_assignments(unique_texts, forest))
    candidate_keys = unique_texts.select("id", "variant", "copies").join(
        assignments, "id", "left_semi"
    )
    candidates = join_lookup(
        prepare_text_batches(rows),
        candidate_keys,
        ["id", "variant"],
        "inner",
        spread_by=["id"],
    )
    shingled = with_batch_columns(
        candidates,
        forest.expand,
        sanitize_text(),
        "labels array<bigint>, shingles binary",
    )
    block = F.xxhash64("home", hash_bucket(F.col("parts"), "id"))
    target_block = F.xxhash64("host", "part")
    return (
        join_lookup(shingled, assignments, ["id"], "inner", spread_by=["id"])
        .withColumn("part", replicate_to_buckets(F.col("host_parts")))
        .withColumns(
            {
                "block": block,
                "first": F.least(block, target_block),
                "second": F.greatest(block, target_block),
            }
        )
        .select("first", "second", "block", "id", "copies", "labels", "shingles")
        .groupBy("first", "second")
        .applyInArrow(
            lambda blocks, tile: forest.link(blocks, tile),
            "id bigint, links bigint, root bigint",
        )
    )


def _plan_block_assignments(texts: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Assign each text that shares a trie node to a group (``home``), with one row per candidate group (``host``).

    A candidate group contains a text under one of the same nodes. The ``home`` group is split into ``parts`` blocks,
    and the ``host`` group into ``host_parts``.
    """
    node = F.shiftright("label", _DIGIT_BITS * (_DEPTH - forest.shortest_prefix)).alias(
        "node"
    )
    entries = texts.select("id", "size", F.explode("labels").alias("label")).select(
        "id", "size", node
    )
    shared_nodes = (
        entries.groupBy("node")
        .agg(F.min("id").alias("home"), F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    shared_entries = materialize(
        join_lookup(
            entries, shared_nodes.drop("texts"), ["node"], "inner", spread_by=["id"]
        )
    )

    # Group by the smallest id within two hops. Any grouping gives the same links; co-locating texts reduces replication.
    min_group_id = F.min("home").alias("home")
    members = shared_entries.drop("home")
    node_groups = (
        members.join(shared_entries.groupBy("id").agg(min_group_id), "id")
        .groupBy("node")
        .agg(min_group_id)
    )
    text_groups = (
        join_lookup(members, node_groups, ["node"], spread_by=["id"])
        .groupBy("id", "size")
        .agg(min_group_id)
    )
    weight_sql = f"sum(1 + size / {_SHINGLES_PER_ROW})"
    text_groups, metrics = materialize_with_metrics(
        text_groups, weight=f"nvl({weight_sql}, 0)"
    )

    # Larger blocks need less replication, but none should exceed the average load of a shuffle partition.
    weight_per_partition = metrics["weight"] / int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = F.ceil(
        F.expr(weight_sql)
        / min(forest.block_rows, max(weight_per_partition, _MIN_BLOCK_SIZE))
    ).alias("parts")
    oversized_groups = text_groups.groupBy("home").agg(num_blocks).filter("parts > 1")
    text_groups = join_lookup(
        text_groups, oversized_groups, ["home"], spread_by=["id"]
    ).selectExpr("id", "home", "nvl(parts, 1) AS parts")

    assigned = materialize(members.select("id", "node").join(text_groups, "id"))
    candidate_groups = assigned.selectExpr(
        "node", "home AS host", "parts AS host_parts"
    ).distinct()
    return (
        join_lookup(assigned, candidate_groups, ["node"], "inner", spread_by=["id"])
        .drop("node")
        .distinct()
    )


def _match_prefixes(
    labels: np.ndarray, tries: np.ndarray, trie_rows: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of row pairs from ``labels`` and the sorted ``tries`` sharing a ``depth``-digit prefix in any tree."""
    num_trees = labels.shape[1]
    suffix_mask = (1 << _DIGIT_BITS * (_DEPTH - depth)) - 1
    starts = np.searchsorted(tries, labels.ravel() & ~suffix_mask)
    sizes = np.searchsorted(tries, labels.ravel() | suffix_mask, "right") - starts
    matches = np.zeros((len(labels), len(tries) // num_trees), bool)
    query_rows = np.arange(labels.size) // num_trees
    for batch in batch_slices(sizes, _CELL_BATCH_SIZE):
        matches[
            np.repeat(query_rows[batch], sizes[batch]),
            trie_rows[concat_ranges(starts[batch], sizes[batch])],
        ] = True
    return matches


def _jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities by multiplying incidence matrices over the shared shingles."""
    set_ids = np.concatenate((left, right))
    sizes = np.diff(offsets)[set_ids]
    values = shingles[concat_ranges(offsets[set_ids], sizes)]
    order = np.argsort(values, kind="stable")
    values = values[order]
    set_indices = np.repeat(np.arange(len(set_ids)), sizes)[order]
    boundaries = np.flatnonzero(
        np.concatenate(([True], values[1:] != values[:-1], [True]))
    )
    first = set_indices[boundaries[:-1]]
    last = set_indices[boundaries[1:] - 1]
    is_shared = (
        (first < len(left))
        & (last >= len(left))
        & ((set_ids[first] != set_ids[last]) | (np.diff(boundaries) > 2))
    )
    starts = boundaries[:-1][is_shared]
    counts = np.diff(boundaries)[is_shared]

    intersection_sizes = np.zeros((len(left), len(right)))
    batch_size = _CELL_BATCH_SIZE // len(set_ids)
    for batch_start in range(0, len(starts), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        incidence = np.zeros((len(counts[batch]), len(set_ids)), np.float32)
        incidence[
            np.repeat(np.arange(len(incidence)), counts[batch]),
            set_indices[concat_ranges(starts[batch], counts[batch])],
        ] = 1
        intersection_sizes += incidence[:, : len(left)].T @ incidence[:, len(left) :]
    return intersection_sizes / (
        sizes[: len(left), None] + sizes[len(left) :] - intersection_sizes
    )
