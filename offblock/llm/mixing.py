"""Temperature-based source mixing using only DataFrame operations.

A source's weight is its share of the tokens raised to an exponent, then normalized: 1 keeps the natural distribution
and 0 weights all sources equally. Each source fills its quota of the token budget by reading its documents in blocks,
which are reshuffled every epoch. Only the block table is sorted, never all of a source's documents, so the corpus can
be arbitrarily skewed towards one source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.operators.ordering import with_running_total
from offblock.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_steps,
)

# Each pass over the sources evaluates every midpoint that this many bisection steps could reach.
_BISECTIONS_PER_PASS = 8
_PASSES = 3
_MAX_KEY = (1 << 63) - 1
_ADDED_COLUMNS = ("exponent", "weight", "epoch", "block", "progress")


@dataclass(frozen=True)
class MixTarget:
    """Target entropy and token budget for a source mixture.

    The exponent is lowered from 1 until the weights reach ``entropy`` (normalized by that of uniform weights), or
    until a source would be read more than ``max_epochs`` times. ``budget`` is a multiple of the corpus token count.
    """

    entropy: float = 0.99
    max_epochs: float = 4.0
    budget: float = 1.0
    block_rows: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the entropy must be from 0 to 1, and the budget above 0 and at most max_epochs"
            )


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words as a cheap approximation of the token count."""
    return F.zeroifnull(F.regexp_count(text_col, F.lit(r"\S+"))).cast("bigint")


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Sample ``docs`` so that each ``source`` gets its weighted share of the token budget.

    ``tokens`` is the token count of a row and defaults to the word count of its ``text``. A row is emitted once per
    zero-based ``epoch`` in which it is read, with the ``exponent``, its source's ``weight``, its ``block``, and its
    source's ``progress`` (0 to 1) at the start of that block. Sorting by progress interleaves the sources evenly.
    Existing columns with these five names are replaced. A source never exceeds its quota, and falls short by less
    than one document.

    A null source is treated as its own source. Null or negative token counts are treated as zero; such rows are
    sampled with their blocks, and sources with no tokens are skipped. Rows with the same ``doc_id``, including null,
    are sampled together.
    """
    tokens = F.greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), F.lit(0)
    )
    # Wrap the source in a struct to make the join key null-safe.
    keys = F.struct("source").alias("origin"), F.xxhash64(
        "doc_id", F.lit(target.seed)
    ).alias("key")
    with temporary_steps(docs.sparkSession) as persist:
        token_counts = materialize(docs.select(*keys, tokens.alias("tokens")))
        sources = persist(_compute_source_weights(token_counts, target))
        schedule = persist(
            _schedule_block_reads(_assign_blocks(token_counts, sources), target.seed)
        )

    rows = _assign_blocks(
        docs.drop(*_ADDED_COLUMNS).select(*keys, F.struct("*").alias("row")), sources
    )
    sampled = join_lookup(
        rows, schedule, ["origin", "block"], "inner", spread_by=["key"]
    ).filter("key <= last_key")
    return sampled.select("row.*", *_ADDED_COLUMNS)


def _compute_source_weights(token_counts: DataFrame, target: MixTarget) -> DataFrame:
    """Compute the ``weight``, token ``quota`` and number of ``blocks`` for each source."""
    source_totals = token_counts.groupBy("origin").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("rows")
    )
    sources, metrics = materialize_with_metrics(
        source_totals.filter("supply > 0"), tokens="nvl(sum(supply), 1)", n="count(*)"
    )
    sources = sources.withColumn("share", F.col("supply") / metrics["tokens"])
    exponent, normalizer = (
        _bisect_exponent(sources, metrics["n"], target)
        if metrics["n"] > 1
        else (1.0, 1.0)
    )
    weight = F.pow("share", exponent) / normalizer
    return sources.select(
        "origin",
        "supply",
        F.lit(exponent).alias("exponent"),
        weight.alias("weight"),
        F.round(weight * (target.budget * metrics["tokens"]))
        .cast("bigint")
        .alias("quota"),
        F.ceil(F.col("rows") / target.block_rows).alias("blocks"),
    )


def _bisect_exponent(
    sources: DataFrame, num_sources: int, target: MixTarget
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits (1 if none) and its normalizing constant.

    Entropy and epoch count both decrease as the exponent increases, so the feasible exponents form a single interval.
    """
    raw_weight = F.pow("share", "exponent")
    num_steps = 1 << _BISECTIONS_PER_PASS
    normalizer = F.sum(raw_weight)
    entropy = (
        F.log(normalizer) - F.sum(raw_weight * F.log(raw_weight)) / normalizer
    ) / math.log(num_sources)
    epochs = target.budget * F.max(raw_weight / F.col("share")) / normalizer
    within_limits = (entropy <= target.entropy + 1e-12) & (epochs <= target.max_epochs)

    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        exponent = (low + F.col("step") * ((high - low) / num_steps)).alias("exponent")
        candidates = sources.select(
            "share", F.expr(f"explode(sequence(0, {num_steps})) AS step")
        ).select("share", exponent)
        results = sorted(
            candidates.groupBy("exponent").agg(normalizer, within_limits).collect()
        )
        first_feasible = next(
            (step for step, (_, _, is_feasible) in enumerate(results) if is_feasible),
            num_steps,
        )
        low, (high, weight_sum, is_feasible) = (
            results[max(first_feasible - 1, 0)][0],
            results[first_feasible],
        )
        if low == high or not is_feasible:
            break
    return high, weight_sum


def _assign_blocks(df: DataFrame, sources: DataFrame) -> DataFrame:
    joined = join_lookup(df, sources, ["origin"], "inner", spread_by=["key"])
    return joined.withColumn("block", F.pmod("key", "blocks"))


def _schedule_block_reads(token_counts: DataFrame, seed: int) -> DataFrame:
    """Return one row per block read, with ``last_key`` as the inclusive upper bound on the keys to read."""
    block_reads = (
        token_counts.groupBy("origin", "block", "supply", "quota")
        .agg(F.sum("tokens").alias("size"))
        .filter("quota > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((quota - 1) div supply)))")
        )
        .withColumn("turn", F.xxhash64("origin", "epoch", "block", F.lit(seed)))
    )
    ordered = with_running_total(
        materialize(block_reads), "size", ["epoch", "turn", "block"], "end", ["origin"]
    )
    schedule = ordered.selectExpr(
        "*", "quota - (end - size) AS room", "(end - size) / quota AS progress"
    )
    schedule = materialize(schedule.filter("room > 0 OR end = quota"))
    read_cols = ["origin", "block", "epoch", "progress"]

    # At most one block per source overflows the quota. Read its documents in key order for as long as they fit.
    overflow_blocks = schedule.filter("size > room").select(*read_cols, "room")
    docs = join_lookup(
        token_counts, overflow_blocks, ["origin", "block"], "inner", spread_by=["key"]
    )
    docs = docs.groupBy(*read_cols, "room", "key").agg(F.sum("tokens").alias("tokens"))
    running_totals = docs.withColumn(
        "taken", F.sum("tokens").over(Window.partitionBy("origin").orderBy("key"))
    )
    partial_reads = (
        running_totals.filter("taken <= room")
        .groupBy(*read_cols)
        .agg(F.max("key").alias("last_key"))
    )
    return (
        schedule.filter("size <= room")
        .select(*read_cols, F.lit(_MAX_KEY).alias("last_key"))
        .unionByName(partial_reads)
    )
