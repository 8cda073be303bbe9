"""Word shingle sets and their MinHash signatures (Broder 1997)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offblock.functions.hashing import mix64
from offblock.llm.arrays import (
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    run_starts,
)
from offblock.llm.words import CHUNK_BYTES, hash_ngrams, hash_words

_SHINGLE_BATCH_SIZE = 1 << 15


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    A text with fewer words yields a single shingle of all its words, a text with no words yields a single shingle of
    its bytes, and an empty text yields no shingles.
    """
    sets = []
    for batch in batch_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        word_hashes, lengths = hash_words(texts[batch])
        widths = np.minimum(lengths, size)
        counts = np.where(lengths > 0, lengths - widths + 1, 0)
        hashes = hash_ngrams(
            word_hashes,
            concat_ranges(lengths_to_offsets(lengths)[:-1], counts),
            np.repeat(widths, counts),
        )
        for row, shingles in enumerate(
            np.split(hashes, lengths_to_offsets(counts)[1:-1]), batch.start
        ):
            if not len(shingles) and (text := texts[row].as_py()):
                shingles = np.array([xxhash.xxh3_64_intdigest(text)], np.uint64)
            shingles.sort()
            sets.append(shingles[run_starts(shingles)])
    return sets


def jaccard(one: np.ndarray, other: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two shingle sets, or 1.0 if both are empty."""
    intersection_size = len(np.intersect1d(one, other, assume_unique=True))
    union_size = len(one) + len(other) - intersection_size
    return intersection_size / union_size if union_size else 1.0


def signatures(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return a row of 32-bit MinHash values per set.

    The probability that two rows match in a given column is the Jaccard similarity of their sets.
    """
    multipliers = _multipliers(num_hashes)
    sizes = np.array([len(shingles) for shingles in sets], int)
    non_empty_rows = np.flatnonzero(sizes)
    min_hashes = np.zeros((len(sets), num_hashes), np.uint32)
    for batch in batch_slices(sizes[non_empty_rows], _SHINGLE_BATCH_SIZE):
        rows = non_empty_rows[batch]
        values, starts = (
            np.concatenate([sets[row] for row in rows]).astype(np.uint32),
            lengths_to_offsets(sizes[rows])[:-1],
        )
        min_hashes[rows] = np.transpose(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
    # Minima skew towards small values. Rehash them so that every bit is uniformly distributed.
    return mix64(min_hashes.astype(np.uint64)).astype(np.uint32)


def min_hash_shingles(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return the 64-bit shingles that produce the ``signatures`` values, which can collide across millions of sets."""
    multipliers = _multipliers(num_hashes)[:, None]
    min_shingles = np.zeros((len(sets), num_hashes), np.uint64)
    for row, shingles in enumerate(sets):
        if len(shingles):
            min_shingles[row] = shingles[
                (shingles.astype(np.uint32) * multipliers).argmin(axis=1)
            ]
    return min_shingles


def _multipliers(num_hashes: int) -> np.ndarray:
    return mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
