"""Byte-level BPE encoding and decoding as a binary tree reduction.

Segmentations form a monoid: joining those of two adjacent inputs gives the segmentation of their concatenation. Only
a window around the boundary has to be resegmented, and it is widened until its outermost items are unchanged. The
same reduction runs twice: it pre-tokenizes a text into matches of the split pattern, then splits each into tokens.

Why unchanged outermost items guarantee that nothing outside the window changes:

- Tokens. A sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of its own bytes,
  since the first merge across any boundary would also happen for that pair in isolation. With an unchanged token at
  each end of the window, every adjacent pair lies within the left half, the window or the right half.
- Matches. The pattern has no lookbehind, and a match depends on at most two characters after its end. A boundary
  followed by two unchanged matches is therefore final, and the text after it is matched as before.

Halves and windows recur far more often than whole words, so caching them makes unseen words cheap to encode.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Mapping
from functools import partial
from typing import AnyStr, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.arrays import chunk_sequences, to_list_column, lengths_to_offsets
from offblock.llm.batches import prepare_text_batches, sanitize_text, with_batch_columns
from offblock.llm.storage import Folder

# A segmentation: the regex matches of a text, or the tokens of a match.
Items = TypeVar("Items", list[str], tuple[bytes, ...])

# Pre-tokenization pattern for the public byte-level rank files: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_CHARACTERS = 2048
_LEAF_BYTES = 5
_LEAF_TOKENS = 256
_REMEMBERED_MATCHES = 170_000
_REMEMBERED_WINDOWS = 340_000
_MAX_CACHE_KEY_LENGTH = 64


def read_ranks(folder: str, filename: str) -> dict[bytes, int]:
    """Read a rank file with one base64 token and rank per line. The rank is both token id and merge priority."""
    lines = Folder(folder).read(filename).splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def encode_texts(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace ``token_ids``, the encoding of the full ``text`` without special tokens. No rows are shuffled.

    All rows are preserved, including duplicates. Null or empty text produces no tokens.
    Merges of equal rank are applied left to right.
    """
    return with_batch_columns(
        prepare_text_batches(docs),
        Encoder(ranks).batch,
        sanitize_text(),
        "token_ids array<int>",
    )


def decode_tokens(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from ``token_ids``.

    A null list is treated as empty. A list containing a null or an unknown id decodes to null.
    """
    vocab = _tokens_by_id(ranks)
    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    return with_batch_columns(
        docs,
        lambda id_lists: [_decode_token_lists(vocab, id_lists)],
        ids,
        "decoded binary",
    )


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Equivalent to ``encode_texts`` then ``decode_tokens``, but uses one Python worker per task instead of two."""
    encoder = Encoder(ranks)
    vocab = _tokens_by_id(ranks)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        (ids,) = encoder.batch(texts)
        return [ids, _decode_token_lists(vocab, ids)]

    return with_batch_columns(
        prepare_text_batches(docs),
        round_trip,
        sanitize_text(),
        "token_ids array<int>, decoded binary",
    )


class Encoder:
    """Per-task BPE encoder with bounded caches of matches, halves and boundary windows."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._pattern = regex.compile(SPLIT_PATTERN)
        # Intern cached tokens as the vocabulary's own objects, so they use no extra memory.
        intern_token = {token: token for token in ranks}.__getitem__
        merge_cache = _BoundedCache(
            lambda data: tuple(map(intern_token, merge_pairs(ranks, data))),
            _REMEMBERED_WINDOWS,
        )
        self._packed = _BoundedCache(
            partial(_encode_match, ranks, merge_cache), _REMEMBERED_MATCHES
        )

    def text(self, text: str) -> bytes:
        """Encode a text and return its token ids as packed 32-bit integers."""
        # Releasing the GIL for every match would increase splitting time by a third.
        matches = segment_recursively(
            text,
            partial(self._pattern.findall, concurrent=False),
            _LEAF_CHARACTERS,
            margin=2,
        )
        return b"".join(map(self._packed.__getitem__, matches))

    def batch(self, texts: pa.Array) -> tuple[pa.Array]:
        packed = [self.text(text) for text in texts.to_pylist()]
        return (
            to_list_column(
                np.frombuffer(b"".join(packed), np.int32),
                lengths_to_offsets([len(ids) // 4 for ids in packed]),
            ),
        )


def segment_recursively(
    data: AnyStr, segment: Callable[[AnyStr], Items], leaf_size: int, margin: int
) -> Items:
    """Compute ``segment(data)`` by recursively halving the input into chunks no longer than ``leaf_size``."""
    if len(data) <= leaf_size:
        return segment(data)
    middle = len(data) // 2
    left = segment_recursively(data[:middle], segment, leaf_size, margin)
    return join(
        left,
        segment_recursively(data[middle:], segment, leaf_size, margin),
        segment,
        margin,
    )


def join(
    left: Items, right: Items, segment: Callable[[AnyStr], Items], margin: int
) -> Items:
    """Join two segmentations, doubling the boundary window until ``margin`` items at each end are unchanged."""
    if not left or not right:
        return left or right
    empty = left[0][:0]
    left_size = margin
    right_size = margin
    while True:
        window = left[-left_size:] + right[:right_size]
        resegmented = segment(empty.join(window))
        left_stable = left_size >= len(left) or resegmented[:margin] == window[:margin]
        right_stable = (
            right_size >= len(right) or resegmented[-margin:] == window[-margin:]
        )
        if left_stable and right_stable:
            return left[:-left_size] + resegmented + right[right_size:]
        left_size = left_size * (2 - left_stable)
        right_size = right_size * (2 - right_stable)


def merge_pairs(ranks: Mapping[bytes, int], data: bytes) -> tuple[bytes, ...]:
    """Encode a leaf or window by repeatedly merging the adjacent pair that forms the lowest-ranked token."""
    size = len(data)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merges = [
        (ranks[data[i : i + 2]], i, i + 1, i + 2)
        for i in range(size - 1)
        if data[i : i + 2] in ranks
    ]
    heapq.heapify(merges)
    while merges:
        _, start, middle, end = heapq.heappop(merges)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(data[prev_starts[start] : end])) is not None:
            heapq.heappush(merges, (rank, prev_starts[start], start, end))
        if end < size and (rank := ranks.get(data[start : ends[end]])) is not None:
            heapq.heappush(merges, (rank, start, end, ends[end]))
    return tuple([data[start : ends[start]] for start in range(size) if ends[start]])


class _BoundedCache(dict):
    """Memoization cache that is cleared when full. Keys longer than ``_MAX_CACHE_KEY_LENGTH`` are not cached."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value


def _encode_match(
    ranks: Mapping[bytes, int], merged: _BoundedCache, match: str
) -> bytes:
    """Encode a match as packed ids. A match in the vocabulary is a single token, even if no merges produce it."""
    data = match.encode()
    tokens = (
        [data]
        if data in ranks
        else segment_recursively(data, merged.__getitem__, _LEAF_BYTES, margin=1)
    )
    return array("i", [ranks[token] for token in tokens]).tobytes()


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _decode_token_lists(vocab: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode ids in leaf chunks, then concatenate adjacent nodes level by level until each list is a single value."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    nodes = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    counts = pc.list_value_length(id_lists).to_numpy()
    fan_in = _LEAF_TOKENS
    while counts.max(initial=0) > 2:
        parents, starts, _ = chunk_sequences(lengths_to_offsets(counts), fan_in)
        nodes = pc.binary_join(
            to_list_column(nodes, np.append(starts, len(nodes))), b""
        )
        counts = np.bincount(parents, minlength=len(id_lists))
        fan_in = 2
    return pc.binary_join(to_list_column(nodes, lengths_to_offsets(counts)), b"")
