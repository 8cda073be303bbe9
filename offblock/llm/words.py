"""Compute 64-bit hashes of words and word n-grams.

A word is a lowercased run of letters, digits and combining marks in any script.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.functions.hashing import GOLDEN_GAMMA, mix64
from offblock.llm.arrays import get_binary_buffers, lengths_to_offsets, concat_ranges

# Recommended chunk size for hashing text, so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 256 << 10


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in ``texts``, in order, and the word count of each text."""
    data, offsets = get_binary_buffers(pc.utf8_lower(texts))
    # Insert a space before each text as a delimiter, and pad the end so that 8-byte reads stay in bounds.
    data = np.insert(data, np.concatenate((offsets, [len(data)] * 8)), ord(" "))
    word_mask = _word_byte_mask(data)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    block_counts = (ends - starts + 7) >> 3
    block_indices = concat_ranges(0, block_counts)
    block_offsets = np.repeat(starts, block_counts) + 8 * block_indices
    excess_bits = 8 * np.maximum(0, block_offsets + 8 - np.repeat(ends, block_counts))
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[
        block_offsets
    ] << excess_bits.view(np.uint64)
    sums = np.cumsum(
        mix64(blocks + (block_indices + 1).view(np.uint64) * GOLDEN_GAMMA)
    )[lengths_to_offsets(block_counts)[1:] - 1]
    return np.diff(sums, prepend=np.uint64(0)), np.diff(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Hash the word n-grams with the given start indices and lengths."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(np.max(lengths, initial=0)):
        next_hashes = mix64(
            hashes * GOLDEN_GAMMA + word_hashes.take(starts + offset, mode="clip")
        )
        np.copyto(hashes, next_hashes, where=offset < lengths)
    return hashes


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes in lowercase UTF-8 text that belong to a word."""
    mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    code_points = np.frombuffer(
        data[concat_ranges(lead_offsets, widths)]
        .tobytes()
        .decode()
        .encode("utf-32-le"),
        np.uint32,
    )
    separators = [
        code
        for code in np.unique(code_points)
        if unicodedata.category(chr(code))[0] not in "LMN"
    ]
    is_separator = np.isin(code_points, separators)
    mask[concat_ranges(lead_offsets[is_separator], widths[is_separator])] = False
    return mask
