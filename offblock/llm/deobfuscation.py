"""Normalize leetspeak, inserted spaces and repeated characters with a noisy channel model.

Each input character has several candidate decodings: itself, a look-alike letter, a word boundary or the empty string.
The candidates for a text segment form a lattice, and the Viterbi algorithm finds the minimum-cost path through it. A
path's cost is the sum of its channel costs and the cost of its output under a character language model.
Costs are negative log probabilities scaled by 100 and rounded to integers, so that ties break deterministically.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.arrays import (
    chunk_sequences,
    to_list_column,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    run_starts,
)
from offblock.llm.batches import prepare_text_batches, sanitize_text, with_batch_columns

# Maps digits, symbols and Cyrillic homoglyphs to the letters they can replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "£": "l",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
}

# Channel costs for a look-alike substitution, a doubled character, and a symbol or space inserted into a word.
_LOOKALIKE_COST = 250
_DOUBLING_COST = 400
_INSERTION_COST = 200
# Channel cost for treating a digit as a word boundary, which is rare in unobfuscated text.
_DIGIT_BOUNDARY_COST = 150
# A space may be spurious if the model's cost for ending a word there exceeds this threshold.
_AMBIGUOUS_END_COST = 500
# Prune paths whose cost exceeds the best by more than this. Runs of symbols would otherwise activate every state.
_BEAM_THRESHOLD = 1500

_NGRAM_ORDER = 5
_MAX_ALPHABET_SIZE = 125
_MAX_CONTEXTS = 16_000
_MAX_NGRAMS = 200_000
# Longer segments with no unambiguous space are decoded in chunks of this many characters.
_LATTICE_LENGTH = 96
_CHARACTER_BATCH_SIZE = 1 << 17

# Reserved IDs for the model's first three symbols and first two states.
_NOTHING, _BOUNDARY, _RARE_LETTER = range(3)
_NO_CONTEXT, _WORD_START = range(2)
_END_MARKER = "\n"


@dataclass(frozen=True)
class CharacterModel:
    """A Witten-Bell character 5-gram model of words, stored as an automaton over its most frequent contexts."""

    symbols: Mapping[str, int]
    costs: np.ndarray  # shape: (state, symbol)
    successors: np.ndarray  # shape: (state, symbol)

    @classmethod
    def from_counts(cls, counts: Mapping[str, int]) -> CharacterModel:
        """Build the automaton from the n-gram counts of words padded with a space on each side."""
        ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
        letters = [ngram for ngram in ngrams if len(ngram) == 1 and ngram != " "][
            :_MAX_ALPHABET_SIZE
        ]
        symbols = {"": _NOTHING, " ": _BOUNDARY} | {
            letter: index for index, letter in enumerate(letters, 3)
        }
        ngrams = [
            ngram
            for ngram in ngrams
            if all(character in symbols for character in ngram)
        ]
        contexts = [
            ngram for ngram in ngrams if len(ngram) < _NGRAM_ORDER and ngram[-1] != " "
        ][:_MAX_CONTEXTS]
        states = {
            context: state
            for state, context in enumerate(["", " ", *sorted(contexts, key=len)])
        }

        transition_counts = np.zeros((len(states), len(letters) + 3))
        successors = np.full(transition_counts.shape, _NO_CONTEXT, np.int16)
        for ngram in ngrams:
            if ngram[:-1] in states:
                transition = states[ngram[:-1]], symbols[ngram[-1]]
                transition_counts[transition], successors[transition] = counts[
                    ngram
                ], states.get(ngram, _NO_CONTEXT)
        probs = np.full(transition_counts.shape, 1 / (len(letters) + 2))
        for context, state in states.items():
            backoff_state = states[context[1:]]
            backoff_weight = np.count_nonzero(transition_counts[state]) + 1
            probs[state] = (
                transition_counts[state] + backoff_weight * probs[backoff_state]
            ) / (transition_counts[state].sum() + backoff_weight)
            np.copyto(
                successors[state],
                successors[backoff_state],
                where=successors[state] == _NO_CONTEXT,
            )

        costs = np.rint(-100 * np.log(probs)).astype(np.int16)
        costs[:, _NOTHING] = costs[_WORD_START, _BOUNDARY] = 0
        successors[:, _NOTHING], successors[:, _BOUNDARY] = (
            np.arange(len(states)),
            _WORD_START,
        )
        return cls(symbols, costs, successors)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate a batch of texts, splitting at unambiguous spaces and decoding repeated one-token segments once."""
        token_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
        offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        encoded = token_lists.flatten().dictionary_encode()
        vocab = pc.utf8_lower(encoded.dictionary)
        token_ids = encoded.indices.to_numpy()

        is_single_char = pc.match_substring_regex(
            vocab, r"^[^\pL\pN]?.[^\pL\pN]?$"
        ).to_numpy(zero_copy_only=False)[token_ids]
        is_boundary = np.ones(len(token_ids) + 1, bool)
        is_boundary[1:-1] = ~(
            (is_single_char[:-1] & is_single_char[1:])
            | self._ends_doubtfully(vocab)[token_ids[:-1]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_ids = token_ids[boundaries[:-1]]
        sizes = np.diff(boundaries)
        multi_token = np.flatnonzero(sizes > 1)
        segment_tokens = to_list_column(
            vocab.take(
                token_ids[concat_ranges(boundaries[multi_token], sizes[multi_token])]
            ),
            lengths_to_offsets(sizes[multi_token]),
        )
        segment_ids[multi_token] = len(vocab) + np.arange(len(multi_token))

        segments = pa.concat_arrays([vocab, pc.binary_join(segment_tokens, " ")])
        batches = batch_slices(
            pc.binary_length(segments).to_numpy(), _CHARACTER_BATCH_SIZE
        )
        restored = pa.array(
            [words for batch in batches for words in self.decode(segments[batch])],
            pa.string(),
        )
        is_nonempty = (pc.binary_length(restored).to_numpy() > 0)[segment_ids]
        text_offsets = np.searchsorted(boundaries[:-1][is_nonempty], offsets)
        return pc.binary_join(
            to_list_column(restored.take(segment_ids[is_nonempty]), text_offsets), " "
        )

    def decode(self, segments: pa.Array) -> list[str]:
        """Return the words on the minimum-cost path through the lattice of each lowercase segment."""
        codes, offsets = _code_points(segments)
        repeats = np.minimum(
            2, concat_ranges(0, np.diff(run_starts(codes), append=len(codes)))
        )
        unique_keys, key_indices = _factorize(codes * 3 + repeats)
        candidates_by_key = [readings(chr(key // 3), key % 3) for key in unique_keys]
        arcs = [
            (ord(output or "\0"), self.symbol(output), cost)
            for candidates in candidates_by_key
            for output, cost in candidates
        ]
        output_codes, symbols, costs = np.array(arcs).T
        arc_offsets = lengths_to_offsets(
            [len(candidates) for candidates in candidates_by_key]
        )

        path = self._viterbi(
            arc_offsets[key_indices],
            np.diff(arc_offsets)[key_indices],
            symbols,
            costs,
            offsets,
        )
        codes = np.where(codes == ord(_END_MARKER), codes, output_codes[path]).astype(
            np.uint32
        )
        lines = codes[codes > 0].tobytes().decode("utf-32-le").split(_END_MARKER)[:-1]
        return [" ".join(line.split()) if " " in line else line for line in lines]

    def symbol(self, character: str) -> int:
        return self.symbols.get(character, _RARE_LETTER)

    def _viterbi(
        self,
        first_arc: np.ndarray,
        arc_count: np.ndarray,
        symbols: np.ndarray,
        costs: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the arc on the minimum-cost path at each character. Each step is vectorized across all lattices."""
        _, starts, lengths = chunk_sequences(offsets, _LATTICE_LENGTH)
        lattice = np.arange(len(starts))
        state = np.full(len(starts), _WORD_START)
        cost = np.zeros(len(starts), int)
        active, backpointers = lattice, []
        for step in range(lengths.max()):
            positions = starts[lattice[active]] + step
            parent = np.repeat(active, arc_count[positions])
            arc = concat_ranges(first_arc[positions], arc_count[positions])
            transition = state[parent] * self.costs.shape[1] + symbols[arc]
            lattice = lattice[parent]
            cost = cost[parent] + costs[arc] + self.costs.take(transition)
            is_finished = lengths[lattice] == step + 1
            state = np.where(
                is_finished, np.int64(_WORD_START), self.successors.take(transition)
            )

            # Apply beam pruning, then keep only the minimum-cost path for each (lattice, state) pair.
            lattice_starts = run_starts(lattice)
            node = lattice << 16 | state
            min_cost = np.repeat(
                np.minimum.reduceat(cost, lattice_starts),
                np.diff(lattice_starts, append=len(cost)),
            )
            order = np.flatnonzero(cost <= min_cost + _BEAM_THRESHOLD)
            order = order[np.argsort((node << 22 | cost)[order], kind="stable")]
            best = order[run_starts(node[order])]
            lattice = lattice[best]
            state = state[best]
            cost = cost[best]
            active = np.flatnonzero(~is_finished[best])
            backpointers.append(
                (
                    starts[lattice] + step,
                    arc[best],
                    parent[best],
                    np.flatnonzero(is_finished[best]),
                )
            )

        path = np.empty(len(first_arc), int)
        selected = np.empty(0, int)
        for positions, arc, parent, finished in reversed(backpointers):
            selected = np.concatenate((selected, finished))
            path[positions[selected]], selected = arc[selected], parent[selected]
        return path

    def _ends_doubtfully(self, tokens: pa.Array) -> np.ndarray:
        """Return a mask of the tokens whose suffix is an unlikely word ending."""
        codes, offsets = _code_points(pc.utf8_slice_codeunits(tokens, 1 - _NGRAM_ORDER))
        unique_codes, code_indices = _factorize(codes)
        symbols = np.array(
            [
                self.symbol(chr(code)) if _is_letter(chr(code)) else _BOUNDARY
                for code in unique_codes
            ],
            int,
        )
        state = np.full(len(tokens), _NO_CONTEXT)
        for lookback in range(_NGRAM_ORDER, 1, -1):
            state = self.successors[
                state, symbols[code_indices.take(offsets[1:] - lookback, mode="wrap")]
            ]
        return self.costs[state, _BOUNDARY] > _AMBIGUOUS_END_COST


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a model on the distinct words of each ``text``. Only the 200,000 most frequent n-grams are collected."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(sanitize_text()), F.lit(r"[\p{L}\p{M}]+"), 0)
    )
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    longest_ngrams = F.regexp_extract_all(
        F.concat(F.lit(" "), "word", F.lit(" ")), F.lit(f"(?=(.{{1,{_NGRAM_ORDER}}})).")
    )
    prefixes = F.expr("transform(sequence(1, length(gram)), n -> left(gram, n))")
    for ngrams in (longest_ngrams, prefixes):
        exploded = counts.select(F.explode(ngrams).alias("gram"), "count")
        counts = exploded.groupBy("gram").agg(F.sum("count").alias("count"))
    top_ngrams = (
        counts.orderBy(F.desc("count"), F.length("gram"), "gram")
        .limit(_MAX_NGRAMS)
        .toArrow()
    )
    return CharacterModel.from_counts(
        dict(zip(top_ngrams["gram"].to_pylist(), top_ngrams["count"].to_pylist()))
    )


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored``: the most likely decoding of the full ``text``, as lowercase words separated by single spaces.

    All rows are preserved and an existing ``restored`` column is replaced. Null text produces an empty string.
    """
    return with_batch_columns(
        prepare_text_batches(docs),
        lambda texts: [model.restore(texts)],
        sanitize_text(),
        "restored string",
    )


def readings(character: str, repeats: int) -> list[tuple[str, int]]:
    """Return the candidate (decoding, channel cost) pairs for a character preceded by ``repeats`` copies of itself."""
    if character == _END_MARKER:
        return [(" ", 0)]
    if repeats > 1:
        return [("", 0)]
    substitutions = [
        (letter, _LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")
    ]
    if _is_letter(character):
        return [(character, 0), *substitutions, *[("", _DOUBLING_COST)] * repeats]
    return [
        (" ", _DIGIT_BOUNDARY_COST * character.isdigit()),
        *substitutions,
        ("", _INSERTION_COST),
    ]


def _is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the strings, with a newline appended to each."""
    text = _END_MARKER.join([*strings.to_numpy(zero_copy_only=False), ""])
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return codes, np.append(0, np.flatnonzero(codes == ord(_END_MARKER)) + 1)


def _factorize(values: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Return the unique values and inverse indices of an array of small non-negative integers."""
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present).tolist(), (np.cumsum(is_present) - 1)[values]
