"""Recompression of a word sequence (Jez, "Faster Fully Compressed Pattern Matching", 2015).

Each round replaces every run of equal symbols, and then every pair of a "left" and a "right"
symbol, with one new symbol. A symbol is identified by a hash of what it replaces, and one bit of
that hash makes it left or right. Both are therefore consistent across tasks without a shared
dictionary, and equal substrings compress to equal symbols except near their boundaries.

Boundary effects are tracked exactly: a symbol's context is the range of words that determined it.
Wherever those words occur, so does the symbol. Equal windows thus contain the same symbols and
contexts, even when documents are concatenated, and select the same symbol as their anchor.
"""

from typing import NamedTuple

import numpy as np

from tickloom.llm.batches import sizes_to_offsets, find_run_starts

NO_ANCHOR = -1

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_CONSTANTS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Symbols(NamedTuple):
    """Symbols with hash `name`, each covering words `first` to `last` with context [low, high)."""

    name: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(word_hashes: np.ndarray, rounds: int) -> Symbols:
    """Return the symbols left after `rounds` rounds on a non-empty array of 64-bit word hashes."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions, positions - 1, positions + 2)
    for round_number in range(rounds):
        symbols = _merge_pairs(_merge_runs(symbols, word_hashes), round_number)
    return symbols


def find_anchors(symbols: Symbols, starts: np.ndarray, window: int) -> np.ndarray:
    """Return, per window at `starts`, the index of the longest symbol whose context it contains.

    A window in the middle of a long run contains no such symbol and gets `NO_ANCHOR`.
    """
    size = int(symbols.high[-1]) + 1
    first = sizes_to_offsets(np.bincount(symbols.low + 1, minlength=size))[starts + 1]
    stop = sizes_to_offsets(np.bincount(symbols.high, minlength=size))[
        starts + window + 1
    ]
    length = np.minimum(symbols.last - symbols.first, 2**15 - 1).astype(np.int64)
    tie_break = (symbols.name >> 48).astype(np.int64)
    priority = length << 48 | tie_break << 32 | np.arange(len(length))
    has_anchor = first < stop
    anchor_indices = np.full(len(starts), NO_ANCHOR)
    anchor_indices[has_anchor] = (
        _range_maxima(priority, first[has_anchor], stop[has_anchor]) & 0xFFFFFFFF
    )
    return anchor_indices


def hash_anchors(
    word_hashes: np.ndarray, symbols: Symbols, anchor_indices: np.ndarray
) -> np.ndarray:
    """Hash the selected symbols with their contexts, which makes chance matches much rarer."""
    prefix_sums = np.cumsum(np.append(np.uint64(0), word_hashes))
    low, high = (
        prefix_sums.take(bound[anchor_indices], mode="clip")
        for bound in (symbols.low, symbols.high)
    )
    return _hash_pair(symbols.name[anchor_indices], high - low)


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Hash the words of each window by combining block hashes of doubling width."""
    hashes, width = word_hashes, 1
    while 2 * width < window:
        hashes = _hash_pair(hashes[:-width], hashes[width:])
        width = 2 * width
    return _hash_pair(hashes[starts], hashes[starts + window - width])


def _merge_runs(symbols: Symbols, word_hashes: np.ndarray) -> Symbols:
    """Merge runs. A context includes a neighbour only if the adjacent word could extend the run."""
    starts = find_run_starts(symbols.name)
    ends = np.append(starts[1:], len(symbols.name)) - 1
    hashes = symbols.name[starts]
    runs = np.flatnonzero(ends > starts)
    hashes[runs] = _hash_pair(
        hashes[runs], (ends[runs] - starts[runs]).astype(np.uint64)
    )
    first = symbols.first[starts]
    last = symbols.last[ends]
    needs_left = word_hashes.take(first - 1, mode="clip") == word_hashes[last]
    needs_right = word_hashes.take(last + 1, mode="clip") == word_hashes[first]
    return Symbols(
        hashes,
        first,
        last,
        *_merge_contexts(symbols, starts - needs_left, ends + needs_right)
    )


def _merge_pairs(symbols: Symbols, round_number: int) -> Symbols:
    """Merge left-right pairs. An unpaired symbol's context includes its candidate neighbour."""
    is_left = (symbols.name >> (round_number % 64) & 1).astype(bool)
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    ends = starts + is_pair_start[starts]
    hashes = symbols.name[starts]
    pairs = np.flatnonzero(ends > starts)
    hashes[pairs] = _hash_pair(hashes[pairs], symbols.name[ends[pairs]])
    context = _merge_contexts(symbols, starts - ~is_left[starts], ends + is_left[ends])
    return Symbols(hashes, symbols.first[starts], symbols.last[ends], *context)


def _merge_contexts(
    symbols: Symbols, leftmost: np.ndarray, rightmost: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Combine contexts per symbol range. Clipping is safe: edge contexts extend past the input."""
    return symbols.low.take(leftmost, mode="clip"), symbols.high.take(
        rightmost, mode="clip"
    )


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * _HASH_MULTIPLIER + right
    for multiplier in _MIX_CONSTANTS:
        hashes ^= hashes >> 31
        hashes *= multiplier
    return hashes ^ hashes >> 31


def _range_maxima(
    values: np.ndarray, first: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return the maximum of each range [first, stop) from two sparse table blocks of 2^level."""
    level = np.frexp((stop - first).astype(np.float32))[1] - 1
    table = np.tile(values, (level.max(initial=0) + 1, 1))
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.maximum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    return np.maximum(table[level, first], table[level, stop - (1 << level)])
