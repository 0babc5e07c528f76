"""Numbers for the words of whole batches of texts, made with array operations."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time, whatever the lengths of texts.
PIECE = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(11)
PLACES = _random.integers(1, 1 << 63, 1024, dtype=np.uint64) | np.uint64(1)
TURNS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def letter_table(between: Iterable[int], lower: bool = False) -> np.ndarray:
    """What each byte counts as in a word: 0 for those that stand between words, and A to Z as a to z if `lower`."""
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[list(between)] = 0
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in turn, and where each begins; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return held[starts[0] : starts[-1]], starts - starts[0]


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers whose every bit depends on all bits of the given ones."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * MIX
    return numbers ^ (numbers >> np.uint64(29))


def number_words(held: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word of some texts in turn, equal for equal words, and the byte where it begins."""
    numbers, begins, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(held):
        end = min(at + PIECE, len(held))
        while end < len(held) and table[held[end]]:
            end += 1
        kinds = table[held[at:end]]
        real = kinds > 0
        first = real.copy()
        first[1:] &= ~real[:-1]
        borders = starts[np.searchsorted(starts, at) : np.searchsorted(starts, end)] - at
        first[borders] = real[borders]
        begin = np.flatnonzero(first)
        if len(begin):
            place = np.arange(begin[0], end - at) - np.repeat(begin, np.diff(np.append(begin, end - at)))
            factor = PLACES[place & 1023]
            if place.max() > 1023:
                factor *= (2 * (place >> 10) + 1).astype(np.uint64)
            numbers.append(mixed(np.add.reduceat(kinds[begin[0] :] * factor[: end - at], begin - begin[0])))
            begins.append(begin + at)
        at = end
    return np.concatenate(numbers), np.concatenate(begins)


def number_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of `size` words that begins at a word; the last ones, which end too early, are left out."""
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for turn in range(size if len(runs) else 0):
        runs += words[turn : turn + len(runs)] * TURNS[turn]
    return runs
