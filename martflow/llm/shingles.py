"""Sets of word shingles and their min-hashes, made for whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from martflow.llm.ngrams import PIECE, lowered

#: 0 for bytes between words; letters, digits and the bytes of letters beyond ASCII count.
IN_WORD = np.zeros(256, np.uint64)
IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1
IN_WORD *= np.arange(1, 257, dtype=np.uint64)
_random = np.random.default_rng(7)
PLACES = _random.integers(1, 1 << 63, 1024, dtype=np.uint64) | np.uint64(1)
TURNS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def hash_words(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of some texts in turn, and which text it is from."""
    kinds = IN_WORD[letters]
    real = kinds > 0
    begins = real.copy()
    begins[1:] &= ~real[:-1]
    firsts = starts[:-1][starts[:-1] < starts[1:]]
    begins[firsts] = real[firsts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    place = np.arange(at[0], len(letters)) - np.repeat(at, np.diff(np.append(at, len(letters))))
    hashes = np.add.reduceat(kinds[at[0] :] * PLACES[place & 1023], at - at[0])
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    return hashes, np.searchsorted(starts, at, "right") - 1


def hash_long(letters: np.ndarray) -> np.ndarray:
    """The same for one long text, a piece at a time, cut between words."""
    parts, at = [], 0
    while at < len(letters):
        end = min(at + PIECE, len(letters))
        while end < len(letters) and IN_WORD[letters[end]]:
            end += 1
        parts.append(hash_words(letters[at:end], np.array([0, end - at]))[0])
        at = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For some texts at a time, the first's number and the sorted set of each one's shingles as 32-bit numbers.

    A text with fewer words than a shingle has one shingle of all of them; a text
    without words has none.
    """
    letters, starts = lowered(texts)
    first, n = 0, len(starts) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + PIECE, "right")) - 1)
        inside = letters[starts[first] : starts[last]]
        if last == first + 1:
            hashes = hash_long(inside)
            owner = np.zeros(len(hashes), np.int64)
        else:
            hashes, owner = hash_words(inside, starts[first : last + 1] - starts[first])
        counts = np.bincount(owner, minlength=last - first)
        begin = np.cumsum(counts) - counts
        rolled = np.zeros(len(hashes), np.uint64)
        for turn in range(min(words, len(hashes))):
            rolled[: len(hashes) - turn] += np.where(owner[turn:] == owner[: len(hashes) - turn], hashes[turn:] * TURNS[turn], np.uint64(0))
        whole = np.zeros(len(hashes), bool)
        whole[: max(0, len(hashes) - words + 1)] = owner[words - 1 :] == owner[: max(0, len(hashes) - words + 1)]
        short = (counts > 0) & (counts < words)
        whole[begin[short]] = True
        keys = np.unique((owner[whole].astype(np.uint64) << np.uint64(32)) | ((rolled[whole] * MIX) >> np.uint64(32)))
        ends = np.searchsorted(keys, np.arange(1, last - first, dtype=np.uint64) << np.uint64(32))
        yield first, np.split(keys.astype(np.uint32), ends)
        first = last


def min_hashes(sets: list[np.ndarray], size: int, seed: int = 3) -> np.ndarray:
    """For each set, which mustn't be empty, the smallest value of `size` hash functions."""
    random = np.random.default_rng(seed)
    factors, terms = random.integers(0, 1 << 32, (2, size), dtype=np.uint32)
    flat = np.concatenate(sets)
    begin = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), size), np.uint32)
    for i in range(size):
        mixed = (flat ^ terms[i]) * (factors[i] | np.uint32(1))
        out[:, i] = np.minimum.reduceat(mixed ^ (mixed >> np.uint32(15)), begin)
    return out
