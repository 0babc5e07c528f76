"""Texts as vectors of hashed letter groups, made for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Classes of bytes: 0 for all that isn't a letter, 1 to 26 for a to z, and more for the bytes of other letters.
LETTERS = np.zeros(256, np.uint32)
LETTERS[ord("a") : ord("z") + 1] = np.arange(1, 27)
LETTERS[0x80:] = 27 + np.arange(0x80)
# Bytes of text handled at a time, whatever the lengths of texts.
PIECE = 1 << 20


def lowered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in lower case, and where each begins; a null is empty."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return letters[starts[0] : starts[-1]], starts - starts[0]


def count_trigrams(texts: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For some texts at a time, the first's number and how often each has each bucket's groups of three letters.

    A word's border counts as a letter.  Whole texts count, however long.
    """
    letters, starts = lowered(texts)
    first, n = 0, len(starts) - 1
    while first < n:
        last = max(first + 1, min(first + 256, int(np.searchsorted(starts, starts[first] + PIECE, "right")) - 1))
        counts = np.zeros((last - first) * buckets, np.int64)
        for at in range(int(starts[first]), int(starts[last]), PIECE):
            end = min(at + PIECE, int(starts[last]))
            low = max(at - 2, int(starts[first]))
            kinds = LETTERS[letters[low:end]]
            owner = np.repeat(np.arange(last - first), np.diff(np.clip(starts[first : last + 1], low, end)))
            groups = (kinds[:-2] << np.uint32(16)) | (kinds[1:-1] << np.uint32(8)) | kinds[2:]
            # With two letters at least, and all of one text.
            real = ((kinds[:-2] > 0).view(np.int8) + (kinds[1:-1] > 0) + (kinds[2:] > 0) >= 2) & (owner[:-2] == owner[2:])
            places = owner[2:][real] * buckets + ((groups[real] * np.uint32(2654435769)) >> np.uint32(7)) % np.uint32(buckets)
            counts += np.bincount(places, minlength=len(counts))
        yield first, counts.reshape(-1, buckets)
        first = last
