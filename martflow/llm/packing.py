"""Best-fit packing of tokenised documents into training sequences of fixed capacity.

Lengths of pieces run from 1 to the capacity, so however large the corpus is,
a histogram of lengths says all that packing needs.  The plan is made from it:
pieces above a third of the capacity fit at most two to a sequence and are
matched greedily, the longest with the longest partner that fits; shorter
pieces then go where the least room is left.  The plan says for each length
and range of ranks where the pieces go, and a join applies it to all pieces.
"""

from __future__ import annotations

import bisect
import functools
import string
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.tables import release_memory, slices, store

PIECES = "doc_id long, piece int, start long, length long, ids array<int>"
PLAN = "length long, first long, last long, sequence long, each int, at long"
# Words, and parts of words without punctuation, whose ids a worker keeps; a full memory is emptied and fills again.
KEPT_WORDS = 250_000
KEPT_PARTS = 250_000
LONGEST_KEPT_WORD = 64
# Up to here, Latin letters have composed forms only and a lower case of their own.
LATIN_END = "\u0130"


class WordIds(dict):
    """Each word's ids, as little-endian unsigned 32-bit numbers, found when first asked for.

    For lower-casing byte-level tokenizers with word ends, whose pre-tokenizer
    parts letters from punctuation and drops white space: a text's ids are those
    of its words in turn.  Plain Latin words, with or without punctuation behind,
    go straight to the tokenizer's model; all others through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if stem.isalpha() and max(stem) < LATIN_END:
            ids = self.part(stem.lower())
            if len(stem) < len(word):
                ids += self.part(word[len(stem) :])
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST_KEPT_WORD:
            self[word] = ids
        return ids

    def part(self, text: str) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            shown = text if text.isascii() else self.as_bytes.pre_tokenize_str(text)[0][0]
            ids = _packed([token.id for token in self.model.tokenize(shown)])
            if len(text) <= LONGEST_KEPT_WORD:
                self.parts[text] = ids
        return ids

    def forget(self) -> None:
        """Forgets words.  Their parts, which are fewer and cost more to find, stay for later texts and tasks."""
        self.clear()
        if len(self.parts) > KEPT_PARTS:
            self.parts.clear()

    def encode(self, text: str) -> bytes:
        if len(self) > KEPT_WORDS or len(self.parts) > KEPT_PARTS:
            self.forget()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of every document, with its `ids`: the text's, then `end_id`.

    Only documents longer than `capacity` are cut, into pieces of that size; the
    last may be shorter.  A null text counts as empty, so every document has a piece.
    """
    end, size = end_id.to_bytes(4, "little"), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path)
        for batch in slices(batches, 512):
            out: list[tuple] = []
            encoded = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = words.encode(text or "") + end
                encoded.append(ids)
                out += [(doc_id, i, start // 4, (min(start + size, len(ids)) - start) // 4) for i, start in enumerate(range(0, len(ids), size))]
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int32(), pa.int64(), pa.int64()])]
            # The pieces follow each other without gaps, so their lengths say where each one's ids are.
            ends = np.cumsum([0, *[length for *_, length in out]], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])
        words.forget()
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


class Placement(NamedTuple):
    """Pieces of one length, ranked from `first` to before `last`: `each` to a sequence from `sequence` on, side by side from `at`."""

    length: int
    first: int
    last: int
    sequence: int
    each: int
    at: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Where the pieces of each length go.  Takes steps by number of lengths, not of pieces."""
    left = {length: n for length, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    plan: list[Placement] = []
    gaps: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences
    opened = 0

    def place(length: int, n: int, sequence: int, each: int, at: int) -> None:
        plan.append(Placement(length, placed[length], placed[length] + n, sequence, each, at))
        placed[length] += n
        left[length] -= n

    def leave(room: int, sequence: int, n: int) -> None:
        if room and n:
            bisect.insort(gaps, (room, sequence, n))

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            fits = large[: bisect.bisect_right(large, min(length, capacity - length))]
            partner = next((x for x in reversed(fits) if left[x] > (x == length)), None)
            if partner is None:
                n = left[length]
                place(length, n, opened, 1, 0)
                leave(capacity - length, opened, n)
            elif partner == length:
                n = left[length] // 2
                place(length, 2 * n, opened, 2, 0)
                leave(capacity - 2 * length, opened, n)
            else:
                n = min(left[length], left[partner])
                place(length, n, opened, 1, 0)
                place(partner, n, opened, 1, length)
                leave(capacity - length - partner, opened, n)
            opened += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            i = bisect.bisect_left(gaps, (length, -1, -1))
            if i == len(gaps):
                room, sequence, n = capacity, opened, -(-left[length] // (capacity // length))
                opened += n
            else:
                room, sequence, n = gaps.pop(i)
            each = room // length
            full = min(n, left[length] // each)
            if full:
                place(length, full * each, sequence, each, capacity - room)
                leave(room - each * length, sequence, full)
            if full < n and left[length]:  # the last few share one sequence
                rest = left[length]
                place(length, rest, sequence + full, rest, capacity - room)
                leave(room - rest * length, sequence + full, 1)
                full += 1
            leave(room, sequence + full, n - full)
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, tokens_together: int = 4_000_000) -> DataFrame:
    """Adds to each piece its sequence and its offset there.

    Takes any columns besides `length`.  Rows of a table without pieces stay none.  Pieces
    of one length are ranked in groups of about `tokens_together` tokens, so a very common
    length isn't one task's work.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    # Numbers of their own deal and rank the rows, even if all ids are the same.
    pieces = store(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(plan_packing(histogram, capacity), PLAN)
    group = F.pmod(F.xxhash64("_row"), F.ceil(F.col("n_alike") * F.col("length") / tokens_together)).alias("group")
    # There are at most `capacity` lengths.
    alike = F.broadcast(spark.createDataFrame(list(histogram.items()), "length long, n_alike long"))
    pieces = pieces.join(alike, "length").withColumn("group", group).drop("n_alike")
    before = (
        pieces.groupBy("length", "group").agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n"))
        .drop("n")
    )
    order = Window.partitionBy("length", "group").orderBy("_row")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(order) - 1)
        .join(before, ["length", "group"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("group", "before")
    )
    # The plan is made from at most `capacity` lengths, so its size has a bound.
    here = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    place = F.col("rank") - F.col("first")
    return (
        ranked.join(F.broadcast(plan.withColumnRenamed("length", "planned")), (F.col("length") == F.col("planned")) & here)
        .withColumn("sequence_id", F.col("sequence") + F.floor(place / F.col("each")))
        .withColumn("offset", F.col("at") + place % F.col("each") * F.col("length"))
        .select(*columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenises, cuts and packs all documents; one row per piece, with its ids.

    The ids of the pieces with one `sequence_id`, by `offset`, are a training sequence.
    Repeated rows are packed as often as they occur.
    """
    return pack(cut_pieces(docs, tokenizer_path, capacity), capacity)
