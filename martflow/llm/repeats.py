"""Cutting passages that earlier documents hold too, with suffix automata.

A passage is worth cutting from a length of `window` words.  The first documents that
hold each such passage are the reference.  A suffix automaton of a shard of them tells,
while a text streams through it, how many of the words read last stand in the reference
in the same order; where that reaches the window, the words go.

Automata of all documents can't go to all tasks.  Two steps find what has to meet:
* Every window is marked by the lowest number among its runs of half its length, so equal
  windows have equal marks.  Marks that two documents share are told to all tasks by bits
  of fixed number; only passages with such marks go on.
* Windows of these passages are counted by their numbers, which gives the first document
  that holds each.  A passage then streams through the automaton of the shard with that
  document.  An automaton whose document is repeated very often goes to several tasks.
Numbers only bring passages together; the automata compare the words themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.bits import are_set, bits_of, broadcast_bits, received
from martflow.llm.tables import scratch, slices, store
from martflow.llm.words import letter_table, mixed, number_runs, number_words, text_bytes

#: Space, tab and line ends part words.
SPACES = [0x20, *range(0x09, 0x0E)]
LETTERS = letter_table(SPACES)
MARKS = "mark long, low long, high long"
PASSAGES = "doc_id long, version long, start long, text string"
WINDOWS = "window long, doc_id long, passage long, place int"
MATCHED = "owner long, doc_id long, version long, start long, words long, text string"
CUTS = "doc_id long, version long, start long, end long"
KEPT = "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, text string"
# Words of a shard's automaton, and words that stream through one copy of it, more or less.
SHARD_WORDS, STREAM_WORDS = 50_000, 1_000_000


class SuffixAutomaton:
    """All runs of words of some passages, each with the smallest id of a document that holds it."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.first = [float("inf")]
        self.last = 0

    def add(self, words: list[bytes], doc_id: int) -> None:
        """Adds a passage.  A mark that is no word ends it, so no run reaches into the next."""
        follow, link, length, first = self.next, self.link, self.length, self.first
        last = self.last
        for word in [*words, len(follow)]:
            new = len(follow)
            follow.append({})
            length.append(length[last] + 1)
            first.append(doc_id)
            link.append(0)
            at = last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = new
                at = link[at]
            if at >= 0:
                old = follow[at][word]
                if length[at] + 1 == length[old]:
                    link[new] = old
                else:
                    copy = len(follow)
                    follow.append(follow[old].copy())
                    length.append(length[at] + 1)
                    first.append(first[old])
                    link.append(link[old])
                    while at >= 0 and follow[at].get(word) == old:
                        follow[at][word] = copy
                        at = link[at]
                    link[old] = link[new] = copy
            last = new
        self.last = last

    def finish(self) -> None:
        """Tells each run the smallest id among all passages that hold it."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.first[self.link[state]] = min(self.first[self.link[state]], self.first[state])

    def repeated(self, words: list[bytes], doc_id: int, window: int) -> list[tuple[int, int]]:
        """The longest spans of words that only consist of windows which a document with a smaller id holds."""
        follow, link, length, first = self.next, self.link, self.length, self.first
        state = matched = 0
        spans: list[tuple[int, int]] = []
        for i, word in enumerate(words, 1):
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            if word in follow[state]:
                state = follow[state][word]
                matched += 1
            while state and length[link[state]] >= window:  # only the last `window` words matter
                state = link[state]
                matched = length[state]
            if matched >= window and first[state] < doc_id:
                if spans and spans[-1][1] >= i - window:
                    spans[-1] = spans[-1][0], i
                else:
                    spans.append((i - window, i))
        return spans


def _numbered(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Of some texts: their bytes, where words begin, the text of each word, its first word, and for each window
    whether it lies in one text and its mark, the lowest number among its runs of half its length."""
    held, starts = text_bytes(texts)
    words, begins = number_words(held, starts, LETTERS)
    counts = np.diff(np.searchsorted(begins, starts))
    owner = np.repeat(np.arange(len(texts)), counts)
    marks = mixed(number_runs(words, window // 2))
    wide, width = window - window // 2 + 1, 1
    while width < wide:  # the lowest of twice as many neighbours, up to all of a window
        step = min(width, wide - width)
        marks = np.minimum(marks[:-step], marks[step:]) if len(marks) > step else marks[:0]
        width += step
    whole = owner[window - 1 :] == owner[: len(marks)]
    return held, begins, owner, np.cumsum(counts) - counts, whole, marks


def shared_marks(docs: DataFrame, window: int) -> DataFrame:
    """The `bit` of every mark that documents with different ids share."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            _, _, owner, _, whole, marks = _numbered(batch.column(2), window)
            new = whole.copy()
            new[1:] &= (marks[1:] != marks[:-1]) | (owner[1 : len(marks)] != owner[: max(0, len(marks) - 1)]) | ~whole[:-1]
            ids, marks = batch.column(0).to_numpy()[owner[: len(marks)][new]], marks[new]
            order = np.argsort(marks)
            ids, marks = ids[order], marks[order]
            first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])[: len(marks)])
            low, high = (f.reduceat(ids, first) if len(first) else ids for f in (np.minimum, np.maximum))
            yield pa.RecordBatch.from_arrays([pa.array(marks[first].view(np.int64)), pa.array(low), pa.array(high)], ["mark", "low", "high"])

    spread = docs.mapInArrow(mark, MARKS).groupBy("mark").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return bits_of(spread.where("low < high").select("mark"))


def marked_passages(docs: DataFrame, window: int, shared: Broadcast) -> DataFrame:
    """The longest passages whose windows all have marks with set bits; `start` counts words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = received(shared)
        for batch in slices(batches, 500):
            held, begins, owner, firsts, whole, marks = _numbered(batch.column(2), window)
            real = np.flatnonzero(whole & are_set(bits, marks))
            ends = np.append(np.flatnonzero(np.diff(real) > 1), len(real) - 1) if len(real) else np.empty(0, np.int64)
            low, high = real[np.append(0, ends[:-1] + 1)] if len(real) else ends, real[ends] + window
            stop = np.append(begins, len(held))
            texts = [held[a:b].tobytes() for a, b in zip(begins[low].tolist(), stop[high].tolist())]
            rows = owner[low]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(low - firsts[rows]), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "version", "start", "text"],
            )

    return docs.mapInArrow(run, PASSAGES)


def _windows(passages: DataFrame, window: int) -> DataFrame:
    """A number for every window of passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            held, starts = text_bytes(batch.column(2))
            words, begins = number_words(held, starts, LETTERS)
            counts = np.diff(np.searchsorted(begins, starts))
            owner = np.repeat(np.arange(len(counts)), counts)
            runs = mixed(number_runs(words, window))
            at = np.flatnonzero(owner[window - 1 :] == owner[: len(runs)])
            rows = pa.array(owner[at])
            place = (at - (np.cumsum(counts) - counts)[owner[at]]).astype(np.int32)
            whole = pa.RecordBatch.from_arrays(
                [pa.array(runs[at].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place)], ["window", "doc_id", "passage", "place"]
            )
            yield from slices([whole], 50_000)

    return passages.select("doc_id", "passage", "text").mapInArrow(run, WINDOWS)


def _by_owner(passages: DataFrame, window: int) -> DataFrame:
    """Cuts passages where the first document that holds their windows (`owner`) changes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            out: list[tuple] = []
            found = batch.column(4)
            places, owners = (field.to_numpy() for field in found.values.flatten())
            ends = found.offsets.to_pylist()
            for i, (doc_id, version, start, text) in enumerate(zip(*[column.to_pylist() for column in batch.columns[:4]])):
                words = text.encode().split()
                order = np.argsort(places[ends[i] : ends[i + 1]]) + ends[i]
                place, owner = places[order], owners[order]
                last = np.append(np.flatnonzero((np.diff(place) != 1) | (np.diff(owner) != 0)), len(order) - 1)
                for low, high, first in zip(place[np.append(0, last[:-1] + 1)].tolist(), (place[last] + window).tolist(), owner[last].tolist()):
                    out.append((first, doc_id, version, start + low, high - low, b" ".join(words[low:high]).decode()))
            names = [part.split()[0] for part in MATCHED.split(", ")]
            kinds = [pa.int64()] * 5 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], names)

    return passages.select("doc_id", "version", "start", "text", "found").mapInArrow(run, MATCHED)


def _stream_shard(window: int):
    """Builds a shard's automaton from its first documents and streams the others through it."""

    def run(rows: pa.Table) -> pa.Table:
        held = rows.select(["owner", "doc_id", "version", "start", "text"]).to_pylist()
        automaton = SuffixAutomaton()
        for row in held:
            if row["owner"] == row["doc_id"]:
                automaton.add(row["text"].encode().split(), row["doc_id"])
        automaton.finish()
        out = [
            (row["doc_id"], row["version"], row["start"] + a, row["start"] + b)
            for row in held if row["owner"] != row["doc_id"]
            for a, b in automaton.repeated(row["text"].encode().split(), row["doc_id"], window)
        ]
        return pa.table([pa.array([row[i] for row in out], pa.int64()) for i in range(4)], ["doc_id", "version", "start", "end"])

    return run


def find_repeats(docs: DataFrame, window: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Spans of words that a document with a smaller id holds too: doc_id, version, start, end; they may overlap.

    `store` writes the tables that the spans are found from.
    """
    shared = broadcast_bits(shared_marks(docs, window))
    passages = store(marked_passages(docs, window, shared).withColumn("passage", F.monotonically_increasing_id()), "marked_passages")
    windows = _windows(passages, window)
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("high")).where("owner < high").drop("high")
    owners = store(owners, "window_owners")  # read back, the join below can split windows that very many documents hold
    found = windows.join(owners, "window").groupBy("passage").agg(F.collect_list(F.struct("place", "owner")).alias("found"))
    rows = store(_by_owner(passages.join(found, "passage"), window), "repeated_passages")
    # One automaton holds several short documents; those that stream through it are dealt over copies of it.
    # Only the few owners with several copies are joined, so the others' texts move once.
    sizes = rows.groupBy("owner").agg(F.ceil(F.sum("words") / STREAM_WORDS).alias("copies")).where("copies > 1")
    sizes = store(sizes, "repeated_sizes")
    reference = rows.where("owner = doc_id").agg(F.sum("words")).first()[0] or 0
    shards = max(1, reference // SHARD_WORDS)
    copy = F.when(F.col("owner") == F.col("doc_id"), F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc_id", "start"), F.col("copies"))))
    shard = F.when(F.col("copies") == 1, F.pmod(F.xxhash64("owner"), F.lit(shards))).otherwise(F.xxhash64("owner", "copy"))
    rows = rows.join(sizes, "owner", "left").withColumn("copies", F.coalesce("copies", F.lit(1).cast("long")))
    dealt = rows.withColumn("copy", F.explode(copy)).withColumn("shard", shard)
    return dealt.drop("copies", "copy").groupBy("shard").applyInArrow(_stream_shard(window), CUTS)


def cut_repeats(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, `removed` (spans of words) and `text`, what is left.

    A word goes if it lies in `window` consecutive words that a document with a smaller id
    holds too, before anything is cut.  Words are parted by white space, and what is left
    is joined by single spaces.  Null and empty texts have no words.  Rows that share an id
    cut nothing from each other; rows without an id stay whole and cut nothing.
    """
    keyed = docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    with scratch(docs.sparkSession) as store_for_now:
        cuts = store(find_repeats(keyed.where("doc_id is not null"), window, store_for_now), "repeated_spans")
    cuts = cuts.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode().split()
                merged: list[dict] = []
                for span in spans or []:
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                counts.append(len(words))
                removed.append(merged)
                for span in reversed(merged):
                    del words[span["start"] : span["end"]]
                texts.append(b" ".join(words))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            gone = [sum(span["end"] - span["start"] for span in spans) for spans in removed]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(removed, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "removed", "text"],
            )

    return keyed.join(cuts, ["doc_id", "version"], "left").select("doc_id", "text", "cuts").mapInArrow(cut, KEPT)
