"""Ranked lexical search over an inverted index, by Block-Max MaxScore.

Each task indexes its documents as shards of bounded size.  A shard lists, for each
term, the documents that hold it, in compressed blocks; a block's row says how often
the term occurs there at most and how short the documents are at least, which bounds
every score inside.

A search takes an item's terms in the order of what their lists can add at most.  Once
the lists left can't lift an unseen document into the best k, they are no longer
essential: only documents found so far are looked up in them, and only in blocks whose
own bound may still make a difference.  Other blocks stay compressed.  The shards' best
documents are merged at the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.tables import slices, store
from martflow.llm.words import letter_table, number_words, text_bytes

INDEX = "shard long, term long, n long, words long, first int, last int, most long, least long, body binary"
FOUND = "item long, doc_id long, score long"
#: ASCII letters and digits, and all characters beyond ASCII; A to Z count as a to z.
TERM_LETTERS = letter_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True)
# A shard is closed at so many documents or terms; a document's place in it takes 16 bits.
SHARD_DOCS, SHARD_WORDS = 1 << 16, 3_000_000
BLOCK = 256
# Shorter blocks aren't compressed.
PACKED_FROM = 64
# Terms of searched items that go to all tasks at a time.
TERMS_AT_ONCE = 200_000


def _index_shard(shard: int, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of one shard: its documents first (`term` is null), then the blocks of each term's list."""
    order = np.argsort(terms, kind="stable")
    terms, owner = terms[order], np.repeat(np.arange(len(ids)), lengths)[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(terms)))
    terms, owner = terms[at], owner[at]
    lists = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.empty(0, np.int64)
    place = np.arange(len(terms)) - np.repeat(lists, np.diff(np.append(lists, len(terms))))
    begin = np.flatnonzero(place % BLOCK == 0)
    end = np.append(begin, len(terms))[1:]
    held_docs, held_times = owner.astype("<u2").tobytes(), times.astype("<u4").tobytes()
    bodies = [held_docs[2 * a : 2 * b] + held_times[4 * a : 4 * b] for a, b in zip(begin.tolist(), end.tolist())]
    for i in np.flatnonzero(end - begin >= PACKED_FROM).tolist():
        bodies[i] = zlib.compress(bodies[i], 1)
    over = (lambda f, x: f.reduceat(x, begin)) if len(begin) else (lambda f, x: x)
    names = [part.split()[0] for part in INDEX.split(", ")]
    listed = zlib.compress(ids.astype("<i8").tobytes() + lengths.astype("<i8").tobytes(), 1)
    yield pa.RecordBatch.from_pydict({
        "shard": [shard], "term": pa.array([None], pa.int64()), "n": [int((lengths > 0).sum())], "words": [int(lengths.sum())],
        "first": pa.array([0], pa.int32()), "last": pa.array([len(ids) - 1], pa.int32()), "most": [0], "least": [0], "body": [listed],
    })
    columns = [
        np.full(len(begin), shard), terms[begin].view(np.int64), end - begin, over(np.add, times), owner[begin].astype(np.int32),
        owner[end - 1].astype(np.int32), over(np.maximum, times), over(np.minimum, lengths[owner]), pa.array(bodies, pa.binary()),
    ]
    whole = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
    yield from slices([whole], 50_000)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """An inverted index of all terms of all texts; store it before searching.

    Terms are known by 64-bit numbers.  Null and empty texts have no terms; repeated rows
    are documents of their own; rows without an id are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        terms: list[np.ndarray] = []

        def close() -> Iterator[pa.RecordBatch]:
            held = [np.concatenate(x) for x in (ids, lengths, terms)]
            for x in (ids, lengths, terms):
                x.clear()
            return _index_shard(shard, *held)

        for batch in slices(batches, 500):
            letters, starts = text_bytes(batch.column(1))
            numbers, begins = number_words(letters, starts, TERM_LETTERS)
            ids.append(batch.column(0).to_numpy())
            lengths.append(np.diff(np.searchsorted(begins, starts)))
            terms.append(numbers)
            if sum(map(len, ids)) > SHARD_DOCS - 500 or sum(map(len, terms)) > SHARD_WORDS:
                yield from close()
                shard += 1
        if ids:
            yield from close()

    return docs.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull()).mapInArrow(run, INDEX)


def item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """(item, term, times): how often each item holds each of its terms.  Of rows that repeat an id, the smallest text counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            letters, starts = text_bytes(batch.column(1))
            numbers, begins = number_words(letters, starts, TERM_LETTERS)
            owner = np.repeat(batch.column(0).to_numpy(), np.diff(np.searchsorted(begins, starts)))
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(numbers.view(np.int64))], ["item", "term"])

    one_each = items.select(F.col(key).cast("long").alias("item"), text).where("item is not null").groupBy("item").agg(F.min(text).alias("text"))
    return one_each.mapInArrow(run, "item long, term long").groupBy("item", "term").agg(F.count("*").alias("times"))


class Totals(NamedTuple):
    """Documents that hold a term, and all their terms with repeats."""

    docs: int
    words: int

    def spread(self, lengths: np.ndarray) -> np.ndarray:
        """What a document's length puts against a term's occurrences: 100 at the average length."""
        return 25 + 75 * lengths * self.docs // self.words


def gain(times: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """What occurrences of a term are worth before its weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * spread)


class Postings:
    """One term's list in one shard.  Its blocks are decompressed when first asked for."""

    def __init__(self, rows: pa.Table, spread: np.ndarray, totals: Totals):
        self.first, self.last = rows["first"].to_numpy(), rows["last"].to_numpy()
        self.bounds = gain(rows["most"].to_numpy(), totals.spread(rows["least"].to_numpy()))
        self.most = int(self.bounds.max())
        self.sizes, self.bodies, self.spread = rows["n"].to_pylist(), rows["body"], spread
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The block's documents, and what the term is worth in each."""
        found = self.read.get(i)
        if found is None:
            n, body = self.sizes[i], self.bodies[i].as_py()
            body = zlib.decompress(body) if n >= PACKED_FROM else body
            docs = np.frombuffer(body, "<u2", n)
            found = self.read[i] = docs, gain(np.frombuffer(body, "<u4", n, 2 * n).astype(np.int64), self.spread[docs])
        return found


def best_of_shard(lists: list[tuple[int, Postings]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best documents for (weight, list) pairs; equal scores go to smaller ids."""
    lists = sorted(lists, key=lambda x: -x[0] * x[1].most)
    bounds = [weight * one.most for weight, one in lists]
    scores, kth, left = np.zeros(len(ids), np.int64), 1, sum(bounds)
    candidates = None
    for (weight, one), bound in zip(lists, bounds):
        if left >= kth and candidates is None:
            blocks = range(len(one.sizes))
        else:  # no unseen document can get among the best any more
            if candidates is None:
                candidates = np.flatnonzero(scores)
            candidates = candidates[scores[candidates] + left >= kth]
            near = np.minimum(np.searchsorted(one.last, candidates), len(one.last) - 1)
            inside = (one.first[near] <= candidates) & (candidates <= one.last[near])
            may_win = scores[candidates] + weight * one.bounds[near] + left - bound >= kth
            blocks = np.unique(near[inside & may_win]).tolist()
        for i in blocks:
            docs, worth = one.block(i)
            scores[docs] += weight * worth
        left -= bound
        if len(scores) > k:
            kth = max(kth, int(np.partition(scores, -k)[-k]))
    found = np.flatnonzero(scores >= kth)
    found = found[np.lexsort((ids[found], -scores[found]))[:k]]
    return found, scores[found]


def _search_shard(asked: dict[int, list[tuple[int, int]]], totals: Totals, k: int):
    """asked: each item's terms with their weights."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("term", "ascending"), ("first", "ascending")])
        listed = zlib.decompress(rows["body"][-1].as_py())  # nulls come last
        ids, lengths = np.frombuffer(listed, "<i8").reshape(2, -1)
        spread = totals.spread(lengths)
        rows = rows.slice(0, len(rows) - 1)
        terms = rows["term"].to_numpy()
        starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else []
        lists = {int(terms[a]): Postings(rows.slice(a, b - a), spread, totals) for a, b in zip(starts, [*starts[1:], len(terms)])}
        items, docs, scores = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for item, weighted in asked.items():
            here = [(weight, lists[term]) for term, weight in weighted if term in lists]
            if here:
                found, score = best_of_shard(here, ids, k)
                items += [item] * len(found)
                docs.append(ids[found])
                scores.append(score)
        return pa.table({"item": pa.array(items, pa.int64()), "doc_id": np.concatenate(docs), "score": np.concatenate(scores)})

    return run


def search_index(index: DataFrame, items: DataFrame, k: int = 10, key: str = "item_id", text: str = "text") -> DataFrame:
    """Each item's k best documents: `key`, rank (from 1), doc_id, score; equal scores go to smaller ids.

    Only documents with a score above 0 count.  Items that are null, or without terms,
    find nothing.  Items are searched in blocks, so that what goes to each task has a bound.
    """
    spark = index.sparkSession
    summed = index.where("term is null").agg(F.sum("n"), F.sum("words")).first()
    totals = Totals(summed[0] or 0, summed[1] or 0)
    terms = store(item_terms(items, key, text), "item_terms")
    wanted = index.join(terms.select("term").distinct(), "term", "left_semi")
    held = wanted.groupBy("term").agg(F.sum("n").alias("docs"))
    weight = F.floor(1000 * F.log((2.0 * totals.docs + 2) / (2.0 * F.col("docs") + 1))).cast("long")
    weighted = store(terms.join(held, "term").select("item", "term", (weight * F.col("times")).alias("weight")), "weighted_terms")
    wanted = store(wanted.unionByName(index.where("term is null")), "wanted_postings")
    blocks = -(-weighted.count() // TERMS_AT_ONCE)
    found = spark.createDataFrame([], FOUND)
    for block in range(blocks):
        asked: dict[int, list[tuple[int, int]]] = {}
        for row in weighted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).where("weight > 0").toLocalIterator():
            asked.setdefault(row.item, []).append((row.term, row.weight))
        found = found.unionByName(wanted.groupBy("shard").applyInArrow(_search_shard(asked, totals, k), FOUND))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(key), "rank", "doc_id", "score")
