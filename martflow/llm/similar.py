"""Joining near-duplicate texts by the Jaccard similarity of their word shingles.

Candidates come from chosen paths.  Each text has a row of min-hashes.  Texts start in
one bucket; a bucket picks one or two places of the row, and texts go on together if
they have the same value there.  As many texts that are similar enough meet again as
the picks are chosen for, while others part.  Small buckets are compared in full, large
ones split again, and the whole is repeated until the target recall.

What meets this way is only a candidate.  Candidates that hang together are then
compared exactly, each pair once, in blocks, so no large group is one task's work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.bits import are_set, bits_of, broadcast_bits, received
from martflow.llm.components import connected
from martflow.llm.shingles import min_hashes, shingle_sets
from martflow.llm.tables import fraction, scratch, slices, store

HASHES = 128
# Buckets up to this size are compared in full.
SMALL = 48
# How often a large bucket is split before its texts all count as candidates.
LEVELS = 4
# Texts that a task compares with each other at a time.
BLOCK = 1000
# Shingles that a comparison holds at a time.
COLUMNS = 4096


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with the chance `recall`, though it be split at every level."""
    parted, second = 0.0, 1 / threshold - 1
    for _ in range(LEVELS):
        once = 1 - threshold * (1 - parted)
        parted = (1 - second) * once + second * once**2
    return max(1, math.ceil(math.log(1 - recall) / math.log(parted)))


def shingled(docs: DataFrame, words: int, hashes: int = 0, only: Broadcast | None = None) -> DataFrame:
    """Per document its set of shingles and, if asked for, some min-hashes of that.

    With `only`, documents are left out whose ids have no bit set there.
    """
    names = ["doc_id", "shingles", "hashes"][: 3 if hashes else 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = received(only) if only else None
        for batch in slices(batches):
            if bits is not None:
                batch = batch.filter(pa.array(are_set(bits, batch.column(0).fill_null(0).to_numpy().view(np.uint64)) | batch.column(0).is_null().to_numpy(False)))
            for first, sets in shingle_sets(batch.column(1), words):
                columns = [batch.column(0).slice(first, len(sets)), pa.array([one.tobytes() for one in sets], pa.binary())]
                if hashes:
                    real = [i for i, one in enumerate(sets) if len(one)]
                    found = np.zeros((len(sets), hashes), np.uint32)
                    if real:
                        found[real] = min_hashes([sets[i] for i in real], hashes)
                    columns.append(pa.ListArray.from_arrays(np.arange(0, found.size + 1, hashes, dtype=np.int32), found.view(np.int32).ravel()))
                yield pa.RecordBatch.from_arrays(columns, names)

    kinds = {"doc_id": "long", "shingles": "binary", "hashes": "array<int>"}
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{name} {kinds[name]}" for name in names))


def _split(rows: DataFrame, threshold: float) -> DataFrame:
    """Each bucket picks one place of the min-hashes, or two, 1 / threshold on average; its texts go on by their values there."""
    picks = F.when(fraction(F.col("path")) < 1 / threshold - 1, 2).otherwise(1)
    place = F.pmod(F.xxhash64("path", "pick"), F.lit(HASHES)).cast("int")
    return (
        rows.withColumn("pick", F.explode(F.sequence(F.lit(1), picks)))
        .withColumn("path", F.xxhash64("path", "pick", F.col("hashes")[place])).drop("pick")
    )


def _compare_buckets(threshold: float):
    """Links each text of a small bucket to the first one that it may be similar to, by one byte of each min-hash."""
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / HASHES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for members, briefs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = np.frombuffer(b"".join(briefs), np.uint8).reshape(len(members), HASHES)
                alike = (rows[:, None] == rows).mean(axis=2) >= least
                one, other = np.nonzero(np.triu(alike, 1))
                ids = np.array(members)
                a.append(ids[one])
                b.append(ids[other])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def candidate_links(texts: DataFrame, threshold: float, recall: float, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links (a, b) that hang together all texts that may be similar.

    `texts` has id, hashes and brief, the last byte of each hash.  `store` writes the
    tables that the links are read from.
    """
    runs = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs_needed(threshold, recall))))
    hashes = texts.select("id", "hashes")
    rows = _split(hashes.withColumn("path", runs), threshold)
    links = None
    buckets = None
    for level in range(LEVELS):
        rows = store(rows.select("id", "path"), "paths")
        sizes = rows.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
        sizes = store(sizes, "buckets")
        small = rows.join(sizes.where(F.col("n") <= SMALL), "path").groupBy("path").agg(F.array_sort(F.collect_list("id")).alias("members"))
        buckets = small.select("members") if buckets is None else buckets.unionByName(small.select("members"))
        large = rows.join(sizes.where(F.col("n") > SMALL), "path")
        if level == LEVELS - 1:
            links = large.select(F.col("first").alias("a"), F.col("id").alias("b"))
        else:
            rows = _split(large.select("id", "path").join(hashes, "id"), threshold)
    # The same texts meet in most runs; each set of them is compared once.
    met = store(buckets.distinct().withColumn("bucket", F.monotonically_increasing_id()), "met")
    brief = texts.select("id", "brief")
    filled = (
        met.select("bucket", F.explode("members").alias("id")).join(brief, "id")
        .groupBy("bucket").agg(F.collect_list(F.struct("id", "brief")).alias("rows")).select("rows.id", "rows.brief")
    )
    return filled.mapInArrow(_compare_buckets(threshold), "a long, b long").unionByName(links)


def _shared(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set shares with each of the others."""
    both = [*sets, *others]
    values, place, times = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    common = np.cumsum(times > 1) - 1
    owner = np.repeat(np.arange(len(both)), [len(one) for one in both])[times[place] > 1]
    place = common[place[times[place] > 1]]
    out = np.zeros((len(sets), len(others)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for low in range(0, int(common[-1]) + 1, COLUMNS):
        part = slice(*np.searchsorted(place, [low, low + COLUMNS]))
        held = np.zeros((len(both), min(COLUMNS, int(common[-1]) + 1 - low)), np.float32)
        held[owner[part], place[part] - low] = 1
        out += held[: len(sets)] @ held[len(sets) :].T
    return out


def _compare_exactly(threshold: float):
    """For each text of a cell its number of similar documents there, and the first text that it hangs together with."""

    def run(table: pa.Table) -> pa.Table:
        ids, group, block, pair = (table[c].to_numpy() for c in ("id", "group", "block", "other"))
        copies = table["copies"].to_numpy()
        sets = [np.frombuffer(one, np.uint32) for one in table["shingles"].to_pylist()]
        sizes = np.array([len(one) for one in sets])
        out_first, out_links = ids.copy(), np.zeros(len(ids), np.int64)
        order = np.lexsort((ids, group))
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            # In a cell of two blocks, only texts of different blocks are compared.
            left = rows[block[rows] <= pair[rows]]
            right = rows[block[rows] > pair[rows]] if (block[rows] != pair[rows]).any() else rows
            if not len(left) or not len(right):
                continue
            shared = _shared([sets[i] for i in left], [sets[i] for i in right])
            alike = shared >= threshold * (sizes[left][:, None] + sizes[right] - shared) - 1e-3
            alike &= ids[left][:, None] != ids[right]
            out_links[left] += alike @ copies[right]
            if right is not rows:
                out_links[right] += alike.T @ copies[left]
            one, other = np.nonzero(alike)
            one, other = left[one], right[other]
            while len(one):
                before = out_first.copy()
                np.minimum.at(out_first, one, before[other])
                np.minimum.at(out_first, other, before[one])
                if (out_first == before).all():
                    break
        return pa.table({"id": ids, "first": out_first, "links": out_links})

    return run


def join_similar(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per document: doc_id, `group` and `n_links`.

    `n_links` counts the other documents whose sets of `words`-word shingles have a
    Jaccard similarity of `threshold` or more.  Documents that such links hang together
    have one group, named by the smallest doc_id in it.  Texts without words, null ones
    too, have no links and a group of their own.  Repeated rows count as copies.
    """
    with scratch(docs.sparkSession) as store_for_now:
        found = store(_linked(docs, threshold, words, recall, store_for_now), "similar")
    first = found.groupBy("name").agg(F.min("doc_id").alias("group"))
    return found.join(first, "name").select("doc_id", "group", "n_links")


def _linked(docs: DataFrame, threshold: float, words: int, recall: float, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Per document a `name` that its group shares, and `n_links`."""
    digest = F.md5("shingles").alias("digest")
    sketches = shingled(docs, words, HASHES).select("doc_id", F.monotonically_increasing_id().alias("row"), digest, "hashes", (F.length("shingles") > 0).alias("worded"))
    sketches = store(sketches, "sketches")
    worded = sketches.where("worded")
    copies = store(worded.groupBy("digest").agg(F.min("row").alias("id"), F.count("*").alias("copies"), F.min("doc_id").alias("holder")), "copies")
    # One text stands for all with the same shingles.
    different = worded.select(F.col("row").alias("id"), "hashes").join(copies.select("id"), "id")
    brief = F.unhex(F.array_join(F.transform("hashes", lambda x: F.substring(F.lpad(F.hex(x), 8, "0"), -2, 2)), ""))
    links = candidate_links(different.withColumn("brief", brief), threshold, recall, store)
    groups = connected(links, "candidate_groups", store)
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # Small groups share cells; a large one has a cell for each two of its blocks.
    shared = F.pmod(F.xxhash64("group"), F.lit(max(1, groups.count() // BLOCK)))
    cell = F.when(F.col("blocks") == 1, shared).otherwise(F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")))
    members = (
        groups.join(sizes, "group").join(copies.drop("holder"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", cell).drop("blocks")
    )
    # Sets of shingles are as large as the texts, so they are made again here rather than stored, for compared texts only.
    compared_ids = broadcast_bits(bits_of(groups.join(copies, "id").select("holder")))
    sets = shingled(docs, words, only=compared_ids).select(digest, "shingles").dropDuplicates(["digest"])
    compared = store(
        members.join(sets, "digest").drop("digest").groupBy("cell").applyInArrow(_compare_exactly(threshold), "id long, first long, links long"),
        "compared",
    )
    linked = compared.groupBy("id").agg(F.sum("links").alias("links"))
    names = connected(compared.select(F.col("id").alias("a"), F.col("first").alias("b")), "groups", store)
    return (
        sketches.select("doc_id", "row", "digest").join(copies.drop("holder"), "digest", "left").join(linked, "id", "left").join(names, "id", "left")
        .select("doc_id", F.coalesce("group", "id", "row").alias("name"), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
    )
