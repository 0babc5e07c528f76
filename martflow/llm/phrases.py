"""Mining phrases whose words stand together more often than chance has it.

Counting follows the stripes pattern: each prefix of one to four words has a counter of
the words that come next.  Workers merge their counters for millions of words before
they hand them on as rows (prefix, next word, count), so Spark adds them up by element
and a common prefix is no single task's work.

A phrase can't occur more often than any part of it.  So counters for longer prefixes
cover only phrases whose parts were all common enough.  Which ones were is told to the
workers by bits of fixed number, not by a list that grows with the corpus; a bit set by
another phrase only costs needless counting.

Texts give the spelling of single words only.  A common phrase gets its own from its
prefix and last word, once for the whole corpus: if each worker spelled the phrases it
meets, rows would grow with the number of workers times that of common phrases.

The final counts hold all that scoring needs: how often a phrase occurs, what extends
it, and its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.bits import are_set, bits_of, broadcast_bits, received
from martflow.llm.tables import slices, store
from martflow.llm.words import TURNS, letter_table, mixed, number_runs, number_words, text_bytes

#: Marks that end a piece of text, which no phrase reaches across; spaces and tabs part words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
LETTERS = letter_table([*BREAKS, 0x20, 0x09], lower=True)
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
STRIPES = "lang string, prefix long, word long, n long"
COUNTED = "lang string, phrase string, word long, number long, n long"
# Words whose counters a worker merges at a time.
WORDS_AT_ONCE = 4_000_000
# Bytes of spelled words and their counters that a worker merges at a time.
SPELLED_AT_ONCE = 40_000_000
NO_LANGUAGE = "und"


def _number(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts as numbers, where each begins, the piece that each belongs to, and the bytes."""
    held, starts = text_bytes(texts)
    words, begins = number_words(held, starts, LETTERS)
    borders = np.sort(np.append(np.flatnonzero(IS_BREAK[held]), starts))
    return words, begins, np.searchsorted(borders, begins, "right"), held


def _runs(words: np.ndarray, pieces: np.ndarray, size: int) -> np.ndarray:
    """For each run of `size` words, whether it lies in one piece."""
    return pieces[size - 1 :] == pieces[: max(0, len(words) - size + 1)]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in slices(batches, 500):
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in dict.fromkeys(langs):
            yield lang, batch.column(1).filter(pa.array(langs == lang))


def _spelled(begins: np.ndarray, held: np.ndarray) -> pa.Array:
    """The words that begin at some bytes, each followed by what stands between it and the next one."""
    marks = np.append(np.flatnonzero(LETTERS[held] == 0), len(held))
    # The next word may be another text's and follow without a mark.
    ends = np.minimum(marks[np.searchsorted(marks, begins)], np.append(begins, len(held))[1:])
    borders = np.append(np.stack([begins, ends], 1).ravel(), len(held)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), 2 * len(begins), [None, pa.py_buffer(borders), pa.py_buffer(np.ascontiguousarray(held))])


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs per `lang`, with its number and that of the phrase it is; the empty phrase counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray, pa.Array]]] = {}

        def merge() -> Iterator[pa.RecordBatch]:
            for lang, parts in found.items():
                words, n = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
                order = np.argsort(words)
                words = words[order]
                first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
                words, n = words[first], np.add.reduceat(n[order], first)
                spelled = pc.ascii_lower(pa.concat_arrays([part[2] for part in parts]).take(pa.array(order[first]))).cast(pa.string())
                whole = pa.RecordBatch.from_arrays(
                    [pa.array([lang]).take(pa.array(np.zeros(len(n), np.int8))), spelled, *map(pa.array, (words.view(np.int64), number_runs(words, 1).view(np.int64), n))],
                    ["lang", "phrase", "word", "number", "n"],
                )
                yield from slices([whole], 50_000)
            found.clear()

        kept = 0
        for lang, texts in _by_language(batches):
            words, begins, _, held = _number(texts)
            numbers, first, n = np.unique(words, return_index=True, return_counts=True)
            spelled = pa.concat_arrays([pa.array([""], pa.large_string()), _spelled(begins, held).take(pa.array(2 * first))])
            found.setdefault(lang, []).append((np.append(np.uint64(0), numbers), np.append(len(words), n), spelled))
            kept += spelled.nbytes + numbers.nbytes + n.nbytes
            if kept > SPELLED_AT_ONCE:
                yield from merge()
                kept = 0
        yield from merge()

    return docs.mapInArrow(run, COUNTED).groupBy("lang", "phrase", "word", "number").agg(F.sum("n").alias("n"))


def count_stripes(docs: DataFrame, size: int, common: Broadcast) -> DataFrame:
    """How often each word follows each prefix of `size` - 1 words, both as numbers, per `lang`.

    `common`: broadcast bits of the phrases one word shorter that were common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        bits = received(common)

        def merge() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                prefix, word = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(mixed(prefix) + word)
                prefix, word = prefix[order], word[order]
                first = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (word[1:] != word[:-1]))[: len(word)])
                n = np.diff(np.append(first, len(word)))
                whole = pa.RecordBatch.from_arrays(
                    [pa.array([lang]).take(pa.array(np.zeros(len(n), np.int8))), *map(pa.array, (prefix[first].view(np.int64), word[first].view(np.int64), n))],
                    ["lang", "prefix", "word", "n"],
                )
                yield from slices([whole], 50_000)
            held.clear()

        n = 0
        for lang, texts in _by_language(batches):
            words, _, pieces, _ = _number(texts)
            prefixes = number_runs(words, size - 1)
            known = are_set(bits, prefixes)
            at = np.flatnonzero(_runs(words, pieces, size) & known[:-1] & known[1:])
            held.setdefault(lang, []).append((prefixes[at], words[at + size - 1]))
            n += len(at)
            if n > WORDS_AT_ONCE:
                yield from merge()
                n = 0
        yield from merge()

    return docs.mapInArrow(run, STRIPES).groupBy("lang", "prefix", "word").agg(F.sum("n").alias("n"))


def spell(stripes: DataFrame, size: int, prefixes: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases of `size` words in stripes, spelled, with their number: lang, phrase, number, n.

    `prefixes`: the same of all common phrases one word shorter; `words`: common words from `count_words`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, word = (batch[x].to_numpy().view(np.uint64) for x in ("prefix", "word"))
            yield batch.append_column("number", pa.array((prefix + word * TURNS[size - 1]).view(np.int64)))

    numbered = stripes.mapInArrow(run, f"{STRIPES}, number long")
    heads = prefixes.select("lang", F.col("number").alias("prefix"), F.col("phrase").alias("head"))
    lasts = words.select("lang", "word", F.col("phrase").alias("last"))
    return numbered.join(heads, ["lang", "prefix"]).join(lasts, ["lang", "word"]).select("lang", F.concat_ws(" ", "head", "last").alias("phrase"), "number", "n")


def score_phrases(counted: DataFrame, least: int, subsumed: int) -> DataFrame:
    """Candidates among spelled counts, with their lowest-scoring cut."""
    total = counted.where("phrase = ''").select("lang", F.col("n").alias("total"))
    known = counted.where((F.col("phrase") != "") & (F.col("n") >= least))
    words = F.split("phrase", " ", -1)
    part = lambda first, n: F.array_join(F.slice(words, first, n), " ")
    size = F.size(words)
    # A phrase extended by one word occurs at least as often as one extended by more.
    inside = F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase")
    extended = known.where(size > 2).select("lang", inside, "n").groupBy("lang", "phrase").agg(F.max("n").alias("extended"))
    kept = known.where(size > 1).join(extended, ["lang", "phrase"], "left").where(F.expr(f"extended is null or 100 * extended < {subsumed} * n"))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumn("head", part(F.lit(1), F.col("cut"))).withColumn("tail", part(F.col("cut") + 1, size - F.col("cut")))
    count_of = lambda side, name: known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(total as decimal(18,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")
    scored = cuts.join(count_of("head", "l"), ["lang", "head"]).join(count_of("tail", "r"), ["lang", "tail"]).join(total, "lang").withColumn("score", score)
    lowest = F.min(F.struct("score", "cut", "l", "r", "total")).alias("cut")
    # Dealt by phrase again, each task ranks its part of a language before the parts meet.
    return scored.repartition("lang", "phrase").groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")


def mine_phrases(docs: DataFrame, least: int = 100, subsumed: int = 100, longest: int = 5, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The `top` phrases of each language: lang, rank (from 1), phrase, a, l, r, n, score.

    A phrase has 2 to `longest` words and occurs `a` times, at least `least`.  Cut in two,
    its parts occur `l` and `r` times, and it scores 1000 * a * n / (l * r), where n counts
    all words; the lowest cut counts.  Phrases within a longer one that occurs at least
    `subsumed` percent as often are left out.  Rows without a language share the language
    `und`; null and empty texts have no words, and repeated rows count as often as they occur.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), text)
    words = store(count_words(docs).where((F.col("phrase") == "") | (F.col("n") >= least)), "words")
    counted, words = words.select("lang", "phrase", "n"), words.where("phrase != ''")
    common = words
    for size in range(2, longest + 1):
        stripes = count_stripes(docs, size, broadcast_bits(bits_of(common.select("number")))).where(F.col("n") >= least)
        common = store(spell(stripes, size, common, words), "phrases")
        counted = counted.unionByName(common.select("lang", "phrase", "n"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = score_phrases(counted, least, subsumed).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
