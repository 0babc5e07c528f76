"""Toxicity scores from gradient-boosted trees over a few dense features.

A text is described by how many of its words are insults, contempt or threats, or
begin as words do that labelled texts hold mostly where they are toxic; how near they
stand to a word for the reader, how many are disguised by digits or signs, and how it
uses capitals and punctuation.  Trees learn from labelled texts; isotonic regression
then makes their scores chances.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import fraction, slices, store

#: Words by group, in English, French, German and Spanish.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb dumbass fool fools imbecile cretin loser losers clown clowns scum bastard bitch "
    "asshole jerk pig pigs rat vermin freak retard crétin abruti connard salaud ordure imbécile idiote trottel "
    "dummkopf arschloch schwein abschaum idiota estúpido imbécil cabrón basura".split()
)
CONTEMPT = frozenset(
    "trash garbage pathetic disgusting worthless useless hate despise filthy ugly sickening revolting crap shit shitty damn "
    "fuck fucking nul dégoûtant pathétique inutile merde wertlos ekelhaft erbärmlich scheiße asqueroso patético inútil mierda".split()
)
THREATS = frozenset("kill hurt destroy burn murder suffer punch shoot crève mourir töten sterben verrecke muere".split())
READER = frozenset("you your you're youre yours u ur tu toi ton ta vous votre du dich dein deine ihr euch tú te usted ustedes vosotros".split())
GROUPS = (INSULTS, CONTEMPT, THREATS)
LISTED = INSULTS | CONTEMPT | THREATS
#: Digits and signs that stand for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
EDGES = ".,;:!?\"'()[]{}<>*#%&$|~_-=+/\\"
# Lengths of word beginnings that the learned lexicon may hold, besides whole words.
BEGINNINGS = (4, 5, 6)
# How many words away a word for the reader still counts.
NEAR = 5


def terms(word: str) -> set[str]:
    """What the learned lexicon may hold of a word; a beginning has a dash behind."""
    return {word, *[f"{word[:n]}-" for n in BEGINNINGS if len(word) > n]} if len(word) >= BEGINNINGS[0] else set()


@functools.lru_cache(maxsize=4)
def _heads(learned: frozenset[str]) -> frozenset[str]:
    return frozenset(term[: BEGINNINGS[0]] for term in learned)


def describe(text: str | None, learned: frozenset[str] = frozenset()) -> list[float]:
    """Some numbers about a text; a null text is empty."""
    text = text or ""
    words = text.lower().split()
    n = max(1, len(words))
    heads = _heads(learned)
    found: dict[str, tuple[bool, ...]] = {}
    disguised = set()
    for word in set(words):
        plain = word if word.isalpha() else word.strip(EDGES)
        if plain not in LISTED and not plain.isalpha():
            shown = re.sub(r"[*._-]", "", word.translate(DISGUISES)).strip(EDGES)
            if shown in LISTED:
                plain = shown
                disguised.add(word)
        taught = plain[: BEGINNINGS[0]] in heads and not learned.isdisjoint(terms(plain))
        if taught or plain in LISTED:
            found[word] = (*[plain in group for group in GROUPS], taught)
    places = [i for i, word in enumerate(words) if word in found] if found else []
    counts = np.sum([found[words[i]] for i in places], axis=0) if places else np.zeros(len(GROUPS) + 1)
    near = sum(any(w.strip(EDGES) in READER for w in words[max(0, i - NEAR) : i + NEAR + 1]) for i in places)
    size = max(1, len(text))
    letters = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return [
        *np.log1p(counts).tolist(), *(1000 * counts / n).tolist(), float(len(found)), 1000 * len(places) / n, 1000 * near / n,
        1000 * sum(words[i] in disguised for i in places) / n,
        np.count_nonzero(letters - ord("A") < 26) / size, (text.count("!") + text.count("?")) / size, float(np.log1p(n)),
    ]


def learn_lexicon(labelled: DataFrame, strength: float = 30.0) -> frozenset[str]:
    """Words and beginnings of words that are far more common in toxic texts than chance explains.

    `labelled` has text and label.  `strength` is the least likelihood ratio (G) of a
    term, and every term that reaches it is kept; there are no more than the labelled
    texts hold.  A text counts each term once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen, toxic = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held = set().union(*[terms(word.strip(EDGES)) for word in set((text or "").lower().split())])
                seen.update(held)
                if label:
                    toxic.update(held)
            names = list(seen)
            counts = [pa.array([counter[name] for name in names], pa.int64()) for counter in (seen, toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *counts], ["term", "n", "t"])

    mean = labelled.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < mean < 1:
        return frozenset()
    n, t = F.col("n"), F.col("t")
    gain = 2 * (t * F.log(t / (n * mean)) + F.when(n > t, (n - t) * F.log((n - t) / (n * (1 - mean)))).otherwise(0.0))
    counted = labelled.select("text", "label").mapInArrow(count, "term string, n long, t long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    strong = counted.where((t > 0) & (t / n > 0.5)).withColumn("gain", gain).where(F.col("gain") >= strength)
    return frozenset(r.term for r in strong.select("term").collect())


def _described(docs: DataFrame, learned: frozenset[str], kept: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [describe(text, learned) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], [kept, "numbers"])

    described = docs.select(kept, "text").mapInArrow(run, f"{kept} {docs.schema[kept].dataType.simpleString()}, numbers array<double>")
    return described.withColumn("features", array_to_vector("numbers")).drop("numbers")


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """One row per document: doc_id and score, from 0 to 1: how likely it is toxic.

    Learns from about `sample` of the `labelled` documents, which may be some of `docs`;
    `labels` has doc_id and toxic (1, 0 or null).  Null and empty texts are scored as texts
    without words, and repeated rows stay repeated.  Half of the sample gives the lexicon,
    three eighths the trees, the rest the calibration.  If the labels are all alike, or
    there are none, every score is 1 where all are toxic, or else 0.
    """
    known = labels.select("doc_id", F.col("toxic").cast("double").alias("label")).where("label is not null").dropDuplicates(["doc_id"])
    share = sample / max(1, known.count())
    chosen = labelled.where(fraction(F.col("doc_id")) < share).select("doc_id", "text").join(known, "doc_id")
    # Copies of one text would make all its words look telling; the one with the smallest id counts.
    one_each = chosen.groupBy("text").agg(F.min(F.struct("doc_id", "label")).alias("first"))
    rows = store(one_each.select("first.doc_id", "text", "first.label"), "toxicity_sample")
    part = fraction(F.col("doc_id"), 1)
    learned = learn_lexicon(rows.where(part < 0.5))
    tree_rows, last_rows = (store(_described(rows.where(where), learned, "label"), "toxicity_features").coalesce(4) for where in ((part >= 0.5) & (part < 0.875), part >= 0.875))
    means = [df.agg(F.avg("label")).first()[0] for df in (tree_rows, last_rows)]
    described = _described(docs.withColumn("doc_id", F.col("doc_id").cast("long")), learned, "doc_id")
    if not all(mean is not None and 0 < mean < 1 for mean in means):
        return described.select("doc_id", F.lit(float(max(means[0] or 0.0, means[1] or 0.0) == 1.0)).alias("score"))
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, seed=0, checkpointInterval=-1).fit(tree_rows)
    chance = lambda df: trees.transform(df).withColumn("chance", vector_to_array("probability")[1])
    steps = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(chance(last_rows).select("chance", "label"))
    scored = steps.transform(chance(described).select("doc_id", "chance"))
    return scored.select("doc_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "score")).alias("score"))
