"""Quality scores from two classifiers that teach each other.

One reads what a page says: how its words repeat, how long they are, how many hold
anything but letters.  The other sees only what is noted about the page: its source,
language, length and lines.  Few pages are labelled.  So over some rounds each classifier labels the pages that it is surest
of for the other one.  Then both are calibrated on pages kept aside, and the
calibrated views together score every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import fraction, slices, store

#: Kinds of bytes: 0 small letters and all beyond ASCII, 1 capitals, 2 digits, 3 spaces, 4 line breaks, 5 signs.
BYTES = np.zeros(256, np.uint8)
BYTES[:0x80] = [1 if c.isupper() else 2 if c.isdigit() else 4 if c == "\n" else 3 if c.isspace() else 0 if c.isalpha() else 5 for c in map(chr, range(0x80))]
CONTENT, PAGE = 10, 5
# Sources and languages are told apart by a few hashed groups each.
GROUPS = 16
BINS = 20


def describe(text: str | None, source: str | None, lang: str | None) -> list[float]:
    """CONTENT numbers about the words, then PAGE numbers about the page.  A null text is empty."""
    text = text or ""
    words = text.split()
    counts = Counter(words)
    n = max(1, len(words))
    plain = sum(map(str.isalpha, words))
    kinds = np.bincount(BYTES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=6)
    size = max(1, int(kinds.sum()))
    return [
        np.log1p(len(words)), len(counts) / n**0.8, max(counts.values(), default=0) / n, plain / n,
        (size - int(kinds[3])) / n, sum(map(len, counts)) / max(1, len(counts)), sum(map(str.istitle, words)) / n,
        kinds[1] / size, kinds[2] / size, kinds[5] / size, np.log1p(size), np.log1p(kinds[4]), kinds[4] / size,
        crc32((source or "").encode()) % GROUPS, crc32((lang or "").encode()) % GROUPS,
    ]


class View(NamedTuple):
    """A logistic model in which each number's effect may differ from range to range."""

    edges: np.ndarray
    weights: np.ndarray

    def log_odds(self, numbers: np.ndarray) -> np.ndarray:
        return _spread(numbers, self.edges) @ self.weights


def _spread(numbers: np.ndarray, edges: np.ndarray) -> np.ndarray:
    places = np.stack([np.searchsorted(e, column, "right") for e, column in zip(edges, numbers.T)], axis=1)
    width = edges.shape[1] + 1
    out = np.zeros((len(numbers), len(edges) * width + 1))
    out[np.arange(len(numbers))[:, None], places + np.arange(len(edges)) * width] = 1
    out[:, -1] = 1
    return out


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1.0, turns: int = 15) -> np.ndarray:
    """Weights by Newton's method, drawn towards 0 by the penalty."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(turns):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - penalty * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def fit_view(numbers: np.ndarray, labels: np.ndarray, edges: np.ndarray) -> View:
    return View(edges, fit_logistic(_spread(numbers, edges), labels))


class QualityModel(NamedTuple):
    """mix: what each view's log-odds count for, and a constant."""

    content: View
    page: View
    mix: np.ndarray

    def score(self, numbers: np.ndarray) -> np.ndarray:
        views = [self.content.log_odds(numbers[:, :CONTENT]), self.page.log_odds(numbers[:, CONTENT:]), np.ones(len(numbers))]
        return 1 / (1 + np.exp(-np.clip(np.stack(views, axis=1) @ self.mix, -30, 30)))


def co_train(numbers: np.ndarray, labels: np.ndarray, rounds: int = 5, share: float = 0.05) -> QualityModel:
    """Fits both views; labels are 1, 0 or NaN where there is none.

    In each round, each view labels for the other the `share` of unlabelled rows that it
    is surest of, good and bad in the proportion of the given labels.  Every fifth
    labelled row is kept aside to calibrate the views.
    """
    edges = np.quantile(numbers, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    parts = (slice(0, CONTENT), slice(CONTENT, None))
    given = np.nonzero(~np.isnan(labels))[0]
    aside = given[::5] if len(given) >= 50 else given
    taught = [labels.copy(), labels.copy()]
    if len(given) >= 50:
        for known in taught:
            known[aside] = np.nan
    free = np.isnan(labels)
    good = labels[given].mean()
    fit = lambda i: fit_view(numbers[~np.isnan(taught[i])][:, parts[i]], taught[i][~np.isnan(taught[i])], edges[parts[i]])
    for _ in range(rounds):
        views = [fit(0), fit(1)]
        for i, other in ((0, 1), (1, 0)):
            open_rows = np.nonzero(free & np.isnan(taught[other]))[0]
            order = open_rows[np.argsort(views[i].log_odds(numbers[open_rows][:, parts[i]]))]
            n = int(share * free.sum())
            bad, fine = round(n * (1 - good)), round(n * good)
            if len(order) >= n:
                taught[other][order[:bad]] = 0
                taught[other][order[len(order) - fine :]] = 1
    views = [fit(0), fit(1)]
    odds = np.stack([*[v.log_odds(numbers[aside][:, part]) for v, part in zip(views, parts)], np.ones(len(aside))], axis=1)
    return QualityModel(*views, fit_logistic(odds, labels[aside], 0.1))


def _described(docs: DataFrame) -> DataFrame:
    text, source, lang = (F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string") for c in ("text", "source", "lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [describe(*row) for row in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "numbers"])

    return docs.select(F.col("doc_id").cast("long"), text, source, lang).mapInArrow(run, "doc_id long, numbers array<double>")


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> QualityModel | None:
    """Fits a model to about `sample` labelled documents and as many others; None if there aren't labels of both kinds.

    `labels` has doc_id and quality (1 good, 0 bad, null unknown).  Null texts count as empty.  Only the numbers
    that describe the samples go through the driver.
    """
    known = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).where("quality is not null").dropDuplicates(["doc_id"])
    ids = store(docs.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct().join(known, "doc_id", "left"), "quality_labels")
    total, labelled = ids.agg(F.count("*"), F.count("quality")).first()
    # Labels may be few among many documents, so each kind has a share of its own.
    share = F.when(F.col("quality").isNotNull(), sample / max(1, labelled)).otherwise(sample / max(1, total - labelled))
    chosen = F.broadcast(ids.where(fraction(F.col("doc_id")) < share))
    # Of rows that share an id, one counts.
    columns = [c for c in ("text", "source", "lang") if c in docs.columns]
    one_each = docs.join(chosen.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*columns)).alias("first"))
    described = _described(one_each.select("doc_id", "first.*"))
    rows = described.join(chosen, "doc_id").orderBy("doc_id").collect()
    quality = np.array([np.nan if r.quality is None else r.quality for r in rows])
    if len(set(quality[~np.isnan(quality)])) < 2:
        return None
    return co_train(np.array([r.numbers for r in rows]), quality)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Adds `quality_score`, from 0 to 1: how likely a document is good.

    Without a model the score is null.  A column of that name is replaced.
    """
    docs = docs.drop("quality_score")
    if model is None:
        return docs.withColumn("quality_score", F.lit(None).cast("double"))
    places = {c: docs.columns.index(c) for c in ("text", "source", "lang") if c in docs.columns}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if batch.num_rows:
                columns = [batch.column(places[c]).to_pylist() if c in places else [None] * batch.num_rows for c in ("text", "source", "lang")]
                scores = model.score(np.array([describe(*row) for row in zip(*columns)]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "quality_score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, quality_score double")
