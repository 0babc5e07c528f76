"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of letter groups.  Each language has a few centroids, as
one language may hold several kinds of text.  A text gets the language of the centroid
nearest by cosine.  Short texts are far from every centroid, so how far is too far is
learned for each length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.ngrams import count_trigrams
from martflow.llm.tables import fraction, slices

BUCKETS = 4096
UNDETERMINED = "und"
PREDICTED = "lang_pred string, score double, rejected boolean"


class LanguageModel(NamedTuple):
    """centroids: one row each, of length 1; typical: the usual cosine by the power of two of a text's letter groups."""

    names: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    typical: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        found = np.log1p(counts, dtype=np.float32)
        found *= self.weights
        found /= np.maximum(np.sqrt(np.einsum("ij,ij->i", found, found)), 1e-12)[:, None]
        return found


def _band(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int), 15)


def fit_languages(names: list[str], counts: np.ndarray, per_language: int = 4, turns: int = 8) -> LanguageModel:
    """Weights and centroids from the letter groups of labelled texts; centroids by spherical k-means."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    labels = np.array(names, dtype=object)
    model = LanguageModel(sorted(set(names)), weights, np.empty(0), np.empty(0), np.empty(0))
    vectors = model.vectors(counts)
    centroids, owners = [], []
    for i, name in enumerate(model.names):
        own = vectors[labels == name]
        centres = own[np.linspace(0, len(own) - 1, min(per_language, len(own))).astype(int)]
        for _ in range(turns):
            near = (own @ centres.T).argmax(axis=1)
            sums = np.stack([own[near == c].sum(axis=0) for c in range(len(centres))])
            sizes = np.sqrt((sums**2).sum(axis=1, keepdims=True))
            centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centres)
        centroids.append(centres)
        owners += [i] * len(centres)
    centroids = np.concatenate(centroids) if centroids else np.zeros((0, counts.shape[1]), np.float32)
    typical = np.ones(16)
    if len(counts):
        closest, bands = (vectors @ centroids.T).max(axis=1), _band(counts)
        for band in range(16):
            near = closest[np.abs(bands - band) <= 1]
            typical[band] = np.median(near) if len(near) else np.median(closest)
    return model._replace(centroids=centroids, owners=np.array(owners, int), typical=typical)


def train_languages(labelled: DataFrame, sample: int = 4000) -> LanguageModel:
    """Fits a model to about `sample` texts, as many of each language where there are enough.

    `labelled` has text and lang; rows without either are left out.  Rows are drawn one by
    one, so rows that repeat an id or a text count as often as others.
    Only the sample's counts of letter groups go through the driver, no text.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    each = sample / max(1, len(sizes))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, each / n))])[F.col("lang")] if sizes else F.lit(0.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for first, counts in count_trigrams(batch.column(1), BUCKETS):
                rows = [zlib.compress(counts_of.astype("<i4").tobytes(), 1) for counts_of in counts]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), pa.array(rows, pa.binary())], ["lang", "counts"])

    chosen = known.where(fraction(F.monotonically_increasing_id()) < share).select("lang", "text").mapInArrow(count, "lang string, counts binary").toArrow()
    counts = np.empty((len(chosen), BUCKETS), np.int32)
    for row, packed in zip(counts, chosen["counts"]):
        row[:] = np.frombuffer(zlib.decompress(packed.as_py()), "<i4")
    return fit_languages(chosen["lang"].to_pylist(), counts)


def identify(docs: DataFrame, model: LanguageModel, reject_below: float = 0.2, least: int = 16) -> DataFrame:
    """Adds `lang_pred`, `score` (the cosine, 0 to 1) and `rejected`.

    Rejected are texts whose cosine is below `reject_below` of what is usual for their
    length; texts of under `least` letter groups are too short to tell, and stay.  Texts
    that are null or have no letter are `und`, with score 0, and rejected.
    Columns of these names are replaced.
    """
    added = [column.split()[0] for column in PREDICTED.split(", ")]
    docs = docs.drop(*added)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores, rejected = [], [], []
            for first, counts in count_trigrams(batch.column(at), BUCKETS):
                found = model.vectors(counts) @ model.centroids.T if len(model.names) else np.zeros((len(counts), 1))
                best, closest = found.argmax(axis=1), np.clip(found.max(axis=1), 0, 1)
                texts = batch.column(at).slice(first, len(counts)).to_pylist()
                for text, i, score, usual, n in zip(texts, best, closest, model.typical[_band(counts)], counts.sum(axis=1)):
                    real = bool(model.names) and text is not None and any(map(str.isalpha, text))
                    names.append(model.names[model.owners[i]] if real else UNDETERMINED)
                    scores.append(float(score) if real else 0.0)
                    rejected.append(not real or bool(n >= least and score < reject_below * usual))
            arrays = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, {PREDICTED}")
