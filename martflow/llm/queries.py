"""The operators over the landed tables, with the parameters used in production.

Each takes (spark, data_dir); `data_dir` holds documents, labels, embeddings and benchmark.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import bpe, language, lexical, licenses, neighbours, packing, phrases, quality, repeats, secrets, similar, topk, toxicity
from martflow.llm.tables import store
from martflow.session import ship_package
from martflow.sources.tables import read_table

PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def tokenizer(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, name)


def _part(n: int):
    """Documents dealt into n parts by their ids."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that documents consist of, or name in a line of their own."""
    return licenses.scan_licenses(_read(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents: counts, the strong finds' digest and the places of all finds."""
    found = secrets.scan_secrets(_read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(secrets.BASE))
    return found.select("doc_id", *map(count, secrets.BASE), F.sha2(secrets.spelled(base), 256).alias("base_sha256"), secrets.spelled(F.col("spans")).alias("spans"))


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in whole numbers."""
    return topk.top_products(_read(spark, data_dir, "embeddings"), k=20, every=20, steps=64)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, by two classifiers that taught each other."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    scored = quality.score_quality(docs, quality.train_quality(docs, labels))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("good"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out of training."""
    docs = _read(spark, data_dir, "documents")
    held_out = _part(3) == 1
    model = language.train_languages(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of them is held out of training."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    held_out = _part(5) == 0
    scored = toxicity.score_toxicity(docs, docs.where(~held_out), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates and its number of links."""
    return similar.join_similar(_read(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    path = tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(_read(spark, data_dir, "documents"), path), path)
    spelled = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(spelled, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: each piece's place and the checksum of its ids."""
    packed = packing.pack_documents(_read(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), capacity=2048)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(4)
            numbers = ids.values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(numbers[start:end]) for start, end in pairwise(ids.offsets.to_pylist())]
            yield batch.set_column(4, "ids_crc32", pa.array(sums, pa.int64()))

    return packed.select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset").mapInArrow(sum_up, PACKED)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return neighbours.nearest_vectors(_read(spark, data_dir, "embeddings"), k=20, every=20)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    index = store(lexical.build_index(_read(spark, data_dir, "documents")), "lexical_index")
    return lexical.search_index(index, _read(spark, data_dir, "benchmark"), k=10)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_read(spark, data_dir, "documents"), least=100, top=2000)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds: counts and a digest."""
    cut = repeats.cut_repeats(_read(spark, data_dir, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
