"""From raw documents to training sequences.

Five stages, each over all that the one before it kept: language identification,
quality, near duplicates, secrets, packing.  A stage takes (spark, docs, data_dir) and
returns documents again; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import language, packing, quality, secrets, similar
from martflow.llm.queries import tokenizer
from martflow.llm.tables import store
from martflow.session import ship_package
from martflow.sources.tables import read_table

# Documents less likely than this to be good are dropped; the rest may be merely short or odd.
LEAST_QUALITY = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts that are near no language learned from the labelled documents."""
    ship_package(spark)
    identified = language.identify(docs, language.train_languages(docs))
    return identified.where(~F.col("rejected")).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are most likely bad; without a model all stay."""
    ship_package(spark)
    scored = quality.score_quality(docs, quality.train_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.where(F.coalesce("quality_score", F.lit(1.0)) >= LEAST_QUALITY).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, that with the smallest doc_id.

    Ids may be null or repeated, so rows are told apart by numbers of their own.
    """
    ship_package(spark)
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = similar.join_similar(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "group")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("group").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials in the texts."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs all that is left into sequences of 2048 tokens."""
    ship_package(spark)
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn; each one's result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
