"""Recognising licences by the digest of their canonical text.

Copies of a licence differ in case, line breaks, punctuation, the holder's name and
spelling, and in nothing else.  With those made alike, equal digests mean the same
licence, so an equi-join finds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.license_texts import known_texts
from martflow.llm.tables import store

# Known texts up to which their digests go to every task; more are joined by a shuffle.
BROADCAST_ROWS = 10_000
#: Spellings that mean the same, as licence guidelines list them.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "artefact": "artifact", "authorisation": "authorization",
    "authorised": "authorized", "favour": "favor", "fulfil": "fulfill", "initialise": "initialize", "labour": "labor",
    "licence": "license", "licenced": "licensed", "merchantibility": "merchantability", "modelled": "modeled",
    "non infringement": "noninfringement", "organisation": "organization", "per cent": "percent", "programme": "program",
    "recognise": "recognize", "sub license": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}

#: What follows the word "copyright" in the sentences of licences, where a line may begin with it; a holder's name doesn't.
RUNNING = (
    "and(?:/or)?|are|as|convention|disclaimers?|doctrines?|for|holders?|if|in|including|interests?|is|laws?|licen[sc]es?|lines?|notices?|of|on|or|"
    "owners?|ownership|permissions?|protection|representations|resulting|rights?|statements?|status|the (?:library|licenses|software|program)|to|treaty|under|you must"
)
#: A line that says who has the copyright: a year, a sign or a name follows.
SIGNED = (
    r"(?m)^[^\p{L}\p{N}(©]{0,20}(?:©|(?:copyright|\(c\))(?:[^\p{L}\p{N}\n]{0,10}(?:\d{4}|c\)|©|copyright|yyyy|year)|[ \t]+(?!(?:"
    + RUNNING + r")(?![\p{L}\p{N}]))\p{L})).*$"
)


def canonical(text: Column) -> Column:
    """A text without its copyright lines, as lower-case words with one space between, in one spelling.

    A plus after a version means "or later".
    """
    lower = F.regexp_replace(F.lower(text), r"(?<=\d)\+(?!\w)", " or later ")
    unsigned = F.regexp_replace(lower, SIGNED, " ")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(unsigned, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    pattern = " (" + "|".join(sorted(SPELLINGS, key=len, reverse=True)) + ")(?= )"
    spelled = words
    # Most texts have none of these spellings and are left as they are.
    for other, usual in SPELLINGS.items():
        spelled = F.replace(spelled, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(F.when(words.rlike(pattern), spelled).otherwise(words))


def known_digests(texts: DataFrame) -> DataFrame:
    """(license, digest) of known texts (license, text); of licences with one text, the first by name counts."""
    digest = F.sha2(canonical(F.col("text")), 256).alias("digest")
    return texts.select("license", digest).groupBy("digest").agg(F.min("license").alias("license"))


def usual_licenses(docs: DataFrame) -> DataFrame:
    """The texts and notices that come with the library."""
    return docs.sparkSession.createDataFrame(list(known_texts()), "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, digest, license and notices.

    `digest` is that of the whole canonical text and `license` the known licence with
    the same one, or null.  `notices` lists the licences whose text or notice makes up a
    line of the document.  `known` has license and text.  A null text counts as empty;
    texts without words match nothing.  Repeated rows stay repeated, and rows that share an
    id, or have none, share their notices.
    """
    digests = store(known_digests(usual_licenses(docs) if known is None else known).where(F.col("digest") != F.sha2(F.lit(""), 256)), "license_digests")
    if digests.count() <= BROADCAST_ROWS:
        digests = F.broadcast(digests)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    whole = rows.select("doc_id", F.sha2(canonical(F.col("text")), 256).alias("digest")).join(digests, "digest", "left")
    lines = rows.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    found = (
        lines.select("doc_id", F.sha2(canonical(F.col("line")), 256).alias("digest")).join(digests, "digest")
        .groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set("license")).alias("notices"))
    )
    return whole.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
