"""Nested documents kept by id, looked up, searched, highlighted and paged.

Documents arrive as JSON puts; the current version of an id is its valid put
with the latest `put_ts`, then largest `put_id`.  Searches never compare every
request with every document: titles and casts are turned into inverted
indexes (word -> document, actor -> document) and requests are equi-joined
to them, so work grows with the matches, not with requests x documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions import json as J

ACTORS_TYPE = "array<struct<id:string,name:string>>"
# A title word is a maximal run of letters or digits.
NON_WORD = r"[^\p{L}\p{N}]+"
# Matches of one request that a task sorts at once.
SLICE_ROWS = 1_000_000


def parse_puts(puts: DataFrame) -> DataFrame:
    """Adds `doc` (VARIANT of a body that is a JSON object, else null)."""
    return J.with_parsed(puts, "body", "doc")


def put_rejects(puts: DataFrame) -> DataFrame:
    """Puts whose body is null or not a JSON object, with the reason."""
    parsed = parse_puts(puts)
    reason = F.when(F.col("body").isNull(), "null").otherwise("unparseable")
    return parsed.where(F.col("doc").isNull()).select("put_id", "doc_id", "put_ts", reason.alias("reason"))


def document_versions(puts: DataFrame) -> DataFrame:
    """Valid puts projected to the document layout, plus put_id."""
    d = F.col("doc")
    actors = F.coalesce(J.field(d, "$.actorList", ACTORS_TYPE), F.array().cast(ACTORS_TYPE))
    return parse_puts(puts).where(d.isNotNull()).select(
        "doc_id",
        J.field(d, "$.name").alias("name"),
        J.field(d, "$.doubanScore", "double").alias("score"),
        actors.alias("actors"),
        "put_ts",
        "put_id",
    )


def current_documents(puts: DataFrame) -> DataFrame:
    """(doc_id, name, score, actors, put_ts): latest valid put per document."""
    versions = document_versions(puts)
    latest = F.max_by(F.struct("name", "score", "actors", "put_ts"), F.struct("put_ts", "put_id"))
    return versions.groupBy("doc_id").agg(latest.alias("v")).select("doc_id", "v.*")


def key_lookup(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, doc_id, name) for requests naming a known document id."""
    wanted = requests.where(F.col("doc_id").isNotNull()).select("request_id", "doc_id")
    return wanted.join(docs.select("doc_id", "name"), "doc_id").select("request_id", "doc_id", "name")


def normalized_query(q: Column) -> Column:
    return F.lower(J.trimmed(q))


def title_words(docs: DataFrame) -> DataFrame:
    """Inverted index (word, doc_id) of lower-cased title words, one row per pair."""
    words = F.array_distinct(F.split(F.lower(F.col("name")), NON_WORD))
    return docs.select("doc_id", F.explode(words).alias("word")).where(F.col("word") != "")


def actor_index(docs: DataFrame) -> DataFrame:
    """Inverted index (actor_name, doc_id), one row per pair."""
    names = F.array_distinct(F.transform("actors", lambda a: a["name"]))
    return docs.select("doc_id", F.explode(names).alias("actor_name")).where(F.col("actor_name").isNotNull())


def search(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, doc_id) for documents matching each request.

    A document matches when, if the request has a query word, one of its
    title words equals the word trimmed and lower-cased, and, if the request
    names an actor, the actor is in its cast (exact name).
    """
    reqs = requests.select(
        "request_id", F.when(F.col("name_query").isNotNull(), normalized_query(F.col("name_query"))).alias("q"),
        "actor_name",
    )
    words = title_words(docs)
    actors = actor_index(docs)

    by_word = reqs.where(F.col("q").isNotNull()).join(words, F.col("q") == F.col("word")).select(
        "request_id", "doc_id", "actor_name"
    )
    # Word matches must also have the actor when one is named: one left join
    # on (doc, actor) checks it; a request without an actor keeps its matches.
    hits = actors.select("doc_id", "actor_name", F.lit(True).alias("_cast"))
    word_matches = (
        by_word.join(hits, ["doc_id", "actor_name"], "left")
        .where(F.col("actor_name").isNull() | F.col("_cast").isNotNull())
        .select("request_id", "doc_id")
    )
    actor_only = (
        reqs.where(F.col("q").isNull() & F.col("actor_name").isNotNull())
        .join(actors, "actor_name")
        .select("request_id", "doc_id")
    )
    return word_matches.unionByName(actor_only)


def highlight(title: Column, word: Column) -> Column:
    """The title with each whole word equal to `word` (any case) wrapped in <em>."""
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])\Q"), word, F.lit(r"\E(?![\p{L}\p{N}])"))
    return F.regexp_replace(title, pattern, F.lit("<em>$0</em>"))


def search_highlight(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, doc_id, highlighted) for matches of requests with a query word."""
    matches = search(docs, requests.where(F.col("name_query").isNotNull()))
    q = requests.select("request_id", J.trimmed(F.col("name_query")).alias("q"))
    return (
        matches.join(q, "request_id")
        .join(docs.select("doc_id", "name"), "doc_id")
        .select("request_id", "doc_id", highlight(F.col("name"), F.col("q")).alias("highlighted"))
    )


def sorted_page(docs: DataFrame, requests: DataFrame, matches: DataFrame | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """(request_id, position, doc_id, score): one page of each search's matches.

    Matches are ordered by score descending (nulls last), then doc_id; the
    page holds positions page_from + 1 .. page_from + page_size.  A request's matches are
    ranked in two rounds: first within slices of about `slice_rows` matches, as many as
    it takes, keeping each slice's top page_from + page_size, then over what is left.
    `matches` are those of `search`; they are read twice, so store them first.
    """
    matches = search(docs, requests) if matches is None else matches
    slices = matches.groupBy("request_id").agg(F.ceil(F.count("doc_id") / slice_rows).alias("_slices"))
    pages = requests.select("request_id", "page_from", (F.col("page_from") + F.col("page_size")).alias("_need")).join(slices, "request_id")
    matched = (
        matches.join(docs.select("doc_id", "score"), "doc_id").join(pages, "request_id")
        .withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.col("_slices")))
    )
    order = [F.col("score").desc_nulls_last(), F.col("doc_id").asc()]
    in_slice = F.row_number().over(Window.partitionBy("request_id", "_slice").orderBy(*order))
    survivors = matched.withColumn("_r", in_slice).where(F.col("_r") <= F.col("_need"))
    position = F.row_number().over(Window.partitionBy("request_id").orderBy(*order))
    ranked = survivors.withColumn("position", position)
    page = ranked.where((F.col("position") > F.col("page_from")) & (F.col("position") <= F.col("_need")))
    return page.select("request_id", F.col("position").cast("int").alias("position"), "doc_id", "score")
