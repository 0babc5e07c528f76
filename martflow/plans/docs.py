"""Movie document jobs: keyed upsert of nested JSON puts, lookups and searches.

Queries take (spark, data_dir) and read `movie_docs` and `search_requests`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import search
from martflow.sources import sinks
from martflow.sources.tables import fresh_dir, materialize, read_table

DOC_COLUMNS = ["doc_id", "name", "score", "actors", "put_ts"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents, written once: every search branch reads them."""
    return materialize(spark, search.current_documents(read_table(spark, data_dir, "movie_docs")), "documents")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def movie_doc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores documents by id, the latest valid put winning; rejects bad puts.

    Every valid put is upserted into a keyed table ordered by (put_ts,
    put_id), so replaying or re-ordering puts always leaves the latest one.
    """
    puts = read_table(spark, data_dir, "movie_docs")
    root = fresh_dir(spark, "movie_doc_upsert")
    sinks.write_quarantine(search.put_rejects(puts), f"{root}/rejects")
    table = sinks.KeyedTable(spark, f"{root}/documents", keys=["doc_id"], order=["put_ts", "put_id"])
    table.upsert(search.document_versions(puts), batch_id=0)
    return table.read().select(*DOC_COLUMNS)


def doc_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.key_lookup(_docs(spark, data_dir), _requests(spark, data_dir))


def doc_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search(_docs(spark, data_dir), _requests(spark, data_dir))


def doc_search_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_highlight(_docs(spark, data_dir), _requests(spark, data_dir))


def doc_sorted_page(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, requests = _docs(spark, data_dir), _requests(spark, data_dir)
    return search.sorted_page(docs, requests, materialize(spark, search.search(docs, requests), "search_matches"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the landed tables.

DOCS_SQL = r"""
WITH puts AS (
  SELECT put_id, doc_id, put_ts, trim(body)::JSON AS j FROM movie_docs
  WHERE body IS NOT NULL AND json_valid(trim(body)) AND json_type(trim(body)) = 'OBJECT'
), cur AS (
  SELECT * FROM puts QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY put_ts DESC, put_id DESC) = 1
), docs AS (
  SELECT doc_id, j->>'name' AS name, TRY_CAST((j->>'doubanScore') AS DOUBLE) AS score,
         coalesce(from_json(j->'actorList', '[{"id":"VARCHAR","name":"VARCHAR"}]'), []) AS actors, put_ts
  FROM cur
), words AS (
  SELECT DISTINCT doc_id, unnest(string_split_regex(lower(name), '[^\p{L}\p{N}]+')) AS w FROM docs
), anames AS (
  SELECT DISTINCT doc_id, unnest(actors).name AS a FROM docs
), req AS (
  SELECT request_id, lower(trim(name_query)) AS q, actor_name, page_from, page_size FROM search_requests
  WHERE name_query IS NOT NULL OR actor_name IS NOT NULL
), matches AS (
  SELECT r.request_id, d.doc_id FROM req r, docs d
  WHERE (r.q IS NULL OR EXISTS (SELECT 1 FROM words w WHERE w.doc_id = d.doc_id AND w.w = r.q))
    AND (r.actor_name IS NULL OR EXISTS (SELECT 1 FROM anames a WHERE a.doc_id = d.doc_id AND a.a = r.actor_name))
)
"""

MOVIE_DOC_UPSERT_SQL = DOCS_SQL + "SELECT * FROM docs"
DOC_KEY_LOOKUP_SQL = DOCS_SQL + r"""
SELECT r.request_id, r.doc_id, d.name FROM search_requests r JOIN docs d ON d.doc_id = r.doc_id
"""
DOC_SEARCH_SQL = DOCS_SQL + "SELECT request_id, doc_id FROM matches"
DOC_SORTED_PAGE_SQL = DOCS_SQL + r"""
, ranked AS (
  SELECT m.request_id, m.doc_id, d.score, r.page_from, r.page_size,
         row_number() OVER (PARTITION BY m.request_id ORDER BY d.score DESC NULLS LAST, m.doc_id) AS position
  FROM matches m JOIN docs d USING (doc_id) JOIN req r USING (request_id)
)
SELECT request_id, CAST(position AS INTEGER) AS position, doc_id, score FROM ranked
WHERE position > page_from AND position <= page_from + page_size
"""
