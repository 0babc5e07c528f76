import re

import pytest

from martflow.operators import search
from martflow.plans import docs
from tests.oracle import assert_same

CASES = [
    (docs.movie_doc_upsert, docs.MOVIE_DOC_UPSERT_SQL),
    (docs.doc_key_lookup, docs.DOC_KEY_LOOKUP_SQL),
    (docs.doc_search, docs.DOC_SEARCH_SQL),
    (docs.doc_sorted_page, docs.DOC_SORTED_PAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


def _brute_highlight(title, word):
    out, pos = [], 0
    for m in re.finditer(r"[^\W_]+", title):
        out.append(title[pos:m.start()])
        tok = m.group(0)
        out.append(f"<em>{tok}</em>" if tok.lower() == word.lower() else tok)
        pos = m.end()
    out.append(title[pos:])
    return "".join(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_highlight_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.request_id, r.doc_id): r.highlighted for r in docs.doc_search_highlight(spark, data_dir).collect()}
    titles = {r.doc_id: r.name for r in docs._docs(spark, data_dir).collect()}
    queries = {r.request_id: r.name_query.strip() for r in docs._requests(spark, data_dir).collect() if r.name_query}
    assert got, "expected some highlighted matches"
    for (rid, did), text in got.items():
        assert text == _brute_highlight(titles[did], queries[rid])


def test_highlight_small_cases(spark):
    rows = [("Kettle and the KETTLE kettles", "kettle"), ("云星 Lamp-lamp", "LAMP"), ("a.b", "a")]
    df = spark.createDataFrame(rows, "t string, q string")
    got = [r[0] for r in df.select(search.highlight(df.t, df.q)).collect()]
    assert got == ["<em>Kettle</em> and the <em>KETTLE</em> kettles", "云星 <em>Lamp</em>-<em>lamp</em>", "<em>a</em>.b"]


def test_sorted_page_is_the_same_in_any_number_of_slices(spark, sf001):
    d = docs._docs(spark, sf001)
    r = docs._requests(spark, sf001)
    one = sorted(search.sorted_page(d, r, slice_rows=10**9).collect())
    many = sorted(search.sorted_page(d, r, slice_rows=2).collect())
    assert one == many
