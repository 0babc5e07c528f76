"""Ranked search, phrases and repeated passages against plain versions of their jobs, on texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from martflow.llm import language, lexical, phrases, queries, repeats, secrets, topk, vectors
from martflow.llm.tables import store
from martflow.session import ship_package

ODD = [None, "", " \t ", "…", ". , ;", "word", "word", "a " * 3000, "x" * 70_000, "Ünï é́ 日本 😀 naïve", "A b\x00c d"]
DOCS = "doc_id long, text string, lang string, term string, n long, shard string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def _texts(n, words=60, seed=3):
    """Texts of few different words, some with passages of others."""
    chooser = random.Random(seed)
    texts = []
    for _ in range(n):
        own = chooser.choices(["The", "cat", "dog,", "house", "tree.", "river", "is", "not", "Blue\n", "w1", "w2", "w3"], k=chooser.randrange(words))
        if texts and chooser.random() < 0.5:
            other = (chooser.choice(texts) or "").split()
            at = chooser.randrange(len(other) + 1)
            own[len(own) // 2 : len(own) // 2] = other[at : at + 25]
        texts.append(" ".join(own))
    return texts


def _docs(spark, texts, ids=None):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i if ids is None else ids[i], t, ("en", "de", None)[i % 3], "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_best_documents_are_those_of_a_full_ranking(spark):
    texts = ODD + _texts(900)
    items = [(1, "the cat"), (2, "The THE river w1 ünï naïve"), (3, None), (4, "nowhere"), (5, " ".join(texts[20:23])), (5, "zzz"), (None, "cat"), (6, "日本 word x")]
    index = store(lexical.build_index(_docs(spark, texts).repartition(2)), "index_for_test")
    found = lexical.search_index(index, spark.createDataFrame(items, "item_id long, text string"), k=10)
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    held = [Counter(terms(t)) for t in texts]
    n, total = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in h for h in held) + 1)))
    wanted = []
    for item, text in [(i, t) for i, t in items if i is not None and t != "zzz"]:
        weights = [(w, weight(w)) for w in terms(text)]
        scores = []
        for i, h in enumerate(held):
            spread = 25 + 75 * sum(h.values()) * n // total
            scores.append((-sum(v * (10**9 * h[w] // (1000 * h[w] + 8 * spread)) for w, v in weights if h[w]), i))
        wanted += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10]) if s < 0]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_search_over_nothing_finds_nothing(spark):
    none = _docs(spark, ODD).limit(0)
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical.search_index(store(lexical.build_index(none), "index_for_test"), items).count() == 0
    assert lexical.search_index(store(lexical.build_index(_docs(spark, ODD)), "index_for_test"), items.limit(0)).count() == 0


def _plain_phrases(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, known in counts.items():
        common = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in common.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= known[p[i : i + k]]}
        ranked = []
        for p, a in common.items():
            if p not in inside:
                score, cut = min((1000 * a * totals[lang] // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), known[p[:cut]], known[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_phrases_are_those_of_a_full_count(spark):
    docs = _docs(spark, ODD + _texts(300))
    wanted = _plain_phrases([(r.lang or "und", r.text) for r in docs.collect()], 8, 40)
    assert len(wanted) == 120
    assert sorted(map(tuple, phrases.mine_phrases(docs, least=8, top=40).collect())) == wanted
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_workers_spell_no_more_rows_when_more_phrases_are_common(spark, monkeypatch):
    docs = _docs(spark, [" ".join(f"w{i}" for i in range(200))] * 60).repartition(4)
    plain, spelling = type(docs).mapInArrow, []

    def watched(self, func, schema, *more):
        made = plain(self, func, schema, *more)
        if "text" in self.columns and "phrase" in made.columns:
            spelling.append(made)
        return made

    monkeypatch.setattr(type(docs), "mapInArrow", watched)
    rows = []
    for least, found in ((1000, 0), (10, 3)):
        spelling.clear()
        assert phrases.mine_phrases(docs, least=least, top=1).count() == found
        rows.append(sum(made.count() for made in spelling))
    # Three languages in four tasks, each with 200 words and their total.
    assert 0 < rows[0] == rows[1] <= 3 * 4 * 201


def _plain_cuts(rows, window):
    first, out = {}, []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            first[run] = min(first.get(run, i), i)
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = {at + j for at in range(len(words) - window + 1) if first[tuple(words[at : at + window])] < i for j in range(window)}
        out.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out)


def test_repeated_passages_are_cut_from_all_but_the_first(spark):
    texts = ODD + _texts(300)
    ids = [i // 2 if i % 10 == 0 else i for i in range(len(texts))]  # some ids repeat
    found = repeats.cut_repeats(_docs(spark, texts, ids), window=12)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()) == _plain_cuts(list(zip(ids, texts)), 12)
    unnamed = repeats.cut_repeats(_docs(spark, ["a b c d e f"] * 3, [None, 1, None]), window=4)
    assert [r.n_removed for r in unnamed.collect()] == [0, 0, 0]
    assert repeats.cut_repeats(_docs(spark, texts).limit(0)).count() == 0


def test_digests_are_those_of_what_is_left(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"one {passage} two", f"three {passage}", passage, "short"]
    _docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.deduplicated_passages(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows == {0: (62, 0, digest(texts[0])), 1: (61, 60, digest("three")), 2: (60, 60, digest("")), 3: (1, 0, digest("short"))}


def test_products_of_large_numbers_are_exact_in_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 100)
    chooser = random.Random(4)
    rows = [(i, [float(chooser.randrange(-(10**9), 10**9)) for _ in range(4)]) for i in range(400)]
    rows += [(400, [40000.0, 1.0, 0.0, 0.0]), (401, [30000.0, 0.0, 0.0, 0.0]), (420, [1.0, 0.0, 0.0, 0.0])]
    found = defaultdict(list)
    for r in topk.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=5, steps=1).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    whole = {i: [int(x) for x in v] for i, v in rows}
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    assert found == {q: sorted((-product(whole[q], v), i) for i, v in whole.items() if i != q)[:5] for q in whole if q % 20 == 0}


def test_very_long_addresses_are_found_and_hold_linked_parts(spark):
    # The credentials are made up for the test.
    mixed = "wJalr7XUtnFEMIaK7MDENGbPxRfi"
    texts = ["me@a" + ".b" * 100_000 + f" {mixed}", f"https://db.example/{'path.' * 300}?{mixed}&{'path.' * 300}"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    kinds = {r.doc_id: {s.kind for s in r.spans} for r in secrets.scan_secrets(docs).collect()}
    assert kinds == {0: {"login", "mixed"}, 1: {"endpoint", "mixed"}}
    assert all(mixed not in r.text and r.spans == "x" for r in secrets.mask_secrets(docs).collect())


def test_rows_that_share_an_id_are_drawn_apart(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(language, "fit_languages", lambda names, counts: drawn.append(len(names)))
    docs = spark.createDataFrame([(1, "the cat and dog", "en")] * 3000, "doc_id long, text string, lang string")
    language.train_languages(docs, sample=100)
    assert 50 < drawn[0] < 200
