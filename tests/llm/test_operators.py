"""Each operator against a plain version of its job, and on odd rows.

All texts, labels, credentials and vectors are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import textwrap
from collections import defaultdict
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martflow.llm import bpe, language, license_texts, licenses, neighbours, packing, quality, queries, secrets, similar, topk, toxicity
from martflow.llm.license_texts import LICENSES
from martflow.session import ship_package

WORDS = {"en": "the cat and dog walk with their house over there", "de": "der hund und die katze gehen durch das schöne haus"}
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row int, label string, score string, kind string"


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def _docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, ("en", "de")[i % 2], "s", len(t or ""), 1, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _sentence(i, lang="en", n=30):
    chooser = random.Random(i)
    return " ".join(chooser.choices(WORDS[lang].split(), k=n))


ODD = [None, "", " \n\t ", "…", "word", "word", "a " * 50_000, "x" * 70_000, "é́ 日本 😀 <|endoftext|>", "Same text here, twice over.", "Same text here, twice over."]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _labels(spark, n):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(n)], "doc_id long, quality int, toxic int")


JOBS = {
    "licenses": lambda spark, docs: licenses.scan_licenses(docs),
    "secrets": lambda spark, docs: secrets.scan_secrets(docs),
    "masks": lambda spark, docs: secrets.mask_secrets(docs),
    "quality": lambda spark, docs: quality.score_quality(docs, quality.train_quality(docs, _labels(spark, 11))),
    "language": lambda spark, docs: language.identify(docs, language.train_languages(docs)),
    "toxicity": lambda spark, docs: toxicity.score_toxicity(docs, docs, _labels(spark, 11)),
    "similar": lambda spark, docs: similar.join_similar(docs),
    "bpe": lambda spark, docs: bpe.encode_documents(docs, tokenizer("byte_bpe_50k.json")),
}


@pytest.mark.parametrize("job", JOBS)
def test_every_row_has_a_result(spark, job):
    docs = _docs(spark, ODD)
    assert sorted(r.doc_id for r in JOBS[job](spark, docs).select("doc_id").collect()) == list(range(len(ODD)))
    assert JOBS[job](spark, docs.limit(0)).count() == 0


def test_licenses_match_in_other_spelling_only_as_a_whole(spark):
    mit = LICENSES["MIT"][0]
    texts = ["Copyright (c) 2020 A. Person\n" + mit.upper().replace(",", " ,"), mit.replace("\n", " ") + " extra", "Hello\nReleased under the MIT Licence\nbye"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(_docs(spark, texts)).collect()}
    assert [rows[i].license for i in range(3)] == ["MIT", None, None]
    assert rows[2].notices == ["MIT"]


def test_common_licenses_are_known_by_text_notice_and_identifier(spark):
    folder = files(license_texts.__package__) / "licenses_in_full"
    full = {file.name.removesuffix(".txt"): file.read_text() for file in folder.iterdir()}
    assert {"Apache-2.0", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"} <= set(full)
    full["Unlicense"] = LICENSES["Unlicense"][0]
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "# SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: GPL-2.0+": "GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-2.0": "GPL-2.0-only",
        "Released under the GNU AGPLv3": "AGPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }
    rows = {r.doc_id: r for r in licenses.scan_licenses(_docs(spark, [*full.values(), *[f"Hello\n{line}\nbye" for line in notices]])).collect()}
    assert [rows[i].license for i in range(len(full))] == list(full)
    assert [rows[len(full) + i].notices for i in range(len(notices))] == [[name] for name in notices.values()]
    assert licenses.known_digests(licenses.usual_licenses(spark.range(1))).count() <= licenses.BROADCAST_ROWS


def _wrapped(text, width):
    """The same paragraphs in lines of another width; lines that name a holder stay as they are."""
    holder = re.compile(r"(?mi)^(.*Copyright (?:\(C\)|\[).*)$")
    fill = lambda words: textwrap.fill(" ".join(words.split()), width, break_long_words=False, break_on_hyphens=False)
    parts = [part for paragraph in text.split("\n\n") for part in holder.split(paragraph)]
    return "\n\n".join(part if holder.match(part) else fill(part) for part in parts)


def test_licenses_are_known_in_any_line_breaks(spark):
    known = [(name, text) for name, text in license_texts.known_texts() if len(text) > 500]
    holders = ["Copyright 2020 A. Person", "Copyright (c) A. Person", "© A. Person", "(c) 2020 A. Person", "Copyright The Example Authors", "Copyright: 2020, A. Person"]
    texts = [f"{holders[width % 6]}\n\n{_wrapped(text, width)}" for _, text in known for width in (*range(20, 120, 7), 10_000)]
    rows = {r.doc_id: r.license for r in licenses.scan_licenses(_docs(spark, texts)).collect()}
    each = len(texts) // len(known)
    assert [(known[i // each][0], texts[i][:300]) for i in range(len(texts)) if rows[i] != known[i // each][0]] == []


def test_secrets_are_linked_within_scope(spark):
    key = "AKIA" + "B" * 16
    mixed = "wJalr7XUtnFEMIaK7MDENGbPxRfi"
    texts = [f"{key} then {mixed}", f"only {mixed}", f"{key} {'far ' * 100}{mixed}", "😀 password = abc", "😀 password = abcdef", "a@b.example token: abcdefgh"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan_secrets(_docs(spark, texts)).collect()}
    assert found[0] == [("access", 0, 20), ("mixed", 26, 54)]
    assert found[1] == [] and found[2] == [("access", 0, 20)] and found[3] == []
    assert found[4] == [("assign", 2, 19)]
    assert [kind for kind, _, _ in found[5]] == ["login", "assign"]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(_docs(spark, texts)).collect()}
    assert masked[0] == "[secret] then [secret]" and masked[4] == "😀 [secret]" and masked[1] == texts[1]


def test_an_address_that_reaches_beyond_an_assigned_value_is_masked_whole(spark):
    # The credential is made up for the test.
    docs = _docs(spark, ["see SECRET=postgres://app@db.example/x now"])
    assert secrets.mask_secrets(docs).first().text == "see [secret] now"


def _vectors(spark):
    chooser = random.Random(5)
    rows = [(i, [chooser.gauss(0, 1) for _ in range(8)]) for i in range(600)]
    rows += [(600 + i, rows[40][1]) for i in range(60)]
    odd = [(700, None), (720, [1.0, None] * 4), (740, [math.nan] * 8), (760, [math.inf] * 8)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def _nearest(rows, turn, k=20):
    real = {i: [turn(x) for x in v] for i, v in rows}
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    return {q: sorted((-product(real[q], v), i) for i, v in real.items() if i != q)[:k] for q in real if q % 20 == 0}


def test_top_products_are_exact(spark):
    rows, vectors = _vectors(spark)
    found = defaultdict(list)
    for r in topk.top_products(vectors).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    assert found == _nearest(rows, lambda x: math.floor(64 * x))
    assert topk.top_products(vectors.limit(0)).count() == 0


def test_nearest_vectors_are_mostly_found(spark):
    rows, vectors = _vectors(spark)
    found = defaultdict(set)
    for r in neighbours.nearest_vectors(vectors).collect():
        found[r.query_id].add(r.vec_id)
    wanted = _nearest(rows, float)
    assert sum(len(found[q] & {i for _, i in best}) for q, best in wanted.items()) >= 0.9 * 20 * len(wanted)
    assert neighbours.nearest_vectors(vectors.limit(0)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    texts = [_sentence(i, ("en", "de")[i % 2]) for i in range(120)]
    docs = _docs(spark, texts)
    model = language.train_languages(docs.where("doc_id < 80"))
    rows = language.identify(docs.where("doc_id >= 80"), model).collect()
    assert all(r.lang_pred == r.lang and not r.rejected for r in rows)


def test_classifiers_learn_what_labels_mark(spark):
    texts = [_sentence(i) + (" &&& %%% " * 20 + "you stupid idiot" if i % 2 else "") for i in range(400)]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2, i % 2) for i in range(300)], "doc_id long, quality int, toxic int")
    good = quality.score_quality(docs, quality.train_quality(docs, labels)).where("doc_id >= 300").collect()
    assert all((r.quality_score >= 0.5) == (r.doc_id % 2 == 0) for r in good)
    toxic = toxicity.score_toxicity(docs, docs, labels).where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in toxic)


def test_few_labels_among_many_documents_are_learned_from(spark):
    docs = _docs(spark, [_sentence(i) + " &&& %%% " * 20 * (i % 2) for i in range(3000)])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels, sample=60)
    scored = quality.score_quality(docs.where("doc_id >= 2900"), model).collect()
    assert all((r.quality_score >= 0.5) == (r.doc_id % 2 == 0) for r in scored)


def test_rows_without_ids_of_their_own_are_masked_and_kept_once(spark):
    # The credentials are made up for the test.
    secret = "one two three four five six password = abcdefgh"
    other = "some quite different words stand here before token: ijklmnop"
    rows = [(None, secret), (None, secret), (1, secret), (1, secret), (1, other), (2, None), (2, None), (None, "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {secret: "one two three four five six [secret]", other: "some quite different words stand here before [secret]"}
    found = [(r.doc_id, r.text) for r in secrets.mask_secrets(docs).collect()]
    assert sorted(found, key=str) == sorted([(i, masked.get(t, t)) for i, t in rows], key=str)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, secret), (1, other), (2, None), (2, None), (None, "plain")], key=str)


def test_similar_texts_are_linked_as_by_brute_force(spark):
    chooser = random.Random(1)
    texts = []
    for i in range(25):
        words = [f"w{chooser.randrange(4000)}" for _ in range(120)]
        for _ in range(chooser.choice([1, 2, 5, 60])):
            changed = list(words)
            for _ in range(chooser.randrange(5)):
                changed[chooser.randrange(120)] = f"n{chooser.randrange(9999)}"
            texts.append(" ".join(changed))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    links = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *[group[j] for j in links[i]]]) for i in range(len(texts))]
    rows = similar.join_similar(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.group, r.n_links) for r in rows} == {i: (group[i], len(links[i])) for i in range(len(texts))}


def test_ids_and_text_are_those_of_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    chooser = random.Random(2)
    texts = ODD + ["".join(chooser.choices("ab cde 1.,\n'ées日 s", k=200)) for _ in range(300)]
    encoded = bpe.encode_documents(_docs(spark, texts), tokenizer("byte_bpe_50k.json"))
    rows = bpe.decode_documents(encoded, tokenizer("byte_bpe_50k.json")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.text == library.decode(ids, skip_special_tokens=False)


def test_digests_are_those_of_the_ids_and_the_decoded_text(spark, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    _docs(spark, ODD).write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = queries.encoded_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        ids = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), digest(",".join(map(str, ids))))
        assert r.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


def test_packed_pieces_hold_the_ids_of_their_texts(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    texts = [*ODD, _sentence(1, n=90)]
    found = defaultdict(list)
    for r in packing.pack_documents(_docs(spark, texts), tokenizer("word_bpe_49k.json"), capacity=64).orderBy("doc_id", "piece").collect():
        assert len(r.ids) == r.length and r.start == len(found[r.doc_id])
        found[r.doc_id] += r.ids
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_packing_is_gapless_and_tight(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    texts = ODD + [_sentence(i, n=random.Random(i).randrange(1, 90)) for i in range(300)]
    rows = packing.pack_documents(_docs(spark, texts), tokenizer("word_bpe_49k.json"), capacity=64).collect()
    lengths, places = defaultdict(int), defaultdict(list)
    for r in rows:
        lengths[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert dict(lengths) == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for pieces in places.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert len(places) <= 1.02 * sum(lengths.values()) / 64 + 1
    assert packing.pack_documents(_docs(spark, texts).limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def test_parts_of_words_stay_known_when_words_are_forgotten():
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = words.encode("alpha beta")
    words.forget()
    assert not words
    words.model = None  # so nothing can be looked up anew
    assert words.encode("Alpha beta") == ids
