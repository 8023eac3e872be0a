"""Spelling variants, language-model scores and the manifest against plain-Python versions, on small built rows."""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from transit_lakehouse.llm import merkle, scoring, spelling

SCHEMA = "doc_id long, text string, lang string, _0 string"


def _rows(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


# ------------------------------------------------------------------ spelling

def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _forms(counts: dict) -> dict:
    near = {w: [x for x in counts if _edits(w, x) == 1] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x), default=None) for w, xs in near.items()}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in counts}


def test_spelling_variants_equal_all_pairs(spark):
    base = ["platform", "stations", "aaaaaaaa", "étéétéété", "timetable", "abababab"]
    counts = {}
    for k, word in enumerate(base):
        counts[word] = 40 + k
        for at in range(len(word)):
            counts.setdefault(word[:at] + word[at + 1:], 2 + at % 4)
            counts.setdefault(word[:at] + "x" + word[at:], 2 + at % 3)
            counts.setdefault(word[:at] + "y" + word[at + 1:], 2)
    counts["platformxx"], counts["platformx"], counts["platform"] = 2, 21, 400  # a chain of forms
    words = spark.createDataFrame(list(counts.items()), "word string, n int").select(
        F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(words).collect()}
    assert got == _forms({w: n for w, n in counts.items() if len(w) >= 7})
    assert got["platformxx"][4] == "platform"


def test_pivots_are_the_rarest_that_do_not_overlap():
    assert spelling.pivots([(0, 5), (1, 1), (2, 5)]) == [0, 2]
    assert spelling.pivots([(0, 9), (1, 3), (3, 4), (4, 1)]) == [1, 4]


def test_words_of_odd_texts(spark):
    docs = _rows(spark, [(1, None, "en"), (2, "", "en"), (3, "Ärzte-ZUGVERKEHR zugverkehr2 short", "de"), (3, "x" * 100_000, None)])
    got = Counter((r.doc_id, r.word) for r in spelling.words(docs).collect())
    assert got == Counter({(3, "zugverkehr"): 2, (3, "x" * 100_000): 1})
    assert spelling.spelling_variants(spelling.words(docs.limit(0))).collect() == []


# ------------------------------------------------------------------ language-model scores

def test_scores_are_probabilities_and_base_scores_exact(spark):
    texts = ["the train leaves", "The train arrives late", "", None, "a train", "the train leaves", "word\x0bbreak no\xa0break"]
    docs = _rows(spark, [(k, t, "en") for k, t in enumerate(texts * 3)] + [(None, "unseen words", None)])
    got = scoring.interpolated_scores(docs, F.col("doc_id") % 7 != 4).collect()
    tokens = [[*(t or "").encode().lower().split(), b" "] for t in texts]
    learned = Counter(w for k, t in enumerate(tokens) if k != 4 for w in t * 3)
    total, known = sum(learned.values()), len(learned)
    assert len(got) == 22
    for row in got:
        words = [b"unseen", b"words", b" "] if row.doc_id is None else tokens[row.doc_id % 7]
        base = sum(math.log10((learned[w] + 0.1) / (total + 0.1 * (known + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in learned for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_pairs_read_before_score_higher(spark):
    learned = [(k, f"{('red', 'blue')[k % 2]} {('bus', 'tram')[k % 2]} {k % 10} leaves {k}", "en") for k in range(100)]
    asked = [(100, "red bus", None), (101, "red tram", None), (102, "red unknown", None)]
    scores = {r.doc_id: r.score for r in scoring.interpolated_scores(_rows(spark, learned + asked), F.col("doc_id") < 100).collect()}
    assert scores[100] > scores[101] and scores[100] > scores[102]


def test_long_texts_are_scored_in_pieces(spark, monkeypatch):
    text = "one two three " * 3000
    whole = list(scoring._pieces(text))
    monkeypatch.setattr(scoring, "TOKENS", 100)
    pieces = list(scoring._pieces(text))
    assert len(whole) == 1 and len(pieces) > 10
    assert [w for words, _ in pieces for w in words] == whole[0][0] and [more for _, more in pieces][-2:] == [True, False]


def test_scores_without_texts_or_learned_texts(spark):
    docs = _rows(spark, [(1, "some words", "en")])
    assert scoring.interpolated_scores(docs.limit(0), F.lit(True)).collect() == []
    row = scoring.interpolated_scores(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)


# ------------------------------------------------------------------ manifest

def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_plain_trees(spark, levels):
    rows = [(k, f"text {k}", lang) for lang, n in ((None, 1), ("de", 13), ("en", 8), ("fr", 2)) for k in range(n)]
    rows += [(None, None, "de"), (5, "text 5", "de")]
    trees = {}
    for k, text, lang in sorted(rows, key=lambda r: (r[2] or "", r[0] is not None, r[0] or 0)):
        leaf = _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (k, text)))
        trees.setdefault(lang, []).append(leaf)
    subroots = {lang: _top(leaves) for lang, leaves in trees.items()}
    got = merkle.merkle_manifest(_rows(spark, rows), ["doc_id", "text"], keep=["doc_id", "lang", "_0"], levels=levels).withColumn(
        "folded", merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert Counter((r.lang, r.leaf) for r in got) == Counter((lang, leaf) for lang, leaves in trees.items() for leaf in leaves)
    assert {(r.lang, r.subroot) for r in got} == set(subroots.items())
    assert {r.root for r in got} == {r.folded for r in got} == {_top(list(subroots.values()))}


def test_manifest_of_no_rows(spark):
    assert merkle.merkle_manifest(_rows(spark, []), ["doc_id", "text"]).collect() == []
