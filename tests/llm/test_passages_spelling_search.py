"""Benchmark passages, spelling variants and ranked search against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flatstar.llm import decontaminate, search, spelling
from flatstar.llm.neighbours import with_next
from flatstar.llm.text import packed, unpacked
from flatstar.llm.words import Words
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, n_words string, row int, spans int, word string, score int"
ITEMS = "item_id long, text string, words int"
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(FOLD))


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents that share passages with items; some are null, empty,
    repeated, very long, or have no id."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéÉß9", k=rng.randint(1, 4))) for _ in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 9, 10, 11, 30])))) for i in range(20)]
    items += [(3, "again Some other words"), (None, items[5][1]), (40, None), (41, " -- "), (42, items[6][1])]
    docs = [(1, None), (2, ""), (3, "..."), (4, items[2][1].upper()), (5, "x-" + items[2][1].replace(" ", ",\n") + "-y"),
            (6, " ".join(rng.choices(vocabulary, k=20_000))), (None, items[7][1])]
    for i in range(7, 60):
        said = rng.choices(vocabulary, k=rng.randint(1, 80))
        at = rng.randint(0, len(said))
        said[at:at] = rng.choice(items[:20])[1].split() if rng.random() < 0.5 else []
        docs.append((i, " ".join(said)))
    docs += [docs[10], docs[10]]
    frame = spark.createDataFrame([(i, t, "a", 1, 2, "b", 3) for i, t in docs], DOCS).repartition(3)
    return docs, items, frame, spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS)


def hits(text, items, size=10):
    said, covered, found = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        n = min(size, len(own))
        windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
        for k in range(len(said) - n + 1):
            if tuple(said[k:k + n]) in windows:
                covered |= set(range(k, k + n))
                found |= {item} - {None}
    return len(said), covered, found


def test_passages_match_plain_search(spark, tables):
    docs, items, frame, benchmark = tables
    found = decontaminate.find_passages(spark, frame, benchmark)
    assert found.columns == ["doc_id", "text", "row", "word", "score", "n_words", "spans", "items"]
    rows = found.withColumn("n_hit", decontaminate.words_in_spans()).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, covered, ids = hits(r.text, items)
        assert (r.n_words, {k for s in r.spans for k in range(s.start, s.end)}, r["items"]) == (n, covered, sorted(ids))
        assert r.n_hit == len(covered) and all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
    cut = {(r.doc_id, r.text) for r in decontaminate.without_passages(found).collect()}
    for (i, text), (n, covered, _) in ((d, hits(d[1], items)) for d in docs):
        left = [t for t in (t for j, t in cut if j == i) if words(t) == [w for k, w in enumerate(words(text)) if k not in covered]]
        assert left and (covered or left == [text])
    clean = [i for i, text in docs if not hits(text, items)[1]]
    assert sorted(map(str, clean)) == sorted(str(r.doc_id) for r in decontaminate.drop_contaminated(found).collect())


def test_passages_of_empty_tables(spark, tables):
    _, _, frame, benchmark = tables
    assert decontaminate.find_passages(spark, frame.limit(0), benchmark).collect() == []
    none = decontaminate.find_passages(spark, frame, benchmark.limit(0)).collect()
    assert len(none) == frame.count() and all(r.spans == [] and r["items"] == [] for r in none)


@pytest.mark.parametrize("group_terms", [10, 50_000])
def test_search_scores_like_every_document(spark, tables, monkeypatch, group_terms):
    docs, items, frame, benchmark = tables
    monkeypatch.setattr(search, "GROUP_TERMS", group_terms)
    monkeypatch.setattr(search, "SEGMENT", 8)
    monkeypatch.setattr(search, "BLOCK", 2)
    counts = [(i, Counter(words(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    expected = []
    for item in {i for i, _ in items} - {None}:
        scores = []
        for i, c in counts:
            size = 50 + 50 * c.total() * n_docs // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * size))
                                for t in {t for j, text in items if j == item for t in words(text)} if t in c), i))
        best = sorted(s for s in scores if s[0] and s[1] is not None)[:7]
        expected += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = [tuple(r) for r in search.best_documents(spark, frame, benchmark, top=7).collect()]
    assert sorted(got) == sorted(expected)


def test_search_of_empty_tables(spark, tables):
    _, _, frame, benchmark = tables
    assert search.best_documents(spark, frame.limit(0), benchmark).collect() == []
    assert search.best_documents(spark, frame, benchmark.limit(0)).collect() == []


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def test_variants_match_all_pairs(spark):
    rng = random.Random(9)
    bases = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "ababababab"]
    heard = Counter()
    for base in bases:
        heard[base] += rng.choice([2, 5, 40, 300])
        for _ in range(6):
            k = rng.randrange(len(base))
            heard[base[:k] + rng.choice(["", "b", "ü", base[k] + "a"]) + base[k + 1:]] += rng.choice([1, 5, 6, 30])
    spoken = [(w,) for w, n in heard.items() for _ in range(n)] + [(None,), ("",)]
    got = {r.word: tuple(r)[1:] for r in spelling.variant_groups(spark, spark.createDataFrame(spoken, "word string")).collect()}
    kept = {w: n for w, n in heard.items() if n >= 5 and len(w) >= 6}
    around = {w: [v for v in kept if near(w, v)] for w in kept}
    form = {w: min(vs, key=lambda v: (-kept[v], v)) for w, vs in around.items() if vs and max(kept[v] for v in vs) >= 5 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert got == {w: (form.get(w), root(w), n, len(around[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert any(form.get(v) for v in form.values())


def test_letter_runs_are_whole_and_empty_tables_have_no_variants(spark):
    docs = spark.createDataFrame([(1, "Wörterbuch, ÄPFELBAUM1abcdef kurz x\n"), (2, None)], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["wörterbuch", "Äpfelbaum", "abcdef"]
    assert spelling.variant_groups(spark, spelling.letter_runs(docs.limit(0))).collect() == []


def test_long_words_of_two_letters_have_hashes_of_their_own():
    rng = random.Random(2)
    long = ["".join("ab"[bin(i).count("1") % 2 ^ flip] for i in range(2048)) for flip in (0, 1)]
    said = long + ["".join(rng.choices("ab", k=12)) for _ in range(3000)]
    hashes = Words(pa.array(said)).hashes
    assert len(set(hashes.tolist())) == len(set(said)) and np.array_equal(hashes, Words(pa.array([" ".join(said)])).hashes)


def test_next_document_and_packed_texts(spark):
    docs = spark.createDataFrame([(i * i, t) for i, t in enumerate(["a", "", None, "é" * 9, "e"])], "doc_id long, text string")
    for pieces in (1, 3):
        got = {r.doc_id: r.next_text for r in with_next(spark, docs, ["text"], pieces).collect()}
        assert got == {0: "", 1: None, 4: "é" * 9, 9: "e", 16: "a"}
    assert docs.select(unpacked(packed(F.col("text")))).collect() == docs.select("text").collect()
