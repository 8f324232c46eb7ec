import os
import random
import re
from collections import Counter
from math import floor, log

from compare import compare, duck
from tablecare.llm.queries import BENCHMARK_SEARCH_SQL, benchmark_search
from tablecare.llm.search import best_documents
from tablecare.llm.words import pieces

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs, items, top):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    held = [(doc_id, Counter(TERM.findall(lower(text)))) for doc_id, text in docs]
    n_docs, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = {}
    for item, text in items:
        scores = [(-sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * c.total() * n_docs // length)))
                        for t in set(TERM.findall(lower(text))) if t in c), doc_id) for doc_id, c in held]
        out |= {(item, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0])[:top], 1)}
    return out


def ranked(spark, docs, items, top):
    got = best_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), top)
    return {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in got.collect()}


def test_ranks_as_comparing_all_documents_does(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Éa", "ÉA", "x9", "B"]
    pick = lambda n: rng.choice([" ", "-", "\n"]).join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))
    docs = [(i, pick(rng.randrange(1, 40))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(200)] + [(2000, None), (2001, ""), (2002, pick(200_000))]
    items = [(i, pick(rng.randrange(1, 12))) for i in range(20)] + [(50, None), (51, "no such terms"), (52, "W1 w1")]
    for top in (5, 300):
        assert ranked(spark, docs, items, top) == plain_search(docs, items, top)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")], 3) == ranked(spark, [(1, "a")], [], 3) == ranked(spark, [(1, None)], [(1, "a")], 3) == {}


def test_repeated_documents_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c"), (3, "d"), (4, "e")], "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS item_id")
    items = spark.createDataFrame([(7, "A")], "item_id int, text string").selectExpr("*", "1 AS doc_id")
    assert [(r["rank"], r["doc_id"]) for r in best_documents(docs, items).orderBy("rank").collect()] == [(1, 1), (2, 1)]


def test_benchmark_search_matches_reference_sql(spark, data_dir):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, name)
        diffs = compare(benchmark_search(spark, folder), duck(folder), BENCHMARK_SEARCH_SQL)
        assert not diffs, "\n".join(diffs)


def test_pieces_end_where_words_do():
    text = b"one two  threefour five six "
    for size in range(1, 30):
        assert b"".join(pieces(text, size)) == text
        assert [w for p in pieces(text, size) for w in p.split()] == text.split()
    assert list(pieces(b"")) == []
