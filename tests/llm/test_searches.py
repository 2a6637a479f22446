"""Vector and lexical search against plain loops over small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelforge.llm.lexical_search import RankSettings, rank_documents
from panelforge.llm.vector_search import BestProducts, SearchSettings, top_products

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _whole(vector, scale=1024):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def _best_products(rows, asked, k=10):
    """``(query_id, rank, vec_id, score)`` by comparing every query with every row."""
    whole = [(i, _whole(v)) for i, v in rows]
    out = []
    for q, vector in asked:
        vector = _whole(vector)
        if q is None or vector is None:
            continue
        scores = [(-sum(a * b for a, b in zip(vector, v)), i) for i, v in whole if v is not None and i is not None and i != q]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_best_products_equal_a_full_comparison_on_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 30])).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)]  # one vector many times over
    rows += [(2000, None), (2001, []), (2002, [1.0, None]), (2003, [math.nan] * 6), (2004, [math.inf] * 6), (None, [1.0] * 6)]
    rows += [(2005, [0.5, -2.0]), (2006, [0.1] * 9), (2007, [0.0] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, length string")
    got = top_products(table, table.where("vec_id % 20 = 0"))
    asked = [(i, v) for i, v in rows if i is not None and i % 20 == 0]
    assert sorted(map(tuple, got.collect())) == _best_products(rows, asked)
    # Small blocks of queries, repeated ones among them, give the same rows.
    again = top_products(table, table.where("vec_id % 20 = 0").unionByName(table.where("vec_id = 40")), SearchSettings(block_values=30))
    assert sorted(map(tuple, again.collect())) == _best_products(rows, asked)


def test_products_of_few_empty_and_huge_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [3e30, 1.0]), (3, [-3e30, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_products(table, table.where("vec_id = 2")).collect()]
    assert [(r[1], r[2]) for r in got] == [(1, 1), (2, 3)]
    assert got[1][3] == -(2**63)
    none = table.limit(0)
    assert top_products(none, none).count() == 0
    assert top_products(table, none).count() == 0
    assert top_products(none, table).count() == 0


def test_short_vectors_are_ruled_out_without_a_product(monkeypatch):
    from panelforge.llm import vector_search

    rng = np.random.default_rng(1)
    query = rng.integers(-50, 50, (1, 8))
    vectors = np.concatenate([np.repeat(query, 5, axis=0) * 10, rng.integers(-5, 5, (1000, 8))])
    search = BestProducts(np.array([-1]), query, np.eye(8), np.array([np.iinfo(np.int64).min]), 5)
    compared = []
    exact = vector_search._products
    monkeypatch.setattr(vector_search, "_products", lambda a, b: compared.append(len(b)) or exact(a, b))
    search.see(np.arange(5), vectors[:5], vectors[:5].astype(float))
    search.see(np.arange(5, 1005), vectors[5:], vectors[5:].astype(float))
    assert compared == [5]
    assert search.found[1].tolist() == [0, 1, 2, 3, 4]


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _rankings(docs, queries, k):
    """``(query_id, rank, doc_id, score)`` by scoring every document for every query."""
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for q, text in queries:
        wanted.setdefault(q, set()).update(_terms(text))
    out = []
    for q, terms in wanted.items():
        scored = []
        for (i, c), size in zip(counts, sizes):
            m = 50 + 50 * size * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t]
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("settings", [RankSettings(k=5), RankSettings(k=20, block_terms=10)])
def test_rankings_equal_those_of_scoring_every_document(spark, settings):
    rng = random.Random(9)
    names = [f"W{int(rng.paretovariate(0.7))}" for _ in range(300)]
    text = lambda n: " ".join(rng.choice(names) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 5, 40, 400]))) for i in range(300)]
    docs += [(500 + i, "same old w1, W2!") for i in range(30)] + [(7, "w3 w4"), (None, text(20))]
    docs += [(600, None), (601, " \t"), (602, "Ä\x85b ä-b\x7fc É"), (603, text(30_000))]
    queries = [(i, text(12)) for i in range(12)] + [(3, "w1 w2 w3"), (20, None), (21, "?!"), (22, "Ä b é"), (23, "W1 w1"), (None, "w2")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = rank_documents(table, asked, settings)
    assert sorted(map(tuple, got.collect()), key=str) == _rankings(docs, queries, settings.k)


def test_rankings_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(docs.limit(0), asked).count() == 0
    assert rank_documents(docs, asked.limit(0)).count() == 0
