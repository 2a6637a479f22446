"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

import panelforge.llm.near_duplicates as near_duplicates_module
from panelforge.llm.components import connected_components
from panelforge.llm.near_duplicates import SketchSettings, _WordHashes, merge_sketches, near_duplicates, shingle_hashes, sketch


def _brute(rows, width=2):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if sets[i] and 100 * both >= 80 * (len(sets[i] | sets[j])):
            group[max(root(i), root(j))] = min(root(i), root(j))
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[root(i)] = min(doc, smallest.get(root(i), doc))
    return {doc: (len(sets[i]), smallest[root(i)]) for i, (doc, _) in enumerate(rows)}


@pytest.mark.parametrize("few_pairs", [256, 0])
def test_groups_equal_those_of_all_pairs(spark, prose, monkeypatch, few_pairs):
    monkeypatch.setattr(near_duplicates_module, "_FEW_PAIRS", few_pairs)
    rng = random.Random(1)
    texts = []
    for g in range(12):
        base = prose(g, 120).split()
        for _ in range(60 if g == 0 else rng.randint(1, 12)):
            copy = list(base)
            for at in rng.sample(range(120), rng.randint(0, 12)):
                copy[at] = prose(rng.random(), 1)
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[0].replace(" ", "\n\t"), "", " \n", None, "one", "One", "ÄRGER", "ärger", "a a a a a", "a a", prose(99, 9000)]
    rng.shuffle(texts)
    rows = [(1000 - 3 * i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, settings=SketchSettings(width=2)).collect()}
    assert got == _brute(rows)


def test_repeated_rows_rows_without_id_and_empty_tables(spark, prose):
    text = prose(1, 30)
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (3, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(docs).collect())
    assert got == [("3", "3", True), ("5", "5", True), ("5", "5", True), ("None", "None", True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_of_every_text_of_an_id_are_found(spark, prose):
    one, other = prose(1, 60), prose(2, 60)
    for first, second in ((one, other), (other, one)):
        rows = [(5, first), (5, second), (9, second), (12, second + " end"), (14, first + " end"), (20, prose(3, 60))]
        got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id: r.component_id for r in got} == {5: 5, 9: 5, 12: 5, 14: 5, 20: 20}


def test_sketches_merge_to_the_sketch_of_the_union(prose):
    known, settings = _WordHashes(), SketchSettings()
    a, b = (shingle_hashes(prose(i, 200).encode(), 5, known) for i in (1, 2))
    union = sketch(np.union1d(a, b), settings)
    assert (merge_sketches(sketch(a, settings), sketch(b, settings)) == union).all()


def test_components_of_chains_rings_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    ring = [(i, 200 + (i - 199) % 10) for i in range(200, 210)]
    star = [(999, i) for i in range(300, 400)]
    edges = spark.createDataFrame([*chain, *ring, *star, (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = {i: 100 for i in range(100, 141)} | {i: 200 for i in range(200, 210)} | {i: 300 for i in [*range(300, 400), 999]}
    assert got == want
