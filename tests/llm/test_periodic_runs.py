"""Periodic runs against a comparison of every word with the one a period later."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from panelforge.llm.periodic_runs import RunSettings, find_runs, periodic_runs


def _runs(words, least=6, repeats=4):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, repeats * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("least,repeats", [(6, 4), (1, 3), (9, 3), (20, 5)])
def test_runs_equal_those_of_a_full_comparison(least, repeats):
    rng = random.Random(least)
    total = 0
    for _ in range(1500):
        n, kinds = rng.randint(0, 70), rng.choice([1, 2, 3, 6])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.5:
            at, period = rng.randrange(n), rng.randint(1, 7)
            words = [words[i if i < at else min(at + (i - at) % period, n - 1)] for i in range(n)]
        got = find_runs(np.array([100, *words, 101]), RunSettings(least, repeats))
        assert [(s - 1, length, q) for s, length, q in got] == _runs(words, least, repeats), words
        total += len(got)
    assert total > 300


def test_runs_and_shortened_texts_of_odd_rows(spark):
    texts = [
        None, "", " \n\t", "one", "la la la la la", "la la la la la la", "say it now " * 9 + "and stop",
        "  x\x1cy \x85 " * 8, "a\x0bb\x0cc\rd\te " * 5, "never the same " * 20_000, "so " * 7 + "it goes on and on " * 4,
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no no no no no no", "y"), (4, texts[6], "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    # Texts shorter than the batch are worked on together, a longer one alone.
    for settings in (RunSettings(), RunSettings(batch_bytes=50)):
        got = periodic_runs(docs, settings).collect()
        assert len(got) == len(rows)
        for (i, text, _), r in zip(rows, got):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            want = _runs(words[:3000]) if len(words) > 3000 else _runs(words)
            if len(words) > 3000:
                want = [(s, len(words) - s, q) for s, _, q in want]
            repeated = {k for s, length, q in want for k in range(s + q, s + length)}
            assert r.doc_id == i
            assert [tuple(x) for x in r.runs] == want
            assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_two_repeats_are_too_few_for_a_run():
    with pytest.raises(ValueError):
        RunSettings(min_repeats=2)
