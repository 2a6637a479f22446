"""Benchmark leaks against a comparison of every window of every document."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from panelforge.llm.decontamination import LeakSettings, find_leaks


def _shingles(words, width=5):
    return [tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))] if words else []


def _best_window(document, item):
    """The highest similarity of ``item`` with as many shingles of ``document``, from any start, cut at its ends."""
    shingles, wanted = _shingles(document.split()), Counter(_shingles(item.split()))
    size, best = sum(wanted.values()), 0.0
    for start in range(-size + 1, len(shingles)):
        window = shingles[max(start, 0) : start + size]
        both = sum((Counter(window) & wanted).values())
        best = max(best, both / (size + len(window) - both))
    return best


@pytest.mark.parametrize("similarity", [0.8, 0.6])
def test_leaks_equal_those_of_a_comparison_of_all_windows(spark, prose, similarity):
    rng = random.Random(5)
    items = [prose(100 + i, n) for i, n in enumerate([80, 40, 25, 60, 12, 5, 3, 200])]
    items.append("which of the following is right " * 6 + prose(200, 20))  # repeats itself
    items.append("which of the following is right " + prose(201, 40))
    docs = []
    for item in items:
        words = item.split()
        half = len(words) // 2
        docs += [item, " ".join(words[half:] + words[:half]), " ".join(words[: int(0.87 * len(words))]), " ".join(words[int(0.14 * len(words)) :])]
        docs.append(f"{prose(1, 30)} {' '.join(words[half:])} {' '.join(words[:half])} {prose(2, 30)}")
        for lost in (1, 2, 4):
            changed = list(words)
            for at in rng.sample(range(len(words)), min(lost, len(words))):
                changed[at] = "changed"
            docs.append(f"{prose(3, rng.randint(0, 90))} {' '.join(changed)} {prose(4, 15)}")
        third = max(len(words) // 3, 1)
        docs.append(" ".join([*words[:third], "and", *words[third : 2 * third], "then", "so", *words[2 * third :]]))
    docs += ["which of the following is right " * 40, prose(9, 3000), "", "one two"]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, size int").repartition(3)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {(d, i): s for d, doc in enumerate(docs) for i, item in enumerate(items) if (s := _best_window(doc, item)) >= similarity}
    for settings in (LeakSettings(similarity=similarity), LeakSettings(similarity=similarity, block_shingles=20, sample_docs=5)):
        got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(table, bench, settings).collect()}
        assert got == pytest.approx(want)
    # An item of 80 words is found with its halves swapped.
    assert (1, 0) in want and (4, 0) in want
