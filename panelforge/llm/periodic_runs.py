"""Periodic runs: stretches of a text that say the same few words over and over.

A run is a stretch of consecutive words with smallest period ``q`` that no
neighbouring word extends.  Its first and second repetition are a maximal pair:
two occurrences of the same words, ``q`` apart, that differ in the word on
their left and in the word on their right.  The intervals of the sorted
suffixes that share a beginning form a tree; walking it from the longest
beginnings up joins the occurrences of each, and pairs of occurrences that meet
there, differ in their left word and lie close enough together are the runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunSettings:
    """A run has at least ``min_words`` words and ``min_repeats`` periods (3 or more).

    Texts are worked on together until they hold ``batch_bytes``; a longer one is
    worked on alone, at about 150 bytes of memory a word.
    """

    min_words: int = 6
    min_repeats: int = 4
    batch_bytes: int = 4_000_000

    def __post_init__(self) -> None:
        if self.min_repeats < 3 or self.min_words < 1:
            raise ValueError("a run needs at least 3 repeats and 1 word")

    @property
    def least_shared(self) -> int:
        """Fewest words that the two occurrences of a run's pair can share."""
        return min(max(self.min_words - q, (self.min_repeats - 1) * q) for q in range(1, self.min_words + 1))


def sorted_suffixes(letters: np.ndarray, share: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, by prefix doubling.

    The second array tells which of them begin with the same ``share`` letters (a
    power of two) as the one before.  The last letter must occur only once.
    """
    n = len(letters)
    order = np.argsort(letters)
    key, todo, width = letters[order], np.arange(n), 1
    rank, alike = np.zeros(n, np.int64), np.zeros(n, bool)
    while len(todo):
        same = np.zeros(len(todo), bool)
        same[1:] = key[1:] == key[:-1]
        rank[order[todo]] = np.maximum.accumulate(np.where(same, 0, todo))
        if width == share:
            alike[todo] = same
        tied = same.copy()
        tied[:-1] |= same[1:]
        todo = todo[tied]
        starts = order[todo]
        key = rank[starts] * n + rank[starts + width]
        by = np.argsort(key)
        order[todo], key = starts[by], key[by]
        width *= 2
    return order, alike


def _common_length(letters: np.ndarray, a: int, b: int) -> int:
    done, step = 0, 32
    while True:
        differ = letters[a + done : a + done + step] != letters[b + done : b + done + step][: len(letters) - a - done]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + step, step * 4


def _shared_lengths(letters: np.ndarray, now: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Length of the common beginning of neighbours in sorted order.

    Where the left letters are equal too, the common stretch began further left
    and ends at the same place, so only the other pairs are compared.
    """
    ends = np.zeros(len(letters), np.int64)
    new = letters[now - 1] != letters[before - 1]
    for a, b in zip(now[new].tolist(), before[new].tolist()):
        ends[a] = a + _common_length(letters, max(a, b), min(a, b))
    return np.maximum.accumulate(ends)[now] - now


def find_runs(letters: np.ndarray, settings: RunSettings = RunSettings()) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``letters``, sorted.

    The first and the last letter must not occur elsewhere.
    """
    least = settings.least_shared
    order, alike = sorted_suffixes(letters, 1 << (least.bit_length() - 1))
    at = np.flatnonzero(alike)
    if not len(at):
        return []
    now, before = order[at], order[at - 1]
    shared = _shared_lengths(letters, now, before)
    long = shared >= least
    at, now, before, shared = at[long], now[long], before[long], shared[long]
    left = letters[np.arange(len(letters)) - 1]
    periods: dict[tuple[int, int], int] = {}

    def meet(a: int, b: int, length: int) -> None:
        """Two occurrences of ``length`` words, in order, from different parts of an interval."""
        gap = b - a
        if length + gap >= max(settings.min_words, settings.min_repeats * gap) and left[a] != left[b]:
            run = (a, length + gap)
            periods[run] = min(gap, periods.get(run, gap))

    def joined(one: list[int], other: list[int], length: int) -> list[int]:
        """The occurrences of both parts; the partner of a run's pair is always the nearest occurrence."""
        if len(one) < len(other):
            one, other = other, one
        reach = length // (settings.min_repeats - 1)
        for p in other:
            i = bisect_left(one, p)
            if i < len(one) and one[i] - p <= reach:
                meet(p, one[i], length)
            if i and p - one[i - 1] <= reach:
                meet(one[i - 1], p, length)
        if len(other) > 8:
            one += other
            one.sort()
        else:
            for p in other:
                insort(one, p)
        return one

    # Open intervals, each with the beginning it shares with the one below it.
    opened: list[tuple[int, list[int]]] = []

    def close(down_to: int) -> None:
        while len(opened) > 1 and opened[-1][0] >= down_to:
            length, part = opened.pop()
            below, rest = opened.pop()
            opened.append((below, joined(rest, part, length)))

    last = -1
    for k, start, previous, length in zip(at.tolist(), now.tolist(), before.tolist(), shared.tolist()):
        if k != last + 1 or not opened:
            close(0)
            opened = [(0, [previous])]
        close(length)
        opened.append((length, [start]))
        last = k
    close(0)
    return sorted((start, length, period) for (start, length), period in periods.items())


def _word_lists(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Offsets of each text's words, and the words of all texts one after another."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = parts.flatten()
    real = np.asarray(pc.not_equal(words, ""))
    before = np.concatenate([[0], np.cumsum(real)])
    offsets = np.asarray(parts.offsets)
    return before[offsets - offsets[0]], words.filter(pa.array(real))


def _mark(texts: pa.Array, settings: RunSettings) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and the text without their repetitions."""
    offsets, words = _word_lists(texts)
    n, sizes = len(texts), np.diff(offsets)
    code = words.dictionary_encode()
    # A word counts as another one in each text, and a letter of its own stands before, between and after the texts.
    owner = np.repeat(np.arange(n), sizes)
    letters = np.arange(len(words) + n + 1) + (n + 1) * (len(code.dictionary) + 1)
    letters[np.arange(len(words)) + owner + 1] = owner * len(code.dictionary) + np.asarray(code.indices)
    found = np.array(find_runs(letters, settings), np.int64).reshape(-1, 3)
    text = np.searchsorted(offsets + np.arange(n + 1), found[:, 0], side="right") - 1
    start = found[:, 0] - text - 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start + found[:, 2], 1)
    np.add.at(edges, start + found[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    kept_before = np.concatenate([[0], np.cumsum(kept)])
    lists = pa.ListArray.from_arrays(pa.array(kept_before[offsets], pa.int32()), words.filter(pa.array(kept)))
    runs = pa.StructArray.from_arrays(
        [pa.array(start - offsets[text]), pa.array(found[:, 1]), pa.array(found[:, 2])], ["start", "length", "period"]
    )
    per_text = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), runs), pc.binary_join(lists, " ")


def periodic_runs(
    docs: DataFrame, settings: RunSettings = RunSettings(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's periodic runs and its text without their repetitions.

    Returns ``doc_id``, ``runs`` (an array of ``start``, ``length`` and
    ``period`` in words, by start and period) and ``collapsed``, the words
    outside the repetitions joined by one space; of a run, its first period stays.
    NULL, empty and blank texts have no runs and an empty ``collapsed``.  Rows
    are judged one by one, so repeated rows, missing ids and an empty table need
    no care; other columns are left out.  Texts are never cut.  Nothing is shuffled.
    """
    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0), np.int64))
            first = 0
            while first < batch.num_rows:
                limit = settings.batch_bytes + (size[first - 1] if first else 0)
                end = max(first + 1, int(np.searchsorted(size, limit, side="right")))
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column(0), *_mark(part.column(1), settings)], ["doc_id", "runs", "collapsed"])
                first = end

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )
