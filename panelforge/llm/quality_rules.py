"""Quality rules as a cascade that rejects most documents at the least cost."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import stored, words

#: A repeated passage is a window of this many words found again in the text.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``fails`` builds the condition under which a document is rejected."""

    name: str
    fails: Callable[[], Column]


def base_rules() -> list[Rule]:
    """Documents that are too short or mostly repeat themselves."""
    return [
        Rule("few_words", lambda: F.col("n_words") < 20),
        Rule("repeated_passages", lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    ]


def style_rules() -> list[Rule]:
    """Documents made of symbols, tables, capitals or odd words."""
    per_word = lambda pattern: F.regexp_count("text", F.lit(pattern)) / F.greatest("n_words", F.lit(1))
    return [
        Rule("symbols", lambda: F.col("n_symbols") > 0.3 * F.col("n_words")),
        Rule("repeated_lines", lambda: F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        Rule("word_length", lambda: ~(F.col("word_chars") / F.greatest("n_words", F.lit(1))).between(2, 15)),
        Rule("shouting", lambda: per_word(r"(?<![^\x20\x09-\x0D])\p{Lu}{2,}") > 0.5),
        Rule("few_letters", lambda: per_word(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]+(?![^\x20\x09-\x0D])") > 0.5),
    ]


def text_facts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over whole texts: words, their characters, symbols, repeated lines and passages.

    NULL text counts as empty.  Returns ``doc_id``, ``text`` and the counts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    out = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), words(text).alias("_words"), lines.alias("_lines"))
    starts = F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1))
    out = out.select(
        "doc_id", "text",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))).alias("_hashes"),
    )
    # Only texts with a repeated window need its positions: sort the windows, keep those equal to a neighbour.
    repeats = F.size("_hashes") > F.size(F.array_distinct("_hashes"))
    spots = F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_spots", F.when(repeats, spots)).drop("_hashes")
    hash_at = lambda i: F.get("_spots", i)["h"]
    again = F.filter("_spots", lambda s, i: (s["h"] == hash_at(i + 1)) | (i > 0) & (s["h"] == hash_at(F.greatest(i - 1, F.lit(0)))))
    out = out.withColumn("_again", F.sort_array(F.transform(again, lambda s: s["i"]))).drop("_spots")
    covered = F.transform("_again", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_again", i + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return out.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_again")


def order_rules(sample: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """The rules by rejections per second of work, measured on ``sample``.

    The order decides only how soon a bad document is dropped, never whether.
    The facts are counted for every document anyway, so a rule costs what it
    computes beyond them.
    """
    sample = stored(sample, "rule-sample")
    n, *rejected = sample.agg(F.count("*"), *(F.count_if(r.fails()) for r in rules)).first()
    gains = []
    for rule, hits in zip(rules, rejected, strict=True):
        began = time.perf_counter()
        sample.agg(F.count_if(rule.fails())).first()
        gains.append((hits / max(n, 1)) / max(time.perf_counter() - began, 1e-6))
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gains[i], i))]


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that a document fails; later rules aren't evaluated for it."""
    out = None
    for rule in rules:
        out = F.when(rule.fails(), rule.name) if out is None else out.when(rule.fails(), rule.name)
    return out if out is not None else F.lit(None).cast("string")


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = 1000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The facts of every document, the rule it fails first and whether it is kept.

    ``rules`` default to the base and style rules and may use any column of
    :func:`text_facts`.  A bounded sample, spread by a hash, only sets their
    order, so ``failed_rule`` may name another failed rule in another run, while
    ``kept`` is always the same.  Empty and NULL texts fail for lack of words; repeated rows are
    judged one by one; an empty table gives an empty result.
    """
    rules = list(rules) if rules is not None else base_rules() + style_rules()
    head = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    share = sample_rows / max(head.count(), 1)
    picked = head.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    ordered = order_rules(text_facts(picked), rules)
    return text_facts(head).withColumn("failed_rule", first_failure(ordered)).withColumn("kept", F.col("failed_rule").isNull()).drop("text")
