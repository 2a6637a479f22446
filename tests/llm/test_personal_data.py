"""Personal data found in made-up texts; none of it belongs to anyone."""

from __future__ import annotations

import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelforge.llm import span_model
from panelforge.llm.personal_data import KINDS, added_spans, find_personal_data, fit_personal_data_model, pattern_spans, written
from panelforge.llm.span_model import SpanSettings, train_span_model


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n // 10 + n % 10 for n in doubled) % 10 == 0


def _plain(text):
    """The patterns as single expressions."""
    digits = lambda v: re.sub("[^0-9]", "", v)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and _luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    return [(k, *m.span()) for k in KINDS for m in re.finditer(checks[k][0], text) if checks[k][1](m[0])]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a.@-+ 0123459()ä\n%", max_size=60))
def test_patterns_equal_single_expressions(text):
    assert written(pattern_spans(text)) == written(_plain(text))


def test_long_runs_take_little_time():
    for text in ("9" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "@" * 100_000, "a@b" * 50_000, "+1" * 100_000):
        pattern_spans(text)


def test_model_adds_looser_forms_and_keeps_pattern_matches(spark, prose):
    rng = random.Random(2)
    number = lambda plus: f"{plus}{rng.randint(1, 99)} ({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"{prose(i, 9)} {number('+')} {prose(i + 500, 4)} no.{i}@mail{i}.example.com {prose(i, 30)} {rng.randint(1, 10**6)}" for i in range(300)]
    loose = [f"{prose(i + 900, 12)} {number('')} {prose(i, 8)}" for i in range(60)]
    odd = [None, "", "x" * 3000, "ä" * 50 + " +1 (499) 555-6503 \U0001f600 a@b.example", prose(5, 400)]
    rows = [*texts, *loose, *odd]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(rows)], "doc_id long, text string, spans string")
    model = fit_personal_data_model(docs, SpanSettings(steps=250))
    got = {r.doc_id: r for r in find_personal_data(docs, model).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        base = _plain(text or "")
        assert [got[i][f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in base) for k in KINDS]
        assert {f"{k}:{a}:{b}" for k, a, b in base} <= set(got[i].spans.split(",")) | {""}
    found = sum("phone" in got[i].spans for i in range(300, 360))
    assert found > 45
    assert all(got[i].spans == "" for i in (360, 361, 362, 364))
    assert find_personal_data(docs.limit(0), model).count() == 0


def _marked(text, *found):
    """What stays of spans (kind, value) that a model finds in a text."""

    def decode(regions):
        for r in regions:
            yield [(KINDS.index(k), r.index(v), r.index(v) + len(v)) for k, v in found if v in r]

    known = pattern_spans(text)
    added = added_spans([text], [known], SimpleNamespace(settings=SpanSettings(), decode=decode))[0]
    return [(k, text[a:b]) for k, a, b in sorted(added, key=lambda s: s[1])]


ONE, OTHER, PHONE = "7536784127813050", "4845168114407329", "+1 (826) 555-4081"


@pytest.mark.parametrize(
    ("text", "found", "want"),
    [
        (f"a {ONE} {OTHER} b", [("card", ONE), ("card", OTHER)], [("card", ONE), ("card", OTHER)]),
        (f"a {ONE} {OTHER} b", [("card", f"{ONE} {OTHER}")], [("card", ONE), ("card", OTHER)]),
        (f"a {OTHER} 12/27 b", [("card", f"{OTHER} 12/27")], [("card", OTHER)]),
        (f"a {PHONE} 190.137.223.204 b", [("phone", PHONE)], [("phone", PHONE)]),
        (f"a {PHONE} 190.137.223.204 b", [("phone", "(826) 555-4081 190")], [("phone", PHONE)]),
        (f"a {PHONE} 190.137.223.204 b", [("phone", "1 (826) 555-40")], [("phone", PHONE)]),
    ],
)
def test_numbers_next_to_others_are_found(text, found, want):
    assert _marked(text, *found) == want


def test_addresses_with_spaces_are_found_whole():
    address = "firstname.middlename.lastname @ companyname-group.department.example.com"
    for found in (address, "lastname @ companyname", "name @ company"):
        assert _marked(f"write to {address}, please", ("email", found)) == [("email", address)]


def test_loose_ip_addresses_take_their_whole_form():
    for address in ("10 . 20 . 30 . 40", "10[.]20[.]30[.]40"):
        for found in (address, address[1:-1]):
            assert _marked(f"from {address}, twice", ("ip", found)) == [("ip", address)]
    assert _marked("from 10 . 20 . 300 . 40", ("ip", "10 . 20 . 300 . 40")) == []


def _settled_model(seed=1):
    rng = np.random.default_rng(seed)
    windows = []
    for i in range(300):
        before, value, after = f"word {i} at ", ".".join(map(str, rng.integers(1, 255, 4))), " and more word 7 at"
        windows.append((before + value + after, "0" * len(before) + "3" + "4" * (len(value) - 1) + "0" * len(after)))
    return train_span_model(windows, 9, SpanSettings(steps=120))


def test_long_texts_are_decoded_in_pieces_like_whole_ones(monkeypatch):
    model = _settled_model()
    text = "".join(f"word {i} at {i % 250}.{i % 97}.{i % 31}.{i % 7} and more " for i in range(300))
    whole = model.decode([text[:4000], text])
    first, pieces = list(whole)
    monkeypatch.setattr(span_model, "_SHORT", 10**9)
    assert list(model.decode([text[:4000], text])) == [first, pieces]
    monkeypatch.setattr(span_model, "_SHORT", 10)
    assert list(model.decode([text[:4000], "", text], at_once=3)) == [first, [], pieces]
    assert len(pieces) > 100


def test_long_digit_runs_take_little_memory():
    model = _settled_model()
    tracemalloc.start()
    list(model.decode(["1 2"] * 70 + ["7" * 50_000]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000


@pytest.fixture(scope="module")
def learnt(spark, prose):
    """A model trained on made-up texts that hold all four kinds in their plain forms."""
    rng = random.Random(3)
    rows = [f"{prose(i, 9)} {_made_up(rng, KINDS[i % 4])} {prose(i + 700, 12)}" for i in range(1200)]
    return fit_personal_data_model(spark.createDataFrame([(t,) for t in rows], "text string"))


def _made_up(rng, kind, loose=False):
    if kind == "email":
        return f"{rng.choice(['ann', 'bo', 'cy'])}.{rng.randint(1, 999)}{' @ ' if loose else '@'}mail{rng.randint(1, 99)}.example.com"
    if kind == "ip":
        return rng.choice([" . ", "[.]"] if loose else ["."]).join(str(rng.randint(1, 255)) for _ in range(4))
    if kind == "phone":
        return f"{'' if loose else '+'}{rng.randint(1, 99)} ({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    digits = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    digits += next(d for d in "0123456789" if _luhn(digits + d))
    # The pattern takes a year after the number with it, and its check then fails.
    return digits + (" 2031" if loose else "")


@pytest.mark.parametrize("kind", KINDS)
def test_model_adds_most_loose_forms_of_each_kind(learnt, prose, kind):
    rng = random.Random(4)
    texts = [f"{prose(i + 5000, 10)} {_made_up(rng, kind, loose=True)} {prose(i + 6000, 10)}" for i in range(100)]
    known = [pattern_spans(t) for t in texts]
    assert not any(known)
    found = added_spans(texts, known, learnt)
    assert sum(any(k == kind for k, _, _ in spans) for spans in found) >= 80
