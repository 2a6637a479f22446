"""Personal data in texts: exact patterns, and a character model for what they miss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.span_model import SpanModel, SpanSettings, train_span_model
from panelforge.llm.text import column_values

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number starts a match only at its first digit, which spares long runs of digits repeated attempts.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Text that may hold personal data: digits and @, with gaps of up to 40 characters.
_REGION = re.compile(r"[0-9@](?:[^0-9@]{0,40}+[0-9@])*+")
_DIGITS = re.compile(r"[0-9]+")
_LAST_DIGITS = re.compile(r"[0-9]*\Z")
#: What may stand between the digit groups of one number.
_JOINT = {"card": re.compile(r"[\x20-]"), "phone": re.compile(r"[\x20()./-]+")}
#: With a plus, or in front of a bracketed area code.
_COUNTRY_CODE = re.compile(r"(?:\+[0-9]{1,3}[\x20().-]{0,3}|(?<![0-9])(?<![0-9][\x20./-])[0-9]{1,3}\x20?\()\Z")
_GROUP_BEFORE = re.compile(r"(?<![0-9])[0-9]{1,4}[\x20().-]{1,2}\Z")
_GROUP_AFTER = re.compile(r"[\x20().-]{1,2}[0-9]{1,4}(?![0-9])")
_LOOSE_PHONE = re.compile(r"[+(0-9][\x20().0-9+/-]+[0-9]")
_LOOSE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+\x20?@\x20?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")
#: With spaces around the dots, or with dots in brackets so that it isn't taken for a link.
_LOOSE_IP = re.compile(r"(?<![0-9])(?<![0-9][.])[0-9]{1,3}(?:(?:\x20\.\x20|\[\.\]|\.)[0-9]{1,3}){3}(?![0-9])(?!\.[0-9])")
_DOMAIN_REST = re.compile(r"(?:(?<=@)\x20)?[A-Za-z0-9.-]*+")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """E-mail addresses, IPv4 addresses, payment cards and phone numbers, by kind and position.

    Matches of a kind are leftmost and don't overlap; one that fails its
    kind's check (parts up to 255, 13 to 19 digits with a valid check digit, 9
    to 15 digits) is dropped as a whole.
    """
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            spans.append(("email", at - local, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _has_form(kind: str, value: str) -> bool:
    digits = "".join(_DIGIT.findall(value))
    if kind == "phone":
        return 9 <= len(digits) <= 15 and len(value) > len(digits)
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _before(text: str, at: int) -> int:
    """Start of the address characters that end at ``at``."""
    while at and text[at - 1] in _LOCAL:
        at -= 1
    return at


def _address(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The whole address around an @ in or next to a span."""
    at = text.find("@", max(0, start - 4), end + 4)
    while at >= 0:
        m = _LOOSE_EMAIL.match(text, _before(text, at - (text[max(0, at - 1) : at] == " ")))
        if m and 2 * (min(m.end(), end) - max(m.start(), start)) > end - start:
            return m.span()
        at = text.find("@", at + 1, end + 4)
    return None


def _ip_address(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The IP address that makes up most of a span."""
    for m in _LOOSE_IP.finditer(text, max(0, start - 25), end + 25):
        if 2 * (min(m.end(), end) - max(m.start(), start)) > end - start and all(int(p) <= 255 for p in _DIGITS.findall(m[0])):
            return [m.span()]
    return []


def _numbers(kind: str, text: str, groups: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The numbers of a kind made of neighbouring digit groups: as many digits as possible in as few numbers."""
    best: list[tuple[int, int, list[tuple[int, int]]]] = [(0, 0, [])]
    for j in range(1, len(groups) + 1):
        best.append(best[j - 1])
        end, digits = groups[j - 1][1], 0
        for i in range(j - 1, -1, -1):
            start = groups[i][0]
            digits += groups[i][1] - start
            if digits > 19 or (i < j - 1 and not _JOINT[kind].fullmatch(text, groups[i][1], groups[i + 1][0])):
                break
            if kind == "phone":
                start -= text[max(0, start - 1) : start] == "("
                start -= text[max(0, start - 1) : start] == "+"
            if _has_form(kind, text[start:end]) and (best[i][0] + digits, best[i][1] - 1) > best[j][:2]:
                best[j] = (best[i][0] + digits, best[i][1] - 1, [*best[i][2], (start, end)])
    return best[-1][2]


def settled(kind: str, text: str, start: int, end: int, known: Sequence[Span] = ()) -> list[tuple[int, int]]:
    """The numbers or the address in a span found by the model, each drawn to its ends; none without such a form.

    A number takes whole digit groups.  Of those beside the span it takes a
    country code, and a short one only if it is incomplete without it.  Digits
    of ``known`` spans belong to no other number.
    """
    if kind == "email":
        place = _address(text, start, end)
        return [place] if place else []
    if kind == "ip":
        return _ip_address(text, start, end)
    # No number has more than 19 digits, so longer runs needn't be followed to their ends.
    a = start - len(_LAST_DIGITS.search(text[max(0, start - 20) : start])[0]) if _DIGIT.match(text, start) else start
    b = _DIGITS.match(text, end, end + 20) if _DIGIT.match(text, end - 1) else None
    b = b.end() if b else end
    first = a + (text[a : a + 1] == "(")
    if kind == "phone" and (code := _COUNTRY_CODE.search(text[max(0, first - 10) : first])):
        a = first - len(code[0])
    before, after = _GROUP_BEFORE.search(text[max(0, a - 7) : a]), _GROUP_AFTER.match(text, b)
    wider_a, wider_b = a - len(before[0]) if before else a, after.end() if after else b
    for first, last in ((a, b), (a, wider_b), (wider_a, b), (wider_a, wider_b)):
        near = [s for s in known if s[1] < last and first < s[2]]
        groups = [m.span() for m in _DIGITS.finditer(text, first, last)]
        found = _numbers(kind, text, [g for g in groups if all(g[1] <= s or e <= g[0] for _, s, e in near)])
        taken = sum(max(0, min(y, end) - max(x, start)) for x, y in found)
        if 2 * taken > end - start - sum(max(0, min(e, end) - max(s, start)) for _, s, e in near):
            return found
    return []


def open_regions(text: str, known: Sequence[Span], context: int) -> list[tuple[int, int]]:
    """Stretches that may hold data beyond the ``known`` spans, with some context.

    They have an @, an IP address or at least 9 digits outside of known spans,
    as every plausible span has.  An address is never cut.
    """
    regions = []
    for m in _REGION.finditer(text):
        inside = [s for s in known if s[1] < m.end() and m.start() < s[2]]
        rest, at = [], m.start()
        for _, start, end in sorted(inside, key=lambda s: s[1]):
            rest.append(text[at : max(at, start)])
            at = max(at, end)
        left = "".join([*rest, text[at : m.end()]])
        if "@" in left or len(_DIGIT.findall(left)) >= 9 or _LOOSE_IP.search(left):
            start = _before(text, m.start() - (text[max(0, m.start() - 1) : m.start() + 1] == " @"))
            end = _DOMAIN_REST.match(text, m.end()).end()
            regions.append((max(0, start - context), min(len(text), end + context)))
    return regions


def added_spans(texts: Sequence[str], known: Sequence[list[Span]], model: SpanModel) -> list[list[Span]]:
    """Spans that the model finds in each text beside the known ones, which always stay."""
    places = [(i, a, b) for i, t in enumerate(texts) for a, b in open_regions(t, known[i], model.settings.context)]
    added: list[list[Span]] = [[] for _ in texts]
    for (i, a, _), found in zip(places, model.decode([texts[i][a:b] for i, a, b in places]), strict=True):
        for kind, start, end in found:
            taken = known[i] + added[i]
            for place in settled(KINDS[kind], texts[i], a + start, a + end, taken):
                if all(place[1] <= s or e <= place[0] for _, s, e in taken):
                    added[i].append((KINDS[kind], *place))
    return added


def written(spans: Sequence[Span]) -> str:
    """``kind:start:end`` of each span, by kind and start, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


@dataclass(frozen=True)
class TrainingSample:
    """Bounds of what the driver learns from: documents read and windows kept."""

    documents: int = 20_000
    windows: int = 3_000


def _loosened(text: str, spans: list[Span], variant: int) -> tuple[str, list[Span]]:
    """The text with its spans written in looser forms that the patterns don't know."""
    out, moved, at = [], [], 0
    size = 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < at:
            continue
        value = text[start:end]
        if variant == 1 and kind == "phone":
            value = value.lstrip("+")
        elif variant == 2 and kind == "phone":
            value = value[value.find("(") :] if "(" in value else "00" + value[1:]
        elif variant == 1 and kind == "email":
            value = value.replace("@", " @ ")
        elif variant and kind == "ip":
            value = value.replace(".", " . " if variant == 1 else "[.]")
        out += [text[at:start], value]
        size += start - at
        moved.append((kind, size, size + len(value)))
        size += len(value)
        at = end
    return "".join([*out, text[at:]]), moved


def _undecided(text: str) -> bool:
    """Whether a text without pattern matches looks like data all the same; its label isn't known."""
    if _LOOSE_EMAIL.search(text) or _LOOSE_IP.search(text) or any(_has_form("phone", m[0]) for m in _LOOSE_PHONE.finditer(text)):
        return True
    # The model can't see check digits, so it learns a card's form only and settled() checks the digits.
    return any(len(_DIGIT.findall(m[0])) >= 13 for m in _CARD.finditer(text))


def labelled_windows(docs: DataFrame, settings: SpanSettings, text_col: str = "text") -> DataFrame:
    """Windows of text with a tag per character, labelled by the patterns.

    Returns ``text`` and ``tags``, one digit per character: 0 outside, and for
    each kind one tag for its first and one for its further characters.  Each
    window also comes in looser spellings of the data in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in column_values(batches):
            texts, tags = [], []
            for x in batch.column(0):
                text = x.as_py() or ""
                for m in _REGION.finditer(text):
                    a = max(0, m.start() - settings.context)
                    piece = text[a : a + settings.window]
                    if not pattern_spans(piece) and _undecided(piece):
                        continue
                    for variant in range(3):
                        value, spans = _loosened(piece, pattern_spans(piece), variant)
                        tag = ["0"] * len(value)
                        for kind, start, end in spans:
                            first = 1 + 2 * KINDS.index(kind)
                            tag[start:end] = [str(first)] + [str(first + 1)] * (end - start - 1)
                        texts.append(value[: settings.window])
                        tags.append("".join(tag)[: settings.window])
                        if not spans:
                            break
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(tags, pa.string())], ["text", "tags"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "text string, tags string")


def fit_personal_data_model(
    docs: DataFrame, settings: SpanSettings = SpanSettings(), sample: TrainingSample = TrainingSample(), text_col: str = "text"
) -> SpanModel:
    """Train the character model on windows of a bounded sample of ``docs``."""
    share = sample.documents / max(docs.count(), 1)
    some = docs.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_003)) < share * 1_000_003)
    windows = labelled_windows(some, settings, text_col)
    rows = windows.distinct().orderBy(F.xxhash64("text"), "text", "tags").limit(sample.windows).collect()
    return train_span_model([(r.text, r.tags) for r in rows], 1 + 2 * len(KINDS), settings)


def find_personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: ``doc_id``, the number of pattern matches
    per kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256``,
    the digest of the pattern matches as :func:`written`, and ``spans``, all
    spans with those that the model adds.  Positions count code points, ends
    are exclusive.  NULL text counts as empty and has no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in column_values(batches, 1000):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            more = added_spans(texts, base, model)
            counts = [pa.array([sum(s[0] == k for s in b) for b in base], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array([hashlib.sha256(written(b).encode()).hexdigest() for b in base]),
                 pa.array([written(b + m) for b, m in zip(base, more, strict=True)], pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
