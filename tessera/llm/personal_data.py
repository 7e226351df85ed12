"""Find e-mail addresses, IP addresses, card and phone numbers, disguised ones included."""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow_text import text_slices

KINDS = ("email", "ip", "card", "phone")

_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOTTED = re.compile(r"[0-9][0-9.]+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(
    zip(
        "АВЕЅІЈКМНОРСТУХаеіјорсухѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανϲ",
        "ABESIJKMHOPCTYXaeijopcyxsdqwABEZHIKMNOPTYXoavc",
        strict=True,
    )
)
DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789", strict=True))

_OPEN, _CLOSE = r"\s?[(\[{<]\s?", r"\s?[)\]}>]\s?"
_MARKED_DOT = rf"{_OPEN}(?:dot|\.){_CLOSE}"
_DOT = rf"(?:{_MARKED_DOT}| dot )"
_NAME = r"[A-Za-z0-9-]{1,63}"
# Where the words "at" and "dot" alone disguise an address, it has to end in one of these, so that prose isn't taken for one.
ENDINGS = "com org net edu gov mil int info biz io co ai dev app de fr uk es nl pl se ch eu ca au jp cn br ru".split()
_HOST_AHEAD = rf"{_NAME}(?:(?:\.| dot ){_NAME}){{0,4}}?(?:{_MARKED_DOT}{_NAME}| dot (?:{'|'.join(ENDINGS)})(?![A-Za-z0-9-]))"
_AT = re.compile(rf"{_OPEN}(?:at|@){_CLOSE}(?=[A-Za-z0-9])|(?<=[A-Za-z0-9]) at (?={_HOST_AHEAD})", re.I)
_SIGN = re.compile(r"[(\[{<]\s?(?:at|@)\s?[)\]}>]")
_POINT = re.compile(r"[(\[{<]\s?(?:dot|\.)\s?[)\]}>]| dot ")
_DOTS = re.compile(rf"(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9])", re.I)
_DIGIT = rf"(?:{'|'.join(DIGIT_WORDS)}|[0-9])"
_DIGITS = re.compile(rf"(?<![A-Za-z0-9]){_DIGIT}(?:[ -]{_DIGIT}){{6,}}(?![A-Za-z0-9])", re.I)
_DIGIT_WORD = re.compile("|".join(DIGIT_WORDS), re.I)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, looked for from each @ so that long words take no longer."""
    done = 0
    for match in _HOST.finditer(text):
        start = at = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            yield start, match.end()
            done = match.end()


def _passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_identifiers(text: str) -> list[list[tuple[int, int]]]:
    """The spans of each kind in a text, leftmost first and not overlapping; matches that fail their check are dropped."""
    emails = list(_emails(text)) if "@" in text else []
    ips, cards = [], []
    for number in _DOTTED.finditer(text):
        for match in _IP.finditer(text, *number.span()):
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in match[0].split(".")):
                ips.append(match.span())
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                cards.append(match.span())
    phones = [m.span() for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15] if "+" in text else []
    return [emails, ips, cards, phones]


def _plain_characters() -> dict[str, str]:
    """Characters that stand for one ASCII character each: compatibility forms, digits of other scripts, lookalikes."""
    found = {}
    for code in range(0x80, 0x20000):
        char = chr(code)
        plain = unicodedata.normalize("NFKC", char)
        if unicodedata.category(char) == "Nd":
            plain = str(unicodedata.digit(char))
        if len(plain) == 1 and plain.isascii():
            found[char] = plain
    return found | LOOKALIKES


_PLAIN = str.maketrans(_plain_characters())


class Disguised:
    """A text under rewriting; every character knows the span of the source that it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.starts: list[int] | range = range(len(text))
        self.ends: list[int] | range = range(1, len(text) + 1)

    def rewrite(self, pattern: re.Pattern, replace: Callable[[re.Match], str]) -> None:
        """Replace all matches; the new characters all stand for the whole match."""
        text, starts, ends, done = [], [], [], 0
        for match in pattern.finditer(self.text):
            a, b = match.span()
            new = replace(match)
            text += [self.text[done:a], new]
            starts += [*self.starts[done:a], *[self.starts[a]] * len(new)]
            ends += [*self.ends[done:a], *[self.ends[b - 1]] * len(new)]
            done = b
        if done:
            self.text = "".join([*text, self.text[done:]])
            self.starts, self.ends = [*starts, *self.starts[done:]], [*ends, *self.ends[done:]]

    def source(self, span: tuple[int, int]) -> tuple[int, int]:
        return self.starts[span[0]], self.ends[span[1] - 1]


def find_disguised(text: str) -> list[list[tuple[int, int]]]:
    """The spans, in the source, of identifiers that show once common disguises are undone."""
    view = Disguised(text)
    if not text.isascii():
        # One character for another leaves all places as they are.
        view.text = text.translate(_PLAIN)
    lower = view.text.lower()
    dotted = _POINT.search(lower)
    if _SIGN.search(lower) or (dotted and " at " in lower):
        view.rewrite(_AT, lambda m: "@")
    if dotted:
        view.rewrite(_DOTS, lambda m: ".")
    if _DIGITS.search(view.text):
        inside = [m.span() for m in _DIGITS.finditer(view.text)]
        words = iter([*inside, (len(view.text) + 1,) * 2])
        now = next(words)

        def digit(match: re.Match) -> str:
            nonlocal now
            while now[1] <= match.start():
                now = next(words)
            return DIGIT_WORDS[match[0].lower()] if now[0] <= match.start() else match[0]

        view.rewrite(_DIGIT_WORD, digit)
    if view.text == text:
        return [[] for _ in KINDS]
    return [[view.source(s) for s in spans] for spans in find_identifiers(view.text)]


def personal_data_spans(text: str) -> tuple[list[list[tuple[int, int]]], list[list[tuple[int, int]]]]:
    """Per kind, the plain identifiers, and these together with disguised ones that each touch none of them or reach beyond all that they touch."""
    base = find_identifiers(text)
    taken = {s for spans in base for s in spans}
    bounds = [([a for a, _ in spans], [b for _, b in spans]) for spans in base]

    def is_new(start: int, end: int) -> bool:
        if (start, end) in taken:
            return False
        for starts, ends in bounds:
            # Spans of one kind don't overlap, so only the first and last that this one touches can reach beyond it.
            first, after = bisect_right(ends, start), bisect_left(starts, end)
            if first < after and (starts[first] < start or end < ends[after - 1]):
                return False
        return True

    more = [[s for s in spans if is_new(*s)] for spans in find_disguised(text)]
    return base, [sorted(a + b) for a, b in zip(base, more, strict=True)]


def write_spans(spans: list[list[tuple[int, int]]]) -> str:
    """``kind:start:end`` of all spans, joined by commas."""
    return ",".join(f"{kind}:{a}:{b}" for kind, found in zip(KINDS, spans, strict=True) for a, b in found)


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data in every whole text (null: empty).

    Plain identifiers are found as they stand. Then a rewritten text is
    searched too, in which lookalike letters, other scripts' digits, spelled
    digits and disguised at and dot signs are undone; what it shows is mapped
    back to the characters of the source. A disguised identifier may contain a
    plain one, as where a lookalike letter cuts off the start of an address:
    then both spans are given, and both count.

    Returns one row per input row: the id, the number of spans of each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_spans`` (the plain
    ones) and ``spans`` (all), written as ``kind:start:end`` in code points, by
    kind and then start. Other columns are not read.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [personal_data_spans(t or "") for t in batch.column("text").to_pylist()]
            counts = [pa.array([len(spans[k]) for _, spans in found], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *counts, pa.array([write_spans(b) for b, _ in found]), pa.array([write_spans(s) for _, s in found])],
                names=["id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"],
            )

    schema = f"id {id_type}, {', '.join(f'n_{k} long' for k in KINDS)}, base_spans string, spans string"
    found = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(find, schema)
    return found.withColumnRenamed("id", id_column)
