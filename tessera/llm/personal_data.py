"""Personal data in texts, plain or disguised, as spans of the original characters.

Plain e-mail addresses, IP addresses, card and phone numbers are found by
their patterns. Disguised ones are found in a normalised copy of the text:
small transducers turn look-alike letters and foreign digits into ASCII, digit
words into digits and *at* / *dot* spellings into their signs. Each
replacement is remembered, so that a match in the copy maps back to the
characters it came from.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

from tessera.llm.common import read_documents

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# The patterns start at the first character of a run, so long runs take linear time.
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

#: Cyrillic and Greek letters that look like the Latin ones below them.
_LOOKALIKES = str.maketrans(
    "авеһіјкмнорѕтухԁԛԝАВЕНІЈКМОРЅТУХαονρικυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abehijkmhopstyxdqwABEHIJKMOPSTYXaovpikuxABEZHIKMNOPTYX")
_DIGIT_WORDS = {w: str(i) for i, w in enumerate(
    "zero one two three four five six seven eight nine".split())}
#: White space from the start of a run to its end, so that a long run is passed over once.
_GAP = r"(?<!\s)\s++"
_OPEN, _CLOSE = rf"(?:{_GAP})?[\[({{<]\s*+", r"\s*+[\])}>]\s*+"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}|{_GAP}dot\s++)"
#: A bare "at" counts only before a domain whose dots are spelled out as well.
_DISGUISES = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|{_GAP}at\s++(?=[a-z0-9-]+{_DOT}[a-z0-9]))|(?P<dot>{_DOT})"
    rf"|\b(?P<digit>{'|'.join(_DIGIT_WORDS)})\b|\b(?P<plus>plus)\s++(?=[0-9]|{'|'.join(_DIGIT_WORDS)})"
    r"|(?<=[0-9])(?P<zero>[Oo]+)(?=[0-9])|(?<=[0-9])(?P<one>[Il]+)(?=[0-9])", re.IGNORECASE)
_HINTS = re.compile(rf"\bdot\b|[\[({{<]\s*+(?:at|dot|@|\.)\s*+[\])}}>]|\b(?:{'|'.join(_DIGIT_WORDS)})\b"
                    r"|\bplus\s++[0-9]|[0-9][OoIl]+[0-9]", re.IGNORECASE)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> Iterator[Span]:
    """Spans by the patterns alone: leftmost, non-overlapping within a kind, in order."""
    yield from (("email", a, b) for a, b in _emails(text))
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            yield "phone", *m.span()


def _plain_letter(c: str) -> str:
    """ASCII form of a full-width or styled character or of a foreign digit, else itself."""
    digit = unicodedata.decimal(c, None)
    folded = str(digit) if digit is not None else unicodedata.normalize("NFKC", c)
    return folded if len(folded) == 1 and folded.isascii() else c


def unify_letters(text: str) -> str:
    """Each character replaced by the ASCII one it looks like; positions stay the same."""
    if text.isascii():
        return text
    table = {ord(c): _plain_letter(c) for c in set(text) if not c.isascii()}
    return text.translate(table).translate(_LOOKALIKES)


def spell_out(text: str) -> tuple[str, list[int], list[int]]:
    """``text`` with disguises replaced, and where its stretches begin: here and in ``text``."""
    parts, here, there = [], [0], [0]
    done = length = 0
    for m in _DISGUISES.finditer(text):
        kind = m.lastgroup
        sign = {"at": "@", "dot": ".", "plus": "+", "zero": "0" * len(m[0]), "one": "1" * len(m[0])}.get(
            kind) or _DIGIT_WORDS[m[0].lower()]
        parts += [text[done:m.start()], sign]
        here += [length + m.start() - done, length + m.start() - done + len(sign)]
        there += [m.start(), m.end()]
        length, done = here[-1], m.end()
    return "".join([*parts, text[done:]]), here, there


def disguised_spans(text: str) -> Iterator[Span]:
    """Spans that show only after normalisation, in characters of ``text``."""
    unified = unify_letters(text)
    if unified == text and not _HINTS.search(text):
        return
    normal, here, there = spell_out(unified)

    def source(at: int, end: bool) -> int:
        k = bisect_right(here, at - end) - 1
        inside = at - here[k]
        # Within a replacement the whole disguise belongs to the span.
        replaced = k % 2 == 1
        return (there[k + 1] if end else there[k]) if replaced else there[k] + inside

    for kind, start, end in plain_spans(normal):
        a, b = source(start, False), source(end, True)
        while text[a].isspace():
            a += 1
        while text[b - 1].isspace():
            b -= 1
        if text[a:b] != normal[start:end]:
            yield kind, a, b


def find_spans(text: str | None) -> list[dict]:
    """All spans by kind and start; a disguised one is never part of a plain one of its kind."""
    if not text:
        return []
    found = [(KINDS.index(k), a, b, False) for k, a, b in plain_spans(text)]
    # Plain spans come in order, so only the first that ends after ``a`` can hold the span.
    starts, ends = ([[span[at] for span in found if span[0] == k] for k in range(len(KINDS))] for at in (1, 2))
    for kind, a, b in disguised_spans(text):
        k = KINDS.index(kind)
        after = bisect_right(ends[k], a)
        if after == len(ends[k]) or starts[k][after] > a or ends[k][after] < b:
            found.append((k, a, b, True))
    return [{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in sorted(found)]


SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("disguised", BooleanType())]))


@F.arrow_udf(SPANS)
def personal_data(text: pa.Array) -> pa.Array:
    """Spans of each text; a null or empty text has none."""
    return pa.array([find_spans(t) for t in text.to_pylist()], pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])))


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Plain identifiers of each document by kind, and all spans, disguised ones included."""
    found = read_documents(spark, root).select("doc_id", personal_data("text").alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(joined(plain), 256).alias("base_sha256"), joined("found").alias("spans"))
