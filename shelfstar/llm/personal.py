"""Personal data in texts, also where it is disguised.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their forms.  Disguises are undone by three transducers, one after the other:
look-alike letters become ASCII, ``at`` and ``dot`` in an address become signs,
and spelled digits become digits.  Each keeps where every piece it wrote came
from, so what is found in the plain text is reported where it stands in the
source, disguise included.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.common import packed, text_slices, unpacked

PLAIN_KINDS = ("email", "ip", "card", "phone")
#: The kinds in their order; hidden ones stand in the text in a disguise.
KINDS = (*PLAIN_KINDS, *(f"hidden_{kind}" for kind in PLAIN_KINDS))

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A text without a match has none of the four forms.
ANY_FORM = r"@|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){11}|\+[0-9]"

#: Zero to nine in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_OF = {word: str(n) for words in DIGIT_WORDS for n, word in enumerate(words.split())}
#: Letters of other alphabets, each above the ASCII letter it looks like.
CYRILLIC = "АВЕКМНОРСТУХІЈЅасеорухіјѕԁһԛԝ"
CYRILLIC_AS = "ABEKMHOPCTYXIJSaceopyxijsdhqw"
GREEK = "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧανορυχι"
GREEK_AS = "ABEZHIKMNOPTYXavopuxi"
INVISIBLE = "­​‌‍⁠﻿"
#: Last parts of the domains that are taken for one even if all signs are spelled out.
TOP_DOMAINS = "com org net edu gov mil int info biz name io co me ai app dev de fr es uk us eu it nl ch at be pl ca au in br jp"

_AT, _DOT = "at|arroba|@", r"dot|punkt|punto|point|\."
_LABEL, _NAME = "[A-Za-z0-9-]{1,63}", "[A-Za-z0-9_%+-]{1,64}"
BRACKETED = rf" ?[\[({{<] ?(?:(?P<at>{_AT})|(?P<dot>{_DOT})) ?[\])}}>] ?"
#: ``name at host dot com``: a bare "at" counts only before a spelled-out dot and a known last part.
SPELLED_ADDRESS = (
    rf"(?<![\w.%+-]){_NAME}(?:(?:\.| (?:{_DOT}) ){_NAME}){{0,3}}(?: (?:{_AT}) |@)"
    rf"{_LABEL}(?:(?:\.| (?:{_DOT}) ){_LABEL}){{0,3}}(?<! ) (?:{_DOT}) (?:{'|'.join(TOP_DOMAINS.split())})(?![\w-])"
)
MARKS = re.compile(rf"{BRACKETED}|(?P<address>{SPELLED_ADDRESS})", re.IGNORECASE)
SPELLED_MARK = re.compile(rf" (?:(?P<at>{_AT})|(?:{_DOT})) ", re.IGNORECASE)

_WORDS = "|".join(sorted(DIGIT_OF, key=len, reverse=True))
_DIGITS = f"(?:{_WORDS}|[0-9]+)"
NUMBER = re.compile(rf"(?<!\w)(?:(?:plus|más) )?{_DIGITS}(?:(?: (?:{_DOT}) |[ .-]){_DIGITS}){{2,}}(?!\w)", re.IGNORECASE)
NUMBER_PART = re.compile(rf"(?P<word>{_WORDS})|(?P<digits>[0-9]+)|(?P<plus>plus|más) | (?P<dot>{_DOT}) |[ .-]", re.IGNORECASE)


@lru_cache(maxsize=1)
def lookalikes() -> dict[str, str]:
    """For each character that looks like one of ASCII, that one; nothing for invisible characters.

    Full-width, circled, raised and mathematical forms follow from their compatibility decomposition.
    """
    out = dict(zip(CYRILLIC + GREEK, CYRILLIC_AS + GREEK_AS)) | dict.fromkeys(INVISIBLE, "")
    for code in chain(range(0x2070, 0x20A0), range(0x2460, 0x2500), range(0xFF01, 0xFF5F), range(0x1D400, 0x1D800)):
        plain = unicodedata.normalize("NFKC", chr(code))
        if len(plain) == 1 and plain.isascii():
            out[chr(code)] = plain
    return out


@lru_cache(maxsize=1)
def _disguises() -> tuple[re.Pattern, str]:
    """A pattern for look-alikes, and one (for Arrow) without a match in texts that have no disguise."""
    strange = f"[{''.join(lookalikes())}]"
    digits = rf"(?:{_WORDS})[ .-](?:{_WORDS}|[0-9]+)[ .-]|(?:{_WORDS}) (?:{_DOT}) "
    marks = rf"[\[({{<] ?(?:{_AT}|{_DOT}) ?[\])}}>]| (?:{_DOT}) (?:{'|'.join(TOP_DOMAINS.split())})(?:[^a-z-]|$)"
    return re.compile(strange), f"(?i){strange}|{digits}|{marks}"


@dataclass
class Rewritten:
    """A text and where its rewritten pieces came from; all between them is as in the source."""

    text: str
    pieces: list[tuple[int, int, int, int]] = field(default_factory=list)  # start and end here, and in the source

    def _origin(self, place: int) -> tuple[int, int]:
        """Start and end in the source of what the character at ``place`` was made from."""
        k = bisect_right(self.pieces, place, key=lambda piece: piece[0]) - 1
        if k < 0:
            return place, place + 1
        _, stop, start, end = self.pieces[k]
        return (start, end) if place < stop else (end + place - stop, end + place - stop + 1)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._origin(start)[0], self._origin(end - 1)[1]


def rewrite(text: str, changes: Iterable[tuple[int, int, str]]) -> Rewritten:
    """``text`` with new text in place of some spans, given in order and without overlap."""
    parts, pieces, done, size = [], [], 0, 0
    for start, end, new in changes:
        size += start - done
        parts += text[done:start], new
        pieces.append((size, size + len(new), start, end))
        size, done = size + len(new), end
    return Rewritten("".join([*parts, text[done:]]), pieces)


def plain_letters(text: str) -> Iterator[tuple[int, int, str]]:
    table = lookalikes()
    return ((m.start(), m.end(), table[m[0]]) for m in _disguises()[0].finditer(text))


def plain_marks(text: str) -> Iterator[tuple[int, int, str]]:
    for m in MARKS.finditer(text):
        if m["address"]:
            for mark in SPELLED_MARK.finditer(text, m.start(), m.end()):
                yield mark.start(), mark.end(), "@" if mark["at"] else "."
        else:
            yield m.start(), m.end(), "@" if m["at"] else "."


def plain_digits(text: str) -> Iterator[tuple[int, int, str]]:
    """Spelled digits in a row of numbers, without the spaces and hyphens beside them."""
    for number in NUMBER.finditer(text):
        parts = list(NUMBER_PART.finditer(text, number.start(), number.end()))
        for before, part, after in zip([None, *parts], parts, [*parts[1:], None]):
            if part["word"]:
                yield part.start(), part.end(), DIGIT_OF[part["word"].lower()]
            elif part["plus"]:
                yield part.start(), part.end(), "+"
            elif part["dot"]:
                yield part.start(), part.end(), "."
            elif part[0] in " -" and (before["word"] or after["word"]):
                yield part.start(), part.end(), ""


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Start, place in KINDS and end of each identifier in its plain form, sorted."""
    out, done, sign = [], 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        host = DOMAIN.match(text, sign + 1) if start < sign else None
        if host:
            out.append((start, 0, host.end()))
        done = host.end() if host else sign + 1
        sign = text.find("@", done)
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(_byte(part) for part in m[0].split("."))]
    out += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if m.end() - m.start() >= 12 and _card(m[0])]
    out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def _byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def _card(text: str) -> bool:
    """12 to 19 digits whose last one fits the others by Luhn's rule."""
    digits = text.replace(" ", "").replace("-", "")
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def hidden_identifiers(text: str) -> list[tuple[int, int, int]]:
    """The same for identifiers in a disguise; the span holds the whole disguise."""
    steps, plain = [], text
    for transducer in (plain_letters, plain_marks, plain_digits):
        steps.append(rewrite(plain, transducer(plain)))
        plain = steps[-1].text
    out = []
    for first, kind, last in identifiers(plain) if any(step.pieces for step in steps) else ():
        start, end = first, last
        for step in reversed(steps):
            start, end = step.source_span(start, end)
        if text[start:end] != plain[first:last]:
            out.append((start, kind + len(PLAIN_KINDS), end))
    return out


def find_personal(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` and ``personal``, in place of any by that name.

    ``personal`` lists ``(kind, start, end)`` by start and then by the order of
    KINDS, in characters of the text, the end exclusive.  Spans of one kind do
    not overlap; a hidden one may enclose a plain one, such as the part of an
    address after a look-alike letter.  A missing or empty text has none.
    """
    rows = packed(docs.drop("personal")).select("_row", "text")
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]):
        for batch in text_slices(batches):
            text = batch["text"]
            plain = pc.fill_null(pc.match_substring_regex(text, ANY_FORM), False).to_pylist()
            hidden = pc.fill_null(pc.match_substring_regex(text, _disguises()[1]), False).to_pylist()
            found = []
            for k, (a, b) in enumerate(zip(plain, hidden)):
                own = text[k].as_py() if a or b else ""
                spans = sorted([*(identifiers(own) if a else ()), *(hidden_identifiers(own) if b else ())])
                found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans])
            yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(found, pa.list_(item))], ["_row", "personal"])

    kind = rows.schema["_row"].dataType.simpleString()
    fields = "array<struct<kind:string,start:bigint,end:bigint>>"
    return unpacked(rows.mapInArrow(find, f"_row {kind}, personal {fields}"), F.col("personal"))


def mask_personal(docs: DataFrame) -> DataFrame:
    """``docs`` with each identifier in ``text`` replaced by its kind in brackets, such as ``[email]``.

    Where spans touch or overlap, the first (of those with one start the longest) names them all.
    """
    found = find_personal(docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_own")))

    def mask(batches: Iterator[pa.RecordBatch]):
        for batch in text_slices(batches):
            texts = batch["text"].to_pylist()
            for k, spans in enumerate(batch["personal"].to_pylist()):
                if spans:
                    texts[k] = _masked(texts[k], spans)
            yield pa.RecordBatch.from_arrays([batch["_own"], pa.array(texts, pa.string())], ["_own", "text"])

    kind = found.schema["_own"].dataType.simpleString()
    masked = found.mapInArrow(mask, f"_own {kind}, text string")
    return masked.select(*(F.col("text") if c == "text" else F.col(f"_own.`{c}`") for c in docs.columns))


def _masked(text: str, spans: list[dict]) -> str:
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += text[done : span["start"]], f"[{span['kind'].removeprefix('hidden_')}]"
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])
