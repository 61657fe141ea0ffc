"""Personal data in documents, written openly or in disguise.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in the text as it
stands. Disguised ones are found by a chain of transducers, each of which rewrites the text and
remembers where every part came from: characters that look like Latin letters, digits or signs,
digits spelled as words, and "at" and "dot" written out. The same patterns then run over the
rewritten text, and what they find there is mapped back to the characters of the original.

Results: a missing or empty text has no spans; open spans always stay, and a disguised one
counts only if it overlaps none of them; repeated rows are scanned like any other row; other
columns are ignored. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.llm.tables import slices, whole_text

KINDS = ("email", "ip", "card", "phone")

#: ``disguised`` tells the spans that only the rewritten text shows.
SCHEMA = "doc_id long, spans array<struct<kind:string,start:long,end:long,disguised:boolean>>"

Span = tuple[int, int]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")  # takes every run of digits whole, so that none is tried twice
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = {ord(c): None for c in " ().+-"}


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from their sign outwards: the time does not depend on how long a run of
    letters without a sign is."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if m[1] and all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
            yield m.span()


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37 and 13 <= len(digits := m[0].translate(_NO_DIGITS)) <= 19 and luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 9 <= len(m[0].translate(_NO_DIGITS)) <= 15:
            yield m.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(KINDS, (_emails, _ips, _cards, _phones), strict=True))


# ---------------------------------------------------------------- transducers

# Cyrillic and Greek letters that look like Latin ones, and the letters that they look like.
LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝкмтвнАВЕКМНОРСТУХІЈЅαενικορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijshdqwkmtbhABEKMHOPCTYXIJSaevikoptuxABEZHIKMNOPTYX", strict=True))

# Digits as words, 0 to 9, in English, German, French and Spanish; some have two forms.
SPELLED_DIGITS = {word: str(i % 10) for i, word in enumerate((
    "zero one two three four five six seven eight nine "
    "null eins zwei drei vier fünf sechs sieben acht neun "
    "zéro un deux trois quatre cinq six sept huit neuf "
    "cero uno dos tres cuatro cinco seis siete ocho nueve "
    "oh une zwo").split())} | {"zwo": "2"}

_INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]+")
_DOT_WORDS = ("dot", "punkt", "point", "punto")
_DOT_WORD = f"(?:{'|'.join(_DOT_WORDS)})"
_DIGIT_WORD = f"(?:{'|'.join(sorted(SPELLED_DIGITS, key=len, reverse=True))})"
# Three or more digit words in a row, with dots at most between them; fewer are ordinary prose.
_SPELLED_NUMBER = re.compile(rf"\b(?:plus[ -]+)?{_DIGIT_WORD}(?:[ -]+(?:{_DOT_WORD} +)?{_DIGIT_WORD}){{2,}}\b", re.IGNORECASE)
_ANY_DIGIT_WORD = re.compile(rf"\b(plus|{_DIGIT_WORD})\b(?:[ -]+(?={_DIGIT_WORD}\b))?", re.IGNORECASE)
_NUMBER_WORDS = frozenset(SPELLED_DIGITS) | set(_DOT_WORDS)

_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_SOME_DOT = rf"(?:{_OPEN}(?:{_DOT_WORD}|\.){_CLOSE}|\s{{1,3}}{_DOT_WORD}\s{{1,3}})"
# A bare "at" is a sign only in front of a domain whose dot is written out as well.
_SIGN = re.compile(rf"(?P<at>{_OPEN}(?:at|ät|arroba|@){_CLOSE}|&#0*64;|&commat;|(?<=\w)\s{{1,3}}(?:at|arroba)\s{{1,3}}"
                   rf"(?=[a-z0-9-]{{1,63}}{_SOME_DOT}(?!{_DOT_WORD})[a-z]{{2}}))|&#0*46;|&period;|(?<=\w){_SOME_DOT}(?=\w)", re.IGNORECASE)
_SIGN_HINTS = (*_DOT_WORDS, "&#", "&commat", "&period")
_BRACKETED = re.compile(rf"[\[({{<]\s{{0,3}}(?:[Aa][Tt]|ät|@|arroba|\.)\s{{0,3}}[\])}}>]")


@cache
def plain_characters() -> dict[int, str]:
    """For each character with an ASCII look-alike, that character: the look-alikes above, all
    decimal digits, and compatibility forms such as full-width letters."""
    table = {ord(c): plain for c, plain in LOOKALIKES.items()}
    for code in range(0x80, 0x20000):
        char = chr(code)
        plain = unicodedata.normalize("NFKC", char)
        digit = unicodedata.decimal(char, None)
        if digit is not None:
            table[code] = str(digit)
        elif len(plain) == 1 and "!" <= plain <= "~":
            table[code] = plain
    return table


@cache
def _odd_characters() -> frozenset[str]:
    return frozenset(map(chr, plain_characters()))


class Rewritten:
    """A text with some of its parts replaced, and the way back to the original."""

    def __init__(self, text: str, edits: Iterable[tuple[int, int, str]]):
        pieces, self.starts, self.sources, self.ends, size, done = [], [], [], [], 0, 0
        for start, end, new in [*edits, (len(text), len(text), "")]:
            for piece, source, source_end in ((text[done:start], done, None), (new, start, end)):
                if piece:
                    self.starts.append(size)
                    self.sources.append(source)
                    self.ends.append(source_end)  # None: copied character by character
                    pieces.append(piece)
                    size += len(piece)
            done = end
        self.text = "".join(pieces)

    def source(self, start: int, end: int) -> Span:
        """The characters of the original that a span of the new text comes from."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        begin = self.sources[first] + (start - self.starts[first] if self.ends[first] is None else 0)
        stop = self.ends[last]
        return begin, self.sources[last] + end - self.starts[last] if stop is None else stop


def _visible(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), "") for m in _INVISIBLE.finditer(text)] if not text.isascii() else []


def _digits(text: str) -> list[tuple[int, int, str]]:
    listed = bytes(map(_NUMBER_WORDS.__contains__, text.lower().replace("-", " ").split()))
    if b"\1\1" not in listed:  # spares most texts the slower search
        return []
    return [(*word.span(), "+" if word[1].lower() == "plus" else SPELLED_DIGITS[word[1].lower()])
            for number in _SPELLED_NUMBER.finditer(text) for word in _ANY_DIGIT_WORD.finditer(text, *number.span())]


def _signs(text: str) -> list[tuple[int, int, str]]:
    lower = text.lower()
    if not (any(hint in lower for hint in _SIGN_HINTS) or _BRACKETED.search(text)):
        return []
    return [(*m.span(), "@" if m["at"] else ".") for m in _SIGN.finditer(text)]


def disguised_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifiers that show only once the text is rewritten, in characters of ``text``."""
    plain = text
    if not text.isascii() and not _odd_characters().isdisjoint(text):
        plain = text.translate(plain_characters())  # one character for one: positions stay
    steps = []
    for transducer in (_visible, _digits, _signs):
        if edits := transducer(plain):
            steps.append(Rewritten(plain, edits))
            plain = steps[-1].text
    if plain == text:
        return
    for kind, find in FINDERS.items():
        for start, end in find(plain):
            found = plain[start:end]
            for step in reversed(steps):
                start, end = step.source(start, end)
            if text[start:end] != found:
                yield kind, start, end


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans of a text by kind, then start."""
    spans = [(kind, *span, False) for kind, find in FINDERS.items() for span in find(text)]
    taken = sorted((start, end) for _, start, end, _ in spans)
    starts, reach = [start for start, _ in taken], [0]
    for _, end in taken:
        reach.append(max(reach[-1], end))
    for kind, start, end in disguised_spans(text):
        if reach[bisect_right(starts, end - 1)] <= start:
            spans.append((kind, start, end, True))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def scan_documents(docs: DataFrame) -> DataFrame:
    """The personal data in every whole document; columns as in :data:`SCHEMA`."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))
    names = [field.name for field in spans.value_type]

    def scan(batches):
        for batch in slices(batches):
            found = [[dict(zip(names, s, strict=True)) for s in find_spans(text)] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=["doc_id", "spans"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(scan, SCHEMA)
