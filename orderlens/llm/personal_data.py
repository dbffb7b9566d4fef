"""Personal data in text: e-mail addresses, IP addresses, card and phone numbers, also when disguised.

The plain patterns run on the text as it is. Disguised identifiers are found in a
normalised copy: look-alike letters and full-width characters become ASCII,
invisible characters go, spelled digits in numbers become digits, and "(at)" or "dot"
become signs. Every rewriting keeps the place it came from, so a hit in the copy maps
back to characters of the source.

Defined results: a null text is empty and has no spans; spans count code points, the
end is exclusive. Texts are handled one by one, whole, in time linear in their length.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Cyrillic and Greek letters that look like Latin ones, each above its Latin letter.
LOOKALIKES = dict(zip("авсеһіјкморѕтухԛԝАВСЕНІЈКМОРЅТУХαοριυνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "abcehijkmopstyxqwABCEHIJKMOPSTYXaopiuvABEZHIKMNOPTYX", strict=True))
INVISIBLE = "­​‌‍⁠﻿"
# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_VALUE = {w: str(i) for line in DIGIT_WORDS for i, w in enumerate(line.split())}
_SPELLED = "|".join(sorted(_VALUE, key=len, reverse=True))
_STRANGE = re.compile(f"[{''.join(LOOKALIKES)}{INVISIBLE}！-～]")
_ONE_TO_ONE = str.maketrans(LOOKALIKES | {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)})
_AT = r"\s?[(\[{<]\s?at\s?[)\]}>]\s?"
_DOT = r"(?:\s?[(\[{<]\s?(?:dot|punkt|point|punto)\s?[)\]}>]\s?|\sdot\s|(?<=[0-9])\s(?:punkt|point|punto)\s(?=[0-9]))"
_NAME = r"[A-Za-z0-9-]+"
# A number that may mix digits, spelled digits and spelled signs.
_PART = rf"(?:\+|[0-9]++|\b(?:plus|{_SPELLED})\b)"
_NUMBER_PART = re.compile(_PART, re.I)
_DOT_IN_NUMBER = r"(?:\s?[(\[{<]\s?(?:dot|punkt|point|punto)\s?[)\]}>]\s?|\s(?:dot|punkt|point|punto)\s)"
_NUMBER = re.compile(rf"(?<![0-9]){_PART}(?:(?:{_DOT_IN_NUMBER}|[\s,.()-]{{0,3}}){_PART})++", re.I)
_DOTS = re.compile(_DOT_IN_NUMBER, re.I)
_TOKENS = re.compile(r"\w+|\+")
_SIGNS = frozenset("+ plus dot punkt point punto".split())
_DIGIT_WORD = re.compile(rf"\b(?:{_SPELLED})\b", re.I)
# The last part of a domain, unlike the first word of a sentence ("at home.Then") or the ending of a file name.
_ENDING = (r"(?!(?:txt|pdf|html?|xml|json|csv|ya?ml|docx?|xlsx?|jpe?g|png|gif|exe|log|cfg|conf|ini|java|cpp|css|js)\b)"
           r"(?-i:[a-z]{2,}|[A-Z]{2,}|xn--[a-z0-9-]+)\b")
# A bare "at" is common in prose. It counts only before a spelled dot or a domain that is not a web address.
_SPELLED_AT = re.compile(
    rf"(?<=[A-Za-z0-9_+-])(?:{_AT}(?={_NAME}(?:{_DOT}|\.){_NAME})"
    rf"|\sat\s(?!www\.)(?={_NAME}(?:{_DOT}{_NAME}|(?:\.{_NAME})*\.{_ENDING})))", re.I)
_SPELLED_DOT = re.compile(rf"(?<=[A-Za-z0-9_%+-]){_DOT}(?=[A-Za-z0-9_%+-])", re.I)
# A text without any of these holds no spelled sign, so the patterns need not run.
_AT_HINT = re.compile(r"at\s?[)\]}>]|at\s[a-z0-9-]+(?:\.|\s?[(\[{<]|\sdot\s)")
_DOT_HINT = re.compile(r"(?:dot|punkt|point|punto)(?:\s|[)\]}>])")


def luhn(digits: str) -> bool:
    """Whether a string of digits passes the Luhn check."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """The spans of the plain patterns, sorted by start and then by kind."""
    found: list[Span] = []
    if "@" in text:
        end = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                end = m.end()
                found.append((start, 0, end))
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_byte(p) for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


class _Rewriter:
    """A text that is being rewritten, with the source place of every piece."""

    def __init__(self, text: str):
        self.source, self.text, self.edits = text, text, 0
        self.starts, self.sources, self.whole = [0], [0], [False]

    def back(self, at: int, end: bool) -> int:
        """The source place of a place in the text; inside a rewritten piece, the near edge of the piece."""
        i = bisect_right(self.starts, at - end) - 1
        if self.whole[i]:
            return self.sources[i + 1] if end else self.sources[i]
        return self.sources[i] + at - self.starts[i]

    def apply(self, changes: list[tuple[int, int, str]]) -> None:
        """Replace the (start, end, new text) pieces, which are sorted and do not overlap."""
        if not changes:
            return
        out, starts, sources, whole, at, length = [], [], [], [], 0, 0
        for start, end, new in [*changes, (len(self.text), len(self.text), "")]:
            if start > at:  # what stays keeps its earlier pieces
                i = bisect_right(self.starts, at) - 1
                while i < len(self.starts) and self.starts[i] < start:
                    lo = max(at, self.starts[i])
                    starts.append(length + lo - at)
                    sources.append(self.sources[i] if self.whole[i] else self.sources[i] + lo - self.starts[i])
                    whole.append(self.whole[i])
                    i += 1
                out.append(self.text[at:start])
                length += start - at
            if new or end > start:
                starts.append(length)
                sources.append(self.back(start, False))
                whole.append(True)
                out.append(new)
                length += len(new)
            at = end
        starts.append(length)
        sources.append(self.back(len(self.text), True) if self.text else 0)
        whole.append(False)
        self.text, self.starts, self.sources, self.whole = "".join(out), starts, sources, whole
        self.edits += 1


def _has_spelled_number(low: str) -> bool:
    """Whether four digits, at least one of them spelled, follow each other in a lower-cased text."""
    tokens = _TOKENS.findall(low)
    if _VALUE.keys().isdisjoint(tokens):
        return False
    for i in [i for i, w in enumerate(tokens) if w in _VALUE]:
        digits = 1
        for step, stop in ((-1, -1), (1, len(tokens))):
            for j in range(i + step, stop, step):
                w = tokens[j]
                if w in _VALUE:
                    digits += 1
                elif "0" <= w[0] <= "9" or "0" <= w[-1] <= "9":
                    digits += len(w)
                elif w not in _SIGNS:
                    break
                if digits >= 4:
                    return True
    return False


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """The changes that write numbers with spelled digits in digits; the patterns decide what the numbers are."""
    changes = []
    for number in _NUMBER.finditer(text):
        if not _DIGIT_WORD.search(number[0]):
            continue
        parts = [(m.start(), m.end(), "+" if m[0].lower() == "plus" else _VALUE.get(m[0].lower(), m[0]), m[0][0].isalpha())
                 for m in _NUMBER_PART.finditer(text, number.start(), number.end())]
        if sum(len(new) for _, _, new, _ in parts if new != "+") < 4:  # the shortest identifier has four digits
            continue
        before, last, was_word = None, "", False
        for start, end, new, word in parts:
            if before is not None and (word or was_word) and new != "+":
                gap = text[before:start]
                if last == "+" or word and was_word and not _DOTS.fullmatch(gap):
                    changes.append((before, start, ""))
                elif len(gap) > 1 and not _DOTS.fullmatch(gap) or gap in (",", "\n", "\t"):
                    changes.append((before, start, " "))
            if word:
                changes.append((start, end, new))
            before, last, was_word = end, new, word
    return changes


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans that only the normalised text shows: new ones, and those that reach further than a plain span of their kind."""
    work = _Rewriter(text)
    found: list[Span] = []
    if not text.isascii() and _STRANGE.search(text):
        work.text = text.translate(_ONE_TO_ONE)
        work.apply([(m.start(), m.end(), "") for m in re.finditer(f"[{INVISIBLE}]+", work.text)])
        found = _added(work, plain, found)
    edits, low = work.edits, work.text.lower()
    if _has_spelled_number(low):
        work.apply(_spelled_digits(work.text))
    if "at" in low and _AT_HINT.search(low):
        work.apply([(m.start(), m.end(), "@") for m in _SPELLED_AT.finditer(work.text)])
    if _DOT_HINT.search(low):
        work.apply([(m.start(), m.end(), ".") for m in _SPELLED_DOT.finditer(work.text)])
    return _added(work, plain, found) if work.edits > edits else found


class _Places:
    """Spans of one kind that don't overlap, for finding those that touch a place."""

    def __init__(self, spans: list[Span]):
        self.spans = sorted(spans)
        self.starts, self.ends = [s for s, _, _ in self.spans], [e for _, _, e in self.spans]

    def touching(self, lo: int, hi: int) -> list[Span]:
        return self.spans[bisect_right(self.ends, lo):bisect_left(self.starts, hi)]


def _added(work: _Rewriter, plain: list[Span], found: list[Span]) -> list[Span]:
    """``found`` with the spans of the rewritten text that are new or hold all known spans of their kind that they touch."""
    known, replaced, new = set(plain) | set(found), set(), []
    places = [[_Places([span for span in spans if span[1] == kind]) for spans in (plain, found)] for kind in range(len(KINDS))]
    latest: list[list[Span]] = [[] for _ in KINDS]
    for start, kind, end in plain_spans(work.text):
        lo, hi = work.back(start, False), work.back(end, True)
        if (lo, kind, hi) in known:
            continue
        before = [span for span in latest[kind] if span[0] < hi and lo < span[2]]
        of_plain, of_found = (p.touching(lo, hi) for p in places[kind])
        touched = [*of_plain, *(span for span in of_found if span not in replaced), *before]
        # One spelled digit beside a whole phone number is a word of the sentence ("+1 212 555 0199 one day").
        if kind == 3 and touched and _DIGIT_WORD.fullmatch((work.source[lo:touched[0][0]] + work.source[touched[-1][2]:hi]).strip(" ,.()-")):
            continue
        if all(lo <= s and e <= hi for s, _, e in touched):
            replaced.update(touched)
            latest[kind] = [(lo, kind, hi)]
            new += latest[kind]
    return [span for span in (*found, *new) if span not in replaced]


def as_text(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, joined by commas."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the personal data in its text.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the spans of the plain patterns,
    ``base_sha256`` is the SHA-256 of their list, ``spans`` lists all spans and
    ``n_disguised`` counts those that only the normalised text shows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                plain = plain_spans(text)
                more = disguised_spans(text, plain)
                counts = [sum(k == kind for _, k, _ in plain) for kind in range(len(KINDS))] if plain else [0] * len(KINDS)
                rows.append((*counts, hashlib.sha256(as_text(plain).encode()).hexdigest(),
                             as_text(sorted(plain + more)), len(more)))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)

    names = [id_col, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_disguised"]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
             "n_disguised long")


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in square brackets; null stays null."""
    if not text:
        return text
    plain = plain_spans(text)
    out, at = [], 0
    for start, kind, end in sorted(plain + disguised_spans(text, plain)):
        if end > at:
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind].upper()}]"]
            at = end
    return "".join([*out, text[at:]]) if out else text


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in its text column replaced by placeholders; the other columns stay."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redact(t.as_py()) for t in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(run, docs.schema)
