"""Personal data in texts, disguised or not."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.spans import Span, base_spans, count_kind, found_spans, written
from shoplens.llm.top_level_domains import TOP_LEVEL_DOMAINS
from shoplens.sources.tables import table_path

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅοΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhABEKMHOPCTXIJSoABEZHIKMNOPTYX", strict=True))
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
NUMBER = r"(?:" + "|".join(DIGITS) + r"|[0-9]++)\b"
MARKS = r"[\s,.()\[\]{}<>-]++"
#: Numbers in a row, as words or numerals; parts may be in brackets or set off by marks or "dot".
SPELLED = rf"(?ai)(?:\bplus[\s-]++)?\b{NUMBER}(?:{MARKS}(?:dot\b{MARKS})?{NUMBER})+"
ROUND = str.maketrans("[{<]}>", "((()))")
#: White space is only looked at from where it begins: a long run of it takes no longer than its length.
SPACE = r"(?<!\s)\s++"
BRACKETED = rf"(?:{SPACE})?[\[({{{{<]\s*+{{}}\s*+[\])}}}}>]\s*+"
DOT = BRACKETED.format("dot") + rf"|{SPACE}dot\s++"
#: "at" alone is an @ only before a name that ends in a top-level domain.
AT = rf"(?i){BRACKETED.format('at')}|{SPACE}at\s++(?=((?:[a-z0-9-]+(?:{DOT}))+[a-z0-9-]+))"


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Email addresses, IP addresses, card numbers that pass the Luhn test, and international phone numbers."""
    found, end = [], 0
    if "@" in text:
        for m in re.finditer(DOMAIN, text):
            local = text[end : m.start()]
            if length := len(local) - len(local.rstrip(LOCAL_PART)):
                found.append(("email", m.start() - length, m.end()))
                end = m.end()
    found += [("ip", *span) for span in _addresses(text)]
    for m in re.finditer(CARD, text):
        if m.end() - m.start() >= 12:
            digits = [int(d) for d in m[0] if d not in " -"]
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in re.finditer(PHONE, text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _addresses(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(ADDRESS, text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]


def _luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else (2 * d - 1) % 9 + 1 if d else 0 for i, d in enumerate(reversed(digits))) % 10 == 0


class Normalised:
    """A text being rewritten, with the stretch of the source that each of its characters stands for."""

    def __init__(self, text: str):
        self.text = text
        self.start = np.arange(len(text))
        self.end = self.start + 1

    def rewrite(self, pattern: str, new) -> None:
        """Replace every match; ``new`` gives its text."""
        self.replace((*m.span(), new(m)) for m in re.finditer(pattern, self.text))

    def replace(self, pieces: Iterable[tuple[int, int, str]]) -> None:
        """Replace each piece (start, end, new text).  Each new character stands for the whole piece."""
        texts, starts, ends, done = [], [], [], 0
        for a, b, written in pieces:
            if a == b:
                continue
            texts += [self.text[done:a], written]
            starts += [self.start[done:a], np.full(len(written), self.start[a])]
            ends += [self.end[done:a], np.full(len(written), self.end[b - 1])]
            done = b
        if done:
            self.text = "".join([*texts, self.text[done:]])
            self.start = np.concatenate([*starts, self.start[done:]])
            self.end = np.concatenate([*ends, self.end[done:]])


def _plain_letter(letter: str) -> str:
    """The ASCII character that ``letter`` looks like, nothing for an invisible one, else itself."""
    if letter in INVISIBLE:
        return ""
    if unicodedata.category(letter) == "Pd":
        return "-"
    plain = unicodedata.normalize("NFKC", letter)
    return LOOKALIKES.get(letter, plain if len(plain) == 1 and plain.isascii() else letter)


def _numerals(text: str) -> Iterator[tuple[int, int, str]]:
    """Pieces that turn numbers written as words into numerals, where four digits or more stand in a row.

    Single digits are joined, longer numerals stay apart.  Marks between them are
    dropped, unless the row holds an IP address when they are kept.
    """
    for run in re.finditer(SPELLED, text):
        numbers = [(run.start() + m.start(), run.start() + m.end(), DIGITS.get(m[0].lower(), m[0])) for m in re.finditer(rf"(?ai)\b{NUMBER}", run[0])]
        if all(text[a:b] == new for a, b, new in numbers) or sum(len(new) for _, _, new in numbers) < 4:
            continue
        for kept in (True, False):
            pieces = [(run.start(), numbers[0][0], "+"), numbers[0]]
            for (a, b, left), (c, d, right) in zip(numbers, numbers[1:]):
                marks, numerals = text[b:c], text[a:b] == left and text[c:d] == right
                if "dot" in marks.lower():
                    marks = "."
                elif kept and not numerals and re.search(r"[.,\n]", marks):
                    marks = "." if marks in (".", " . ") else ", "
                elif not numerals or marks.isspace():
                    brackets = re.sub(r"[^()]", "", marks.translate(ROUND))
                    marks = brackets or " " * (len(left + right) > 2)
                pieces += [(b, c, marks), (c, d, right)]
            row = "".join(new for _, _, new in pieces)
            if any("." not in (row[a - 1 : a], row[b : b + 1]) for a, b in _addresses(row)):
                break
        yield from pieces


def _at_signs(text: str) -> Iterator[tuple[int, int, str]]:
    for m in re.finditer(AT, text):
        labels = re.split(f"(?i:{DOT})", m[1].lower())[1:] if m[1] else []
        if not m[1] or any(label in TOP_LEVEL_DOMAINS or label.split("-")[0] in TOP_LEVEL_DOMAINS for label in labels):
            yield *m.span(), "@"


def personal_data_in(text: str) -> list[Span]:
    """All identifiers, plain ones first, then those found after undoing disguises.

    Undone are letters and digits of other scripts or widths that look like
    ASCII, invisible characters, digits written as words, and "at" and "dot" for
    @ and a full stop.  A disguised identifier is given as the stretch of the
    source that it was written in, and only where it touches no plain one.
    """
    plain = plain_identifiers(text)
    found: list[Span] = [(*span, True) for span in plain]
    changed = Normalised(text)
    if not text.isascii():
        letters = {c: p for c in set(text) if not c.isascii() and (p := _plain_letter(c)) != c}
        if letters:
            changed.rewrite("[" + "".join(map(re.escape, letters)) + "]", lambda m: letters[m[0]])
    lowered = changed.text.lower()
    if any(word in lowered for word in DIGITS):
        changed.replace(_numerals(changed.text))
    if re.search(r"\bdot\b|[\[({<]\s*at\s*[\])}>]", lowered):
        changed.replace(_at_signs(changed.text))
        changed.rewrite(f"(?i)(?<=[a-z0-9])(?:{DOT})(?=[a-z0-9])", lambda m: ".")
    if changed.text == text:
        return found
    taken = sorted((start, end) for _, start, end in plain)
    for kind, a, b in plain_identifiers(changed.text):
        start, end = int(changed.start[a]), int(changed.end[b - 1])
        if text[start:end] != changed.text[a:b] and not any(s < end and start < e for s, e in taken):
            found.append((kind, start, end, False))
    return found


def personal_data(text: str = "text") -> Column:
    """The personal data of each whole text as spans; NULL and empty texts have none."""
    return found_spans(personal_data_in, KINDS, text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", personal_data().alias("found"))
    return docs.select(
        "doc_id",
        *[count_kind("found", kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(base_spans("found")), 256).alias("base_sha256"),
        written("found").alias("spans"),
    )
