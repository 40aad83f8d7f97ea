"""Finding and masking personal data in texts.

Patterns propose spans, checks confirm them (digit counts, address ranges, the Luhn sum of
card numbers, the mod-97 sum of bank accounts), and words nearby raise the score of
proposals that no check can confirm.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.blocks import slices

KINDS = ("email", "ip", "card", "phone", "iban", "secret")

#: Characters of an email address before its @.
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9][ ()0-9-]{6,18}[0-9](?![\w-])")
PHONE_WORDS = re.compile(r"(?i)\b(?:phone|mobile|cell|call|fax|tel|t[eé]l[eé]phone|telefon|tel[eé]fono|handy)\b")
#: Keys whose published form shows what they are: of cloud accounts, code hosts, chat and payment
#: services, signed web tokens, and private keys in text form.
KNOWN_SECRET = re.compile(
    r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\bgh[pousr]_[A-Za-z0-9]{36,}|\bxox[abprs]-[A-Za-z0-9-]{10,}|\bsk_(?:live|test)_[A-Za-z0-9]{16,}"
    r"|\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]+-----END [A-Z ]{0,20}PRIVATE KEY-----"
)
#: A name for something secret, and the value given to it.
NAMED_SECRET = re.compile(r"""(?i)(?:token|secret|passw(?:or)?d|pwd|(?:api|access|private|auth)[_ -]?key)["']?\s{0,3}[:=]\s{0,3}["']?([^\s"',;<>]{8,})""")
#: Characters before a span in which a context word counts.
NEAR = 40
#: Bytes of text that are masked before their rows are passed on.
SLICE = 1 << 20
#: Scores: a proposal alone, what a context word adds, a checked span, and the least to keep.
PROPOSED, CONTEXT, CHECKED, LEAST = 0.4, 0.3, 0.9, 0.6


class Span(NamedTuple):
    """A piece of personal data: its kind, first character, end (exclusive), score."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """The check sum of international bank account numbers: letters count from A = 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that long runs without one cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """The longest confirmed account that ends where a group of characters ends."""
    for found in IBAN.finditer(text):
        ends = [found.end(), *(found.start() + m.start() for m in re.finditer(" ", found[0]))]
        for end in sorted(ends, reverse=True):
            account = text[found.start() : end].replace(" ", "")
            if len(account) >= 15 and mod97(account):
                yield found.start(), end
                break


def _secrets(text: str) -> Iterator[Span]:
    """Keys of a known form, and values with letters and digits that are given to a secret name."""
    done = 0
    known = [Span("secret", *found.span(), CHECKED) for found in KNOWN_SECRET.finditer(text)]
    named = [Span("secret", *found.span(1), PROPOSED + CONTEXT) for found in NAMED_SECRET.finditer(text) if re.search("[0-9]", found[1]) and re.search("[A-Za-z]", found[1])]
    for span in sorted(known + named, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            yield span
            done = span.end


def checked_spans(text: str) -> list[Span]:
    """Spans that a check confirms: emails, IP addresses, payment cards, international phone
    numbers; per kind leftmost first and without overlap."""
    spans = [Span("email", *s, CHECKED) for s in _emails(text)]
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append(Span("ip", *found.span(), CHECKED))
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 13 and 13 <= len(digits := _digits(found[0])) <= 19 and luhn(digits):
            spans.append(Span("card", *found.span(), CHECKED))
    for found in PHONE.finditer(text):
        if 9 <= len(_digits(found[0])) <= 15:
            spans.append(Span("phone", *found.span(), CHECKED))
    return spans


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The checked spans, and all spans: also bank accounts, keys and passwords, and phone numbers
    without a country code that a context word supports. Both by kind, then start."""
    checked = checked_spans(text)
    more = [*(Span("iban", *s, CHECKED) for s in _ibans(text)), *_secrets(text)]
    if PHONE_WORDS.search(text):
        for found in LOCAL_PHONE.finditer(text):
            score = PROPOSED + CONTEXT * bool(PHONE_WORDS.search(text, max(0, found.start() - NEAR), found.start()))
            taken = any(s.start < found.end() and found.start() < s.end for s in checked)
            if score >= LEAST and not taken and 7 <= len(_digits(found[0])) <= 15:
                more.append(Span("phone", *found.span(), score))
    return checked, sorted(checked + more, key=lambda s: (KINDS.index(s.kind), s.start))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, checked, spans``: arrays of (kind, start, end, score) in code points, end
    exclusive, by kind and start. Null and empty texts have none. Repeated rows stay; other
    columns are ignored."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def find(batches):
        for batch in batches:
            found = [all_spans(text.as_py() or "") for text in batch["text"]]
            columns = [pa.array([[s._asdict() for s in spans[k]] for spans in found], pa.list_(span)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "checked", "spans"])

    spans = "array<struct<kind string, start long, end long, score double>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, checked {spans}, spans {spans}")


def mask(text: str) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans by the
    kind of the first."""
    parts, done = [], 0
    for span in sorted(all_spans(text)[1], key=lambda s: s.start):
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all rows and other columns stay as they
    are, null texts null."""
    at = docs.columns.index("text")

    def masked(batches):
        for batch in batches:
            for rows in slices(batch, at, SLICE):
                texts = [None if (t := text.as_py()) is None else mask(t) for text in rows.column(at)]
                columns = rows.columns
                columns[at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, rows.schema.names)

    return docs.mapInArrow(masked, docs.schema)
