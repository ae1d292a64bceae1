"""Personal data in text: patterns propose, checks confirm, nearby words decide.

A pattern proposes a span: an e-mail or network address, a card, phone or
account number.  Checks that belong to the kind confirm it: the Luhn digit of a
card, the remainder by 97 of an international account number (IBAN), the range
of an address part, the digits of a phone number.  Confirmed spans are certain.
A number that only looks like one counts when words near it raise its score,
such as ``phone`` before a local number, and none lowers it, such as ``order``.

Patterns start at a rare character or at the start of a run of digits, so the
time for a text grows with its length, however it is made.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusframe.llm.common import map_arrow, read_table

KINDS = ("email", "ip", "card", "phone", "iban")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.(-])(?:\+[0-9]{1,3}[\x20-]?)?(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{3,4}(?:[\x20.-]?[0-9]{2,4}){1,2}(?![0-9.-]?[0-9])")

#: Words near a number that make it likelier, or less likely, to be a phone number.
PHONE_WORDS = re.compile(r"\b(?:phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|appelez|teléfono|llame|móvil)\b", re.I)
OTHER_WORDS = re.compile(r"\b(?:order|invoice|item|version|date|page|isbn|serial|bestellung|rechnung|commande|facture|pedido|factura)\b", re.I)
#: Characters on either side in which such words count, and the scores.
NEARBY = 40
FOUND, RAISED, LOWERED, ENOUGH = 0.4, 0.3, -0.3, 0.6

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    free = 0
    for match in _DOMAIN.finditer(text):
        start = at = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            yield "email", start, match.end()
            free = match.end()


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def certain_spans(text: str) -> list[Span]:
    """Spans whose own checks confirm them, by kind and then by start."""
    spans = list(_emails(text)) if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13 and 13 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _accounts(text: str) -> Iterator[Span]:
    """Account numbers with a valid checksum; capital words after one don't belong to it."""
    at = 0
    while match := _IBAN.search(text, at):
        start, at, written = match.start(), match.start() + 1, match[0]
        while len(account := written.replace(" ", "")) >= 15:
            if len(account) <= 34 and passes_mod97(account):
                at = start + len(written)
                yield "iban", start, at
                break
            written = written.rpartition(" ")[0]


def further_spans(text: str, known: list[Span]) -> list[Span]:
    """Account numbers, and local phone numbers that the words near them support."""
    taken = sorted((start, end) for _, start, end in known)
    found: list[Span] = []
    found += _accounts(text)
    taken = sorted([*taken, *((start, end) for _, start, end in found)])
    at = 0
    for match in _LOCAL_PHONE.finditer(text):
        start, end = match.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if (at < len(taken) and taken[at][0] < end) or not 7 <= len(_digits(match[0])) <= 12:
            continue
        around = text[max(0, start - NEARBY) : start] + " | " + text[end : end + NEARBY]
        score = FOUND + (RAISED if PHONE_WORDS.search(around) else 0) + (LOWERED if OTHER_WORDS.search(around) else 0)
        score += RAISED if match[0][0] in "(+" else 0  # an area code in brackets, or a country code
        if score >= ENOUGH:
            found.append(("phone", start, end))
    return found


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The certain spans, and those with the further ones, each by kind and start."""
    certain = certain_spans(text)
    order = lambda span: (KINDS.index(span[0]), span[1])
    return certain, sorted(certain + further_spans(text, certain), key=order)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; spans that overlap become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))
    for batch in batches:
        rows, texts = [], []
        for text in batch.column(1).to_pylist():
            certain, spans = all_spans(text or "")
            sure = set(certain)
            rows.append([{"kind": k, "start": a, "end": b, "certain": (k, a, b) in sure} for k, a, b in spans])
            texts.append(masked(text, spans) if spans else text)
        yield pa.record_batch([batch.column(0), pa.array(rows, kind), pa.array(texts, pa.string())], ["row", "spans", "masked"])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` in ``row``, with ``spans`` and ``masked``.

    ``spans`` lists ``(kind, start, end, certain)`` in code points, end exclusive,
    by kind as in ``KINDS`` and then by start; ``masked`` is the text with each
    span replaced by its kind.  A null text has no spans and stays null.  Rows
    are judged one by one, so repeated rows give repeated results.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("certain", "boolean")
    return map_arrow(rows, _spans, rows.select("row").schema.add("spans", T.ArrayType(span)).add("masked", "string"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what is certain, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = F.filter("spans", lambda s: s["certain"])
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("certain", certain).select(
        F.col("row.doc_id").alias("doc_id"),
        *map(count, KINDS[:4]),
        F.sha2(joined("certain").cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
