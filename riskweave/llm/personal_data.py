"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.columns import null_to_empty
from riskweave.llm.disguises import (
    NUMBER_WORDS,
    UNUSUAL_CHARACTER_PATTERN,
    DeobfuscatedText,
)

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)

# Every PII match contains a digit or an interior dot, so texts with neither, plain or obfuscated, can be skipped.
_PII_PREFILTER_PATTERN = rf"[0-9]|\.\S| \. |{UNUSUAL_CHARACTER_PATTERN}|(?i:dot|&period;|\b(?:oh|{'|'.join(NUMBER_WORDS)})\b)"


class Span(NamedTuple):
    """Code point offsets of a PII match, end exclusive. ``disguised`` marks matches found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_valid_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# The first two patterns also consume prefixes that fail to complete a match, which keeps the scan linear on any input.
_DETECTORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: bool(match[1]),
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_valid_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
PII_TYPES = tuple(_DETECTORS)


def _iter_pii_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, match) for match in pattern.finditer(text) if is_valid(match)
            )


def find_pii_spans(text: str) -> list[Span]:
    """Return the plain and obfuscated PII spans in ``text``, sorted by kind and then by offset."""
    obfuscated_by_span = {
        (kind, *match.span()): False for kind, match in _iter_pii_matches(text)
    }
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, match in _iter_pii_matches(deobfuscated.text):
            if kind != "email" or match[0].rpartition(".")[2].isalpha():
                obfuscated_by_span.setdefault(
                    (kind, *deobfuscated.source_span(*match.span())), True
                )
    spans = (
        Span(*span_key, is_obfuscated)
        for span_key, is_obfuscated in obfuscated_by_span.items()
    )
    return sorted(
        spans, key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end)
    )


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the kind of the first."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN).to_pylist()
    return [
        find_pii_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def with_pii_spans(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with an array of :class:`Span` structs for each text, without a shuffle.

    Rows are processed independently, so duplicates and null IDs need no special handling. Null and empty texts have
    no spans.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_find_spans_batch(texts), _ARROW_SPANS_TYPE)

    return docs.withColumn(
        "spans", F.arrow_udf(detect_spans, _SPANS_TYPE)(null_to_empty("text"))
    )


def redact_pii(text: Column | str) -> Column:
    """Mask all PII in ``text``, leaving other characters unchanged. Null yields an empty string."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_spans, texts.to_pylist(), _find_spans_batch(texts)), texts.type
        )

    return F.arrow_udf(redact_batch, "string")(null_to_empty(text))
