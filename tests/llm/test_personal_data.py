"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm import personal_data, queries
from riskweave.llm.personal_data import find_pii_spans, redact_pii, with_pii_spans
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    preserves_extra_columns,
    add_stale_columns,
)
from tests.support import read_table

TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+",
    "1",
    "255",
    "256",
    "4111111111111111",
    "555123456",
    "(",
    ")",
    "é",
]
OBFUSCATIONS = [
    " at ",
    " dot ",
    "[at]",
    "(DOT)",
    "one",
    "Five",
    "\N{ZERO WIDTH SPACE}",
    "５",
    "．",
    "&period;",
    " . ",
]
OBFUSCATIONS += ["%40", "%2E", " double nine ", " sixty ", " two hundred "]


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def find_reference_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo at example dot org"),
        ("email", "jo dot ann [at] mail (dot) example {DOT} org"),
        ("email", "jo.ann7 at example.org"),
        ("email", "jo_at_example.org"),
        ("email", "jo @ example . org"),
        ("email", "jo&#64;example.org"),
        ("email", "jo%2Bnews%40example%2eorg"),
        ("email", "j\N{CYRILLIC SMALL LETTER O}＠ex\N{ZERO WIDTH SPACE}ample．org"),
        ("ip", "one nine two dot zero dot two dot one"),
        (
            "ip",
            "one hundred and ninety-eight dot fifty one dot one hundred dot seventeen",
        ),
        ("ip", "two oh three dot zero dot one thirteen dot sixty"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "４１１１ １１１１ 𝟏𝟏𝟏𝟏 ١١١١"),
        ("card", "4l11 1111 111I 1111"),
        ("card", "four one one one 1111 1111 One-One-One-One"),
        ("phone", "plus one five five five five five five oh one two three"),
        (
            "phone",
            "plus forty-four double seven double oh nine triple zero twenty three",
        ),
        ("phone", "+1 555 dash 555 dash 0123"),
    ],
)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguised):
    text = f"𝒳 ﬁrst one, two (at) ½: {disguised}, thanks ﬁ"
    assert [
        (s.kind, text[s.start : s.end]) for s in find_pii_spans(text) if s.disguised
    ] == [(kind, disguised)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org now",
        "Meet at five on the dot today",
        "one two three. Four",
        "version 1.2.3 at 4.5",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_pii_spans(text) == []


@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS + OBFUSCATIONS), max_size=16).map("".join)
)
@settings(max_examples=1500, deadline=None)
def test_plain_spans_match_reference_and_batch_prefilter_drops_no_spans(text):
    assert [
        span[:3] for span in find_pii_spans(text) if not span.disguised
    ] == find_reference_spans(text)
    assert personal_data._find_spans_batch(pa.array([text])) == [find_pii_spans(text)]


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "one ", " at ", "a.", "+1 (", "l"])
def test_finds_pii_after_long_repetitive_prefix(piece):
    text = piece * 100_000 + "; jo@example.org"
    assert find_pii_spans(text) == [("email", len(text) - 14, len(text), False)]


def test_redacts_pii_and_handles_edge_case_rows(spark):
    rows = [
        (1, "𝒳 +1 192.0.2.100.55 or jo at example dot org!"),
        *make_edge_case_rows(),
    ]
    docs_df = add_stale_columns(make_corpus(spark, rows), "spans")
    actual = with_pii_spans(docs_df).withColumn("masked", redact_pii("text")).collect()
    assert [len(row.spans) for row in actual] == [3] + [0] * len(
        make_edge_case_rows()
    ) and preserves_extra_columns(actual)
    assert [row.masked for row in actual] == [
        "𝒳 [PHONE] or [EMAIL]!",
        *(row[1] or "" for row in make_edge_case_rows()),
    ]
    assert with_pii_spans(make_corpus(spark, [])).collect() == []


def test_report_lists_hashes_and_counts_plain_spans(spark, small_dir):
    texts = read_table(small_dir, "documents").set_index("doc_id").text
    for row in queries.personal_data_report(spark, small_dir).collect():
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized_spans,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
