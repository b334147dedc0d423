"""Spark SQL expressions for CSV fields: splitting, quoting, null tokens and numeric parsing."""

from __future__ import annotations

import re

from riskweave.functions.scalars import sql_literal

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf)\z"
)
# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_UNCLOSED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = f'{_UNCLOSED_FIELD_PATTERN}"'
_QUOTE = sql_literal('"')
_DOUBLED_QUOTE = sql_literal('""')


def strip_byte_order_mark(line: str) -> str:
    return f"IF(startswith({line}, {sql_literal(BYTE_ORDER_MARK)}), substr({line}, 2), {line})"


def split_fields(line: str, separator: str = ",") -> str:
    """Split an RFC 4180 record into unquoted, untrimmed fields. An empty line yields an empty array."""
    escaped_sep = re.escape(separator)
    pattern = sql_literal(f"({_QUOTED_FIELD_PATTERN}|[^{escaped_sep}]*+){escaped_sep}")
    unquoted = (
        f"replace(substr(field, 2, length(field) - 2), {_DOUBLED_QUOTE}, {_QUOTE})"
    )
    return f"""CASE
        WHEN {line} = '' THEN CAST(array() AS ARRAY<STRING>)
        WHEN NOT contains({line}, {_QUOTE}) THEN split({line}, {sql_literal(escaped_sep)}, -1)
        ELSE transform(regexp_extract_all(concat({line}, {sql_literal(separator)}), {pattern}, 1),
                       field -> IF(startswith(field, {_QUOTE}), {unquoted}, field)) END"""


def has_unclosed_quote(line: str, separator: str) -> str:
    """Check whether a record's first line ends inside a quoted field. Quotes within unquoted fields are ignored."""
    escaped_sep = re.escape(separator)
    preceding_fields = (
        f'(?:(?:{_QUOTED_FIELD_PATTERN}|(?!")[^{escaped_sep}]*+){escaped_sep})*+'
    )
    return f"rlike({line}, {sql_literal(f'^{preceding_fields}{_UNCLOSED_FIELD_PATTERN}$')})"


def join_fields(fields: str, separator: str) -> str:
    """Join fields into a record, quoting only where required. This is the inverse of :func:`split_fields`."""
    needs_quotes = sql_literal(f'[{re.escape(separator)}"\r\n]')
    quoted = f"concat({_QUOTE}, replace(field, {_QUOTE}, {_DOUBLED_QUOTE}), {_QUOTE})"
    escaped_fields = f"transform({fields}, field -> IF(rlike(field, {needs_quotes}), {quoted}, field))"
    # Quote a single empty field, or it would be read back as an empty line.
    return f"IF({fields} = array(''), {_DOUBLED_QUOTE}, array_join({escaped_fields}, {sql_literal(separator)}))"


def token_to_null(field: str) -> str:
    return f"IF({field} IN ({', '.join(map(sql_literal, NULL_TOKENS))}), NULL, {field})"


def parse_field(field: str, data_type: str) -> str:
    """Cast the field to ``data_type``, returning null unless it strictly matches that type's format."""
    pattern = {"bigint": _INTEGER_PATTERN, "double": _DECIMAL_PATTERN}.get(data_type)
    parsed = f"try_cast({field} AS {data_type})"
    return (
        parsed
        if pattern is None
        else f"IF(rlike({field}, {sql_literal(pattern)}), {parsed}, NULL)"
    )


def infer_narrowest_type(field: str) -> str:
    """Return an aggregate expression for the narrowest of bigint, double and string that fits every value.

    A null rules out bigint, so that the inferred type does not hide missing values.
    """
    type_rank = f"""CASE WHEN {parse_field(field, "bigint")} IS NOT NULL THEN 0
                     WHEN {field} IS NULL OR {parse_field(field, "double")} IS NOT NULL THEN 1
                     ELSE 2 END"""
    return f"array('bigint', 'double', 'string')[coalesce(max({type_rank}), 1)]"
