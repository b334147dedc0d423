"""Scalar functions as Spark SQL expression strings, for ``selectExpr`` and ``expr``.

Feature tables have hundreds of columns. Building their expressions as strings costs one JVM
call per column, whereas the ``Column`` API costs a dozen calls per operator.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

INFINITY = "double('inf')"

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ .,:;/&()|#+-]*")


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that it may contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | float | bool | None) -> str:
    """Format an SQL literal. Strings with special characters are hex-encoded so parser settings cannot alter them."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, int):
        return f"({value}L)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_literal(
    values: Iterable[str | float | bool | None], element_type: str
) -> str:
    """Format an SQL array literal, with a cast so that it is typed even when empty."""
    return (
        f"CAST(array({', '.join(map(sql_literal, values))}) AS ARRAY<{element_type}>)"
    )


def nan_to_null(x: str) -> str:
    """Cast ``x`` to double and replace NaN with null. Infinities are preserved."""
    return f"nanvl(double({x}), double(NULL))"


def non_finite_to_null(x: str) -> str:
    """Cast ``x`` to double and replace NaN and both infinities with null."""
    return f"IF(abs(double({x})) < {INFINITY}, double({x}), double(NULL))"


def sentinel_to_null(x: str, sentinel: float) -> str:
    """Replace a "not applicable" sentinel value in ``x`` with null."""
    return f"IF({x} = {sql_literal(sentinel)}, NULL, {x})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning infinity with the numerator's sign for nonzero over zero, and null for undefined results."""
    return nan_to_null(
        f"IF({denominator} = 0, {numerator} * {INFINITY}, try_divide({numerator}, {denominator}))"
    )


def positive_part(x: str) -> str:
    """Return ``x`` if it is positive and 0 otherwise, including for null and NaN."""
    return f"greatest({nan_to_null(x)}, 0D)"


def predicted_class(probability: str, threshold: float | None) -> str:
    """Return 1 if the probability is at or above the threshold, else 0."""
    return f"int({probability} >= {sql_literal(threshold)})"


def seeded_hash(seed: int, *keys: str) -> str:
    """Return a uniform 64-bit hash of the seed and the row's keys, independent of row order and partitioning."""
    return f"xxhash64({sql_literal(seed)}, {', '.join(keys)})"


def seeded_uniform(seed: int, salt: str, *keys: str) -> str:
    """Map :func:`seeded_hash` to a uniform double in [0, 1). Different salts give independent values."""
    return f"(shiftrightunsigned({seeded_hash(seed, sql_literal(salt), *keys)}, 11) / {sql_literal(2.0**53)})"
