"""Sanitise feature names for model export and Spark's case-insensitive column resolution."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

# Characters that model files do not accept in a feature name.
UNSAFE_CHARACTERS = "[^A-Za-z0-9_]+"


def clean_name(name: str) -> str:
    """Strip everything but ASCII letters, digits and underscores."""
    return re.sub(UNSAFE_CHARACTERS, "", name)


def find_name_collisions(names: Iterable[str]) -> dict[str, list[str]]:
    """Return the names that collide after cleaning and lower-casing, grouped by their normalised name."""
    by_cleaned = defaultdict(list)
    for name in names:
        by_cleaned[clean_name(name).lower()].append(name)
    return {cleaned: group for cleaned, group in by_cleaned.items() if len(group) > 1}


def make_unique_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Make names unique, ignoring case and avoiding ``reserved``, by appending ``__2``, ``__3``... on collision."""
    used = {name.upper().casefold() for name in reserved}
    unique_names = []
    for name in names:
        # Spark substitutes ${...} in SQL text, even inside a quoted identifier.
        base_name = candidate = name.replace("${", "$_{")
        suffix = 1
        while candidate.upper().casefold() in used:
            suffix += 1
            candidate = f"{base_name}__{suffix}"
        used.add(candidate.upper().casefold())
        unique_names.append(candidate)
    return unique_names
