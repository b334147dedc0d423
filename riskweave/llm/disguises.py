"""Transducers that reverse common identifier obfuscations and track offsets into the original text."""

from __future__ import annotations

import html
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import regex

# English number words in ascending order, and the words that repeat a digit in a spoken number.
_ONES = "zero one two three four five six seven eight nine".split()
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_REPEAT_COUNTS = {"double": 2, "triple": 3}
NUMBER_WORDS = dict(
    zip([*_ONES, *_TEENS, *_TENS], [*range(20), *range(20, 100, 10)], strict=True)
)

# Matches any character other than ASCII and accented Latin letters.
UNUSUAL_CHARACTER_PATTERN = "[^\\x00-\\x7fÀ-ſ]"

# Maps Cyrillic letters, Greek letters and symbols to the ASCII characters they resemble.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјԁАВЕКМНОРСТУХЅІЈ" "αικνορτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "−。",
    "abekmhopctyxsijdABEKMHOPCTYXSIJ" "aikvoptuABEZHIKMNOPTYX" "-.",
)


class Edit(NamedTuple):
    """A span of a transducer's output and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer:
    """Rewrites every match of a pattern."""

    def __init__(self, pattern: str, rewrite: Callable[[str], str]):
        self.pattern = regex.compile(pattern)
        self.rewrite = rewrite

    def run(self, text: str) -> tuple[str, list[Edit]]:
        parts = []
        edits = []
        input_offset = 0
        output_offset = 0
        for match in self.pattern.finditer(text):
            replacement = self.rewrite(match[0])
            if replacement != match[0]:
                start = output_offset + match.start() - input_offset
                parts += [text[input_offset : match.start()], replacement]
                input_offset = match.end()
                output_offset = start + len(replacement)
                edits.append(Edit(start, output_offset, *match.span()))
        return "".join([*parts, text[input_offset:]]), edits


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category in ("Cf", "Mn", "Me"):
        return ""
    normalized = (
        "-"
        if category == "Pd"
        else unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS)
    )
    return normalized if normalized.isascii() else character


def _build_alternation(words: Iterable[str]) -> str:
    return rf"(?:{'|'.join(words)})\b"


# One digit group of a spoken number: "double five", "one hundred and ninety-two", "sixty eight" or "oh".
_BELOW_HUNDRED_PATTERN = rf"(?:{_build_alternation(_TENS)}(?:[ -]{_build_alternation(_ONES[1:])})?|{_build_alternation(_ONES[1:] + _TEENS)})"
_SPOKEN_GROUP_PATTERN = (
    rf"(?>{_build_alternation(_REPEAT_COUNTS)}[ -]{_build_alternation([*_ONES, 'oh'])}"
    rf"|{_build_alternation(_ONES[1:])}[ -]hundred\b(?:(?: and)?[ -]{_BELOW_HUNDRED_PATTERN})?"
    rf"|{_BELOW_HUNDRED_PATTERN}|zero\b|oh\b)"
)


def _words_to_digits(spelled: str) -> str:
    def group_to_digits(words: list[str]) -> str:
        value = 0
        for word in words:
            value = (
                100 * value if word == "hundred" else value + NUMBER_WORDS.get(word, 0)
            )
        return str(value) * _REPEAT_COUNTS.get(words[0], 1)

    groups = regex.findall(_SPOKEN_GROUP_PATTERN, spelled.lower())
    return "".join(group_to_digits(group.replace("-", " ").split()) for group in groups)


def _build_obfuscation_pattern(word: str, symbol: str) -> str:
    """Build a regex for a symbol or its name in brackets, its name between hyphens or underscores, or the symbol between spaces."""
    return rf"(?: {{0,2}}[\[({{<] ?(?:{word}|{symbol}) ?[\])}}>] {{0,2}}|-{word}-|_{word}_| {symbol} )"


_OBFUSCATED_DOT_PATTERN = (
    rf"(?:{_build_obfuscation_pattern('dot', '[.]')}| dot )(?=[a-z0-9])"
)

TRANSDUCERS = (
    Transducer(r"&(?:#[0-9]{2,6}|#[xX][0-9a-fA-F]{2,5}|commat|period);", html.unescape),
    Transducer(r"(?i)%(?:40|2[bde])", unquote),
    Transducer(UNUSUAL_CHARACTER_PATTERN, _normalize_character),
    Transducer(
        rf"(?ai)\b(?={_build_alternation([*NUMBER_WORDS, *_REPEAT_COUNTS])}){_SPOKEN_GROUP_PATTERN}(?:[ -]{_SPOKEN_GROUP_PATTERN})*",
        _words_to_digits,
    ),
    Transducer(
        r"\b[OoIl]{0,3}[0-9][0-9OoIl]*+\b",
        lambda digits: digits.translate(str.maketrans("OoIl", "0011")),
    ),
    Transducer(r"(?ai)\bplus ?(?=[0-9]{1,3}[ (-]|[0-9]{9,15}\b)", lambda _: "+"),
    Transducer(r"(?ai)(?<=[0-9]) (?:dash|hyphen) (?=[0-9])", lambda _: "-"),
    # Treat a bare "at" as ordinary prose unless an obfuscated dot follows it or an email-like local part precedes it.
    Transducer(
        rf"(?ai){_build_obfuscation_pattern('at', '@')}| at (?=[a-z0-9.-]{{1,253}}{_OBFUSCATED_DOT_PATTERN})",
        lambda _: "@",
    ),
    Transducer(rf"(?ai){_OBFUSCATED_DOT_PATTERN}", lambda _: "."),
    Transducer(
        r"(?ai) at (?<=(?:\w[._+]\w{1,64}|[a-z][0-9]{1,8}) at )(?=[a-z0-9-]+\.[a-z0-9])",
        lambda _: "@",
    ),
)


class DeobfuscatedText:
    """The ``text`` produced by applying all transducers, with a mapping back to the original offsets."""

    def __init__(self, original: str):
        self.text, self._passes = original, []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.run(self.text)
            self._passes.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the shortest span of the original that produced this non-empty span of the deobfuscated text."""
        for edits in reversed(self._passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    n_preceding_edits = bisect_right(edits, position, key=itemgetter(0))
    edit = edits[n_preceding_edits - 1] if n_preceding_edits else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1
