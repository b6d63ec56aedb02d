"""Normalise obfuscated identifiers while tracking character offsets into the original text.

Three transducers run in sequence, converting homoglyphs to ASCII, spelled-out digits to numerals, and
spelled-out "at", "dot" and "plus" to symbols. Each records its edits, so that a span of the normalised text
can be mapped back to the original.
"""

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from operator import attrgetter
from typing import NamedTuple

# Cyrillic and Greek letters mapped to the Latin letters they resemble.
_HOMOGLYPHS = {
    "аеорсухіјѕһԁԛԝ": "aeopcyxijshdqw",
    "АВЕКМНОРСТУХІЈЅ": "ABEKMHOPCTYXIJS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
}
# Full stops and minus signs that Unicode does not decompose to ASCII.
_SYMBOL_REPLACEMENTS = {"。": ".", "｡": ".", "−": "-"}

# Zero to nine in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# Symbol names in the same four languages.
_AT_WORDS = "at|arobase|arroba"
_DOT_WORDS = "dot|punkt|point|punto"
_PLUS_WORDS = "plus|más"
# Without brackets, "at" and "dot" are ordinary words unless they lead up to one of these top-level domains.
_TLD_PATTERN = "com|org|net|edu|gov|mil|int|info|biz|dev|app|xyz|example|test|[a-z]{2}"


class Edit(NamedTuple):
    """Maps the input span ``source_start:source_end`` to the output span ``start:end`` that replaced it."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of ``pattern`` with ``output(match)``, leaving other text unchanged."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def rewrite(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shifted offsets."""
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


class NormalisedText(NamedTuple):
    """Deobfuscated text and the edits made by each transducer."""

    text: str
    history: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``text[start:end]``, which must not be empty, to offsets in the original text."""
        for edits in reversed(self.history):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def normalise(text: str, transducers: Sequence[Transducer]) -> NormalisedText:
    """Apply the transducers to the text in order."""
    history = []
    for transducer in transducers:
        text, edits = transducer.rewrite(text)
        history.append(edits)
    return NormalisedText(text, history)


def build_default_transducers() -> list[Transducer]:
    """Build the default transducers. Homoglyphs are replaced first so they cannot hide a spelled-out digit or symbol."""
    return [
        _build_homoglyph_transducer(),
        _build_spelled_digit_transducer(),
        _build_spelled_symbol_transducer(),
    ]


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    edit_index = bisect_right(edits, position, key=attrgetter("start")) - 1
    if edit_index >= 0:
        edit = edits[edit_index]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _build_homoglyph_transducer() -> Transducer:
    replacements = {
        chr(code_point): ascii_form
        for code_point in range(128, sys.maxunicode + 1)
        if (ascii_form := _to_ascii(code_point)) is not None
    }
    replacements |= _SYMBOL_REPLACEMENTS | {
        homoglyph: latin
        for letters in _HOMOGLYPHS.items()
        for homoglyph, latin in zip(*letters, strict=True)
    }
    return Transducer(
        re.compile(r"[^\x00-\x7f]"), lambda match: replacements.get(match[0], match[0])
    )


def _to_ascii(code_point: int) -> str | None:
    """Return a code point's single-character ASCII equivalent, "" if it is invisible, or None if it has none."""
    character = chr(code_point)
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Pd":
        return "-"
    if category == "Nd":
        return str(unicodedata.digit(character))
    nfkc_form = unicodedata.normalize("NFKC", character)
    return nfkc_form if len(nfkc_form) == 1 and nfkc_form.isascii() else None


def _build_spelled_digit_transducer() -> Transducer:
    """Build a transducer that converts spelled-out digits and drops their separators: "one nine two" becomes 192."""
    digit_names = "|".join(_DIGIT_BY_NAME)
    pattern = re.compile(
        rf"(?<![a-z])({digit_names})(?![a-z])(?:(?:, |[ -])(?=(?:{digit_names})(?![a-z])))?",
        re.I | re.A,
    )
    return Transducer(pattern, lambda match: _DIGIT_BY_NAME[match[1].lower()])


def _build_spelled_symbol_transducer() -> Transducer:
    """Build a transducer that converts spelled-out symbols.

    Bracketed forms are always replaced. Bare words are replaced only when the rest of an identifier follows.
    """

    def bracketed(names: str) -> str:
        return rf" ?[\[({{<] ?(?:{names}) ?[\])}}>] ?"

    bracketed_dot = bracketed(rf"{_DOT_WORDS}|\.")
    obfuscated_dot = rf"(?:{bracketed_dot}| dot )"
    label = r"[a-z0-9-]{1,63}"
    domain_suffix = (
        rf"(?:{label}(?:\.|{obfuscated_dot})){{0,8}}(?:{_TLD_PATTERN})(?![a-z0-9])"
    )
    at = rf"{bracketed(f'{_AT_WORDS}|@')}| at (?=(?:{label}\.){{0,8}}{label}{obfuscated_dot}{domain_suffix})| @ (?={domain_suffix})"
    dot = rf"{obfuscated_dot}|(?<=[0-9]) (?:{_DOT_WORDS}) (?=[0-9])"
    plus = rf"\b(?:{_PLUS_WORDS}) (?=[0-9])"
    symbols = {"at": "@", "dot": ".", "plus": "+"}
    pattern = re.compile(
        rf"(?=[ \[({{<pm])(?:(?P<at>{at})|(?P<dot>{dot})|(?P<plus>{plus}))", re.I | re.A
    )
    return Transducer(pattern, lambda match: symbols[match.lastgroup])
