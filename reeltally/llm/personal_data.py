"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Each text is scanned as is and again after deobfuscation. Matches found only in the second pass are mapped back
to the original offsets and flagged as ``disguised``. Offsets are in code points, and end offsets are exclusive.

No shuffle is required. Each input row produces one output row, even if its id is null or duplicated. Texts of
any length are scanned in full, in linear time.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reeltally.llm.columns import text_or_empty
from reeltally.llm.deobfuscation import Transducer, normalise, build_default_transducers

_SPANS_DDL = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, disguised: BOOLEAN>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


class Detector(NamedTuple):
    """A regex-based PII detector.

    Matches that fail ``is_valid`` are dropped without a retry. Texts that lack the substring ``needs`` are skipped.
    """

    pattern: str
    needs: str
    is_valid: Callable[[str], bool]


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ipv4_address(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


# The lookbehinds do not affect results. They stop the regex engine from retrying at every character of a long run.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
DETECTORS = {
    "email": Detector(_EMAIL_PATTERN, "@", bool),
    "ip": Detector(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ipv4_address),
    "card": Detector(r"[0-9](?:[ -]?[0-9]++)++", "", _is_card_number),
    "phone": Detector(r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone_number),
}
PII_KINDS = tuple(DETECTORS)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans`` (``kind``, ``start``, ``end``, ``disguised``).

    Spans are sorted by start, then kind. Null or empty text has no spans. Spans of different kinds may overlap.
    """
    transducers = build_default_transducers()

    @arrow_udf(_SPANS_DDL)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text.as_py(), transducers) for text in texts],
            pa.list_(_SPAN_TYPE),
        )

    return documents.select("doc_id", find_spans_udf(text_or_empty()).alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace every PII span in ``text`` with a tag such as ``[EMAIL]``. Null text stays null.

    Overlapping spans are merged and use the tag of the first span.
    """
    transducers = build_default_transducers()

    @arrow_udf("STRING")
    def mask_text_udf(texts: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() for text in texts)
        return pa.array(
            [
                text and _mask_spans(text, find_spans(text, transducers))
                for text in raw_texts
            ],
            pa.string(),
        )

    return documents.withColumn("text", mask_text_udf("text"))


def find_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Return the PII spans in the raw text, plus those detected only after applying the transducers."""
    raw_matches = set(_run_detectors(text))
    spans = [Span(*match) for match in raw_matches]
    normalised = normalise(text, transducers)
    if normalised.text != text:
        remapped_matches = {
            (kind, *normalised.source_span(start, end))
            for kind, start, end in _run_detectors(normalised.text)
        }
        spans += [
            Span(*match, disguised=True) for match in remapped_matches - raw_matches
        ]
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _run_detectors(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, required_substring, is_valid) in DETECTORS.items():
        if required_substring in text:
            yield from (
                (kind, *match.span())
                for match in regex.finditer(pattern, text)
                if is_valid(match[0])
            )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
