"""PII detection and redaction that runs entirely in the JVM, without a shuffle.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm them, and context
words raise or lower their scores. Each text is processed independently, so ids and duplicate rows have no effect.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.llm.expressions import let, sanitize_text, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

# Context words suggesting that a nearby number is not a personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detects one type of PII by validating the leftmost non-overlapping matches of a pattern.

    `score` is the base score of a valid match, before context adjustment. A `secondary` recognizer only adds spans
    that earlier spans do not already cover. `clue` is a prefilter pattern that every match contains, so texts without
    it can be skipped.
    """

    kind: str
    pattern: str
    score: float
    supporting_words: Sequence[str]
    is_valid: Callable[[Column], Column] = F.isnotnull
    secondary: bool = False
    clue: str = "[0-9]"


def is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    return _digit_count(value).between(12, 19) & (
        F.aggregate(
            F.transform(digits, luhn_term), F.lit(0), lambda total, digit: total + digit
        )
        % 10
        == 0
    )


def is_iban(value: Column) -> Column:
    """Apply the mod-97 check: move the first four characters to the end, map letters to 10-35, expect remainder 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))),
        F.lit("[0-9A-Z]"),
        0,
    )
    return F.aggregate(rotated, F.lit(0), update_remainder) == 1


def is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_phone_number(value: Column) -> Column:
    return _digit_count(value).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Reject US SSNs with an area, group or serial number that is never issued."""
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "phone",
    "tel",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# The lookbehinds and possessive quantifiers in the first four patterns do not change what matches. They prevent
# quadratic backtracking and stack overflows on long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("ip", "host", "client", "server"),
        is_ip_address,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.7, _CARD_CONTEXT_WORDS, is_card_number
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_CONTEXT_WORDS, is_phone_number
    ),
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})\b",
        0.8,
        ("iban", "account", "bank"),
        is_iban,
        True,
    ),
    # A card number adjacent to other digits, such as its expiry date.
    Recognizer(
        "card",
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        0.5,
        _CARD_CONTEXT_WORDS,
        is_card_number,
        True,
    ),
    # North American phone numbers. Without parentheses they require a supporting context word, as SSNs do.
    Recognizer(
        "phone",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        0.5,
        _PHONE_CONTEXT_WORDS,
        secondary=True,
    ),
    Recognizer(
        "phone",
        r"\b[2-9][0-9]{2}([ .-])[0-9]{3}\1[0-9]{4}\b",
        0.3,
        _PHONE_CONTEXT_WORDS,
        secondary=True,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.3,
        ("ssn", "social security"),
        is_social_security_number,
        True,
    ),
)


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text as an array of (start, end, kind, score, secondary).

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start, then by recognizer
    order, and may overlap. Null or empty text yields an empty array.
    """

    def drop_covered_spans(spans: Column) -> Column:
        def null_if_redundant(span: Column, max_end: Column) -> Column:
            return F.when(
                ~span.secondary | (span.end > max_end), span.dropFields("rank")
            )

        return F.filter(
            F.zip_with(spans, _running_max_end(spans), null_if_redundant),
            lambda span: span.isNotNull(),
        )

    def run_recognizers(texts: Column) -> Column:
        matches = [
            _find_matches(texts[prefilters.index(rec.clue)], rec, rank)
            for rank, rec in enumerate(recognizers)
        ]
        return let(
            F.sort_array(
                F.filter(F.concat(*matches), lambda span: span.score >= min_score)
            ),
            drop_covered_spans,
        )

    prefilters = sorted({recognizer.clue for recognizer in recognizers})
    sanitized = sanitize_text(text)
    return let(
        F.array(
            *[F.when(sanitized.rlike(p), sanitized).otherwise("") for p in prefilters]
        ),
        run_recognizers,
    )


def redact(text: Column | str, spans: Column | None = None) -> Column:
    """Replace each span from `find_spans` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and take the kind of the first. Null text and text without spans are left unchanged.
    """

    def replace_spans(pii_spans: Column, utf32: Column) -> Column:
        def build_segment(span: Column, max_end: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            tail = F.when(
                span.isNull(),
                _slice_code_points(utf32, max_end, (F.length(utf32) / 4).cast("int")),
            )
            return tail.when(
                span.start >= max_end,
                F.concat(_slice_code_points(utf32, max_end, span.start), tag),
            )

        return F.array_join(
            F.zip_with(pii_spans, _running_max_end(pii_spans), build_segment), ""
        )

    def redact_if_any(pii_spans: Column) -> Column:
        return F.when(
            F.size(pii_spans) > 0,
            let(_code_points(text), lambda utf32: replace_spans(pii_spans, utf32)),
        )

    return F.coalesce(
        let(find_spans(text) if spans is None else spans, redact_if_any), text
    )


def _find_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find a recognizer's spans. Spark does not return match offsets, so they are summed from match and gap lengths."""

    def build_spans(matches: Column, utf32: Column) -> Column:
        def build_span(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            left_context = _slice_code_points(
                utf32, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
            )
            context = F.concat_ws(
                " ", left_context, _slice_code_points(utf32, end, end + CONTEXT_CHARS)
            )
            fields = {
                "start": start,
                "rank": F.lit(rank),
                "end": end,
                "kind": F.lit(recognizer.kind),
                "score": let(
                    context, lambda context_text: _score_match(recognizer, context_text)
                ),
                "secondary": F.lit(recognizer.secondary),
            }
            return F.when(
                recognizer.is_valid(value),
                F.struct(*[field.alias(name) for name, field in fields.items()]),
            )

        gaps = F.slice(F.split(text, recognizer.pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.zip_with(matches, ends, build_span)

    def build_spans_if_any(matches: Column) -> Column:
        spans = let(_code_points(text), lambda utf32: build_spans(matches, utf32))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_any
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def has_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b").cast(
                "int"
            )
            if words
            else F.lit(0)
        )

    delta = CONTEXT_BONUS * has_any(
        recognizer.supporting_words
    ) - CONTEXT_PENALTY * has_any(NEGATIVE_CONTEXT_WORDS)
    return F.least(F.round(recognizer.score + delta, 6), F.lit(1.0))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans.end), F.greatest)


def _digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _code_points(text: Column | str) -> Column:
    """Encode as UTF-32 (four bytes per code point), so that slicing needs no scan from the start of the text."""
    return F.encode(text, "UTF-32")


def _slice_code_points(utf32: Column, start: Column, end: Column) -> Column:
    # The decoder strips one byte-order mark, so prepend one to preserve a leading U+FEFF in the slice.
    with_bom = F.concat(
        F.lit(b"\x00\x00\xfe\xff"), F.substring(utf32, 4 * start + 1, 4 * (end - start))
    )
    return F.decode(with_bom, "UTF-32")
