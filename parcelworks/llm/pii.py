"""PII detection and redaction using built-in Spark functions; no Python runs on the executors.

A regular expression finds candidate spans, a checksum or format rule validates them, and context words raise or lower
their scores. Runtime is roughly linear in text length, even for a text that consists entirely of matches.
"""

import codecs
import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    printf,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from parcelworks.functions.columns import ColumnOrName, column
from parcelworks.llm.corpus import sanitize_text

MIN_SCORE = 0.5
# Context window size on each side of a span, truncated at the adjacent candidate of the same kind.
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, -0.2
# Words that suggest a placeholder or a non-PII number.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "test",
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII."""

    kind: str
    pattern: str
    """A Java regex that must not match the empty string. Its leftmost non-overlapping matches are the candidates."""
    confirms: Callable[[Column], Column]
    score: float
    """The base score of a validated span, before context adjustment."""
    supporting_words: tuple[str, ...]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once. Inside array functions Spark would re-evaluate it per reference."""
    return transform(array(value), lambda x: func(x))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in a logarithmic number of passes (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return _evaluate_once(values, scan)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""
    terms = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        aggregate(
            terms, lit(0), lambda acc, term: acc + term - 9 * (term > 9).cast("int")
        )
        % 10
        == 0
    )


def passes_mod_97(code: Column) -> Column:
    """Check an uppercase alphanumeric string against the ISO 7064 IBAN checksum, which maps A-Z to 10-35."""
    rotated = split(concat(substr(code, lit(5)), left(code, lit(4))), "")
    values = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def _is_card(match: Column) -> Column:
    return length(_extract_digits(match)).between(12, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_iban(match: Column) -> Column:
    code = replace(match, lit(" "))
    return length(code).between(15, 34) & passes_mod_97(code)


# The first four recognizers meet MIN_SCORE in any context; the last two need a supporting word. Lookbehinds and
# possessive quantifiers do not change the matches: they prevent rescanning and stack overflows on long runs.
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.8,
        ("email", "e-mail", "mail", "contact", "correo", "courriel"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda match: forall(
            split(match, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
        0.7,
        ("ip", "address", "host", "client", "login"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        _is_card,
        0.7,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.65,
        ("iban", "bank", "account", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"),
        0.3,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+.-].)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{4}\b",
        lambda match: match.startswith("(") == match.contains(")"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def _has_context_word(context: Column, words: Sequence[str]) -> Column:
    return context.rlike(
        rf"(?iU)\b(?:{'|'.join(map(re.escape, words)) or '(?!)'})\b"
    ).cast("int")


def _confirmed_spans(text: Column, recognizer: Recognizer, priority: int) -> Column:
    """Return one span per candidate, null where validation fails. Offsets are prefix sums of gap and match lengths."""

    def build_span(match: Column, end: Column, before: Column, after: Column) -> Column:
        context = concat_ws(
            " ", right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
        )
        score_delta = SUPPORT * _has_context_word(
            context, recognizer.supporting_words
        ) + DOUBT * _has_context_word(context, NEGATIVE_CONTEXT_WORDS)
        fields = {
            "start": end - length(match),
            "priority": lit(priority),
            "end": end,
            "kind": lit(recognizer.kind),
            "score": F.round(least(recognizer.score + score_delta, lit(1.0)), 6),
        }
        return when(
            recognizer.confirms(match),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return _evaluate_once(
            _prefix_scan(lengths, operator.add),
            lambda ends: transform(
                matches,
                lambda match, i: build_span(match, ends[i], gaps[i], gaps[i + 1]),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = _evaluate_once(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return _evaluate_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_or_empty
    )


def find_pii_spans(
    text: ColumnOrName = "text",
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return the PII spans in the full text as an array of ``kind``, ``start``, ``end`` and ``score`` structs.

    Offsets are in code points, and ``end`` is exclusive. Spans of different kinds may overlap. They are sorted by
    start, with ties broken by the order of ``recognizers``. Null or empty text has no spans. Rows are processed
    independently, so duplicate rows, other columns and empty tables need no special handling.
    """
    candidates = _evaluate_once(
        sanitize_text(text),
        lambda sanitized: concat(
            *(_confirmed_spans(sanitized, rec, i) for i, rec in enumerate(recognizers))
        ),
    )
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    fields = ("kind", "start", "end", "score")
    return transform(
        accepted, lambda span: struct(*(span[name].alias(name) for name in fields))
    )


def redact(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Replace each of the text's ``spans`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. Text without spans, including null, is unchanged.
    """

    def replace_spans(pii_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            tag = when(
                (i == 0) | (span["start"] >= get(max_ends, i - 1)),
                printf(lit("[%S]"), span["kind"]),
            )
            gap_end = coalesce(4 * get(pii_spans, i + 1)["start"], length(utf32))
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            gap = concat(
                lit(codecs.BOM_UTF32_BE),
                substr(utf32, 4 * max_ends[i] + 1, gap_end - 4 * max_ends[i]),
            )
            return concat_ws("", tag, decode(gap, "UTF-32"))

        return concat(
            left(sanitize_text(text), pii_spans[0]["start"]),
            array_join(transform(pii_spans, build_segment), ""),
        )

    def redact_if_needed(pii_spans: Column) -> Column:
        # UTF-32 is fixed-width, so a code point can be located without scanning the preceding text.
        utf32 = encode(sanitize_text(text), "UTF-32")
        max_ends = _prefix_scan(pii_spans["end"], greatest)
        redacted = _evaluate_once(
            utf32,
            lambda encoded: _evaluate_once(
                max_ends, lambda ends: replace_spans(pii_spans, encoded, ends)
            ),
        )
        return when(size(pii_spans) > 0, redacted).otherwise(column(text))

    return _evaluate_once(column(spans), redact_if_needed)
