"""Detect and redact credentials using regex patterns and Shannon entropy.

Everything here is a column expression of built-in functions: no Python worker, no shuffle, and no
effect on other rows or columns.
"""

import operator
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tablerefinery.llm.expressions import let, prefix_scan

# Sums of n * log2(n) use fixed-point integers so that rounding error does not accumulate over long strings.
_FIXED_POINT = 2**32


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches are secrets if capture group `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Flags a run of `alphabet` characters if the entropy of any sliding `window` reaches `min_bits` per character.

    A `fallback` rule reports only runs that are not covered by an earlier span.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    fallback: bool = False


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 20, 3.0),
    EntropyRule(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.85
    ),
    # Smaller alphabets have lower entropy. Over 99% of random windows meet these thresholds, including in base32.
    EntropyRule(
        "entropy_lower", string.ascii_lowercase + string.digits, 20, 3.3, fallback=True
    ),
    EntropyRule(
        "entropy_upper", string.ascii_uppercase + string.digits, 20, 3.3, fallback=True
    ),
    EntropyRule(
        "entropy_mixed", string.ascii_letters + string.digits, 20, 3.6, fallback=True
    ),
)
# High-entropy false positives: UUIDs, placeholders, sequential characters, and identifiers made of words or numbers.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i:example|placeholder|changeme)",
    r"(?i:0123456789|abcdefghij)",
    r"^(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z]|[0-9]++)?+(?:[/_-]|$))++$",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. An `allow_list` match suppresses an entropy finding, but never a `shapes` finding."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    character_classes: tuple[EntropyRule, ...] = ENTROPY_RULES
    allow_list: tuple[str, ...] = ALLOW_LIST


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy in bits per character; null if shorter than `window`.

    With n as each character's count, the entropy is log2(window) - sum(n * log2(n)) / window.
    Advancing the window changes only two counts, so the sum is updated incrementally.
    """
    terms = [
        round(count * log2(count or 1) * _FIXED_POINT) for count in range(window + 1)
    ]
    term_deltas = lit(
        [next_term - term for term, next_term in zip(terms, terms[1:])]
    ).cast("array<long>")

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"),
            total.cast("long").alias("total"),
            min_total.cast("long").alias("lowest"),
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = coalesce(get(symbols, index - window), lit(-1))
            delta = term_deltas[acc.counts[incoming]] - coalesce(
                term_deltas[get(acc.counts, outgoing) - 1], lit(0)
            )
            total = acc.total + when(incoming != outgoing, delta).otherwise(0)
            counts = transform(
                acc.counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - (symbol == outgoing).cast("int"),
            )
            return make_state(
                counts, total, when(index >= window - 1, least(acc.lowest, total))
            )

        initial_state = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0), lit(None)
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        ).lowest

    symbols = transform(
        split(value, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    return when(
        length(value) >= window,
        log2(window) - let(symbols, compute_min_total) / (window * _FIXED_POINT),
    )


def _find_match_spans(
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column],
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that pass `predicate`; null if the regex has no match."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(
                gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
            ),
            operator.add,
        )

        def to_span(match: Column, end: Column) -> Column:
            return when(
                predicate(match),
                struct((end - length_fn(match)).alias("start"), end.alias("end")),
            )

        return when(size(matches) > 0, array_compact(zip_with(matches, ends, to_span)))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _build_detectors(
    rules: SecretRules,
) -> list[tuple[str, str, Callable[[Column], Column]]]:
    """Return a (kind, candidate regex, validation predicate) tuple for each rule."""

    def make_length_check(rule: SecretPattern) -> Callable[[Column], Column]:
        return (
            lambda match: length(regexp_extract(match, rule.pattern, rule.group))
            >= rule.min_length
        )

    def make_entropy_check(rule: EntropyRule) -> Callable[[Column], Column]:
        allow_pattern = (
            "|".join(f"(?:{pattern})" for pattern in rules.allow_list) or "(?!)"
        )
        return lambda match: ~match.rlike(allow_pattern) & (
            max_window_entropy(match, rule.alphabet, rule.window) >= rule.min_bits
        )

    return [
        (rule.kind, rule.pattern, make_length_check(rule)) for rule in rules.shapes
    ] + [
        (
            rule.kind,
            f"[{re.escape(rule.alphabet)}]{{{rule.window},}}",
            make_entropy_check(rule),
        )
        for rule in rules.character_classes
    ]


def _build_findings(
    text: Column, rules: SecretRules, length_fn: Callable[[Column], Column]
) -> Column:
    def apply_detector(
        rank: int, kind: str, pattern: str, predicate: Callable[[Column], Column]
    ) -> Column:
        sort_fields = [lit(rank).alias("rank"), lit(kind).alias("kind")]
        spans = _find_match_spans(text, pattern, predicate, length_fn)
        return transform(
            spans,
            lambda span: struct(
                span.start.alias("start"), *sort_fields, span.end.alias("end")
            ),
        )

    def drop_covered_fallbacks(spans: Column) -> Column:
        fallback_kinds = [
            rule.kind for rule in rules.character_classes if rule.fallback
        ]

        def filter_spans(running_max_end: Column) -> Column:
            def should_keep(span: Column, index: Column) -> Column:
                return ~span.kind.isin(fallback_kinds) | (
                    span.end > coalesce(get(running_max_end, index - 1), lit(0))
                )

            return F.filter(spans, should_keep)

        return when(
            size(spans) > 1, let(prefix_scan(spans.end, greatest), filter_spans)
        ).otherwise(spans)

    spans_by_kind = [
        apply_detector(rank, *detector)
        for rank, detector in enumerate(_build_detectors(rules))
    ]
    return transform(
        let(
            sort_array(flatten(array_compact(array(*spans_by_kind)))),
            drop_covered_fallbacks,
        ),
        lambda finding: struct(
            *(finding[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return all secrets in a text as an array of `kind`, `start` and `end` (code point offsets, end exclusive).

    Spans of the same kind never overlap; spans of different kinds may. They are sorted by start, with
    ties broken by the order of the kinds in `rules`. Null or empty text yields an empty array.
    """
    return _build_findings(text, rules, length)


def redact_secrets(
    text: Column, rules: SecretRules = SecretRules(), marker: str = "[REDACTED]"
) -> Column:
    """Replace each group of overlapping secrets with a single `marker`. Null input returns null."""

    # Use byte offsets, because resolving a character offset rescans the text from the start each time.
    def redact_spans(spans: Column) -> Column:
        def assemble_text(context: Column) -> Column:
            def build_fragment(span: Column, index: Column) -> Column:
                previous_end = coalesce(get(context.reach, index - 1), lit(0))
                preceding_text = substring(
                    context.raw, previous_end + 1, span.start - previous_end
                ).cast("string")
                return when(
                    span.start >= previous_end, concat(preceding_text, lit(marker))
                )

            tail = substr(context.raw, element_at(context.reach, -1) + 1).cast("string")
            return concat_ws("", transform(spans, build_fragment), tail)

        running_max_end = prefix_scan(spans.end, greatest)
        context = struct(
            text.cast("binary").alias("raw"), running_max_end.alias("reach")
        )
        return when(size(spans) > 0, let(context, assemble_text)).otherwise(text)

    return let(_build_findings(text, rules, octet_length), redact_spans)
