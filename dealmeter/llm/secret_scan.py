"""Detect credentials in text using fixed patterns and the entropy of candidate strings.

A candidate is a long run of one character class. Character counts are updated incrementally over
a sliding window. The candidate is flagged as a secret if any window's Shannon entropy reaches the
class's threshold, unless it matches the allow-list.

Everything is a row-level column expression: a single scan inside the JVM, without a shuffle.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter.llm.corpus import text_or_empty

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
PATTERNS = {
    "assign": ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
CONTEXT_CHARS = 24


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used to encode secrets, with its detection settings.

    Attributes:
        kind: The label assigned to matching spans.
        alphabet: The characters in the class.
        window: The sliding window size, which is also the minimum candidate length.
        min_bits: The entropy threshold, in bits per character, that at least one window must reach.
        shape: A regex that a candidate must contain, used to exclude words and plain numbers.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    shape: str

    @property
    def run(self) -> str:
        """The regex for a candidate: a run of at least ``window`` characters from the alphabet."""
        remaining, ranges = set(self.alphabet), ""
        for chars in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            "abcdef",
            "ABCDEF",
            string.digits,
        ):
            if remaining.issuperset(chars):
                remaining, ranges = (
                    remaining.difference(chars),
                    f"{ranges}{chars[0]}-{chars[-1]}",
                )
        escaped = "".join(f"\\x{{{ord(char):x}}}" for char in sorted(remaining))
        return f"(?<![{ranges}{escaped}])[{ranges}{escaped}]{{{self.window},}}"


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1, "[0-9][A-Fa-f]"),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + string.digits, 20, 3.6, "[0-9][A-Z]"
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        20,
        3.8,
        "[0-9][A-Za-z]|[a-z][A-Z]",
    ),
)


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress a candidate by matching its value or the text directly before it."""

    values: Sequence[str] = (
        # UUIDs, integrity hashes, placeholders, sequential characters, and word-based names or paths
        r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        r"^sha(1|256|384|512)-",
        r"(?i)example|placeholder|changeme|xxxxxx",
        r"(?i)abcdefgh|01234567|12345678",
        r"^(?:[A-Z]?[a-z]{2,}+|(?:[A-Z]++|v?[0-9]++)(?![A-Za-z0-9])|[/_-])++$",
    )
    contexts: Sequence[str] = (
        # Embedded files and strings labelled as checksums
        r";base64,",
        r"(?i)\b(checksum|commit|etag|md5|sha-?(1|256|384|512))[\x20:=\x22-]+",
    )


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Locate secrets in each full ``text`` without including their values in the result.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of (``kind``, ``start``,
    ``end``) with end-exclusive code point offsets. Spans are sorted by start, with ties broken by
    the order of ``PATTERNS`` and then of ``classes``.

    Matches of ``PATTERNS`` are always reported: an assignment of at least eight characters to a
    name like ``password``, an access key id, or a long lowercase hex string. An entropy span is
    added unless it is nested in another span.

    Null or empty texts have no spans. Null and duplicate ids pass through unchanged. Empty input
    produces an empty result.
    """

    def is_long_enough(match: Column, _: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def build_entropy_predicate(
        char_class: CharacterClass,
    ) -> Callable[[Column, Column], Column]:
        return lambda candidate, prefix: (
            candidate.rlike(char_class.shape)
            & ~candidate.rlike(_regex_union(allowed.values))
            & ~F.right(prefix, F.lit(CONTEXT_CHARS)).rlike(
                _regex_union(allowed.contexts) + r"\z"
            )
            & (
                peak_entropy(candidate, char_class.alphabet, char_class.window)
                >= char_class.min_bits
            )
        )

    detectors = [
        (pattern, is_long_enough if kind == "assign" else None)
        for kind, pattern in PATTERNS.items()
    ]
    detectors += [
        (char_class.run, build_entropy_predicate(char_class)) for char_class in classes
    ]
    raw_spans = F.concat(
        *(
            _find_spans(pattern, rank, predicate)
            for rank, (pattern, predicate) in enumerate(detectors)
        )
    )
    kinds = F.lit([*PATTERNS, *(char_class.kind for char_class in classes)])
    spans = F.transform(
        F.sort_array(_drop_nested_spans(raw_spans, from_rank=len(PATTERNS))),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return docs.select("doc_id", spans.alias("spans"))


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum window entropy, in bits per character, of a string over ``alphabet``.

    A window of size w with character counts c has entropy log2(w) - sum(c * log2(c)) / w. The sum
    is maintained incrementally: each step updates only the incoming and outgoing characters' terms.
    """
    terms = F.lit([0.0, *(count * math.log2(count) for count in range(1, window + 1))])

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_max_entropy(codes: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            incoming = codes[i]
            outgoing = F.get(codes, i - window)
            added = terms[counts[incoming] + 1] - terms[counts[incoming]]
            removed = F.coalesce(
                terms[counts[outgoing]] - terms[counts[outgoing] - 1], F.lit(0.0)
            )
            total = state["total"] + added - removed
            new_counts = F.transform(
                counts,
                lambda count, code: F.when(code == incoming, count + 1)
                .when(code == outgoing, count - 1)
                .otherwise(count),
            )
            min_total = F.least(state["least"], F.when(i >= window - 1, total))
            return F.when(incoming == outgoing, state).otherwise(
                build_state(new_counts, total, min_total)
            )

        initial = build_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(math.inf)
        )
        indices = F.sequence(F.lit(0), F.array_size(codes) - 1)
        return F.aggregate(
            indices,
            initial,
            advance_window,
            lambda acc: math.log2(window) - acc["least"] / window,
        )

    codes = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, F.lit(alphabet)) - 1
    )
    return _bind_once(codes, compute_max_entropy)


def _find_spans(
    pattern: str, rank: int, predicate: Callable[[Column, Column], Column] | None
) -> Column:
    """Return (start, rank, end) for each match that satisfies ``predicate(match, preceding_gap)``.

    Spark's regex functions don't return match offsets, so these are derived from the lengths of
    the matches and the gaps between them.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - F.length(matches[i])
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")
            )
            return F.when(predicate(matches[i], gaps[i]), span) if predicate else span

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.filter(
            F.transform(_prefix_scan(lengths, operator.add), build_span),
            lambda s: s.isNotNull(),
        )

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.when(F.array_size(matches) > 0, F.split(text_or_empty(), pattern))
        return _bind_once(gaps, lambda bound_gaps: locate_matches(matches, bound_gaps))

    return _bind_once(
        F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0), matches_to_spans
    )


def _drop_nested_spans(spans: Column, from_rank: int) -> Column:
    """Drop spans with rank >= ``from_rank`` that are nested in a wider or higher-priority span."""

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("shortness"),
            span.alias("span"),
        )

    def sweep(sorted_spans: Column) -> Column:
        def drop_nested(running_max_end: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: (span["rank"] < from_rank)
                | (i == 0)
                | (span["end"] > F.get(running_max_end, i - 1)),
            )

        return _bind_once(_prefix_scan(sorted_spans["end"], F.greatest), drop_nested)

    return _bind_once(F.sort_array(F.transform(spans, add_sort_key))["span"], sweep)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(numbers: Column) -> Column:
        max_exponent = F.log2(F.array_size(numbers) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), numbers, scan_step)

    return _bind_once(values, scan)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often a lambda references it."""
    return F.transform(F.array(value), func)[0]


def _regex_union(patterns: Sequence[str]) -> str:
    return "(?:" + ("|".join(f"(?:{pattern})" for pattern in patterns) or "(?!)") + ")"
