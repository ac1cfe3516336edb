"""Credential detection and redaction using only built-in expressions, without a shuffle.

Regex patterns detect known secret formats. Unknown formats are detected by entropy: a window slides
over each long run of one character class, and the run is flagged if any window's Shannon entropy
reaches the class's threshold and the run does not match the allow list.

Spans use zero-based code point offsets with exclusive ends.
"""

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spendlens.llm.spans import let, merge_spans, prefix_scan


@dataclass(frozen=True)
class Pattern:
    """A regex detector that finds leftmost, non-overlapping matches.

    Matches whose capture ``group`` is shorter than ``min_length`` are dropped.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy detector for runs of at least ``window`` characters from ``alphabet``.

    A run is flagged if any window has an entropy of at least ``min_bits`` per character. With
    ``ignore_case``, the alphabet must be lowercase.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    ignore_case: bool = False

    @property
    def regex(self) -> str:
        characters = self.alphabet + self.alphabet.upper() * self.ignore_case
        return f"[{re.escape(characters)}]{{{self.window},}}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

# A random 20-character window has about 3.4 bits per character in hex, 4.0 in base64 or base64url.
CLASSES = (
    CharacterClass("entropy_hex", "0123456789abcdef", 20, 3.0, ignore_case=True),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

# Known high-entropy false positives. A candidate is suppressed if it contains any of these.
ALLOW_LIST = (
    # Numbers and dates.
    r"^[0-9+/_-]+$",
    # Words, names and paths without digits: uppercase, lowercase, title case or camel case.
    r"^[A-Z+/_-]+$",
    r"^(?!.*[A-Z][a-z]?[A-Z])[A-Za-z+/_-]+$",
    # Lowercase slugs and paths in which no segment mixes letters and digits.
    r"^(?!.*([a-z][0-9]|[0-9][a-z]))[a-z0-9+/_-]+$",
    # UUIDs.
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Subresource integrity hashes.
    r"^sha(256|384|512)-",
    # Placeholders and sequential letters or digits.
    r"(?i)example|placeholder|abcdefghij|0123456789",
)


def secret_spans(
    text: Column,
    patterns: Sequence[Pattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of ``(kind, start, end)`` structs, sorted by start and then detector order.

    Spans of different kinds may overlap. The allow list never suppresses a pattern match. Null or
    empty text yields no spans.
    """
    text = coalesce(text, lit(""))

    def find_pattern_spans(pattern: Pattern) -> Column:
        def meets_min_length(match: Column) -> Column:
            captured = regexp_extract(match, pattern.regex, pattern.group)
            return length(captured) >= pattern.min_length

        return _find_match_spans(text, pattern.regex, meets_min_length)

    def find_entropy_spans(char_class: CharacterClass) -> Column:
        def is_secret(run: Column) -> Column:
            is_allowed = array_contains(
                array(lit(False), *map(run.rlike, allow_list)), True
            )
            entropy = peak_entropy(run, char_class, enough=char_class.min_bits)
            return ~is_allowed & (entropy >= char_class.min_bits)

        return _find_match_spans(text, char_class.regex, is_secret)

    def add_rank(rank: int, spans: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"),
                lit(rank).alias("rank"),
                span["end"].alias("end"),
            ),
        )

    detections = [*map(find_pattern_spans, patterns), *map(find_entropy_spans, classes)]
    kinds = lit([detector.kind for detector in (*patterns, *classes)])
    return transform(
        sort_array(
            concat(*(add_rank(rank, spans) for rank, spans in enumerate(detections)))
        ),
        lambda span: struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def peak_entropy(
    run: Column, char_class: CharacterClass, enough: float = inf
) -> Column:
    """Return the maximum sliding-window entropy of a ``char_class`` run, in bits per character.

    A window of ``w`` characters with counts ``c`` has entropy ``log2(w) - sum(c * log2(c)) / w``.
    Each step removes one character and adds another, updating two counts and two terms of the sum.
    The terms use fixed-point arithmetic so rounding errors do not accumulate over a long run.

    The scan short-circuits once the entropy reaches ``enough``, which avoids scoring the rest of
    a long run such as an encoded file.
    """
    window, scale = char_class.window, 1 << 40
    terms = lit([round(scale * c * log2(c or 1)) for c in range(window + 1)]).cast(
        "array<bigint>"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def to_entropy(total: Column) -> Column:
        return (terms[window] - total) / (scale * window)

    def scan_windows(symbols: Column) -> Column:
        def update_state(acc: Column, position: Column) -> Column:
            counts = acc["counts"]
            incoming = symbols[position]
            outgoing = get(symbols, position - window)
            added = terms[counts[incoming] + 1] - terms[counts[incoming]]
            removed = coalesce(
                terms[counts[outgoing]] - terms[counts[outgoing] - 1], lit(0)
            )
            total = acc["total"] + added - removed
            new_counts = transform(
                counts,
                lambda count, symbol: when(symbol == incoming, count + 1)
                .when(symbol == outgoing, count - 1)
                .otherwise(count),
            )
            min_total = least(acc["least"], when(position >= window - 1, total))
            skip_update = (to_entropy(acc["least"]) >= enough) | (incoming == outgoing)
            return when(skip_update, acc).otherwise(
                make_state(new_counts, total, min_total)
            )

        initial_state = make_state(
            array_repeat(lit(0), len(char_class.alphabet)), terms[0], terms[window]
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, update_state
        )["least"]

    symbols = transform(
        split(lower(run) if char_class.ignore_case else run, ""),
        lambda character: F.position(character, lit(char_class.alphabet)) - 1,
    )
    return to_entropy(let(symbols, scan_windows))


def redact_spans(text: Column, spans: Column, marker: str = "<SECRET>") -> Column:
    """Merge the spans and replace each with ``marker``. Text with no spans is unchanged."""

    def replace_spans(characters: Column, merged_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = transform(sequence(start, end - 1), lambda i: characters[i])
            return when(start < end, array_join(segment, "")).otherwise("")

        starts = array_prepend(merged_spans["end"], 0)
        ends = array_append(merged_spans["start"], size(characters))
        return array_join(zip_with(starts, ends, slice_text), marker)

    def redact_if_needed(merged_spans: Column) -> Column:
        redacted = let(
            split(text, ""), lambda chars: replace_spans(chars, merged_spans)
        )
        return when(size(merged_spans) > 0, redacted).otherwise(text)

    return let(merge_spans(spans), redact_if_needed)


def find_secrets(documents: DataFrame, **detectors: Sequence) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row, regardless of id. See ``secret_spans``."""
    return documents.select(
        "doc_id", secret_spans(col("text"), **detectors).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame, marker: str = "<SECRET>", **detectors: Sequence
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns. Null text stays null."""
    text = col("text")
    return documents.withColumn(
        "text", redact_spans(text, secret_spans(text, **detectors), marker)
    )


def _find_match_spans(
    text: Column, regex: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the regex matches that satisfy ``predicate``.

    End offsets are the cumulative sum of the lengths of each match and its preceding gap.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            prefix_scan(lengths, lambda left, right: left + right),
            lambda match, end: when(
                predicate(match),
                struct((end - length(match)).alias("start"), end.alias("end")),
            ),
        )
        return when(size(matches) > 0, array_compact(spans)).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), compute_spans)
