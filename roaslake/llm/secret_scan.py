"""Detect and redact credentials using known patterns and the entropy of token-like strings.

A span is ``(start, end, kind)``, with zero-based code point offsets and an exclusive end. Rows are
processed independently, so there is no shuffle, duplicate rows get equal results and ids are
ignored. Null text has no spans and stays null.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roaslake.functions.sql import literal
from roaslake.llm.expressions import (
    index_range,
    let,
    regex_matches,
    struct_expr,
    prefix_scan,
)

REDACTED = "[REDACTED]"

# Matches a credential keyword, a separator and the assigned value.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_STRING_PATTERN = r"[0-9a-f]{24,}"
_MIN_VALUE_LENGTH = 6

# Prefilter for every detector except assignments. Most texts have no match and skip those scans.
_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20}"

PATTERN_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs are flagged if any window's entropy reaches ``min_bits`` per char."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def candidate(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_token",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.8,
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[0-9/_+-]+$",  # numbers and dates
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^([A-Z]?[a-z/_-]+|[A-Z/_-]+)$",  # long words, constants and paths
    r"^(?:[A-Za-z][a-z]{2,}+|[A-Z]{3,}+|[0-9]{1,4}+(?![0-9])|[/_+-])++$",  # compound identifiers
    r"(?i)example|placeholder|dummy|xxxxx",  # placeholders
    r"(?i)abcdefgh|01234567",  # sequential characters
)


def max_window_entropy(candidate: str, char_class: CharacterClass) -> str:
    """Build SQL for a candidate's maximum sliding-window Shannon entropy, in bits per character.

    A window of w characters with counts c has entropy log2(w) - sum(c log2 c) / w. Each step
    changes only two counts, so the sum (``mass``) is updated incrementally instead of recomputed.
    """
    width = char_class.window
    mass_by_count = [count * math.log2(max(count, 1)) for count in range(width + 1)]
    mass_deltas = f"array({', '.join(f'{curr - prev}D' for prev, curr in zip(mass_by_count, mass_by_count[1:]))})"
    initial_state = struct_expr(
        counts=f"array_repeat(0, {len(char_class.alphabet)})",
        mass="0D",
        least_mass=literal(math.inf),
    )
    next_state = let(
        struct_expr(
            counts="transform(seen.counts, (n, id) -> n + int(id = enters) - int(id = leaves))",
            mass="mass",
            least_mass=f"if(at < {width - 1}, seen.least_mass, least(seen.least_mass, mass))",
        ),
        enters="symbols[at]",
        leaves=f"if(at < {width}, -1, symbols[at - {width}])",
        mass=f"""if(
            enters = leaves,
            seen.mass,
            seen.mass + {mass_deltas}[seen.counts[enters]]
                - if(leaves < 0, 0D, {mass_deltas}[seen.counts[leaves] - 1])
        )""",
    )
    return let(
        f"""aggregate(
            {index_range("0", "size(symbols)")},
            {initial_state},
            (seen, at) -> {next_state},
            seen -> log2({width}) - seen.least_mass / {width}
        )""",
        symbols=f"""transform(
            split({candidate}, ''), symbol -> instr({literal(char_class.alphabet)}, symbol) - 1
        )""",
    )


def _match_spans(pattern: str, predicate: str, rank: int) -> str:
    """Build SQL for the spans of matches in ``text`` whose ``hit.value`` passes ``predicate``."""
    matches_with_offsets = let(
        "zip_with(found, stops, (value, stop) -> struct(value, stop))",
        gaps=f"split(text, {literal(pattern)})",
        stops=prefix_scan(
            "transform(found, (value, n) -> length(gaps[n]) + length(value))", "{} + {}"
        ),
    )
    span = struct_expr(
        start="hit.stop - length(hit.value)", rank=str(rank), end="hit.stop"
    )
    spans = (
        f"transform(filter({matches_with_offsets}, hit -> {predicate}), hit -> {span})"
    )
    return let(
        f"if(size(found) = 0, array(), {spans})", found=regex_matches("text", pattern)
    )


def secret_spans(allow_list: Sequence[str] = ALLOW_LIST) -> str:
    """Build SQL for all secret spans in the ``text`` column, ordered by start and then by kind.

    Spans of different kinds may overlap. The allow-list regexes suppress entropy candidates only.
    """
    assigned_value = f"regexp_extract(hit.value, {literal(_ASSIGNMENT_PATTERN)}, 2)"
    allow_list_filters = [
        f"hit.value NOT RLIKE {literal(pattern)}" for pattern in allow_list
    ]
    detectors = {
        "assign": (
            "has_separator",
            _ASSIGNMENT_PATTERN,
            f"length({assigned_value}) >= {_MIN_VALUE_LENGTH}",
        ),
        "access": ("has_token", _ACCESS_KEY_PATTERN, "true"),
        "hex": ("has_token", _HEX_STRING_PATTERN, "true"),
    }
    for char_class in CHARACTER_CLASSES:
        is_high_entropy = (
            f"{max_window_entropy('hit.value', char_class)} >= {char_class.min_bits}"
        )
        predicate = " AND ".join([*allow_list_filters, is_high_entropy])
        detectors[char_class.kind] = ("has_token", char_class.candidate, predicate)

    span_arrays = ", ".join(
        f"if({prefilter}, {_match_spans(pattern, predicate, rank)}, array())"
        for rank, (prefilter, pattern, predicate) in enumerate(detectors.values())
    )
    kinds = f"array({', '.join(map(literal, detectors))})"
    span = struct_expr(start="span.start", end="span.end", kind=f"{kinds}[span.rank]")
    return let(
        f"transform(sort_array(concat({span_arrays})), span -> {span})",
        has_separator="contains(text, ':') OR contains(text, '=')",
        has_token=f"text RLIKE {literal(_TOKEN_PATTERN)}",
    )


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return ``doc_id``, ``text`` and the detected secret ``spans`` for each document."""
    return docs.selectExpr(
        "doc_id", "text", f"explode(array({secret_spans(allow_list)})) AS spans"
    )


def redact_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, marker: str = REDACTED
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging overlapping or adjacent spans."""
    gap = struct_expr(start="if(n = 0, 0, reach[n - 1])", end="span.start")
    trailing_gap = struct_expr(start="array_max(reach)", end="size(letters)")
    redacted = let(
        f"""array_join(
            transform(gaps, gap -> concat_ws(
                '', transform({index_range("gap.start", "gap.end")}, at -> letters[at])
            )),
            {literal(marker)}
        )""",
        letters="split(text, '')",
        reach=prefix_scan("spans.end", "greatest({}, {})"),
        gaps=f"""concat(
            filter(transform(spans, (span, n) -> {gap}), (gap, n) -> n = 0 OR gap.start < gap.end),
            array({trailing_gap})
        )""",
    )
    text_expr = let(
        f"if(size(spans) = 0, text, {redacted})", spans=secret_spans(allow_list)
    )
    return docs.withColumn("text", expr(text_expr))
