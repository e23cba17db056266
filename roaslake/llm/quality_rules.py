"""Heuristic quality rules, recorded in a ledger of per-document metrics and failure bitmasks.

``build_ledger`` scans the text once. A policy is just a bitmask over the failure bits, so
evaluating another policy or running a rule ablation reads a few bytes per document and no text.

Rows are evaluated independently: duplicate rows get equal entries and a null id stays null. Null or
blank text has 0 for every metric and fails only ``too_few_words``.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roaslake.functions.sql import literal, named_columns
from roaslake.llm.expressions import (
    ASCII_WHITESPACE,
    WORD_PATTERN,
    index_range,
    let,
    regex_matches,
    struct_expr,
    split_words,
)


@dataclass(frozen=True)
class Rule:
    """A failure condition on the metrics. Never reuse a ``bit``: stored ledgers depend on it."""

    bit: int
    name: str
    fails_when: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_few_words", "{n_words} < 50"),
    Rule(1, "repeated_phrases", "100 * {n_repeat_words} > 50 * {n_words}"),
    Rule(2, "repeated_lines", "100 * {n_dup_lines} > 50 * {n_lines}"),
    Rule(3, "many_symbols", "100 * {n_symbols} > 10 * {n_words}"),
    Rule(
        4,
        "odd_word_length",
        "{word_chars} NOT BETWEEN 3 * {n_words} AND 12 * {n_words}",
    ),
    Rule(5, "shouting", "100 * {n_capitals} > 30 * {word_chars}"),
    Rule(6, "few_real_words", "100 * {n_letterless_words} > 30 * {n_words}"),
    Rule(7, "unfinished_lines", "100 * {n_unfinished_lines} > 50 * {n_lines}"),
    Rule(8, "too_many_words", "{n_words} > 100000"),
)


@dataclass(frozen=True)
class Policy:
    """The set of rules that a document must pass. Published versions are immutable."""

    version: int
    rules: frozenset[str]

    def __post_init__(self):
        if unknown := self.rules - {rule.name for rule in RULES}:
            raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        return sum(rule.mask for rule in RULES if rule.name in self.rules)

    def tightened(self, *rules: str) -> "Policy":
        """Return the next policy version, with the given rules added."""
        return Policy(self.version + 1, self.rules.union(rules))

    def passes(self, failure_bits: str = "failure_bits") -> str:
        return f"({failure_bits} & {self.mask}) = 0"


BASE_POLICY = Policy(1, frozenset({"too_few_words", "repeated_phrases"}))
STANDARD_POLICY = BASE_POLICY.tightened(
    "repeated_lines", "many_symbols", "odd_word_length", "shouting", "few_real_words"
)
STRICT_POLICY = STANDARD_POLICY.tightened("unfinished_lines", "too_many_words")

PHRASE_WORDS = 3
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_ALPHA_WORD_PATTERN = rf"(?<![^{ASCII_WHITESPACE}])[^{ASCII_WHITESPACE}\p{{L}}]++(?![^{ASCII_WHITESPACE}])"
_SENTENCE_TERMINATORS = ".!?\"'…”。"


def _repeated_word_count(tokens: str) -> str:
    """Build SQL that counts the words covered by repeated n-grams, compared by 64-bit hash."""
    ngram_args = ", ".join(f"{tokens}[at + {offset}]" for offset in range(PHRASE_WORDS))
    covered_count = let(
        f"""aggregate(
            transform(starts, (start, at) -> least({PHRASE_WORDS}, get(starts, at + 1) - start)),
            0,
            (total, fresh) -> total + fresh
        )""",
        ranked="sort_array(transform(phrases, (phrase, at) -> struct(phrase, at)))",
        starts="""sort_array(filter(
            ranked,
            (own, at) -> own.phrase IN (get(ranked, at - 1).phrase, get(ranked, at + 1).phrase)
        ).at)""",
    )
    ngram_starts = index_range("0", f"size({tokens}) - {PHRASE_WORDS - 1}")
    return let(
        f"if(size(array_distinct(phrases)) = size(phrases), 0, {covered_count})",
        phrases=f"transform({ngram_starts}, at -> xxhash64({ngram_args}))",
    )


# SQL expressions over a document's ``text``, its words (``tokens``) and its non-blank ``lines``.
MEASUREMENTS = {
    "n_words": "size(tokens)",
    "word_chars": "length(concat_ws('', tokens))",
    "n_symbols": f"size({regex_matches('text', _SYMBOL_PATTERN)})",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _repeated_word_count("tokens"),
    "n_lines": "size(lines)",
    "n_capitals": f"size({regex_matches('text', _UPPERCASE_PATTERN)})",
    "n_letterless_words": f"size({regex_matches('text', _NON_ALPHA_WORD_PATTERN)})",
    "n_unfinished_lines": rf"""size(filter(
        lines, line -> NOT contains({literal(_SENTENCE_TERMINATORS)}, right(btrim(line, ' \t\r'), 1))
    ))""",
}


def _ledger_entry() -> str:
    """Build a SQL struct of all metrics for ``text`` and the bitmask of failed rules."""
    metric_refs = {name: f"measured.{name}" for name in MEASUREMENTS}
    bit_exprs = (
        f"if({rule.fails_when.format(**metric_refs)}, {rule.mask}L, 0L)"
        for rule in RULES
    )
    return let(
        struct_expr(**metric_refs, failure_bits=" | ".join(bit_exprs)),
        tokens=split_words("text"),
        lines=rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
        measured=struct_expr(
            **{name: f"bigint({sql})" for name, sql in MEASUREMENTS.items()}
        ),
    )


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``MEASUREMENTS`` and ``failure_bits`` per document. No shuffle."""
    return docs.selectExpr("doc_id", f"inline(array({_ledger_entry()}))")


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the ledger with ``kept``, ``policy_version`` and a ``violations`` bitmask added."""
    return ledger.select(
        "doc_id",
        *MEASUREMENTS,
        "failure_bits",
        *named_columns(
            kept=policy.passes(),
            policy_version=str(policy.version),
            violations=f"failure_bits & {policy.mask}",
        ),
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, unchanged. No shuffle."""
    return docs.filter(policy.passes(f"{_ledger_entry()}.failure_bits"))


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the effect of removing each rule from a policy. An empty ledger yields no rows.

    ``failing_docs`` counts the documents that fail the rule. ``recovered_docs`` and
    ``recovered_words`` count the additional documents and words kept without it. ``implied_bits``
    marks the rules violated by every failing document, and ``overlapping_bits`` those violated by
    at least one; both are null if no document fails.
    """
    enforced_rules = (rule for rule in RULES if rule.name in policy.rules)
    rule_structs = ", ".join(
        struct_expr(rule=literal(r.name), rule_mask=f"{r.mask}L")
        for r in enforced_rules
    )
    fails_rule = "(failure_bits & rule_mask) != 0"
    is_sole_failure = f"(failure_bits & {policy.mask}) = rule_mask"
    return (
        _aggregate_by_failure_bits(ledger)
        .selectExpr("*", f"inline(array({rule_structs}))")
        .groupBy("rule", "rule_mask")
        .agg(
            *named_columns(
                failing_docs=f"sum(if({fails_rule}, docs, 0))",
                recovered_docs=f"sum(if({is_sole_failure}, docs, 0))",
                recovered_words=f"sum(if({is_sole_failure}, words, 0))",
                implied_bits=f"bit_and(failure_bits) FILTER (WHERE {fails_rule})",
                overlapping_bits=f"bit_or(failure_bits) FILTER (WHERE {fails_rule})",
            )
        )
    )


def compare_policies(ledger: DataFrame, policies: Iterable[Policy]) -> DataFrame:
    """Return the ``kept_docs`` and ``kept_words`` totals for each ``policy_version``."""
    policy_structs = ", ".join(
        struct_expr(policy_version=str(p.version), kept=p.passes()) for p in policies
    )
    return (
        _aggregate_by_failure_bits(ledger)
        .selectExpr("*", f"inline(array({policy_structs}))")
        .groupBy("policy_version")
        .agg(
            *named_columns(
                kept_docs="sum(if(kept, docs, 0))", kept_words="sum(if(kept, words, 0))"
            )
        )
    )


def _aggregate_by_failure_bits(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failure_bits").agg(
        *named_columns(docs="count(*)", words="sum(n_words)")
    )
