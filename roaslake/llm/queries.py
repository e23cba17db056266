"""Queries that run each corpus operator on all ``documents``, called as ``query(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``benchmark`` (item_id, text). Results have one row per document. For operators that
rewrite text, the query returns a digest instead of the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from roaslake.frames import materialize
from roaslake.functions.sql import literal, named_columns
from roaslake.llm import mixing, quality_rules
from roaslake.llm.decontamination import find_leaks
from roaslake.llm.expressions import struct_expr
from roaslake.llm.language_id import identify_languages, fit_language_profiles
from roaslake.llm.near_dedup import cluster_near_duplicates
from roaslake.llm.odd_sketch import SimilarityConfig
from roaslake.llm.quality_model import FeatureSpace, fit_quality_model, score_quality
from roaslake.llm.secret_scan import PATTERN_KINDS, REDACTED, scan_secrets
from roaslake.llm.substring_dedup import remove_repeated_passages
from roaslake.llm.suffix_dedup import remove_repeated_bytes
from roaslake.llm.token_counts import TokenCounter
from roaslake.queries.dataset import table


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the standard policy.

    If exactly one rule rejects a document, ``deciding_rule`` names it, and ``recovered_docs`` is
    the number of additional documents that would pass without that rule.
    """
    ledger = materialize(
        quality_rules.build_ledger(table(spark, data_dir, "documents"))
    )
    rule_ablations = broadcast(quality_rules.compute_rule_ablations(ledger))
    return (
        quality_rules.apply_policy(ledger)
        .join(rule_ablations, expr("violations = rule_mask"), "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            f"NOT {quality_rules.BASE_POLICY.passes()} AS base_failed",
            "kept",
            "failure_bits",
            "policy_version",
            "rule AS deciding_rule",
            "recovered_docs",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score, holding out a third of the labels from training.

    The only metadata feature is a text size bucket, so that no language or source is favoured.
    """
    is_held_out = "crc32(string(doc_id)) % 3 = 1"
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(f"NOT {is_held_out}")
    features = FeatureSpace(metadata=["length(bin(octet_length(coalesce(text, ''))))"])
    return score_quality(docs, fit_quality_model(docs, labels, features)).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    is_held_out = "crc32(string(doc_id)) % 5 = 0"
    docs = table(spark, data_dir, "documents")
    return identify_languages(
        docs, fit_language_profiles(docs.filter(f"NOT {is_held_out}"))
    ).selectExpr("doc_id", f"{is_held_out} AS held_out", "lang_pred", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with pattern match counts and digest."""

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    counts = {
        f"n_{k}": f"bigint(size(filter(spans, s -> s.kind = '{k}')))"
        for k in PATTERN_KINDS
    }
    pattern_spans = f"filter(spans, s -> s.kind IN {PATTERN_KINDS})"
    return scan_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *named_columns(
            **counts,
            base_sha256=f"sha2({format_spans(pattern_spans)}, 256)",
            spans=format_spans("spans"),
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 13-word windows found in earlier documents."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and top item by containment."""
    docs = table(spark, data_dir, "documents")
    leaks = (
        find_leaks(docs, table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            *named_columns(n_items="count(*)", best="max(struct(containment, item_id))")
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            *named_columns(
                contaminated="n_items IS NOT NULL",
                n_items="coalesce(n_items, 0)",
                containment="coalesce(best.containment, 0)",
                item_id="best.item_id",
            ),
        )
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for deduplicating 100-byte substrings, keeping the first."""
    return remove_repeated_bytes(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        *named_columns(n_spans="bigint(size(removed))", kept_sha256="sha2(kept, 256)"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with cyclic source weights 1, 2, 3."""
    sizes = mixing.compute_document_sizes(table(spark, data_dir, "documents"))
    targets = mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    return mixing.plan_copies(sizes, targets).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking pairs with similarity >= 0.85."""
    return cluster_near_duplicates(
        table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after secret redaction."""
    redaction = struct_expr(
        start="span.start", end="span.end", replacement=literal(REDACTED)
    )
    counter = TokenCounter()
    counted_docs = counter.count(
        scan_secrets(table(spark, data_dir, "documents")), "spans"
    )
    return counter.apply_edits(
        counted_docs, f"transform(spans, span -> {redaction})"
    ).selectExpr(
        "doc_id",
        "previous_tokens AS n_tokens",
        "n_tokens AS n_tokens_redacted",
        "n_encoded AS n_chars_reencoded",
    )
