"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact, mix.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including
any extra ones, and empty input produces empty output. The first stage drops null and blank texts,
and the second drops duplicate rows. Rows with a null ``doc_id`` cannot be checked for duplicates or
benchmark contamination, so the first stage drops them as well.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roaslake.llm import decontamination, mixing, near_dedup, quality_rules, secret_scan
from roaslake.queries.dataset import table
from roaslake.sources.folders import new_workspace


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that have a non-null ID and pass the default quality policy."""
    return quality_rules.filter_by_policy(docs.filter("doc_id IS NOT NULL"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (5-word shingles, 0.8 similarity threshold)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item's 5-word shingles."""
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in all documents and recompute ``n_chars`` if the column is present."""
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3, returning one row per document and ``copy_no``."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    return mixing.replicate_documents(docs, mixing.plan_copies(sizes, targets))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, materializing each stage in the shared folder."""
    workspace = new_workspace(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
