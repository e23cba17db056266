"""Tests for the predefined queries and the pipeline, using sample and hand-built tables."""

from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roaslake.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    replace_random_words,
    load_documents,
    generate_text,
)
from tests.support import assert_matches_sql, collect_sorted_rows

QUERIES = [
    queries.quality_verdicts,
    queries.secret_findings,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.quality_scores,
    queries.document_languages,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.near_copies,
    queries.token_counts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
    ],
    ids=["repeated_passages", "benchmark_leaks"],
)
def test_queries_match_sql(spark, medium_tables, query, sql):
    assert_matches_sql(query(spark, medium_tables), sql, medium_tables)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, small_tables, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_tables}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_quality_verdicts_match_labels_and_base_rules(spark, medium_tables):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, medium_tables).collect()
    }
    for row in verdicts.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    for label in load_documents(medium_tables, "labels"):
        row = verdicts[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_quality_classifier_recall_on_held_out_labels(spark, medium_tables):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, medium_tables).collect()
    }
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores.values()
    )
    for quality in (0, 1):
        labels = [
            row
            for row in load_documents(medium_tables, "labels")
            if row["quality"] == quality
        ]
        held_out = [
            scores[row["doc_id"]] for row in labels if scores[row["doc_id"]].held_out
        ]
        assert (
            sum(row.predicted == quality for row in held_out) >= 0.9 * len(held_out) > 0
        )


def test_language_detection_accuracy_on_held_out_documents(spark, medium_tables):
    predictions = zip(
        load_documents(medium_tables),
        collect_sorted_rows(queries.document_languages(spark, medium_tables)),
    )
    correct = [
        doc["lang"] == lang for doc, (_, held_out, lang, _) in predictions if held_out
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0


def test_secret_digests_match_pattern_spans(spark, medium_tables):
    findings = collect_sorted_rows(queries.secret_findings(spark, medium_tables))
    for doc, (_, *counts, digest, reported_spans) in zip(
        load_documents(medium_tables), findings, strict=True
    ):
        spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in brute_force.find_pattern_spans(doc["text"])
        ]
        assert digest == sha256(",".join(spans).encode()).hexdigest()
        assert sum(counts) == len(spans) and set(spans) <= set(
            reported_spans.split(",")
        )


def test_near_duplicates_match_brute_force(spark, medium_tables):
    texts = [doc["text"] for doc in load_documents(medium_tables)]
    expected = brute_force.find_near_duplicate_groups(texts, 85)
    assert collect_sorted_rows(queries.near_copies(spark, medium_tables)) == expected


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = generate_text(1, 200)
    benchmark_text = generate_text(2, 30)
    long_text = generate_text(3, 110_000)
    # The password is a dummy value for this test.
    contaminated = f"{generate_text(4, 200)} {benchmark_text}"
    with_secret = f"{generate_text(5, 200)} password=madeup123"
    texts = [
        clean,
        clean,
        replace_random_words(clean, 0, 1),
        contaminated,
        with_secret,
        long_text,
        generate_text(6, 200),
        *EDGE_CASE_TEXTS,
    ]
    ids = [1, 1, 2, 3, 4, 5, None, *range(10, 10 + len(EDGE_CASE_TEXTS))]
    nulls = pa.nulls(len(texts), pa.string())
    columns = {
        "doc_id": ids,
        "text": texts,
        "source": nulls,
        "n_chars": nulls.cast(pa.int64()),
    }
    documents = pa.table(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, nulls))
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == [*documents.column_names, "copy_no"]
    assert collect_sorted_rows(mix, "doc_id", "text", "n_chars", "copy_no") == [
        (doc_id, text, len(text), 1)
        for doc_id, text in [
            (1, clean),
            (4, f"{generate_text(5, 200)} [REDACTED]"),
            (5, long_text),
        ]
    ]
