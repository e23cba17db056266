"""Test ingestion of landing files and complete loads. All malformed lines are synthetic."""

import gzip
from decimal import Decimal

from roaslake.plans.ingest import (
    REJECTED_LINES_SCHEMA,
    FileLoader,
    append_new_loads,
    quarantine_lines,
)
from roaslake.queries.incremental import quarantine_file_lines
from roaslake.session import session_options
from roaslake.sources.landing import MANIFEST_SCHEMA
from roaslake.sources.line_formats import INSIGHT_CSV_HEADER
from roaslake.sources.raw import ADS, SHOP, read_source
from roaslake.sources.tables import AppendTable
from tests.plain_parsers import parse_insight_line, parse_order_line
from tests.support import make_df, order, raw_orders, collect_sorted_rows, run_sql

BASE_NAME = "substring_index(file_name, '/', -1)"


def make_order_line(order_id):
    return f'{{"order_id": {order_id}, "total_price": 1.005, "_dlt_load_id": "1"}}'


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    malformed_line_nos = {1, 77, 78, 300}
    lines = [
        "oops" if line_no in malformed_line_nos else make_order_line(line_no)
        for line_no in range(1, 301)
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.jsonl").write_text("\n".join(lines))
    (tmp_path / "landing/b.jsonl.gz").write_bytes(
        gzip.compress(f"{make_order_line(2)}\n\n".encode())
    )
    loader = FileLoader(spark, SHOP, f"{tmp_path}/tables")

    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loader.load_folder(f"{tmp_path}/landing", label="monday")

    assert collect_sorted_rows(
        loader.quarantine.read(), BASE_NAME, "line_no", "reason", "line_text"
    ) == [
        *(
            ("a.jsonl", line_no, "malformed", "oops")
            for line_no in sorted(malformed_line_nos)
        ),
        ("b.jsonl.gz", 2, "blank", ""),
    ]
    assert collect_sorted_rows(
        loader.totals_per_file(), BASE_NAME, "lines", "rejected", "amount_eur"
    ) == [
        ("a.jsonl", 300, 4, Decimal("1.01") * 296),
        ("b.jsonl.gz", 2, 1, Decimal("1.01")),
    ]
    assert read_source(spark, SHOP, f"{tmp_path}/tables/raw").count() == 297


def test_only_first_csv_line_is_treated_as_header(spark, tmp_path):
    header = ",".join(INSIGHT_CSV_HEADER)
    record = "2025-01-01,7,name,1.5,10,1,17.5"
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_bytes(
        f"{header}\r\n{record}\r\n{header}\r\n".encode()
    )
    (tmp_path / "landing/b.csv").write_text(f"{record}\n{record}\n")
    loader = FileLoader(spark, ADS, f"{tmp_path}/tables")

    for _ in range(2):
        loader.load_folder(f"{tmp_path}/landing", label="monday")

    assert (
        collect_sorted_rows(loader.raw.read(), "campaign_id", "_dlt_load_id")
        == [(7, "17.5")] * 2
    )
    assert collect_sorted_rows(loader.quarantine.read(), "line_no", "column_name") == [
        (3, "date")
    ]


def test_manifest_maps_chunks_to_original_file_name_and_line_numbers(spark, tmp_path):
    record = "2025-01-01,7,name,1.5,10,1,17.5"
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.2").write_text(f"{record}\noops\n")
    manifest_df = make_df(
        spark, [(f"file:{tmp_path}/landing/a.2", "a.csv", 500)], MANIFEST_SCHEMA
    )
    loader = FileLoader(spark, ADS, f"{tmp_path}/tables", manifest_df)

    loader.load_folder(f"{tmp_path}/landing", label="monday")

    assert loader.raw.read().count() == 1
    assert collect_sorted_rows(loader.quarantine.read(), "file_name", "line_no") == [
        ("a.csv", 502)
    ]


def test_quarantine_lines_is_idempotent(spark, tmp_path):
    rows = [("a", 1, "oops"), ("a", 2, "oops"), ("a", 3, make_order_line(1))]
    lines_df = make_df(spark, rows, "file_name string, line_no long, line_text string")
    quarantine = AppendTable(spark, str(tmp_path), REJECTED_LINES_SCHEMA)

    quarantine_lines({SHOP: lines_df}, quarantine)
    quarantine_lines({SHOP: lines_df, ADS: lines_df}, quarantine)

    expected = [("ads", 2), ("ads", 3), ("shop", 1), ("shop", 2)]
    assert collect_sorted_rows(quarantine.read(), "source", "line_no") == expected


def test_quarantined_sample_lines_match_reference_parsers(spark, medium_tables):
    lines = run_sql(
        """SELECT 'ads' AS source, * FROM insight_file_lines WHERE line_no > 1
        UNION ALL SELECT 'shop', * FROM order_file_lines ORDER BY ALL""",
        medium_tables,
    )
    expected = []
    for source, file_name, line_no, text in (
        line.values() for line in lines.to_pylist()
    ):
        reason, column, _ = (
            parse_order_line if source == "shop" else parse_insight_line
        )(text)
        if reason:
            expected.append((source, file_name, line_no, reason, column, text))
    assert (
        expected
        and collect_sorted_rows(quarantine_file_lines(spark, medium_tables)) == expected
    )


def test_appends_new_loads_in_full_and_skips_existing_load_ids(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SHOP.schema)
    append_new_loads(table, raw_orders(spark, order(1, load_id="1")))
    incoming_df = raw_orders(
        spark, order(2, load_id="1"), *[order(None, load_id="2")] * 2
    )

    assert collect_sorted_rows(append_new_loads(table, incoming_df)) == [
        ("1", 1, "skipped"),
        ("2", 2, "appended"),
    ]
    assert collect_sorted_rows(append_new_loads(table, incoming_df)) == [
        ("1", 1, "skipped"),
        ("2", 2, "skipped"),
    ]
    assert collect_sorted_rows(table.read(), "_dlt_load_id", "order_id") == [
        ("1", 1),
        ("2", None),
        ("2", None),
    ]
