"""Ingestion into the raw tables, from landing files or as whole loads from another table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roaslake.frames import (
    broadcast_if_small,
    cached,
    run_in_parallel,
    materialize,
    union_all,
)
from roaslake.functions.loads import LOAD_ID
from roaslake.functions.money import MONEY_TYPE, round_money, money_sum
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.loads import count_rows_per_load
from roaslake.sources.landing import number_lines, scan_lines, with_positions
from roaslake.sources.line_formats import parse_insight_lines, parse_order_lines
from roaslake.sources.raw import ADS, SHOP, Source
from roaslake.sources.tables import AppendTable, RevisableTable

REJECTED_LINES_SCHEMA = (
    "source string, file_name string, line_no bigint, reason string, column_name string, "
    "line_text string"
)
FILE_SUMMARY_SCHEMA = f"file_name string, lines bigint, accepted bigint, rejected bigint, amount_eur {MONEY_TYPE}"


@dataclass(frozen=True)
class FileFormat:
    """The parser and header line count for a source's landing files."""

    parse: Callable[[DataFrame], DataFrame]
    header_lines: int

    def without_header(self, lines: DataFrame) -> DataFrame:
        return (
            lines.filter(f"line_no > {self.header_lines}")
            if self.header_lines
            else lines
        )


FILE_FORMATS = {
    SHOP: FileFormat(parse_order_lines, header_lines=0),
    ADS: FileFormat(parse_insight_lines, header_lines=1),
}


class FileLoader:
    """Loads a source's landing files into three tables under one location.

    The optional ``manifest`` lists multipart files; see ``number_lines``.

    Attributes:
        raw: The accepted rows, readable as the source's raw table.
        quarantine: The rejected lines with their file name, line number and rejection reason.
        receipts: Line counts and the total amount per file, for reconciliation with the sender.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        location: str,
        manifest: DataFrame | None = None,
    ):
        self._spark = spark
        self._source = source
        self._manifest = manifest
        self.raw = AppendTable(spark, f"{location}/raw", source.schema)
        self.quarantine = AppendTable(
            spark, f"{location}/quarantine", REJECTED_LINES_SCHEMA
        )
        self.receipts = AppendTable(spark, f"{location}/receipts", FILE_SUMMARY_SCHEMA)

    def load_folder(self, folder: str, label: str) -> None:
        """Load all files in a completed batch. Use streaming if files are still arriving."""
        self.load(scan_lines(self._spark.read, folder), label)

    def load(self, scanned_lines: DataFrame, label: str) -> None:
        """Parse the scanned lines once and append to all three tables.

        Appends are idempotent per ``label``, so retrying an interrupted load completes it.
        """
        file_format = FILE_FORMATS[self._source]
        parsed_df = file_format.parse(with_positions(scanned_lines))
        (text_if_rejected,) = named_columns(
            line_text="if(reason IS NULL, NULL, line_text)"
        )
        with cached(parsed_df.withColumn("line_text", text_if_rejected)) as cached_df:
            lines = file_format.without_header(number_lines(cached_df, self._manifest))
            accepted_df = lines.filter("reason IS NULL").selectExpr(
                *self._source.columns
            )
            run_in_parallel(
                self._spark,
                lambda: self.raw.append(accepted_df, label),
                lambda: self.quarantine.append(
                    _select_rejected_lines(lines, self._source), label
                ),
            )
            self.receipts.append(self._receipts(lines), label)

    def totals_per_file(self) -> DataFrame:
        """Aggregate ``receipts`` by file name, since multiple loads may use the same name."""
        count_exprs = {
            name: f"sum({name})" for name in ("lines", "accepted", "rejected")
        }
        agg_columns = named_columns(**count_exprs, amount_eur=money_sum("amount_eur"))
        return self.receipts.read().groupBy("file_name").agg(*agg_columns)

    def _receipts(self, lines: DataFrame) -> DataFrame:
        amount_expr = round_money(
            f"if(reason IS NULL, {self._source.amount_column}, NULL)"
        )
        return lines.groupBy("file_name").agg(
            *named_columns(
                lines="count(*)",
                accepted="count_if(reason IS NULL)",
                rejected="count(reason)",
                amount_eur=money_sum(amount_expr),
            )
        )


def quarantine_lines(
    lines_by_source: Mapping[Source, DataFrame], quarantine: AppendTable
) -> None:
    """Parse numbered lines and quarantine the rejected ones, skipping any already quarantined."""
    rejected_df = union_all(
        _select_rejected_lines(
            FILE_FORMATS[source].parse(FILE_FORMATS[source].without_header(lines)),
            source,
        )
        for source, lines in lines_by_source.items()
    )
    quarantine.append_missing(rejected_df, ("source", "file_name", "line_no"))


def append_new_loads(
    table: AppendTable | RevisableTable, incoming_df: DataFrame
) -> DataFrame:
    """Atomically append the incoming loads that are not yet in the raw table.

    Each load is appended or skipped in full. Returns each incoming load ID with its ``row_count``
    and its ``outcome``, either ``appended`` or ``skipped``.
    """
    existing_loads = (
        table.read()
        .select(LOAD_ID)
        .distinct()
        .select("*", *named_columns(is_known="true"))
    )
    load_summary = materialize(
        count_rows_per_load(incoming_df)
        .join(existing_loads, LOAD_ID, "left")
        .select(
            LOAD_ID,
            "row_count",
            *named_columns(outcome="if(is_known, 'skipped', 'appended')"),
        )
    )
    new_loads = load_summary.filter("outcome = 'appended'").select(LOAD_ID)
    if not new_loads.isEmpty():
        new_rows = incoming_df.join(broadcast_if_small(new_loads), LOAD_ID, "left_semi")
        table.append(new_rows.select(*incoming_df.columns))
    return load_summary


def _select_rejected_lines(lines: DataFrame, source: Source) -> DataFrame:
    return lines.filter("reason IS NOT NULL").selectExpr(
        f"{literal(source.name)} AS source",
        "file_name",
        "line_no",
        "reason",
        "column_name",
        "line_text",
    )
