"""Read landing files as text lines, with their source file names and line numbers."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from roaslake.frames import broadcast_if_small, create_empty_df
from roaslake.functions.sql import literal, named_columns

MANIFEST_SCHEMA = "piece string, file_name string, lines_before bigint"

_CR = literal("\r")


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Return ``file_name``, ``block_start`` and ``line_text`` for each LF- or CRLF-delimited line.

    Pass ``spark.read`` or ``spark.readStream``. Large files are split across tasks, and
    ``block_start`` is the byte offset of the block that a line was read from.
    """
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        *named_columns(
            file_name="_metadata.file_path",
            block_start="_metadata.file_block_start",
            line_text=f"if(endswith(value, {_CR}), left(value, length(value) - 1), value)",
        )
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column that increases by one per line within each scanned block."""
    return lines.select("*", *named_columns(position="monotonically_increasing_id()"))


def number_lines(lines: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Convert ``position`` to ``line_no``, a 1-based line number within each file.

    Offsets come from per-block line counts, so a file's lines are never shuffled to one partition.
    The input is read twice and must be cached so that both reads see the same positions.

    A producer that splits large files lists them in a ``manifest``: each ``piece`` with its original
    ``file_name`` and ``lines_before`` offset. Those lines get the original file name and numbering.
    """
    scanned_df = lines.withColumnRenamed("file_name", "piece")
    block_stats_df = scanned_df.groupBy("piece", "block_start").agg(
        *named_columns(size="count(*)", last_position="max(position)")
    )
    if manifest is None:
        manifest = create_empty_df(lines.sparkSession, MANIFEST_SCHEMA)
    running_line_count = "sum(size) OVER (PARTITION BY piece ORDER BY block_start)"
    last_line_no = f"ifnull(lines_before, 0) + {running_line_count}"
    offsets_df = block_stats_df.join(manifest, "piece", "left").select(
        "piece",
        "block_start",
        *named_columns(
            file_name="ifnull(file_name, piece)",
            shift=f"{last_line_no} - last_position",
        ),
    )
    return (
        scanned_df.join(broadcast_if_small(offsets_df), ["piece", "block_start"])
        .select("*", *named_columns(line_no="position + shift"))
        .drop("piece", "block_start", "position", "shift")
    )
