"""File stream readers and a runner for ``foreachBatch`` queries."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery


def create_rate_limited_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches to roughly ``batch_bytes``, if given."""
    return spark.readStream.options(
        **({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {})
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    reader = (
        create_rate_limited_reader(spark, batch_bytes)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query with a given checkpoint location and trigger.

    Attributes:
        checkpoint: A folder on shared storage, unique to this query, used to resume after a stop.
        interval: The trigger interval, such as ``"5 minutes"``. If omitted, the query processes
            all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def label(self, batch_id: int) -> str:
        """Return a batch label that is stable across restarts and unique across streams."""
        return f"{uuid5(NAMESPACE_URL, self.checkpoint).hex}-{batch_id}"

    def start(
        self,
        stream_df: DataFrame,
        handle_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(handle_batch)
            .trigger(**trigger)
            .start()
        )
