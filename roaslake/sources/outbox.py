"""Outbox table of alerts queued for a delivery service to post to the team's chat."""

from pyspark.sql import DataFrame, SparkSession

from roaslake.functions.sql import literal
from roaslake.sources.tables import AppendTable

OUTBOX_SCHEMA = (
    "report_date date, action string, text string, payload string, raised_by string"
)
OUTBOX_KEY = ("report_date", "action")


class Outbox:
    """Stores one alert per date and action. Alerts are immutable, even if the metrics change."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = AppendTable(spark, location, OUTBOX_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def add(self, alerts: DataFrame, raised_by: str) -> None:
        """Insert routed alerts not already in the outbox, tagged with the job that raised them."""
        outbox_df = alerts.selectExpr(
            *OUTBOX_KEY, "text", "payload", f"{literal(raised_by)} raised_by"
        )
        self._table.append_missing(outbox_df, OUTBOX_KEY)
