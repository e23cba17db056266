"""The six models that transform the raw sources into the report, as lazy DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roaslake.operators import customers, daily, report, staging
from roaslake.operators.checks import INSIGHT_CHECKS, ORDER_CHECKS, ModelChecks
from roaslake.settings import Settings
from roaslake.sources.raw import ADS, SHOP, Source, read_source


@dataclass(frozen=True)
class InputLocations:
    """Raw input locations: one or more Parquet directories or catalog tables per source."""

    orders: str | Sequence[str]
    insights: str | Sequence[str]

    def locations(self, source: Source) -> Sequence[str]:
        source_locations = self.orders if source is SHOP else self.insights
        return (
            [source_locations]
            if isinstance(source_locations, str)
            else source_locations
        )

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        return read_source(spark, source, *self.locations(source))


class Models:
    """Both sources and their downstream models. Each source is loaded on first access."""

    def __init__(self, spark: SparkSession, inputs: InputLocations, settings: Settings):
        self.spark = spark
        self.inputs = inputs
        self.settings = settings
        self.period = settings.period

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self.inputs.read(self.spark, SHOP)

    @cached_property
    def raw_insights(self) -> DataFrame:
        return self.inputs.read(self.spark, ADS)

    def raw(self, source: Source) -> DataFrame:
        return self.raw_orders if source is SHOP else self.raw_insights

    @property
    def raw_by_source(self) -> dict[Source, DataFrame]:
        return {SHOP: self.raw_orders, ADS: self.raw_insights}

    @cached_property
    def stage_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw_orders, self.settings.time_zone)

    @cached_property
    def stage_insights(self) -> DataFrame:
        return staging.stage_insights(self.raw_insights)

    def staged_with_raw_ids(self, source: Source) -> DataFrame:
        return staging.stage_with_raw_ids(
            self.raw(source), source, self.settings.time_zone
        )

    @property
    def staged_by_checks(self) -> dict[ModelChecks, DataFrame]:
        """A mapping from each staging model's checks to the DataFrame they validate."""
        return {
            ORDER_CHECKS: self.staged_with_raw_ids(SHOP),
            INSIGHT_CHECKS: self.staged_with_raw_ids(ADS),
        }

    @cached_property
    def first_orders(self) -> DataFrame:
        return customers.first_orders(self.stage_orders)

    @cached_property
    def daily_orders(self) -> DataFrame:
        return daily.daily_orders(self.staged_with_raw_ids(SHOP))

    @cached_property
    def daily_spend(self) -> DataFrame:
        return daily.daily_spend(self.stage_insights)

    @cached_property
    def daily_performance(self) -> DataFrame:
        return report.daily_performance(
            self.daily_orders, self.daily_spend, self.period
        )
