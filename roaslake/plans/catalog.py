"""Publish the models to the session catalog for SQL access by analysts and dashboards."""

import re

from roaslake.functions.sql import literal
from roaslake.operators.customers import first_orders_sql
from roaslake.operators.daily import daily_orders_sql, daily_spend_sql
from roaslake.operators.staging import staging_sql
from roaslake.plans.build import MODEL_LAYERS, REPORT_MODEL
from roaslake.plans.models import Models
from roaslake.sources.raw import ADS, SHOP, Source, build_source_sql
from roaslake.sources.report_store import ReportStore


def get_qualified_name(target: str, model: str) -> str:
    """A published model's name, such as ``marketing_staging.stage_orders``."""
    return f"{target}_{MODEL_LAYERS[model]}.{model}"


def publish_models(models: Models, target: str, location: str | None = None) -> None:
    """Create or replace five views and the report table, with one schema per layer.

    No data quality checks are run. The views are persistent but not materialized, so they reflect
    each load as it arrives. The report table is a snapshot. New schemas are created under
    ``location``, which defaults to the warehouse directory.
    """
    if not re.fullmatch(r"\w+", target, re.ASCII):
        raise ValueError(
            f"a target has only letters, digits and underscores, unlike {target!r}"
        )
    spark = models.spark
    for layer in set(MODEL_LAYERS.values()):
        location_clause = (
            f"LOCATION {literal(f'{location}/{layer}')}" if location else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {target}_{layer} {location_clause}")

    def build_staging_query(source: Source) -> str:
        raw_sql = build_source_sql(
            spark, source, f"{target}_staging", *models.inputs.locations(source)
        )
        return staging_sql(
            models.raw(source), raw_sql, source, models.settings.time_zone
        )

    orders_view = get_qualified_name(target, "stage_orders")
    insights_view = get_qualified_name(target, "stage_insights")
    view_queries = {
        "stage_orders": build_staging_query(SHOP),
        "stage_insights": build_staging_query(ADS),
        "first_orders": first_orders_sql(orders_view),
        "daily_orders": daily_orders_sql(orders_view),
        "daily_spend": daily_spend_sql(insights_view),
    }
    for model, query in view_queries.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {get_qualified_name(target, model)} AS {query}"
        )

    marts_location = spark.catalog.getDatabase(
        f"{target}_{MODEL_LAYERS[REPORT_MODEL]}"
    ).locationUri
    store = ReportStore(
        spark, f"{marts_location}/report", get_qualified_name(target, REPORT_MODEL)
    )
    store.replace(models.daily_performance)
