"""DuckDB SQL equivalents of the queries in ``report``."""

from roaslake.queries.models_sql import (
    ALL_INSIGHTS,
    ALL_ORDERS,
    HISTORY_CTES,
    LOADED_AT,
    INCOMING_WEEK_END,
    model_ctes,
    model_ctes_from_staged,
    staged_insights,
    staged_orders,
)

STAGE_ORDERS = f"{HISTORY_CTES} SELECT * EXCLUDE (load_id) FROM staged_orders"

STAGE_INSIGHTS = f"{HISTORY_CTES} SELECT * EXCLUDE (load_id) FROM staged_insights"

FIRST_ORDERS = f"{HISTORY_CTES} SELECT * FROM firsts"

ORDERS_WITH_FIRST_ORDER = f"""{HISTORY_CTES}
SELECT order_id, customer_id, order_date, order_value_eur, first_order_date, customer_type
FROM typed_orders"""

DAILY_ORDERS = f"{HISTORY_CTES} SELECT * FROM order_days"

DAILY_SPEND = f"{HISTORY_CTES} SELECT * FROM spend_days"

DAILY_PERFORMANCE = f"{HISTORY_CTES} SELECT * FROM report"

EXPORT_DASHBOARD_REPORT = f"""{HISTORY_CTES}
SELECT row_number() OVER (ORDER BY report_date) AS row_no, * FROM report"""

_VALID_ORDER_FILTER = "order_id IS NOT NULL AND coalesce(order_value_eur >= 0, false)"
_VALID_INSIGHT_FILTER = "coalesce(spend_eur >= 0, true)"
_VALID_ROWS_CTES = model_ctes_from_staged(
    f"{staged_orders(ALL_ORDERS)} WHERE {_VALID_ORDER_FILTER}",
    f"{staged_insights(ALL_INSIGHTS)} WHERE {_VALID_INSIGHT_FILTER}",
    INCOMING_WEEK_END,
)
REPORT_WITH_QUARANTINE = f"""{_VALID_ROWS_CTES},
bad_orders AS (FROM {staged_orders(ALL_ORDERS)} WHERE NOT ({_VALID_ORDER_FILTER})),
bad_insights AS (FROM {staged_insights(ALL_INSIGHTS)} WHERE NOT {_VALID_INSIGHT_FILTER})
SELECT *,
    (SELECT count(*) FROM bad_orders WHERE order_date = report_date) AS quarantined_orders,
    (SELECT count(*) FROM bad_insights WHERE spend_date = report_date) AS quarantined_insights
FROM report"""

_COMPLETED_LOAD_FILTER = "_dlt_load_id IN (SELECT load_id FROM load_log WHERE status = 0 AND schema_name = '{}')"
_COMPLETED_LOADS_CTES = model_ctes(
    f"(FROM raw_orders WHERE {_COMPLETED_LOAD_FILTER.format('shop')})",
    f"(FROM raw_insights WHERE {_COMPLETED_LOAD_FILTER.format('ads')})",
)
REPORT_FROM_COMPLETED_LOADS = f"{_COMPLETED_LOADS_CTES} SELECT * FROM report"

_AS_OF_FILTER = f"{LOADED_AT} <= TIMESTAMP '2025-10-15 04:30:00'"
_AS_OF_CTES = model_ctes(
    f"(FROM raw_orders WHERE {_AS_OF_FILTER})",
    f"(FROM raw_insights WHERE {_AS_OF_FILTER})",
    "DATE '2025-10-14'",
)
REPORT_AS_OF = f"{_AS_OF_CTES} SELECT * FROM report"
