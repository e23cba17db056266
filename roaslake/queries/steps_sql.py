"""DuckDB SQL equivalents of the queries in ``steps``."""

from roaslake.queries.alerts_sql import messages_sql
from roaslake.queries.models_sql import (
    HISTORY_CTES,
    INSIGHT_RANKING,
    LOAD_NUMBER,
    LOADED_AT,
    ORDER_RANKING,
    YEAR_END,
    YEAR_START,
    to_berlin_date,
    round_to_cents,
    trim_to_null,
)

SCAN_ORDERS = "SELECT * FROM raw_orders"

SCAN_INSIGHTS = "SELECT * FROM raw_insights"

REPEATED_ORDER_IDS = """
SELECT order_id, count(order_id) AS n_records FROM raw_orders GROUP BY ALL HAVING n_records > 1"""

REPEATED_CAMPAIGN_DAYS = """
SELECT date, campaign_id, count(*) AS n_records FROM raw_insights
GROUP BY ALL HAVING n_records > 1"""

LOAD_TIMES = f"""
SELECT DISTINCT _dlt_load_id AS load_id, {LOAD_NUMBER} AS load_version, {LOADED_AT} AS loaded_at,
    {to_berlin_date("loaded_at")} - 1 AS last_closed_day
FROM raw_orders"""

LATEST_ORDERS = (
    f"SELECT DISTINCT ON (order_id) * FROM raw_orders ORDER BY {ORDER_RANKING}"
)

LATEST_INSIGHTS = f"""
SELECT DISTINCT ON (date, campaign_id) * FROM raw_insights ORDER BY {INSIGHT_RANKING}"""

CLEANED_VALUES = f"""
SELECT *, order_id::VARCHAR AS order_id_text, {to_berlin_date("created_at")} AS order_date,
    {round_to_cents("total_price")} AS order_value_eur, {trim_to_null("discount_code")} AS trimmed_code
FROM raw_orders"""

IDENTIFIED_ORDERS = f"""{HISTORY_CTES}
SELECT * EXCLUDE (load_id) FROM staged_orders WHERE customer_id IS NOT NULL"""

VIEW_SIZES = f"""{HISTORY_CTES}
SELECT 'stage_orders' AS model, count(*) AS row_count FROM staged_orders
UNION ALL SELECT 'stage_insights', count(*) FROM staged_insights
UNION ALL SELECT 'first_orders', count(*) FROM firsts
UNION ALL SELECT 'daily_orders', count(*) FROM order_days
UNION ALL SELECT 'daily_spend', count(*) FROM spend_days"""

TRADING_CALENDAR = f"""{HISTORY_CTES}
SELECT unnest(generate_series(first_day, {YEAR_END}, INTERVAL 1 DAY))::DATE AS report_date
FROM (SELECT coalesce(min(order_date), {YEAR_START}) AS first_day FROM staged_orders)"""

CALENDAR_WITH_SPEND = f"""{HISTORY_CTES}
SELECT * EXCLUDE (spend_date) FROM calendar LEFT JOIN spend_days ON spend_date = report_date"""

CALENDAR_WITH_ORDERS = f"""{HISTORY_CTES}
SELECT * EXCLUDE (order_date) FROM calendar LEFT JOIN order_days ON order_date = report_date"""

ZERO_FILLED_DAYS = f"{HISTORY_CTES} SELECT * FROM filled"

DAILY_RATIOS = f"""{HISTORY_CTES}
SELECT report_date, meta_spend_eur, revenue_eur, new_customers, blended_roas, blended_cac_eur
FROM report"""

WEEKLY_RATIOS = f"""{HISTORY_CTES}
SELECT weekly.*, blended_roas_7d, blended_cac_7d_eur FROM weekly JOIN report USING (report_date)"""

ORDERED_REPORT = f"{HISTORY_CTES} SELECT * FROM report ORDER BY report_date"

QUEUED_ALERTS = f"""{HISTORY_CTES}
SELECT report_date, action, text, payload, 'backfill' AS raised_by
FROM {messages_sql("calendar")} WHERE action != 'no_action'"""
