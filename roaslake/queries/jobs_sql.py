"""DuckDB reference SQL for the ``jobs`` queries."""

from roaslake.queries.alerts_sql import MEASURES, messages_sql
from roaslake.queries.models_sql import (
    ALL_INSIGHTS,
    ALL_ORDERS,
    HISTORY_CTES,
    HISTORY_AND_INCOMING_CTES,
    LOADED_AT,
    YEAR_END,
    euros,
    model_ctes,
    bigint_or_zero,
)
from roaslake.queries.quality_sql import CHECK_RESULTS, freshness_sql


def _daily_run_sql(
    run_date: str, orders: str = "raw_orders", insights: str = "raw_insights"
) -> str:
    report_date = f"DATE '{run_date}' - 1"
    return f"""{model_ctes(orders, insights, report_date)},
    sources AS ({freshness_sql(f"TIMESTAMP '{run_date} 05:30:00'", orders, insights)}),
    checks AS ({CHECK_RESULTS}),
    gates AS (
        SELECT {report_date} AS report_date,
            (SELECT arg_max(status, list_position(['pass', 'warn', 'error'], status))
                FROM sources) AS freshness,
            (SELECT count(*) FROM checks WHERE status = 'error') AS failed,
            (SELECT count(*) FROM checks WHERE status = 'warn') AS warned),
    outcomes AS (
        SELECT report_date, freshness,
            CASE WHEN freshness = 'error' THEN 'stale_source' WHEN failed > 0 THEN 'failed_checks'
                ELSE 'published' END AS outcome,
            if(freshness != 'error', failed, NULL) AS failed_checks,
            if(freshness != 'error', warned, NULL) AS warned_checks
        FROM gates),
    published AS (
        SELECT 'published' AS outcome, count(*) AS report_rows,
            {euros("sum(meta_spend_eur)")} AS meta_spend_eur,
            {euros("sum(revenue_eur)")} AS revenue_eur,
            {bigint_or_zero("sum(new_customers)")} AS new_customers,
            last(action ORDER BY report_date) AS action, last(text ORDER BY report_date) AS text
        FROM {messages_sql("calendar")})
    SELECT * FROM outcomes LEFT JOIN published USING (outcome)"""


DAILY_RUN = _daily_run_sql("2026-01-01")

DAILY_RUN_SEQUENCE = f"""
SELECT run_no, report_date, freshness, outcome, failed_checks, action,
    {bigint_or_zero("last_value(report_rows IGNORE NULLS) OVER so_far")} AS stored_days,
    {euros("last_value(revenue_eur IGNORE NULLS) OVER so_far")} AS stored_revenue_eur,
    count(text) OVER so_far AS outbox_rows
FROM (SELECT 1 AS run_no, * FROM ({DAILY_RUN})
    UNION ALL SELECT 2, * FROM ({_daily_run_sql("2026-01-02")})
    UNION ALL SELECT 3, * FROM ({_daily_run_sql("2026-01-03")})
    UNION ALL SELECT 4, * FROM ({_daily_run_sql("2026-01-08", ALL_ORDERS, ALL_INSIGHTS)}))
WINDOW so_far AS (ORDER BY run_no)"""

DAILY_RUN_RESTART = f"""
SELECT unnest(['before_report', 'before_alert', 'after_alert']) AS stop_point, outcome,
    {bigint_or_zero("report_rows")} AS report_rows, {euros("revenue_eur")} AS revenue_eur,
    (text IS NOT NULL)::BIGINT AS outbox_rows, nullif(action, 'no_action') AS action, text
FROM ({DAILY_RUN})"""

_MODEL_STATUS = f""",
tested AS (
    SELECT model, arg_max(status, list_position(['pass', 'warn', 'error'], status)) AS own_status
    FROM ({CHECK_RESULTS}) GROUP BY ALL),
listed (model, layer, needs, size) AS (VALUES
    ('stage_orders', 'staging', [], (SELECT count(*) FROM staged_orders)),
    ('stage_insights', 'staging', [], (SELECT count(*) FROM staged_insights)),
    ('first_orders', 'intermediate', ['stage_orders'], (SELECT count(*) FROM firsts)),
    ('daily_orders', 'intermediate', ['stage_orders'], (SELECT count(*) FROM order_days)),
    ('daily_spend', 'intermediate', ['stage_insights'], (SELECT count(*) FROM spend_days)),
    ('daily_performance', 'marts', ['stage_orders', 'stage_insights'],
        (SELECT count(*) FROM report))),
gated AS (
    SELECT *, EXISTS (FROM tested
        WHERE own_status = 'error' AND list_contains(needs, tested.model)) AS is_skipped
    FROM listed)
SELECT model, layer, if(layer = 'marts', 'table', 'view') AS materialized,
    if(is_skipped, 'skipped', coalesce(own_status, 'pass')) AS status,
    if(is_skipped, NULL, size) AS row_count
FROM gated LEFT JOIN tested USING (model)"""
BUILD_MODELS = f"""
SELECT 1 AS build_no, * FROM ({HISTORY_CTES}{_MODEL_STATUS})
UNION ALL SELECT 2, * FROM ({model_ctes(insights=ALL_INSIGHTS)}{_MODEL_STATUS})"""

DAILY_ROAS_ALERT = f"""{HISTORY_CTES}
SELECT report_date, {MEASURES}, action, text, payload
FROM {messages_sql(f"(SELECT {YEAR_END} AS report_date)")}"""

_ALERTS = f"SELECT * FROM {messages_sql('calendar')} WHERE action != 'no_action'"
ALERT_OUTBOX_BACKFILL = f"""
SELECT report_date, action, backfill_no, text, payload
FROM (SELECT 1 AS backfill_no, * FROM ({HISTORY_CTES} {_ALERTS})
    UNION ALL SELECT 2, * FROM ({HISTORY_AND_INCOMING_CTES} {_ALERTS}))
QUALIFY backfill_no = min(backfill_no) OVER (PARTITION BY report_date, action)"""


def _incremental_run_sql(
    run_no: int, run_date: str, orders: str, insights: str, warn_hours: str = "26"
) -> str:
    return f"""(
    {model_ctes(orders, insights, f"DATE '{run_date}' - 1")},
    statuses AS ({freshness_sql(f"TIMESTAMP '{run_date} 05:30:00'", orders, insights, warn_hours)})
    SELECT {run_no} AS run_no, *,
        (SELECT status FROM statuses WHERE source = 'shop') AS shop_freshness,
        (SELECT status FROM statuses WHERE source = 'ads') AS ads_freshness,
        if(freshness = 'error', NULL, (SELECT sum(failures) FROM ({CHECK_RESULTS})))::BIGINT
            AS failures
    FROM ({_daily_run_sql(run_date, orders, insights)}))"""


def _historical_run_sql(run_no: int, run_date: str) -> str:
    load_filter = f"WHERE {LOADED_AT} <= TIMESTAMP '{run_date} 05:30:00'"
    return _incremental_run_sql(
        run_no,
        run_date,
        f"(FROM raw_orders {load_filter})",
        f"(FROM raw_insights {load_filter})",
    )


_LATE_ADS_WARN_HOURS = "if(source = 'ads', 30, 26)"
INCREMENTAL_DAILY_RUN = f"""
SELECT run_no, report_date, shop_freshness, ads_freshness, outcome, failed_checks, failures, action,
    {bigint_or_zero("last_value(report_rows IGNORE NULLS) OVER so_far")} AS stored_days,
    {euros("last_value(meta_spend_eur IGNORE NULLS) OVER so_far")} AS stored_spend_eur,
    {euros("last_value(revenue_eur IGNORE NULLS) OVER so_far")} AS stored_revenue_eur,
    {bigint_or_zero("last_value(new_customers IGNORE NULLS) OVER so_far")} AS stored_new_customers,
    count(text) OVER so_far AS outbox_rows
FROM ({_historical_run_sql(1, "2025-12-10")}
    UNION ALL {_historical_run_sql(2, "2025-12-11")}
    UNION ALL {_incremental_run_sql(3, "2026-01-01", "raw_orders", "raw_insights")}
    UNION ALL {_incremental_run_sql(4, "2026-01-02", "raw_orders", "raw_insights", _LATE_ADS_WARN_HOURS)}
    UNION ALL {_incremental_run_sql(5, "2026-01-08", ALL_ORDERS, ALL_INSIGHTS)})
WINDOW so_far AS (ORDER BY run_no)"""

_MODEL_SUMMARY = f"""
SELECT model, layer, if(layer = 'marts', 'table', 'view') AS materialized, row_count, amount_eur
FROM (
    SELECT 'stage_orders' AS model, 'staging' AS layer, count(*) AS row_count,
        {euros("sum(order_value_eur)")} AS amount_eur FROM staged_orders
    UNION ALL SELECT 'stage_insights', 'staging', count(*), {euros("sum(spend_eur)")}
        FROM staged_insights
    UNION ALL SELECT 'first_orders', 'intermediate', count(*), NULL FROM firsts
    UNION ALL SELECT 'daily_orders', 'intermediate', count(*), {euros("sum(revenue_eur)")}
        FROM order_days
    UNION ALL SELECT 'daily_spend', 'intermediate', count(*), {euros("sum(spend_eur)")}
        FROM spend_days
    UNION ALL SELECT 'daily_performance', 'marts', count(*), {euros("sum(revenue_eur)")}
        FROM report)"""
PUBLISH_MODEL_CATALOG = f"""
SELECT 'built' AS phase, * FROM ({HISTORY_CTES}{_MODEL_SUMMARY})
UNION ALL SELECT 'loaded', * FROM ({HISTORY_CTES}{_MODEL_SUMMARY}) WHERE materialized = 'table'
UNION ALL SELECT 'loaded', * FROM ({HISTORY_AND_INCOMING_CTES}{_MODEL_SUMMARY})
    WHERE materialized = 'view'"""
