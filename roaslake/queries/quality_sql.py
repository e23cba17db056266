"""DuckDB reference SQL for the ``quality`` queries."""

from roaslake.queries.models_sql import (
    ALL_INSIGHTS,
    ALL_ORDERS,
    HISTORY_CTES,
    HISTORY_AND_INCOMING_CTES,
    LOAD_NUMBER,
    LOADED_AT,
    to_berlin_date,
    euros,
    bigint_or_zero,
)


def _seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def _freshness_status(age_seconds: str, warn_hours: str = "26") -> str:
    return f"""CASE WHEN {age_seconds} IS NULL OR {age_seconds} > 48 * 3600 THEN 'error'
        WHEN {age_seconds} > {warn_hours} * 3600 THEN 'warn' ELSE 'pass' END"""


def freshness_sql(
    as_of: str,
    orders: str = "raw_orders",
    insights: str = "raw_insights",
    warn_hours: str = "26",
) -> str:
    return f"""
    SELECT *, {_seconds_between("max_loaded_at", as_of)} AS age_seconds,
        {_freshness_status("age_seconds", warn_hours)} AS status
    FROM (SELECT 'shop' AS source, max({LOADED_AT}) AS max_loaded_at FROM {orders}
        UNION ALL SELECT 'ads', max({LOADED_AT}) FROM {insights})"""


SOURCE_FRESHNESS = freshness_sql("TIMESTAMP '2026-01-01 05:30:00'")

RAW_SOURCE_ROWS = f"""(
    SELECT 'shop' AS source, _dlt_load_id, order_id AS id, NULL::DATE AS key_date,
        {to_berlin_date("created_at")} AS day, total_price AS amount
    FROM {ALL_ORDERS}
    UNION ALL SELECT 'ads', _dlt_load_id, campaign_id, date, date, spend FROM {ALL_INSIGHTS})"""

FRESHNESS_HISTORY = f"""
WITH loads AS (SELECT DISTINCT source AS origin, {LOADED_AT} AS loaded_at FROM {RAW_SOURCE_ROWS}),
seen AS (
    SELECT *,
        (SELECT max(loaded_at) FROM loads
            WHERE origin = source AND loaded_at <= started_at) AS max_loaded_at,
        (SELECT max(inserted_at) FROM load_log
            WHERE schema_name = source AND status = 0 AND inserted_at <= started_at
        ) AS max_completed_at
    FROM (SELECT run_id, started_at, unnest(['shop', 'ads']) AS source FROM scheduled_runs))
SELECT run_id, source, max_loaded_at, {_seconds_between("max_loaded_at", "started_at")} AS age_seconds,
    {_freshness_status("age_seconds")} AS status, max_completed_at,
    {_freshness_status(_seconds_between("max_completed_at", "started_at"))} AS log_status
FROM seen"""

CHECK_RESULTS = """
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (VALUES
    ('stage_orders', 'order_id_unique', 'error', (SELECT count(*) FROM (
        SELECT order_id FROM staged_orders GROUP BY ALL HAVING count(order_id) > 1))),
    ('stage_orders', 'order_id_not_null', 'error',
        (SELECT count(*) FROM staged_orders WHERE order_id IS NULL)),
    ('stage_orders', 'order_value_eur_not_null', 'error',
        (SELECT count(*) FROM staged_orders WHERE order_value_eur IS NULL)),
    ('stage_orders', 'order_value_eur_min_0', 'error',
        (SELECT count(*) FROM staged_orders WHERE order_value_eur < 0)),
    ('stage_insights', 'spend_date_campaign_id_unique', 'error', (SELECT count(*) FROM (
        SELECT spend_date, campaign_id FROM staged_insights GROUP BY ALL HAVING count(*) > 1))),
    ('stage_insights', 'spend_eur_min_0', 'error',
        (SELECT count(*) FROM staged_insights WHERE spend_eur < 0)),
    ('daily_performance', 'report_date_unique', 'error', (SELECT count(*) FROM (
        SELECT report_date FROM report GROUP BY ALL HAVING count(report_date) > 1))),
    ('daily_performance', 'report_date_not_null', 'error',
        (SELECT count(*) FROM report WHERE report_date IS NULL)),
    ('daily_performance', 'spend_without_orders', 'warn',
        (SELECT count(*) FROM report WHERE meta_spend_eur > 0 AND orders = 0))
) AS checks (model, check_name, severity, failures)"""

QUALITY_REPORT = HISTORY_AND_INCOMING_CTES + CHECK_RESULTS

CHECK_UNIQUE_ORDERS = """
SELECT order_id::VARCHAR AS order_id, sum(copies)::BIGINT AS n_records, count(*) AS n_loads,
    count(*) FILTER (variants > 1) AS conflicting_loads
FROM (SELECT order_id, _dlt_load_id, sum(copies) AS copies, count(*) AS variants
    FROM (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL) GROUP BY ALL)
WHERE order_id IS NOT NULL GROUP BY ALL HAVING n_records > 1"""

CHECK_UNIQUE_INSIGHTS = """
SELECT date AS spend_date, campaign_id::VARCHAR AS campaign_id, sum(copies)::BIGINT AS n_records,
    count(*) AS n_loads, count(*) FILTER (variants > 1) AS conflicting_loads
FROM (SELECT date, campaign_id, _dlt_load_id, sum(copies) AS copies, count(*) AS variants
    FROM (SELECT *, count(*) AS copies FROM raw_insights GROUP BY ALL) GROUP BY ALL)
GROUP BY ALL HAVING n_records > 1"""

CHECK_NOT_NULL = f"""{HISTORY_AND_INCOMING_CTES},
listed AS (SELECT order_id, customer_id, order_date, order_value_eur, load_id FROM staged_orders)
SELECT 'order_id' AS column_name, * FROM listed WHERE order_id IS NULL
UNION ALL SELECT 'order_value_eur', * FROM listed WHERE order_value_eur IS NULL"""

CHECK_RANGE = f"""{HISTORY_AND_INCOMING_CTES}
SELECT 'stage_orders' AS model, order_id AS record_id, order_date AS record_date,
    order_value_eur AS amount_eur, load_id
FROM staged_orders WHERE order_value_eur < 0
UNION ALL
SELECT 'stage_insights', campaign_id, spend_date, spend_eur, load_id
FROM staged_insights WHERE spend_eur < 0"""

SPEND_WITHOUT_ORDERS = f"""{HISTORY_CTES}
SELECT report_date, meta_spend_eur FROM report WHERE meta_spend_eur > 0 AND orders = 0"""

MISSING_SPEND_DAYS = f"""{HISTORY_CTES},
delivered AS (
    SELECT spend_date AS report_date, count(*) AS insight_rows, count(spend_eur) AS amounts
    FROM staged_insights GROUP BY ALL)
SELECT report_date,
    CASE WHEN amounts > 0 THEN 'zero_spend' WHEN amounts = 0 THEN 'null_spend'
        ELSE 'no_rows' END AS reason,
    {bigint_or_zero("insight_rows")} AS insight_rows, orders, revenue_eur,
    (SELECT max(spend_date) FROM spend_days
        WHERE spend_date < report.report_date AND spend_eur > 0) AS last_spend_date
FROM report LEFT JOIN delivered USING (report_date) WHERE meta_spend_eur = 0"""

CHECKOUT_GAPS = f"""{HISTORY_CTES}
SELECT *, {_seconds_between("gap_start", "gap_end")} AS gap_seconds,
    greatest({to_berlin_date("gap_end")} - {to_berlin_date("gap_start")} - 1, 0)::INT AS empty_days
FROM (SELECT lag(created_at_utc) OVER (ORDER BY created_at_utc) AS gap_start,
        created_at_utc AS gap_end
    FROM staged_orders WHERE created_at_utc IS NOT NULL)
WHERE gap_end >= gap_start + INTERVAL 3 HOUR"""

_ROUNDED_CELLS = """
SELECT report_date, column_name,
    if(abs(cell) % 0.0002 = 0.00005, cell - cell % 0.0001, round(cell, 4))::DECIMAL(38,9) AS cell
FROM (SELECT report_date, COLUMNS(* EXCLUDE (report_date, clicks, impressions))::DECIMAL(30,9)
    FROM report)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (report_date))))"""
RECONCILE_REPORT = f"""
SELECT report_date, column_name, published.cell AS expected, rebuilt.cell AS actual
FROM ({HISTORY_CTES} {_ROUNDED_CELLS}) AS published
JOIN ({HISTORY_AND_INCOMING_CTES} {_ROUNDED_CELLS}) AS rebuilt USING (report_date, column_name)
WHERE published.cell IS DISTINCT FROM rebuilt.cell"""

LOAD_AUDIT = f"""
WITH delivered AS (
    SELECT source, _dlt_load_id AS load_id, count(*) AS all_rows,
        count(DISTINCT (id, key_date)) AS all_keys, min(day) AS first_date, max(day) AS last_date
    FROM {RAW_SOURCE_ROWS} GROUP BY ALL),
logged AS (
    SELECT schema_name AS source, load_id, min(inserted_at) AS completed_at
    FROM load_log WHERE status = 0 AND schema_name IN ('shop', 'ads') GROUP BY ALL)
SELECT source, load_id,
    if(completed_at IS NULL, 'unlogged', if(all_rows IS NULL, 'empty', 'complete')) AS state,
    {bigint_or_zero("all_rows")} AS row_count, {bigint_or_zero("all_keys")} AS key_count,
    first_date, last_date, completed_at
FROM delivered FULL JOIN logged USING (source, load_id)"""

UNDERSIZED_LOADS = f"""
WITH sized AS (
    SELECT source, _dlt_load_id AS load_id, {LOADED_AT} AS loaded_at, key_count,
        {to_berlin_date(LOADED_AT)} AS day,
        row_number() OVER (PARTITION BY source, day ORDER BY key_count DESC, {LOAD_NUMBER}) > 1
            AS adds_to_main_load
    FROM (SELECT source, load_id AS _dlt_load_id, key_count FROM ({LOAD_AUDIT})))
FROM (
    SELECT source, load_id, loaded_at, key_count,
        (SELECT median(key_count) FROM sized WHERE NOT adds_to_main_load
            AND source = own.source AND own.day - day BETWEEN 1 AND 14) AS usual_keys,
        adds_to_main_load
    FROM sized AS own)
WHERE key_count = 0 OR 2 * key_count < usual_keys"""

REPEATED_CHECKOUTS = f"""{HISTORY_CTES},
paid AS (
    FROM staged_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_value_eur > 0),
accounts AS (
    SELECT customer_id, count(*) > greatest(max(order_date) - min(order_date) + 1, 30) AS collective
    FROM paid GROUP BY ALL)
SELECT order_date, count(*) FILTER (NOT collective) AS repeated_orders,
    {euros("sum(order_value_eur) FILTER (NOT collective)")} AS repeated_revenue_eur,
    count(*) FILTER (collective) AS collective_matches,
    {euros("sum(order_value_eur) FILTER (collective)")} AS collective_revenue_eur
FROM (FROM paid QUALIFY created_at_utc - INTERVAL 10 MINUTE < lag(created_at_utc) OVER (
    PARTITION BY customer_id, order_value_eur ORDER BY created_at_utc))
JOIN accounts USING (customer_id)
GROUP BY ALL"""
