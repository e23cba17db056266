"""DuckDB reference SQL for the ``incremental`` queries, always computed as a full rebuild."""

from collections.abc import Callable

from roaslake.queries.models_sql import (
    ALL_INSIGHTS,
    ALL_ORDERS,
    HISTORY_CTES,
    HISTORY_AND_INCOMING_CTES,
    INSIGHT_RANKING,
    LOADED_AT,
    ORDER_RANKING,
    round_to_cents,
    euros,
    staged_insights,
    staged_orders,
)


def _append_outcomes_sql(source: str, table: str) -> str:
    return f"""
    SELECT '{source}' AS source, _dlt_load_id AS load_id, offered_rows,
        if(known_rows IS NULL, 'appended', 'skipped') AS outcome,
        coalesce(known_rows, offered_rows) AS stored_rows
    FROM (SELECT _dlt_load_id, count(*) AS offered_rows FROM incoming_{table} GROUP BY ALL)
    LEFT JOIN (SELECT _dlt_load_id, count(*) AS known_rows FROM raw_{table} GROUP BY ALL)
        USING (_dlt_load_id)"""


def _null_safe_equal_sql(*columns: str) -> str:
    return " AND ".join(
        f"later.{name} IS NOT DISTINCT FROM earlier.{name}" for name in columns
    )


APPEND_NEW_LOADS = f"{_append_outcomes_sql('shop', 'orders')} UNION ALL {_append_outcomes_sql('ads', 'insights')}"

MERGE_ORDERS = f"""
SELECT later.*, CASE WHEN earlier.load_id IS NULL THEN 'inserted'
    WHEN {_null_safe_equal_sql("customer_id", "created_at_utc", "order_value_eur", "discount_code")}
    THEN 'unchanged' ELSE 'updated' END AS change
FROM {staged_orders(ALL_ORDERS)} AS later
LEFT JOIN {staged_orders("raw_orders")} AS earlier ON {_null_safe_equal_sql("order_id")}"""

MERGE_INSIGHTS = f"""
SELECT later.*, CASE WHEN earlier.load_id IS NULL THEN 'inserted'
    WHEN {_null_safe_equal_sql("spend_eur", "impressions", "clicks")} THEN 'unchanged' ELSE 'updated' END AS change
FROM {staged_insights(ALL_INSIGHTS)} AS later
LEFT JOIN {staged_insights("raw_insights")} AS earlier ON {_null_safe_equal_sql("spend_date", "campaign_id")}"""

REFRESH_FIRST_ORDERS = f"""
SELECT customer_id, CASE WHEN earlier.customer_id IS NULL THEN 'added'
        WHEN later.customer_id IS NULL THEN 'removed' ELSE 'moved' END AS change,
    earlier.first_order_date AS old_first_order_date, later.first_order_date AS new_first_order_date
FROM ({HISTORY_CTES} FROM firsts) AS earlier
FULL JOIN ({HISTORY_AND_INCOMING_CTES} FROM firsts) AS later USING (customer_id)
WHERE NOT ({_null_safe_equal_sql("customer_id", "first_order_date")})"""

REFRESH_REPORT = f"""
SELECT later.*, CASE WHEN earlier.report_date IS NULL THEN 'added'
    WHEN later IS DISTINCT FROM earlier THEN 'restated' ELSE 'unchanged' END AS change
FROM ({HISTORY_AND_INCOMING_CTES} FROM report) AS later
LEFT JOIN ({HISTORY_CTES} FROM report) AS earlier ON {_null_safe_equal_sql("report_date")}"""

ORDER_VERSION_HISTORY = f"""
WITH starts AS (
    SELECT *, (customer_id, created_at_utc, order_value_eur, discount_code) AS content
    FROM {staged_orders("raw_orders", per="order_id, _dlt_load_id")}
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY order_id ORDER BY load_id::DECIMAL(38,18)))
SELECT * EXCLUDE (load_id, content), (row_number() OVER by_load)::INT AS version_no,
    load_id AS valid_from_load, lead(load_id) OVER by_load AS valid_to_load
FROM starts WINDOW by_load AS (PARTITION BY order_id ORDER BY load_id::DECIMAL(38,18))"""


def _rollback_changes_sql(
    source: str, table: str, staging_sql: Callable[[str], str], columns: str
) -> str:
    completed_load_ids = (
        f"(SELECT load_id FROM load_log WHERE status = 0 AND schema_name = '{source}')"
    )
    retained_rows = f"(FROM {table} WHERE _dlt_load_id IN {completed_load_ids})"
    return f"""
    SELECT '{source}' AS source, was.id AS record_id, was.day AS spend_date,
        if(stays.load_id IS NULL, 'removed', 'restored') AS change,
        was.load_id AS withdrawn_load_id, was.amount AS withdrawn_amount_eur,
        stays.load_id, stays.amount AS amount_eur
    FROM (SELECT {columns}, load_id FROM {staging_sql(table)}) AS was (id, day, amount)
    LEFT JOIN (SELECT {columns}, load_id FROM {staging_sql(retained_rows)}) AS stays (id, day, amount)
        ON was.id IS NOT DISTINCT FROM stays.id AND was.day IS NOT DISTINCT FROM stays.day
    WHERE was.load_id NOT IN {completed_load_ids}"""


ROLLBACK_LOADS = f"""
{_rollback_changes_sql("shop", "raw_orders", staged_orders, "order_id, NULL::DATE, order_value_eur")}
UNION ALL
{_rollback_changes_sql("ads", "raw_insights", staged_insights, "campaign_id, spend_date, spend_eur")}"""


def _compaction_stats_sql(
    source: str, table: str, key: str, order_by: str, amount: str
) -> str:
    return f"""
    SELECT '{source}' AS source, _dlt_load_id AS load_id, count(*) AS rows_before,
        count(*) FILTER (stays) AS kept_rows, count(*) FILTER (NOT stays) AS archived_rows,
        {euros(f"sum({round_to_cents(amount)}) FILTER (stays)")} AS kept_amount_eur
    FROM (SELECT *, {LOADED_AT} > TIMESTAMP '2025-12-04 05:30:00' AS is_new,
        is_new OR row_number() OVER (PARTITION BY {key}, is_new ORDER BY {order_by}) = 1 AS stays
        FROM {table})
    GROUP BY ALL"""


COMPACT_RAW_HISTORY = f"""
{_compaction_stats_sql("shop", "raw_orders", "order_id", ORDER_RANKING, "total_price")}
UNION ALL {_compaction_stats_sql("ads", "raw_insights", "date, campaign_id", INSIGHT_RANKING, "spend")}"""
