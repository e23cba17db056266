"""DuckDB SQL equivalents of the queries in ``alerts``."""

from roaslake.operators.messages import (
    ROAS_ALERT_FIELDS,
    ROAS_ALERT_FOOTNOTE,
    ROAS_ALERT_HEADER,
    MESSAGE_TEMPLATES,
)
from roaslake.queries.models_sql import (
    ALL_INSIGHTS,
    ALL_ORDERS,
    HISTORY_CTES,
    INSIGHT_RANKING,
    LOADED_AT,
    ORDER_RANKING,
    INCOMING_WEEK_END,
    YEAR_END,
    YEAR_START,
    action,
    to_berlin_date,
    round_to_cents,
    calendar_sql,
    euros,
    bigint_or_zero,
    float_ratio,
    decimal_ratio,
)

MEASURES = (
    "meta_spend_eur, revenue_eur, orders, new_customers, blended_roas, blended_cac_eur"
)


def _format_german_number(value: str, suffix: str = "") -> str:
    formatted = f"translate(format('{{:,.2f}}', {value}::VARCHAR::DOUBLE), ',.', '.,')"
    return f"coalesce({formatted} || '{suffix}', '–')"


def _template_to_sql(template: str) -> str:
    return "('" + template.replace("{", "' || ").replace("}", " || '") + "')"


_DISPLAY_COLUMNS = f"""report_date::VARCHAR AS date_text, {_format_german_number("blended_roas")} AS roas_text,
    {_format_german_number("meta_spend_eur", " €")} AS spend_text, {_format_german_number("revenue_eur", " €")} AS revenue_text,
    new_customers::VARCHAR AS new_customers_text, {_format_german_number("blended_cac_eur", " €")} AS cac_text"""

_TEXT_BY_ACTION = " ".join(
    f"WHEN '{name}' THEN {_template_to_sql(text)}"
    for name, text in MESSAGE_TEMPLATES.items()
)


def messages_sql(requests: str, threshold: str = "1.5") -> str:
    """Build a subquery returning the report metrics, action and message for each requested date."""
    return f"""(
    SELECT *, CASE action
        WHEN 'no_action' THEN NULL
        WHEN 'roas_alert' THEN json_object('text', text, 'blocks', json_array(
            json_object('type', 'header',
                'text', json_object('type', 'plain_text', 'text', '{ROAS_ALERT_HEADER}')),
            json_object('type', 'section',
                'fields', [json_object('type', 'mrkdwn', 'text', field) FOR field IN fields]),
            json_object('type', 'context',
                'elements', [json_object('type', 'mrkdwn', 'text', '{ROAS_ALERT_FOOTNOTE}')])))
        ELSE json_object('text', text) END::VARCHAR AS payload
    FROM (SELECT *, CASE action {_TEXT_BY_ACTION} END AS text,
            [{", ".join(map(_template_to_sql, ROAS_ALERT_FIELDS))}] AS fields
        FROM (SELECT *, orders IS NOT NULL AS has_row, {action(threshold)} AS action, {_DISPLAY_COLUMNS},
                '1,5' AS threshold_text
            FROM {requests} LEFT JOIN report USING (report_date))))"""


RUN_REQUESTS = f"""(
    SELECT run_id, started_at, {to_berlin_date("started_at")} - 1 AS report_date,
        coalesce(roas_threshold, 1.5) AS threshold
    FROM scheduled_runs)"""

_EXPECTED_DAYS = messages_sql(calendar_sql(INCOMING_WEEK_END))

CLASSIFY_DAYS = f"""{HISTORY_CTES}
SELECT report_date, has_row, meta_spend_eur, orders, blended_roas, action FROM {_EXPECTED_DAYS}"""

MISSING_DAYS = (
    f"{HISTORY_CTES} SELECT report_date FROM {_EXPECTED_DAYS} WHERE NOT has_row"
)

REPORT_DAY = f"{HISTORY_CTES} SELECT report_date, {MEASURES} FROM report WHERE report_date = {YEAR_END}"

REPORT_DAY_PER_RUN = f"""{HISTORY_CTES}
SELECT run_id, report_date, threshold, has_row, {MEASURES}, action
FROM {messages_sql(RUN_REQUESTS, "threshold")}"""

FORMAT_REPORT = f"{HISTORY_CTES} SELECT report_date, {_DISPLAY_COLUMNS} FROM report"

ROAS_ALERT_PAYLOADS = f"""{HISTORY_CTES}
SELECT report_date, text, array_to_string(fields, ' | ') AS field_texts, payload
FROM {_EXPECTED_DAYS} WHERE action = 'roas_alert'"""

DATA_WARNING_PAYLOADS = f"""{HISTORY_CTES}
SELECT report_date, text, payload FROM {_EXPECTED_DAYS} WHERE action = 'data_warning'"""

MISSING_DATA_PAYLOADS = f"""{HISTORY_CTES}
SELECT report_date, text, payload FROM {_EXPECTED_DAYS} WHERE action = 'missing_data'"""

ROUTE_ALERTS = f"""{HISTORY_CTES}
SELECT report_date, action, text, payload FROM {_EXPECTED_DAYS} WHERE action != 'no_action'"""

ALERT_STREAKS = f"""{HISTORY_CTES},
classified AS (SELECT *, {action()} AS action FROM report),
starts AS (
    SELECT *, action IS DISTINCT FROM lag(action) OVER (ORDER BY report_date) AS is_start
    FROM classified)
SELECT min(report_date) AS start_date, max(report_date) AS end_date, action, count(*)::INT AS days,
    {euros("sum(meta_spend_eur)")} AS spend_eur, {euros("sum(revenue_eur)")} AS revenue_eur,
    min(blended_roas) AS lowest_roas
FROM (SELECT *, sum(is_start::INT) OVER (ORDER BY report_date) AS streak FROM starts)
WHERE action != 'no_action' GROUP BY streak, action"""

THRESHOLD_SWEEP = f"""{HISTORY_CTES},
bases AS (
    SELECT *, unnest(['daily', '7d']) AS basis, unnest([blended_roas, blended_roas_7d]) AS roas
    FROM report),
classified AS (
    SELECT *, {action("threshold", "roas")} AS action
    FROM (SELECT *, (unnest(range(4, 13)) * 0.25)::DECIMAL(18,2) AS threshold FROM bases))
SELECT basis, threshold, count(*) FILTER (action = 'roas_alert') AS roas_alert_days,
    count(*) FILTER (action = 'data_warning') AS data_warning_days,
    count(*) FILTER (action = 'no_action') AS no_action_days,
    {euros("sum(meta_spend_eur) FILTER (action = 'roas_alert')")} AS alerted_spend_eur
FROM classified GROUP BY ALL"""

ALERT_DAY_TOP_CAMPAIGNS = f"""{HISTORY_CTES},
increases AS (
    SELECT today.spend_date AS report_date, today.campaign_id, today.spend_eur,
        {euros("earlier.spend_eur")} AS previous_spend_eur,
        (today.spend_eur - previous_spend_eur)::DECIMAL(18,2) AS increase_eur
    FROM staged_insights AS today
    LEFT JOIN staged_insights AS earlier
        ON earlier.campaign_id = today.campaign_id AND earlier.spend_date = today.spend_date - 7)
SELECT report_date,
    row_number() OVER (
        PARTITION BY report_date ORDER BY increase_eur DESC, campaign_id::BIGINT)::INT AS place,
    * EXCLUDE (report_date)
FROM increases
WHERE campaign_id IS NOT NULL AND increase_eur > 0
    AND report_date IN (SELECT report_date FROM report WHERE {action()} = 'roas_alert')
QUALIFY place <= 5"""

# Evaluate each run against two snapshots: the rows loaded as of its start time, and the final data.
ALERT_REPLAY = f"""
WITH looks AS (
    SELECT *, unnest([started_at, TIMESTAMP '9999-01-01']) AS clock FROM {RUN_REQUESTS}),
clocks AS (SELECT DISTINCT clock FROM looks),
order_rows AS MATERIALIZED (
    SELECT order_id, customer_id, {to_berlin_date("created_at")} AS report_date,
        {round_to_cents("total_price")} AS amount, {LOADED_AT} AS loaded_at,
        row_number() OVER (PARTITION BY order_id ORDER BY {ORDER_RANKING}) AS place
    FROM {ALL_ORDERS}),
insight_rows AS MATERIALIZED (
    SELECT date AS report_date, campaign_id, {round_to_cents("spend")} AS amount, {LOADED_AT} AS loaded_at,
        row_number() OVER (PARTITION BY date, campaign_id ORDER BY {INSIGHT_RANKING}) AS place
    FROM {ALL_INSIGHTS}),
seen_orders AS (
    SELECT *, min(report_date) OVER (PARTITION BY clock, customer_id) AS first_date
    FROM (SELECT clock, order_id, min(place) AS place
        FROM clocks JOIN order_rows ON loaded_at <= clock GROUP BY ALL) AS best (clock, id, best)
    JOIN order_rows ON order_id IS NOT DISTINCT FROM id AND place = best),
sales AS (
    SELECT clock, report_date, sum(amount) AS revenue, count(order_id) AS order_count,
        count(DISTINCT customer_id) FILTER (first_date = report_date) AS customers
    FROM seen_orders GROUP BY ALL),
spend AS (
    SELECT clock, report_date, sum(amount) AS spent
    FROM (FROM (SELECT DISTINCT clock, report_date FROM looks) JOIN insight_rows USING (report_date)
        WHERE loaded_at <= clock
        QUALIFY place = min(place) OVER (PARTITION BY clock, report_date, campaign_id))
    GROUP BY ALL),
figures AS (
    SELECT run_id, clock, {euros("spent")} AS meta_spend_eur, {euros("revenue")} AS revenue_eur,
        {bigint_or_zero("order_count")} AS orders, {bigint_or_zero("customers")} AS new_customers,
        {decimal_ratio("revenue_eur", "meta_spend_eur")} AS blended_roas,
        {decimal_ratio("meta_spend_eur", "new_customers")} AS blended_cac_eur
    FROM looks LEFT JOIN sales USING (clock, report_date) LEFT JOIN spend USING (clock, report_date)
    WHERE report_date >= {YEAR_START}),
classified AS (
    SELECT *, {action("threshold")} AS action FROM looks LEFT JOIN figures USING (run_id, clock))
SELECT run_id, report_date, {MEASURES}, action,
    lead(action) OVER (PARTITION BY run_id ORDER BY clock) AS final_action,
    action != final_action AS overturned
FROM classified QUALIFY clock = started_at"""


def _factor(numerator: str, denominator: str) -> str:
    return float_ratio(
        float_ratio(f"today.{numerator}", f"today.{denominator}"),
        float_ratio(f"sum(earlier.{numerator})", f"sum(earlier.{denominator})"),
    )


ROAS_DROP_CAUSES = f"""{HISTORY_CTES},
factors AS (
    SELECT today.report_date, today.blended_roas,
        {decimal_ratio("sum(earlier.revenue_eur)", "sum(earlier.meta_spend_eur)")} AS earlier_roas,
        {_factor("impressions", "meta_spend_eur")} AS reach_factor,
        {_factor("clicks", "impressions")} AS click_rate_factor,
        {_factor("orders", "clicks")} AS conversion_factor,
        {_factor("revenue_eur", "orders")} AS basket_factor
    FROM (FROM report WHERE {action()} = 'roas_alert') AS today
    LEFT JOIN report AS earlier ON today.report_date - earlier.report_date BETWEEN 1 AND 7
    GROUP BY today.report_date, today.blended_roas, today.meta_spend_eur, today.impressions,
        today.clicks, today.orders, today.revenue_eur)
SELECT * EXCLUDE (steps),
    ['reach', 'click_rate', 'conversion', 'basket'][
        list_position(steps, if(list_min(steps) < 1, list_min(steps), 'inf'))] AS main_cause
FROM (SELECT *, [reach_factor, click_rate_factor, conversion_factor, basket_factor] AS steps
    FROM factors)"""
