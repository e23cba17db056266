"""DuckDB SQL equivalents of the queries in ``analysis``."""

from roaslake.queries.incremental_sql import ORDER_VERSION_HISTORY
from roaslake.queries.models_sql import (
    HISTORY_CTES,
    INSIGHT_RANKING,
    LOAD_NUMBER,
    LOADED_AT,
    YEAR_END,
    YEAR_START,
    to_berlin_date,
    round_to_cents,
    euros,
    bigint_or_zero,
    float_ratio,
    decimal_ratio,
)

_LOAD_DAY = to_berlin_date(LOADED_AT)
_ROAS_AND_CAC = f"""{decimal_ratio("revenue_eur", "spend_eur")} AS roas,
    {decimal_ratio("spend_eur", "new_customers")} AS cac_eur"""

TRAILING_WINDOWS = f"""{HISTORY_CTES}
SELECT *, {_ROAS_AND_CAC} FROM (
    SELECT report_date, window_days, count(*)::INT AS days_covered,
        {euros("sum(meta_spend_eur)")} AS spend_eur, {euros("sum(revenue_eur)")} AS revenue_eur,
        {bigint_or_zero("sum(new_customers)")} AS new_customers
    FROM (SELECT report_date, unnest([7, 14, 28]) AS window_days FROM calendar)
    JOIN report AS earlier (day) ON day > report_date - window_days AND day <= report_date
    GROUP BY ALL)"""

PERIOD_PERFORMANCE = f"""{HISTORY_CTES},
periods AS (
    SELECT *, date_trunc(grain, report_date)::DATE AS period_start
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM report)),
sums AS (
    SELECT grain, period_start, count(*)::INT AS report_days,
        {euros("sum(meta_spend_eur)")} AS spend_eur, {euros("sum(revenue_eur)")} AS revenue_eur,
        {bigint_or_zero("sum(orders)")} AS orders, {bigint_or_zero("sum(new_customers)")} AS new_customers
    FROM periods GROUP BY ALL),
buyers AS (
    SELECT grain, period_start, count(DISTINCT customer_id) AS active_customers
    FROM periods LEFT JOIN staged_orders ON order_date = report_date GROUP BY ALL)
SELECT *, {_ROAS_AND_CAC} FROM sums JOIN buyers USING (grain, period_start)"""

SPEND_REVENUE_LAG_CORRELATION = f"""{HISTORY_CTES}
SELECT (later.report_date - earlier.report_date)::INT AS lag_days, count(*) AS pairs,
    nullif(corr(earlier.meta_spend_eur, later.revenue_eur), 'NaN') AS revenue_correlation,
    nullif(corr(earlier.meta_spend_eur, later.new_customers), 'NaN') AS new_customer_correlation
FROM report AS earlier
JOIN report AS later ON later.report_date BETWEEN earlier.report_date AND earlier.report_date + 14
GROUP BY ALL"""

SPEND_RESTATEMENTS = f"""
WITH loads AS (
    SELECT date AS spend_date, campaign_id::VARCHAR AS campaign_id, {round_to_cents("spend")} AS amount,
        {LOAD_NUMBER} AS load_number, {_LOAD_DAY} - date AS age
    FROM raw_insights WHERE age > 0
    QUALIFY row_number() OVER (
        PARTITION BY date, campaign_id, _dlt_load_id ORDER BY {INSIGHT_RANKING}) = 1)
SELECT spend_date, campaign_id, first(amount ORDER BY load_number) AS first_spend_eur,
    last(amount ORDER BY load_number) AS latest_spend_eur,
    (latest_spend_eur - first_spend_eur)::DECIMAL(18,2) AS change_eur,
    count(*) AS n_loads, max(age)::INT AS latest_age_days
FROM loads GROUP BY spend_date, campaign_id
HAVING first_spend_eur IS DISTINCT FROM latest_spend_eur"""

SPEND_MATURITY = f"""{HISTORY_CTES},
known AS (
    SELECT age_days AS age, date, campaign_id::VARCHAR AS campaign, {round_to_cents("spend")} AS amount
    FROM (SELECT *, unnest(range(greatest({_LOAD_DAY} - date, 0), 29)) AS age_days
        FROM raw_insights)
    QUALIFY row_number() OVER (
        PARTITION BY age_days, date, campaign_id ORDER BY {INSIGHT_RANKING}) = 1),
pairs AS (
    SELECT age_days, {euros("amount")} AS known, {euros("spend_eur")} AS final
    FROM (SELECT *, unnest(range(29)) AS age_days FROM staged_insights WHERE spend_date IS NOT NULL)
    LEFT JOIN known
        ON age = age_days AND date = spend_date AND campaign IS NOT DISTINCT FROM campaign_id)
SELECT age_days::INT AS age_days, {euros("sum(known)")} AS known_spend_eur,
    {euros("sum(final)")} AS final_spend_eur,
    {euros("sum(abs(known - final))")} AS absolute_gap_eur,
    count(*) FILTER (known != final) AS unsettled_pairs,
    {float_ratio("known_spend_eur", "final_spend_eur")} AS known_share
FROM range(29) AS ages (age_days) LEFT JOIN pairs USING (age_days) GROUP BY age_days"""

LATE_ORDERS = f"""{HISTORY_CTES},
arrivals AS (
    SELECT order_id::VARCHAR AS order_id, min({_LOAD_DAY}) AS arrival FROM raw_orders GROUP BY ALL)
SELECT order_date, count(*) AS orders, count(*) FILTER (arrival > order_date + 1) AS late_orders,
    {euros("sum(order_value_eur) FILTER (arrival > order_date + 1)")} AS late_revenue_eur,
    greatest(max(arrival - order_date), 0)::INT AS max_delay_days
FROM staged_orders JOIN arrivals USING (order_id) WHERE order_date IS NOT NULL GROUP BY ALL"""

ORDER_CORRECTIONS = f"""
WITH corrected AS (
    SELECT *, max(version_no) OVER (PARTITION BY order_id) AS versions
    FROM ({ORDER_VERSION_HISTORY}) QUALIFY versions > 1 AND version_no IN (1, versions))
SELECT order_date, count(*) FILTER (version_no = 1) AS corrected_orders,
    {euros("sum(order_value_eur) FILTER (version_no = 1)")} AS withdrawn_eur,
    {euros("sum(order_value_eur) FILTER (version_no > 1)")} AS replacement_eur,
    {euros("replacement_eur - withdrawn_eur")} AS change_eur
FROM corrected GROUP BY order_date"""

TIMEZONE_IMPACT = f"""{HISTORY_CTES},
in_utc AS (
    SELECT created_at_utc::DATE AS report_date, sum(order_value_eur) AS revenue
    FROM staged_orders GROUP BY ALL),
shifted AS (
    SELECT order_date AS report_date, count(*) AS shifted
    FROM staged_orders WHERE created_at_utc::DATE != order_date GROUP BY ALL)
SELECT report_date, meta_spend_eur, revenue_eur, blended_roas,
    {euros("revenue")} AS utc_revenue_eur, {decimal_ratio("utc_revenue_eur", "meta_spend_eur")} AS utc_roas,
    {bigint_or_zero("shifted")} AS shifted_orders,
    coalesce((blended_roas < 1.5) != (utc_roas < 1.5), false) AS crosses_threshold
FROM report LEFT JOIN in_utc USING (report_date) LEFT JOIN shifted USING (report_date)"""

SHORT_HISTORY_IMPACT = f"""{HISTORY_CTES},
short AS (
    SELECT report_date, count(*) AS customers
    FROM (SELECT min(order_date) AS report_date FROM staged_orders
        WHERE customer_id IS NOT NULL AND order_date >= {YEAR_START} GROUP BY customer_id)
    GROUP BY ALL)
SELECT report_date, new_customers, blended_cac_eur, {bigint_or_zero("customers")} AS short_new_customers,
    short_new_customers - new_customers AS false_new_customers,
    {decimal_ratio("meta_spend_eur", "short_new_customers")} AS short_cac_eur
FROM report LEFT JOIN short USING (report_date)"""

ROAS_WITHOUT_DISCOUNTS = f"""{HISTORY_CTES},
buyers AS (
    SELECT order_date AS report_date, customer_id, customer_type, count(discount_code) AS codes,
        sum(order_value_eur) FILTER (discount_code IS NULL) AS revenue
    FROM typed_orders GROUP BY ALL),
plain AS (
    SELECT report_date, meta_spend_eur, {euros("sum(revenue)")} AS plain_revenue_eur,
        count(*) FILTER (customer_type = 'new' AND codes = 0) AS plain_new_customers
    FROM report LEFT JOIN buyers USING (report_date) GROUP BY ALL),
summed AS (
    SELECT *, sum(meta_spend_eur) OVER week AS spend, sum(plain_revenue_eur) OVER week AS revenue,
        sum(plain_new_customers) OVER week AS customers
    FROM plain WINDOW week AS (ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING))
SELECT * EXCLUDE (spend, revenue, customers),
    {decimal_ratio("plain_revenue_eur", "meta_spend_eur")} AS plain_roas,
    {decimal_ratio("meta_spend_eur", "plain_new_customers")} AS plain_cac_eur,
    {decimal_ratio("revenue", "spend")} AS plain_roas_7d, {decimal_ratio("spend", "customers")} AS plain_cac_7d_eur
FROM summed"""

REVENUE_BY_CUSTOMER_TYPE = f"""{HISTORY_CTES}
SELECT report_date, kind AS customer_type, count(order_id) AS orders,
    {euros("sum(order_value_eur)")} AS revenue_eur, {decimal_ratio("revenue_eur", "meta_spend_eur")} AS roas
FROM (SELECT report_date, meta_spend_eur, unnest(['new', 'returning', 'guest']) AS kind FROM report)
LEFT JOIN typed_orders ON order_date = report_date AND customer_type = kind
GROUP BY report_date, kind, meta_spend_eur"""

DISCOUNT_CODE_PERFORMANCE = f"""{HISTORY_CTES}
SELECT discount_code, count(order_id) AS orders, {euros("sum(order_value_eur)")} AS revenue_eur,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (customer_type = 'new') AS new_customers,
    min(order_date) AS first_used, max(order_date) AS last_used
FROM typed_orders WHERE discount_code IS NOT NULL GROUP BY ALL"""

CUSTOMER_LIFETIME = f"""{HISTORY_CTES}
SELECT customer_id, first_order_date, max(order_date) AS last_order_date, count(*) AS orders,
    {euros("sum(order_value_eur)")} AS revenue_eur,
    {euros("sum(order_value_eur) FILTER (order_date <= first_order_date + 89)")} AS revenue_90d_eur,
    min(nullif(order_date - first_order_date, 0))::INT AS days_to_repeat,
    blended_cac_eur AS acquisition_cost_eur
FROM typed_orders LEFT JOIN report ON report_date = first_order_date
WHERE customer_type IN ('new', 'returning') GROUP BY ALL"""

COHORT_PAYBACK = f"""{HISTORY_CTES},
cohorts AS (
    SELECT date_trunc('month', report_date)::DATE AS cohort_month,
        {bigint_or_zero("sum(new_customers)")} AS cohort_size, {euros("sum(meta_spend_eur)")} AS spend_eur
    FROM report GROUP BY ALL),
cells AS (
    SELECT cohort_month, month_offset, cohort_size, spend_eur,
        count(DISTINCT customer_id) AS active_customers,
        {euros("sum(order_value_eur)")} AS revenue_eur
    FROM (SELECT *, unnest(range(13 - month(cohort_month)))::INT AS month_offset FROM cohorts)
    LEFT JOIN typed_orders ON date_trunc('month', first_order_date) = cohort_month
        AND date_diff('month', first_order_date, order_date) = month_offset
    GROUP BY ALL),
summed AS (
    SELECT *, {euros("sum(revenue_eur) OVER so_far")} AS cumulative_revenue_eur
    FROM cells WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_offset))
SELECT *, {decimal_ratio("active_customers", "cohort_size")} AS retention,
    {decimal_ratio("cumulative_revenue_eur", "spend_eur")} AS payback
FROM summed"""

CAMPAIGN_EFFICIENCY = f"""{HISTORY_CTES}
SELECT *, {float_ratio("clicks", "impressions")} AS click_rate,
    {float_ratio("spend_eur", "clicks")} AS cost_per_click_eur,
    {float_ratio("1000 * spend_eur::DECIMAL(30,2)", "impressions")} AS cost_per_mille_eur,
    {float_ratio("spend_eur", "sum(spend_eur) OVER (PARTITION BY month_start)")} AS spend_share
FROM (SELECT date_trunc('month', spend_date)::DATE AS month_start, campaign_id,
        {euros("sum(spend_eur)")} AS spend_eur, {bigint_or_zero("sum(impressions)")} AS impressions,
        {bigint_or_zero("sum(clicks)")} AS clicks, count(*) FILTER (spend_eur > 0) AS active_days
    FROM staged_insights WHERE spend_date IS NOT NULL GROUP BY ALL)"""

CAMPAIGN_TRAILING_SPEND = f"""{HISTORY_CTES},
days AS (
    SELECT campaign_id,
        min(spend_date) + unnest(range(max(spend_date) - min(spend_date) + 1))::INT AS spend_date
    FROM staged_insights WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
series AS (
    SELECT campaign_id, spend_date, load_id IS NOT NULL AS has_row,
        {euros("spend_eur")} AS spend_eur, {bigint_or_zero("clicks")} AS clicks,
        {euros("sum(spend_eur) OVER week")} AS spend_7d_eur,
        {bigint_or_zero("sum(clicks) OVER week")} AS clicks_7d
    FROM days LEFT JOIN staged_insights USING (campaign_id, spend_date)
    WINDOW week AS (PARTITION BY campaign_id ORDER BY spend_date RANGE INTERVAL 6 DAYS PRECEDING))
SELECT *, {decimal_ratio("spend_7d_eur", "clicks_7d")} AS cost_per_click_7d_eur FROM series"""

CAMPAIGN_SPEND_SPIKES = f"""{HISTORY_CTES}
SELECT campaign_id, today.spend_date, today.spend_eur, count(*) AS baseline_days,
    median(earlier.spend_eur::DECIMAL(38,9)) AS median_spend_eur
FROM staged_insights AS today JOIN staged_insights AS earlier USING (campaign_id)
WHERE earlier.spend_eur > 0 AND today.spend_date - earlier.spend_date BETWEEN 1 AND 28
GROUP BY ALL HAVING baseline_days >= 7 AND today.spend_eur > 3 * median_spend_eur"""

_REFUNDS = f"""(FROM order_refunds QUALIFY row_number() OVER (PARTITION BY refund_id
    ORDER BY {LOAD_NUMBER} DESC, order_id DESC NULLS LAST, amount DESC NULLS LAST,
        refunded_at DESC NULLS LAST) = 1)"""

NET_ROAS = f"""{HISTORY_CTES},
charges AS (
    SELECT order_id::VARCHAR AS charged_id, {round_to_cents("vat")} AS vat, {round_to_cents("shipping")} AS shipping
    FROM (FROM order_charges QUALIFY row_number() OVER (PARTITION BY order_id
        ORDER BY {LOAD_NUMBER} DESC, vat DESC NULLS LAST, shipping DESC NULLS LAST) = 1)),
refunds AS (
    SELECT order_id::VARCHAR AS refunded_id, sum({round_to_cents("amount")}) AS refunded
    FROM {_REFUNDS} GROUP BY ALL),
net AS (
    SELECT report_date, meta_spend_eur, revenue_eur, {euros("sum(vat)")} AS vat_eur,
        {euros("sum(shipping)")} AS shipping_eur, {euros("sum(refunded)")} AS refunds_eur,
        {euros("revenue_eur - vat_eur - shipping_eur - refunds_eur")} AS net_revenue_eur,
        count(order_date) FILTER (charged_id IS NULL) AS orders_without_charges
    FROM report
    LEFT JOIN staged_orders ON order_date = report_date
    LEFT JOIN charges ON charged_id = order_id
    LEFT JOIN refunds ON refunded_id = order_id
    GROUP BY report_date, meta_spend_eur, revenue_eur)
SELECT *, {decimal_ratio("net_revenue_eur", "meta_spend_eur")} AS net_roas,
    {decimal_ratio("sum(net_revenue_eur) OVER week", "sum(meta_spend_eur) OVER week")} AS net_roas_7d
FROM net WINDOW week AS (ORDER BY report_date ROWS 6 PRECEDING)"""


def _prorate_sql(amount: str, numerator: str, denominator: str) -> str:
    prorated = decimal_ratio(f"{amount}::DECIMAL(28,2) * {numerator}", denominator)
    return f"round({prorated}, 2)::DECIMAL(18,2)"


BUDGET_PACING = f"""{HISTORY_CTES},
plans AS (
    SELECT last_day(month) AS month_end, campaign_id::VARCHAR AS id, {round_to_cents("budget")} AS budget
    FROM (FROM ad_budgets QUALIFY row_number() OVER (PARTITION BY last_day(month), campaign_id
        ORDER BY {LOAD_NUMBER} DESC, budget DESC NULLS LAST) = 1)),
facts AS (
    FROM plans UNION ALL BY NAME
    SELECT last_day(spend_date) AS month_end, campaign_id AS id, spend_date, spend_eur
    FROM staged_insights),
to_date AS (
    SELECT report_date, if(grouping(id) = 1, 'total', 'campaign') AS scope, id AS campaign_id,
        sum(budget)::DECIMAL(18,2) AS budget_eur,
        {euros("sum(spend_eur) FILTER (spend_date <= report_date)")} AS spend_to_date_eur
    FROM calendar LEFT JOIN facts ON month_end = last_day(report_date)
    GROUP BY report_date, ROLLUP (id) HAVING grouping(id) = 1 OR count(month_end) > 0)
SELECT *,
    {_prorate_sql("budget_eur", "day(report_date)", "day(last_day(report_date))")} AS planned_to_date_eur,
    {decimal_ratio("spend_to_date_eur", "planned_to_date_eur")} AS pace,
    {_prorate_sql("spend_to_date_eur", "day(last_day(report_date))", "day(report_date)")}
        AS projected_spend_eur,
    (projected_spend_eur - budget_eur)::DECIMAL(18,2) AS projected_overrun_eur
FROM to_date"""

REFUND_MATURITY = f"""{HISTORY_CTES},
paid AS (
    SELECT {to_berlin_date("refunded_at")} - order_date AS age, {round_to_cents("amount")} AS amount
    FROM {_REFUNDS} AS refunds
    JOIN staged_orders AS sold ON refunds.order_id::VARCHAR = sold.order_id
    WHERE refunded_at IS NOT NULL AND order_date <= {YEAR_END} - 180)
SELECT *, {decimal_ratio("paid_refunds_eur", "final_refunds_eur")} AS paid_share
FROM (
    SELECT days::INTEGER AS age_days,
        (SELECT {euros("sum(amount)")} FROM paid WHERE age <= days) AS paid_refunds_eur,
        (SELECT {euros("sum(amount)")} FROM paid) AS final_refunds_eur
    FROM range(181) AS ages (days))"""

BUDGET_OVERRUN_WARNINGS = f"""
WITH days AS (FROM ({BUDGET_PACING}) WHERE scope = 'campaign' AND budget_eur > 0),
months AS (
    SELECT date_trunc('month', report_date)::DATE AS month, campaign_id, budget_eur,
        spend_to_date_eur AS spend_eur,
        (SELECT min(report_date) FROM days
            WHERE campaign_id IS NOT DISTINCT FROM ends.campaign_id
                AND last_day(report_date) = ends.report_date AND report_date < ends.report_date
                AND day(report_date) >= 7 AND projected_spend_eur > 1.1::DECIMAL(19,1) * budget_eur
        ) AS warned_on
    FROM days AS ends WHERE report_date = last_day(report_date))
SELECT *, CASE WHEN spend_eur <= 1.1::DECIMAL(19,1) * budget_eur THEN 'false_alarm'
    WHEN warned_on IS NULL THEN 'missed' ELSE 'foreseen' END AS outcome
FROM months WHERE outcome != 'false_alarm' OR warned_on IS NOT NULL"""
