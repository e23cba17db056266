"""DuckDB reference SQL for the models, shared by the other ``*_sql`` modules.

The SQL favors simplicity over performance, using plain joins, row numbers and brute force. It shares
only message text with the Spark implementation, so that a bug in one does not carry over to the other.
"""

YEAR_START = "DATE '2025-01-01'"
YEAR_END = "DATE '2025-12-31'"
INCOMING_WEEK_END = "DATE '2026-01-07'"

ALL_ORDERS = "(FROM raw_orders UNION ALL FROM incoming_orders)"
ALL_INSIGHTS = "(FROM raw_insights UNION ALL FROM incoming_insights)"

LOAD_NUMBER = "_dlt_load_id::DECIMAL(38,18)"
LOADED_AT = f"make_timestamp(round({LOAD_NUMBER})::BIGINT * 1000000)"

ORDER_RANKING = f"""{LOAD_NUMBER} DESC, customer_id DESC NULLS LAST, created_at DESC NULLS LAST,
    total_price DESC NULLS LAST, discount_code DESC NULLS LAST"""
INSIGHT_RANKING = f"""{LOAD_NUMBER} DESC, spend DESC NULLS LAST, impressions DESC NULLS LAST,
    clicks DESC NULLS LAST"""


def to_berlin_date(utc_timestamp: str) -> str:
    return f"timezone('Europe/Berlin', timezone('UTC', {utc_timestamp}))::DATE"


def round_to_cents(amount: str) -> str:
    return f"try_cast(round(try_cast({amount}::VARCHAR AS DECIMAL(38,9)), 2) AS DECIMAL(18,2))"


def trim_to_null(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"nullif(regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def euros(total: str) -> str:
    return f"coalesce({total}, 0)::DECIMAL(18,2)"


def bigint_or_zero(total: str) -> str:
    return f"coalesce({total}, 0)::BIGINT"


def float_ratio(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def decimal_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio exact to 9 places, using integer math as DuckDB divides decimals as floats."""
    a, b = (
        f"(({operand})::DECIMAL(30,2) * 100)::HUGEINT"
        for operand in (numerator, denominator)
    )
    magnitude = f"(2000000000 * abs({a}) + abs({b})) // nullif(2 * abs({b}), 0)"
    scaled_quotient = f"sign({a}) * sign({b}) * ({magnitude})"
    return f"(({scaled_quotient})::DECIMAL(28,0) * 0.000000001)::DECIMAL(38,9)"


def action(threshold: str = "1.5", roas: str = "blended_roas") -> str:
    return f"""CASE
        WHEN meta_spend_eur IS NULL THEN 'missing_data'
        WHEN {roas} IS NULL THEN 'no_action'
        WHEN meta_spend_eur > 0 AND orders = 0 THEN 'data_warning'
        WHEN {roas}::VARCHAR::DOUBLE < {threshold} THEN 'roas_alert'
        ELSE 'no_action' END"""


def calendar_sql(end_date: str) -> str:
    return f"""(SELECT generate_series::DATE AS report_date
        FROM generate_series({YEAR_START}, {end_date}, INTERVAL 1 DAY))"""


def staged_orders(rows: str, per: str = "order_id") -> str:
    return f"""(
        SELECT order_id::VARCHAR AS order_id, customer_id::VARCHAR AS customer_id,
            created_at AS created_at_utc, {to_berlin_date("created_at")} AS order_date,
            {round_to_cents("total_price")} AS order_value_eur,
            {trim_to_null("discount_code")} AS discount_code,
            _dlt_load_id AS load_id
        FROM (FROM {rows}
            QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {ORDER_RANKING}) = 1))"""


def staged_insights(rows: str, per: str = "date, campaign_id") -> str:
    return f"""(
        SELECT date AS spend_date, campaign_id::VARCHAR AS campaign_id,
            {round_to_cents("spend")} AS spend_eur, impressions, clicks, _dlt_load_id AS load_id
        FROM (FROM {rows}
            QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {INSIGHT_RANKING}) = 1))"""


def model_ctes(
    orders: str = "raw_orders", insights: str = "raw_insights", end_date: str = YEAR_END
) -> str:
    """Return a WITH clause that defines every model as a CTE over the given raw inputs."""
    return model_ctes_from_staged(
        staged_orders(orders), staged_insights(insights), end_date
    )


def model_ctes_from_staged(orders: str, insights: str, end_date: str) -> str:
    return f"""WITH
    staged_orders AS (FROM {orders}),
    staged_insights AS (FROM {insights}),
    firsts AS (
        SELECT customer_id, min(order_date) AS first_order_date
        FROM staged_orders WHERE customer_id IS NOT NULL GROUP BY ALL),
    typed_orders AS (
        SELECT *, CASE WHEN customer_id IS NULL THEN 'guest' WHEN order_date IS NULL THEN 'undated'
            WHEN order_date = first_order_date THEN 'new' ELSE 'returning' END AS customer_type
        FROM staged_orders LEFT JOIN firsts USING (customer_id)),
    order_days AS (
        SELECT order_date, count(DISTINCT order_id) AS orders,
            sum(order_value_eur)::DECIMAL(18,2) AS revenue_eur,
            count(DISTINCT customer_id) FILTER (customer_type = 'new') AS new_customers,
            count(*) FILTER (customer_id IS NULL) AS orders_without_customer,
            count(discount_code) AS orders_with_discount
        FROM typed_orders GROUP BY ALL),
    spend_days AS (
        SELECT spend_date, sum(spend_eur)::DECIMAL(18,2) AS spend_eur,
            sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
        FROM staged_insights GROUP BY ALL),
    calendar AS (FROM {calendar_sql(end_date)}),
    filled AS (
        SELECT report_date, {euros("spend_eur")} AS meta_spend_eur,
            {bigint_or_zero("impressions")} AS impressions, {bigint_or_zero("clicks")} AS clicks,
            {bigint_or_zero("orders")} AS orders, {euros("revenue_eur")} AS revenue_eur,
            {bigint_or_zero("new_customers")} AS new_customers,
            {bigint_or_zero("orders_without_customer")} AS orders_without_customer,
            {bigint_or_zero("orders_with_discount")} AS orders_with_discount
        FROM calendar
        LEFT JOIN spend_days ON spend_date = report_date
        LEFT JOIN order_days ON order_date = report_date),
    weekly AS (
        SELECT report_date, {euros("sum(meta_spend_eur)")} AS spend_7d_eur,
            {euros("sum(revenue_eur)")} AS revenue_7d_eur,
            {bigint_or_zero("sum(new_customers)")} AS new_customers_7d
        FROM calendar JOIN filled AS earlier (day) ON day BETWEEN report_date - 6 AND report_date
        GROUP BY ALL),
    report AS (
        SELECT report_date, meta_spend_eur, revenue_eur, orders, new_customers,
            {decimal_ratio("revenue_eur", "meta_spend_eur")} AS blended_roas,
            {decimal_ratio("meta_spend_eur", "new_customers")} AS blended_cac_eur,
            {decimal_ratio("revenue_7d_eur", "spend_7d_eur")} AS blended_roas_7d,
            {decimal_ratio("spend_7d_eur", "new_customers_7d")} AS blended_cac_7d_eur,
            clicks, impressions, orders_with_discount, orders_without_customer
        FROM filled JOIN weekly USING (report_date))
    """


HISTORY_CTES = model_ctes()
HISTORY_AND_INCOMING_CTES = model_ctes(ALL_ORDERS, ALL_INSIGHTS, INCOMING_WEEK_END)
