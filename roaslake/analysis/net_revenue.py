"""ROAS based on net revenue. The daily report uses gross revenue, which overstates ad returns."""

from pyspark.sql import DataFrame

from roaslake.frames import union_all
from roaslake.functions.dates import local_date
from roaslake.functions.money import cast_money, round_money, money_sum, ratio
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.report import weekly_ratio_sql, join_daily_totals
from roaslake.operators.versions import get_latest_versions
from roaslake.settings import Settings
from roaslake.sources.raw import CHARGES, REFUNDS, SHOP

REFUND_HORIZON_DAYS = 180


def net_roas(
    raw_orders: DataFrame,
    raw_charges: DataFrame,
    raw_refunds: DataFrame,
    spend_by_day: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute daily revenue net of VAT, shipping and refunds, with daily and 7-day net ROAS.

    Refunds are attributed to the order date, regardless of when they were paid; those without a
    matching order are excluded. Net revenue is overstated by the missing VAT and shipping of the
    ``orders_without_charges``.

    All three join inputs are first aggregated to one row per order. This leaves them
    co-partitioned, so the joins need no further shuffle.
    """
    orders, charges, refunds = _align_order_id_types(
        get_latest_versions(raw_orders, SHOP),
        get_latest_versions(raw_charges, CHARGES).selectExpr(
            "*", "true AS has_charges"
        ),
        get_latest_versions(raw_refunds, REFUNDS)
        .groupBy("order_id")
        .agg(*named_columns(refunded=f"sum({round_money('amount')})")),
    )
    agg_exprs = {
        "revenue_eur": money_sum(round_money("total_price")),
        "vat_eur": money_sum(round_money("vat")),
        "shipping_eur": money_sum(round_money("shipping")),
        "refunds_eur": money_sum("refunded"),
    }
    daily_totals = (
        orders.join(charges, "order_id", "left")
        .join(refunds, "order_id", "left")
        .groupBy(
            *named_columns(order_date=local_date("created_at", settings.time_zone))
        )
        .agg(
            *named_columns(
                **agg_exprs, orders_without_charges="count_if(has_charges IS NULL)"
            )
        )
    )
    return (
        join_daily_totals(settings.period, spend_by_day, order_date=daily_totals)
        .select("*", *named_columns(net_revenue_eur=cast_money(" - ".join(agg_exprs))))
        .select(
            "report_date",
            "meta_spend_eur",
            *agg_exprs,
            "net_revenue_eur",
            "orders_without_charges",
            *named_columns(
                net_roas=ratio("net_revenue_eur", "meta_spend_eur"),
                net_roas_7d=weekly_ratio_sql("net_revenue_eur", "meta_spend_eur"),
            ),
        )
    )


def compute_refund_maturity(
    raw_orders: DataFrame,
    raw_refunds: DataFrame,
    settings: Settings,
    horizon_days: int = REFUND_HORIZON_DAYS,
) -> DataFrame:
    """Compute cumulative refunds by order age (``age_days``) up to ``horizon_days``.

    Net ROAS for recent dates is overstated because of future refunds; ``paid_share`` shows when it
    becomes reliable. Only orders at least ``horizon_days`` old are included, as newer ones would
    bias the curve toward early refunds. Undated refunds are excluded, and refunds dated before
    their order are clamped to age 0.
    """
    orders, refunds = _align_order_id_types(
        get_latest_versions(raw_orders, SHOP)
        .select(
            "order_id",
            *named_columns(order_date=local_date("created_at", settings.time_zone)),
        )
        .filter(
            f"datediff({literal(settings.last_closed_day)}, order_date) >= {horizon_days}"
        ),
        get_latest_versions(raw_refunds, REFUNDS)
        .filter("refunded_at IS NOT NULL")
        .groupBy(
            "order_id",
            *named_columns(paid_on=local_date("refunded_at", settings.time_zone)),
        )
        .agg(*named_columns(refunded=f"sum({round_money('amount')})")),
    )
    refunds_with_age = refunds.join(orders, "order_id").select(
        "refunded",
        *named_columns(age_days="greatest(datediff(paid_on, order_date), 0)"),
    )
    age_spine = orders.sparkSession.range(horizon_days + 1).selectExpr(
        "int(id) AS age_days"
    )
    return (
        union_all([refunds_with_age, age_spine])
        .groupBy("age_days")
        .agg(*named_columns(refunded=money_sum("refunded")))
        .select(
            "age_days",
            *named_columns(
                paid_refunds_eur=cast_money("sum(refunded) OVER (ORDER BY age_days)"),
                final_refunds_eur=cast_money("sum(refunded) OVER ()"),
            ),
        )
        .filter(f"age_days <= {horizon_days}")
        .select(
            "*",
            *named_columns(paid_share=ratio("paid_refunds_eur", "final_refunds_eur")),
        )
    )


def _align_order_id_types(*dfs: DataFrame) -> list[DataFrame]:
    """Cast the ``order_id`` join key to string if its type differs between the DataFrames."""
    if len({dict(df.dtypes)["order_id"] for df in dfs}) == 1:
        return list(dfs)
    return [df.withColumn("order_id", df.order_id.cast("string")) for df in dfs]
