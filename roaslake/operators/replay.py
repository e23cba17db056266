"""Replay past runs against the point-in-time data available to each.

Rebuilding the report for each run would cost O(runs * rows). However, the previous day's metrics
as of time t only change when a load arrives or a day ends. Each record version emits a positive
delta at one timestamp and a negative delta at another, so a running sum of the deltas gives the
metrics at any point in time. This takes one pass over the versions regardless of the number of
runs, and the aggregated deltas have only a few rows per day.

A version that was never superseded emits one more delta at ``_MAX_EVENT_TIME``, tagged with its
``report_date``. These deltas sum to each day's final metrics. All timestamps are Unix seconds.
"""

from pyspark.sql import DataFrame

from roaslake.frames import union_all
from roaslake.functions.dates import day_start_unix_time, unix_time
from roaslake.functions.loads import load_time
from roaslake.functions.money import cast_money, ratio
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.alerts import ALERT_MEASURES, action, build_run_requests
from roaslake.operators.staging import build_staging_exprs
from roaslake.operators.versions import deduplicate_within_loads
from roaslake.settings import Settings
from roaslake.sources.raw import ADS, SHOP, Source

_MAX_EVENT_TIME = 2**62
_TOTAL_COLUMNS = ("meta_spend_eur", "revenue_eur", "orders", "new_customers")


def replay_runs(
    raw_orders_df: DataFrame,
    raw_insights_df: DataFrame,
    runs_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return each run's point-in-time metrics and action, plus ``final_action`` from all loads.

    ``overturned`` flags runs whose action has since changed due to late-arriving or restated data.
    """
    has_row = f"report_date >= {literal(settings.start_date)}"
    requests_df = build_run_requests(runs_df, settings).select(
        "run_id",
        "report_date",
        "threshold",
        *named_columns(at=unix_time("started_at"), has_row=has_row),
    )
    events_df = union_all(
        [
            requests_df,
            _compute_order_deltas(raw_orders_df, settings.time_zone),
            _compute_spend_deltas(raw_insights_df, settings.time_zone),
        ]
    )
    totals_columns = named_columns(
        seen=_window_totals_sql("ORDER BY at"),
        final=_window_totals_sql("PARTITION BY report_date"),
    )
    run_totals_df = events_df.select(*requests_df.columns, *totals_columns).filter(
        "has_row IS NOT NULL"
    )

    final_actions_df = _classify_from_totals(run_totals_df, "final").selectExpr(
        *requests_df.columns, "seen", "action AS final_action"
    )
    return _classify_from_totals(final_actions_df, "seen").selectExpr(
        "run_id",
        "report_date",
        *ALERT_MEASURES,
        "action",
        "final_action",
        "action != final_action AS overturned",
    )


def _window_totals_sql(window_spec: str) -> str:
    """Return SQL for a struct of windowed delta sums, null for days before the report starts."""
    sum_exprs = {
        name: f"coalesce(sum({name}) OVER ({window_spec}), 0)"
        for name in _TOTAL_COLUMNS
    }
    struct_fields = ", ".join(
        f"{cast_money(expr) if name.endswith('_eur') else expr} AS {name}"
        for name, expr in sum_exprs.items()
    )
    return f"if(has_row, struct({struct_fields}), NULL)"


def _classify_from_totals(requests_df: DataFrame, totals_column: str) -> DataFrame:
    """Add the measures and action derived from a struct column of totals to each request."""
    ratio_columns = named_columns(
        blended_roas=ratio("revenue_eur", "meta_spend_eur"),
        blended_cac_eur=ratio("meta_spend_eur", "new_customers"),
    )
    measures_df = requests_df.selectExpr("*", f"{totals_column}.*").select(
        "*", *ratio_columns
    )
    return measures_df.select("*", *named_columns(action=action()))


def _build_version_intervals(
    raw_df: DataFrame, source: Source, date_column: str, time_zone: str
) -> DataFrame:
    """Return cleaned record versions with their interval bounds, excluding null dates.

    From ``shown_from`` to ``shown_to``, the version was current and counted toward the previous
    day's metrics; the bounds are equal if it never did. ``valid_to`` is when it was superseded.
    """

    def clamp_day_start(offset_days: int) -> str:
        day_start = day_start_unix_time(
            f"date_add({date_column}, {offset_days})", time_zone
        )
        return f"least(greatest({day_start}, valid_from), valid_to)"

    version_window = (
        f"OVER (PARTITION BY {', '.join(source.keys)} ORDER BY winner.load_version)"
    )
    valid_to_expr = f"lead(valid_from, 1, {_MAX_EVENT_TIME}) {version_window}"
    return (
        deduplicate_within_loads(raw_df, source)
        .select("*", *named_columns(valid_from=load_time("winner.load_version")))
        .select("*", *named_columns(valid_to=valid_to_expr))
        .select(
            *named_columns(**build_staging_exprs(source, "winner", time_zone)),
            "valid_from",
            "valid_to",
        )
        .filter(f"{date_column} IS NOT NULL")
        .select(
            "*",
            *named_columns(shown_from=clamp_day_start(1), shown_to=clamp_day_start(2)),
        )
    )


def _compute_spend_deltas(raw_insights_df: DataFrame, time_zone: str) -> DataFrame:
    deltas_expr = f"""stack(3,
        shown_from, NULL, spend_eur,
        shown_to, NULL, -spend_eur,
        {_MAX_EVENT_TIME}, spend_date, if(valid_to = {_MAX_EVENT_TIME}, spend_eur, NULL)
    ) AS (at, report_date, step)"""
    return (
        _build_version_intervals(raw_insights_df, ADS, "spend_date", time_zone)
        .selectExpr(deltas_expr)
        .groupBy("at", "report_date")
        .agg(*named_columns(meta_spend_eur="sum(step)"))
    )


def _compute_order_deltas(raw_orders_df: DataFrame, time_zone: str) -> DataFrame:
    """Compute deltas for revenue, order count and new customer count.

    Until it is superseded, an order version counts as ``shown`` on the day after its order date
    and as ``older`` afterwards. A customer is new while they have a ``shown`` order and no
    ``older`` one. Deltas are pre-aggregated by customer and timestamp before the window, so even
    a heavily skewed customer key has only a few rows per day. The final deltas have a null
    customer, since no action depends on the new customer count.
    """
    deltas_expr = f"""stack(4,
        shown_from, NULL, customer_id, 1, 0,
        shown_to, NULL, customer_id, -1, 1,
        nullif(valid_to, {_MAX_EVENT_TIME}), NULL, customer_id, 0, -1,
        if(valid_to = {_MAX_EVENT_TIME}, valid_to, NULL), order_date, NULL, 1, 0
    ) AS (at, report_date, customer, shown, older)"""
    customer_deltas_df = (
        _build_version_intervals(raw_orders_df, SHOP, "order_date", time_zone)
        .selectExpr("order_id", "order_value_eur", deltas_expr)
        .filter("at IS NOT NULL")
        .groupBy("customer", "at", "report_date")
        .agg(
            *named_columns(
                shown="sum(shown)",
                older="sum(older)",
                orders="sum(if(order_id IS NULL, 0, shown))",
                revenue_eur=f"sum({cast_money('shown * order_value_eur')})",
            )
        )
    )
    customer_window = "OVER (PARTITION BY customer ORDER BY at)"
    is_new_customer = f"customer IS NOT NULL AND sum(shown) {customer_window} > 0 AND sum(older) {customer_window} = 0"
    return (
        customer_deltas_df.select("*", *named_columns(is_new=f"int({is_new_customer})"))
        .select(
            "*",
            *named_columns(new_step=f"is_new - lag(is_new, 1, 0) {customer_window}"),
        )
        .groupBy("at", "report_date")
        .agg(
            *named_columns(
                orders="sum(orders)",
                revenue_eur="sum(revenue_eur)",
                new_customers="sum(new_step)",
            )
        )
    )
