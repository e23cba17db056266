"""Build alert messages for classified days as plain text and a JSON webhook payload."""

from pyspark.sql import Column, DataFrame

from roaslake.functions.sql import literal, named_columns
from roaslake.functions.text import fill, format_german_euros, format_german_number
from roaslake.operators.alerts import DATA_WARNING, MISSING_DATA, NO_ACTION, ROAS_ALERT

# User-facing German message templates. Placeholders refer to display columns.
MESSAGE_TEMPLATES = {
    ROAS_ALERT: "ROAS-Warnung: {roas_text} am {date_text}",
    DATA_WARNING: (
        ":warning: Bitte prüfen: Am {date_text} gab es Meta-Spend von {spend_text}, aber keine "
        "einzige Bestellung. Möglich sind ein Ladefehler bei Shopify oder ein Problem im Shop, zum "
        "Beispiel beim Checkout. Es wurde kein ROAS-Alert gesendet."
    ),
    MISSING_DATA: (
        ":warning: Für gestern gibt es keine Zeile in daily_performance. Bitte die Pipeline prüfen."
    ),
}
ROAS_ALERT_HEADER = "ROAS unter der Schwelle"
ROAS_ALERT_FIELDS = (
    "*Datum*\n{date_text}",
    "*Blended ROAS*\n{roas_text} (Schwelle {threshold_text})",
    "*Meta-Spend*\n{spend_text}",
    "*Umsatz*\n{revenue_text}",
    "*Neukunden*\n{new_customers_text}",
    "*CAC*\n{cac_text}",
)
ROAS_ALERT_FOOTNOTE = (
    "Blended ROAS = Gesamtumsatz / Meta-Spend. Nicht der ROAS aus dem Meta Ads Manager."
)


def display_columns() -> list[Column]:
    """Return non-null string columns with a day's metrics formatted for the German locale."""
    return named_columns(
        date_text="string(report_date)",
        roas_text=format_german_number("blended_roas"),
        spend_text=format_german_euros("meta_spend_eur"),
        revenue_text=format_german_euros("revenue_eur"),
        new_customers_text="string(new_customers)",
        cac_text=format_german_euros("blended_cac_eur"),
    )


def format_report(report_df: DataFrame) -> DataFrame:
    """Format each report row as it would appear in an alert."""
    return report_df.select("report_date", *display_columns())


def with_messages(classified_df: DataFrame) -> DataFrame:
    """Add ``text`` and ``payload`` columns to classified days, both null if no action is needed.

    Also adds ``fields``, the labelled metrics shown in a ROAS alert.
    """
    when_clauses = " ".join(
        f"WHEN {literal(action)} THEN {fill(template)}"
        for action, template in MESSAGE_TEMPLATES.items()
    )
    message_columns = named_columns(
        text=f"CASE action {when_clauses} END",
        fields=f"array({', '.join(map(fill, ROAS_ALERT_FIELDS))})",
    )
    blocks_expr = f"if(action = {literal(ROAS_ALERT)}, {_roas_alert_blocks()}, NULL)"
    payload_expr = f"to_json(struct(text, {blocks_expr} AS blocks), map('ignoreNullFields', 'true'))"
    return (
        classified_df.select(
            "*",
            *display_columns(),
            *named_columns(threshold_text=format_german_number("threshold", places=1)),
        )
        .select(*classified_df.columns, *message_columns)
        .select("*", *named_columns(payload=f"if(text IS NULL, NULL, {payload_expr})"))
    )


def route_alerts(classified_df: DataFrame) -> DataFrame:
    """Return one message per classified day, excluding days that need no action."""
    actionable_df = classified_df.filter(f"action != {literal(NO_ACTION)}")
    return with_messages(actionable_df).select(
        "report_date", "action", "text", "payload"
    )


def _roas_alert_blocks() -> str:
    """Return SQL for the header, metrics and footnote blocks.

    All blocks share one struct type; unused fields are null and omitted from the JSON.
    """

    def build_text_object(text_type: str, text: str) -> str:
        return f"named_struct('type', {literal(text_type)}, 'text', {text})"

    def build_block(
        block_type: str,
        text: str = "NULL",
        fields: str = "NULL",
        elements: str = "NULL",
    ) -> str:
        return (
            f"named_struct('type', {literal(block_type)}, 'text', {text}, "
            f"'fields', {fields}, 'elements', {elements})"
        )

    footnote = build_text_object("mrkdwn", literal(ROAS_ALERT_FOOTNOTE))
    blocks = [
        build_block(
            "header", text=build_text_object("plain_text", literal(ROAS_ALERT_HEADER))
        ),
        build_block(
            "section",
            fields=f"transform(fields, field -> {build_text_object('mrkdwn', 'field')})",
        ),
        build_block("context", elements=f"array({footnote})"),
    ]
    return f"array({', '.join(blocks)})"
