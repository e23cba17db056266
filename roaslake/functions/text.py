"""SQL macros for string cleaning and German number formatting."""

from string import Formatter

from roaslake.functions.sql import literal

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Null numbers are displayed as an en dash.
NULL_PLACEHOLDER = "–"


def blank_to_null(text: str) -> str:
    """Trim Unicode whitespace and convert empty strings to null. ``trim`` only removes spaces."""
    trimmed = f"btrim({text}, {literal(WHITE_SPACE)})"
    return f"if({trimmed} = '', NULL, {trimmed})"


def format_german_number(number: str, places: int = 2, suffix: str = "") -> str:
    """Format a number like ``1.234,56`` regardless of the system locale. Null becomes a dash.

    The nearest double is rounded half to even on its exact binary value: 2.675 gives ``2,67``.
    Java prints only about 17 digits of a double, so large values are formatted as exact decimals.
    """
    value = f"double({number})"
    formatted_double = f"format_number({value}, {places})"
    formatted_decimal = (
        f"format_number(bigint({value}) + CAST({value} % 1 AS decimal(10,9)), {places})"
    )
    localized = f"translate(if(abs({value}) BETWEEN 1e13 AND 1e18, {formatted_decimal}, {formatted_double}), ',.', '.,')"
    return (
        f"coalesce(concat({localized}, {literal(suffix)}), {literal(NULL_PLACEHOLDER)})"
    )


def format_german_euros(amount: str) -> str:
    """Format an amount like ``1.234,56 €``. Null becomes a dash."""
    return format_german_number(amount, suffix=" €")


def fill(template: str) -> str:
    """Build an expression that replaces each ``{name}`` in a template with that column's value."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(literal(text))
        if column:
            parts.append(column)
    return f"concat({', '.join(parts)})"
