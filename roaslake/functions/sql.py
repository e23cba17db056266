"""Helpers for building SQL literals, select lists and aliased columns."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape the brace because Spark applies ``${name}`` variable substitution even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def select_list(**expressions: str) -> str:
    """Build a SQL select list with the same columns as ``named_columns``."""
    return ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. A datetime becomes a UTC ``timestamp_ntz``."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value}')"
        case Decimal():
            return f"{value:f}BD"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case datetime():
            naive_utc = (
                value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
            )
            return f"TIMESTAMP_NTZ '{naive_utc.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")
