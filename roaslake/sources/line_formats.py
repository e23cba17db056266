"""Strict parsers for landing files: JSON Lines for orders and CSV for campaign insights.

Spark's built-in readers are lenient: they ignore trailing garbage, coerce numbers to strings and
repair stray quotes. A misparsed line would silently corrupt the report, so these parsers reject
any line that is not fully valid.

Both parsers keep the input columns and add the source's typed columns, a ``reason`` (null for a
valid line, otherwise ``blank``, ``malformed`` or ``bad_value``) and, for a bad value, the first
invalid ``column_name``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from roaslake.functions.loads import LOAD_ID
from roaslake.functions.sql import literal, named_columns
from roaslake.sources.raw import ADS, SHOP, Source

INSIGHT_CSV_HEADER = (
    "date",
    "campaign_id",
    "campaign_name",
    "spend",
    "impressions",
    "clicks",
    LOAD_ID,
)

# Accepted value formats.
INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = (
    DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])"
)
LOAD_ID_PATTERN = r"[0-9]+(\.[0-9]+)?"
BLANK_LINE_PATTERN = r"[ \t]*"

# Possessive quantifiers prevent backtracking and stack overflows on long values.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Captures the next field without its outer quotes. Requires valid quoting and a trailing comma.
_CSV_CONTENT_PATTERN = r'\G"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'

_STRING_MARKER = "~"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` as exactly one JSON object with the raw order fields.

    The order ID, customer ID and price may be quoted or unquoted; other fields must be strings.
    Unknown fields are ignored, and duplicate keys take the last value.
    """
    raw_exprs = {name: f"fields.`{_STRING_MARKER}{name}`" for name in SHOP.columns}

    def extract_string(name: str, default: str = "NULL") -> str:
        is_string = f"startswith({raw_exprs[name]}, {literal(_STRING_MARKER)})"
        return f"if({is_string}, substr({raw_exprs[name]}, 2), {default})"

    def extract_numeric_text(name: str) -> str:
        # Spark renders an unquoted number that overflows a double as a quoted Infinity.
        unquoted_expr = (
            f"""replace(btrim({raw_exprs[name]}, '"'), 'Infinity', '1e999')"""
        )
        return extract_string(name, default=unquoted_expr)

    typed_exprs = {
        "order_id": _safe_cast_sql(
            extract_numeric_text("order_id"), INTEGER_PATTERN, "bigint"
        ),
        "customer_id": _safe_cast_sql(
            extract_numeric_text("customer_id"), INTEGER_PATTERN, "bigint"
        ),
        "created_at": _parse_utc_timestamp_sql(extract_string("created_at")),
        "total_price": _safe_cast_sql(
            extract_numeric_text("total_price"), NUMBER_PATTERN, "double"
        ),
        "discount_code": extract_string("discount_code"),
        LOAD_ID: _safe_cast_sql(extract_string(LOAD_ID), LOAD_ID_PATTERN, "string"),
    }
    return _validate_fields(_with_json_fields(lines, SHOP), raw_exprs, typed_exprs)


def parse_insight_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` as one CSV record with the fields in ``INSIGHT_CSV_HEADER``.

    Fields may be enclosed in double quotes, with embedded quotes escaped by doubling. Whitespace
    is not trimmed, and empty fields become null.
    """
    raw_exprs = {
        name: f"nullif(fields[{INSIGHT_CSV_HEADER.index(name)}], '')"
        for name in ADS.columns
    }
    patterns = {
        "date": DATE_PATTERN,
        "bigint": INTEGER_PATTERN,
        "double": NUMBER_PATTERN,
        "string": LOAD_ID_PATTERN,
    }
    typed_exprs = {
        name: _safe_cast_sql(raw_exprs[name], patterns[dtype], dtype)
        for name, dtype in ADS.columns.items()
    }
    return _validate_fields(
        _with_csv_fields(lines, len(INSIGHT_CSV_HEADER)), raw_exprs, typed_exprs
    )


def _with_json_fields(lines: DataFrame, source: Source) -> DataFrame:
    """Add a ``fields`` struct of raw strings, or null if the line is not exactly one JSON object.

    ``from_json`` does not preserve whether a value was quoted, so every string is first prefixed
    with a marker. It also stops after the first value, so a sentinel object is appended, which
    parses as the second item only if the line is well-formed. The input cannot forge the sentinel
    because its own keys are prefixed with the marker.
    """
    marked_json = f"""regexp_replace(line_text, {literal(_JSON_STRING_PATTERN)}, '"{_STRING_MARKER}$1')"""
    document = f"""concat('{{"items": [', {marked_json}, ', {{"end": true}}]}}')"""
    struct_fields = ", ".join(
        f"`{_STRING_MARKER}{name}`: string" for name in source.columns
    )
    schema = f"items array<struct<{struct_fields}, end: boolean>>, corrupt string"
    options = ", ".join(
        literal(text) for option in _STRICT_JSON_OPTIONS.items() for text in option
    )
    parsed_df = _with_columns_evaluated_once(
        lines, parsed=f"from_json({document}, {literal(schema)}, map({options}))"
    )
    is_well_formed = "parsed.corrupt IS NULL AND get(parsed.items, 1).end"
    return parsed_df.selectExpr(
        *lines.columns, f"if({is_well_formed}, parsed.items[0], NULL) AS fields"
    )


def _with_csv_fields(lines: DataFrame, field_count: int) -> DataFrame:
    """Add ``fields`` without outer quotes, or null unless there are ``field_count`` valid fields."""
    record_pattern = (
        f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{field_count - 1}}}"
    )
    fields = (
        f"regexp_extract_all(concat(line_text, ','), {literal(_CSV_CONTENT_PATTERN)})"
    )
    return _with_columns_evaluated_once(
        lines,
        fields=f"if({_full_match_sql('line_text', record_pattern)}, {fields}, NULL)",
    )


def _validate_fields(
    df: DataFrame, raw_exprs: Mapping[str, str], typed_exprs: Mapping[str, str]
) -> DataFrame:
    """Add the typed columns, ``column_name`` and ``reason``.

    A value is invalid if its raw text is present but parses to null. Only the load ID is required.
    """
    invalid_conditions = {
        name: f"{name} IS NULL AND {expr} IS NOT NULL"
        for name, expr in raw_exprs.items()
    }
    invalid_conditions[LOAD_ID] = f"{LOAD_ID} IS NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in invalid_conditions.items()
    )
    reason = f"""
        CASE
            WHEN column_name IS NOT NULL THEN 'bad_value'
            WHEN fields IS NULL THEN if({_full_match_sql("line_text", BLANK_LINE_PATTERN)}, 'blank', 'malformed')
        END"""
    return (
        _with_columns_evaluated_once(df, **typed_exprs)
        .select(
            "*",
            *named_columns(
                column_name=f"CASE WHEN fields IS NULL THEN NULL {when_clauses} END"
            ),
        )
        .select("*", *named_columns(reason=reason))
        .drop("fields")
    )


def _with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns through a generator so that downstream filters do not re-evaluate them."""
    struct_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in expressions.items()
    )
    return df.selectExpr("*", f"inline_outer(array(named_struct({struct_args})))")


def _full_match_sql(expr: str, pattern: str) -> str:
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"regexp_like({expr}, {anchored_pattern})"


def _safe_cast_sql(expr: str, pattern: str, dtype: str) -> str:
    """Return SQL that casts ``expr`` to ``dtype``, yielding null if malformed or out of range."""
    return f"try_cast(if({_full_match_sql(expr, pattern)}, {expr}, NULL) AS {dtype})"


def _parse_utc_timestamp_sql(expr: str) -> str:
    """Return SQL that converts a timestamp with an offset to UTC, or null if malformed or invalid."""
    local_timestamp = f"try_cast(left({expr}, 19) AS timestamp_ntz)"
    offset = (
        f"try_cast(replace(substr({expr}, 20), 'Z', '0:00') AS interval hour to minute)"
    )
    return f"if({_full_match_sql(expr, TIMESTAMP_PATTERN)}, {local_timestamp} - {offset}, NULL)"
