"""Pure-Python reference parsers for landing file lines, used to verify the Spark parsers.

Each parser returns ``(reason, column_name, values)``; ``values`` is None for a rejected line.
"""

import json
import re
from datetime import UTC, date, datetime

from roaslake.sources.raw import ADS, SHOP


class _RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def parse_order_line(line: str) -> tuple:
    try:
        record = json.loads(
            line,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return _reject_unparseable_line(line)
    parsers = (
        _parse_integer,
        _parse_integer,
        _instant,
        _parse_number,
        _parse_string,
        _load_id,
    )
    return _parse_fields(
        SHOP.columns, parsers, [record.get(name) for name in SHOP.columns]
    )


def parse_insight_line(line: str) -> tuple:
    fields = _split_csv_line(line)
    if fields is None or len(fields) != 7:
        return _reject_unparseable_line(line)
    del fields[2]
    parsers = (
        _parse_date,
        _parse_integer,
        _parse_number,
        _parse_integer,
        _parse_integer,
        _load_id,
    )
    return _parse_fields(ADS.columns, parsers, [field or None for field in fields])


def _split_csv_line(line: str) -> list[str] | None:
    parts = []
    for part in line.split(","):
        if parts and parts[-1].count('"') % 2:
            parts[-1] += f",{part}"
        else:
            parts.append(part)
    fields = []
    for part in parts:
        is_quoted = len(part) > 1 and part[0] == part[-1] == '"'
        content = part[1:-1] if is_quoted else part
        if '"' in (content.replace('""', "") if is_quoted else content):
            return None
        fields.append(content)
    return fields


def _reject_unparseable_line(line: str) -> tuple:
    return "malformed" if line.strip(" \t") else "blank", None, None


def _parse_fields(columns, parsers, raw_values) -> tuple:
    values = []
    for column, parser, text in zip(columns, parsers, raw_values):
        try:
            values.append(
                None if text is None and parser is not _load_id else parser(text)
            )
        except ValueError:
            return "bad_value", column, None
    return None, None, tuple(values)


def _require_match(pattern: str, text) -> str:
    if not (isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII)):
        raise ValueError(text)
    return text


def _parse_string(text) -> str:
    if type(text) is not str:
        raise ValueError(text)
    return text


def _parse_integer(text) -> int:
    value = int(_require_match(r"-?\d+", text))
    if not -(2**63) <= value < 2**63:
        raise ValueError(text)
    return value


def _parse_number(text) -> float:
    return json.loads(_require_match(r"[-+.eE\d]+", text), parse_int=float)


def _parse_date(text) -> date:
    return date.fromisoformat(_require_match(r"\d{4}-\d\d-\d\d", text))


def _instant(text) -> datetime:
    iso_text = _require_match(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)", text
    )
    return datetime.fromisoformat(iso_text).astimezone(UTC).replace(tzinfo=None)


def _load_id(text) -> str:
    return _require_match(r"\d+(\.\d+)?", _parse_string(text))
