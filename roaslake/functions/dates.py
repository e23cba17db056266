"""SQL macros for UTC timestamps and local dates, independent of the session time zone.

A *UTC timestamp* is a ``timestamp_ntz`` that holds UTC. Casts between ``timestamp`` and
``timestamp_ntz`` use the session time zone, so these macros convert via Unix seconds instead.
"""

from roaslake.functions.sql import literal

SECONDS_PER_DAY = 86_400

_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return f"CAST({end} - {start} AS bigint)"


def unix_time(utc_timestamp: str) -> str:
    """Convert a UTC timestamp to Unix seconds. Counting from year 1 floors pre-1970 values too."""
    return f"({seconds_between(_YEAR_ONE, utc_timestamp)} - {seconds_between(_YEAR_ONE, _UNIX_EPOCH)})"


def unix_to_timestamp_ntz(unix_seconds: str) -> str:
    """Convert Unix seconds to a UTC ``timestamp_ntz``."""
    return f"timestampadd(SECOND, {unix_seconds}, {_UNIX_EPOCH})"


def zoned_to_timestamp_ntz(zoned_timestamp: str) -> str:
    """Convert a time-zone-aware Spark ``timestamp`` to a UTC ``timestamp_ntz``."""
    return f"timestampadd(MICROSECOND, unix_micros({zoned_timestamp}), {_UNIX_EPOCH})"


def unix_to_local_date(unix_seconds: str, time_zone: str) -> str:
    """Convert Unix seconds to a date in ``time_zone``, accounting for daylight saving time.

    ``from_utc_timestamp`` resolves the zone once per task. ``convert_timezone`` would be shorter,
    but resolves it for every row and takes more than twice as long.
    """
    local_timestamp = (
        f"from_utc_timestamp(timestamp_seconds({unix_seconds}), {literal(time_zone)})"
    )
    return f"date_from_unix_date(int(floor(unix_seconds({local_timestamp}) / {SECONDS_PER_DAY})))"


def local_date(utc_timestamp: str, time_zone: str) -> str:
    """Convert a UTC timestamp to a date in ``time_zone``."""
    return unix_to_local_date(unix_time(utc_timestamp), time_zone)


def last_closed_day(utc_timestamp: str, time_zone: str) -> str:
    """Return the last complete day in ``time_zone`` as of a UTC timestamp."""
    return f"date_sub({local_date(utc_timestamp, time_zone)}, 1)"


def day_start_unix_time(day: str, time_zone: str) -> str:
    """Return the start of ``day`` in ``time_zone`` as Unix seconds."""
    local_midnight = f"timestamp_seconds(bigint(unix_date({day})) * {SECONDS_PER_DAY})"
    return f"unix_seconds(to_utc_timestamp({local_midnight}, {literal(time_zone)}))"
