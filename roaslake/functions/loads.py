"""SQL macros for load ids, which hold a load's Unix creation time as text, e.g. ``1735797600.1``."""

from roaslake.functions.dates import unix_to_timestamp_ntz, unix_to_local_date

LOAD_ID = "_dlt_load_id"

_END_OF_YEAR_9999 = 253_402_300_799


def is_valid_load_time(load_id: str = LOAD_ID) -> str:
    """Check whether the load id parses as a Unix time. The other macros raise if it does not."""
    return f"(try_cast({load_id} AS decimal(38,18)) BETWEEN 0 AND {_END_OF_YEAR_9999}) IS TRUE"


def load_version(load_id: str = LOAD_ID) -> str:
    """Cast the load id to a decimal. Ids vary in length, so string order is not load order."""
    return f"CAST({load_id} AS decimal(38,18))"


def load_time(load_id: str = LOAD_ID) -> str:
    """Round the load id half up to whole Unix seconds."""
    return f"bigint(round({load_version(load_id)}))"


def loaded_at(load_id: str = LOAD_ID) -> str:
    """Return the load time as a UTC ``timestamp_ntz``."""
    return unix_to_timestamp_ntz(load_time(load_id))


def load_day(time_zone: str, load_id: str = LOAD_ID) -> str:
    """Return the load date in ``time_zone``."""
    return unix_to_local_date(load_time(load_id), time_zone)
