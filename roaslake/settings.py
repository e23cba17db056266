"""Configuration for a pipeline run."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from roaslake.functions.sql import literal

DEFAULT_START_DATE = date(2025, 1, 1)
DEFAULT_THRESHOLD = 1.5
DEFAULT_TIME_ZONE = "Europe/Berlin"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``; empty if ``last`` precedes ``first``."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def contains(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether ``date_expr`` falls within this period."""
        return f"{date_expr} BETWEEN {literal(self.first)} AND {literal(self.last)}"


@dataclass(frozen=True)
class FreshnessThresholds:
    """Maximum ages of a source's latest load before the freshness check warns or fails the run."""

    warn_after: timedelta = timedelta(hours=26)
    error_after: timedelta = timedelta(hours=48)

    def __post_init__(self) -> None:
        if self.warn_after > self.error_after:
            raise ValueError("warn_after must not exceed error_after")


@dataclass(frozen=True)
class Settings:
    """Run parameters, excluding data locations.

    Attributes:
        clock: The run's reference time. It is captured once so that the report and the alert agree
            on yesterday's date, even around midnight. A naive datetime is interpreted as UTC.
        start_date: The first day of the report.
        threshold: A daily ROAS strictly below this raises an alert.
        time_zone: The ad account's reporting time zone, also used to derive order dates.
        freshness: Freshness thresholds by source name. Unlisted sources use the defaults.
    """

    clock: datetime = field(default_factory=lambda: datetime.now(UTC))
    start_date: date = DEFAULT_START_DATE
    threshold: float = DEFAULT_THRESHOLD
    time_zone: str = DEFAULT_TIME_ZONE
    freshness: Mapping[str, FreshnessThresholds] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.clock.tzinfo is None:
            object.__setattr__(self, "clock", self.clock.replace(tzinfo=UTC))

    def limits_of(self, source_name: str) -> FreshnessThresholds:
        return self.freshness.get(source_name, FreshnessThresholds())

    @property
    def last_closed_day(self) -> date:
        """Yesterday in local time. Today is excluded because a partial day would distort ROAS."""
        return self.clock.astimezone(ZoneInfo(self.time_zone)).date() - timedelta(
            days=1
        )

    @property
    def period(self) -> Period:
        """The date range covered by the report."""
        return Period(self.start_date, self.last_closed_day)
