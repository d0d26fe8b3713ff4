"""Report request parameters: the bank, the period and the business settings to apply."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta

from duesight.errors import InvalidRequestError
from duesight.functions.values import literal

DEFAULT_BANK = 53

# Campaigns whose attempts count towards the outcome of the prior period.
PRIOR_VOICE_CAMPAIGNS = (
    2,
    3,
    4,
    5,
    6,
    8,
    9,
    10,
    11,
    12,
    1282,
    1441,
    1972,
    1973,
    1979,
    2010,
    2304,
    2312,
)
PRIOR_CHAT_CAMPAIGNS = (1283, 1442, 1974, 1975, 2305, 2313)


def as_date(value: date | str) -> date:
    """Convert a date, datetime or ISO date string to a date."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError) as error:
        raise InvalidRequestError(f"not an ISO date: {value!r}") from error


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both start and end."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise InvalidRequestError(
                f"the start {self.start} is after the end {self.end}"
            )

    @classmethod
    def of(cls, start: date | str, end: date | str) -> Period:
        return cls(as_date(start), as_date(end))

    @classmethod
    def month_of(cls, day: date | str) -> Period:
        """Return the calendar month containing ``day``."""
        month_start = as_date(day).replace(day=1)
        next_month_start = (month_start + timedelta(days=31)).replace(day=1)
        return cls(month_start, next_month_start - timedelta(days=1))

    @property
    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    @property
    def prior(self) -> Period:
        """The period from the first of the previous month to the day before this period starts."""
        previous_month_end = self.start.replace(day=1) - timedelta(days=1)
        return Period(previous_month_end.replace(day=1), self.start - timedelta(days=1))

    @property
    def bounds(self) -> tuple[datetime, datetime]:
        """The period's start (inclusive) and end (exclusive) timestamps."""
        end_exclusive = self.end + timedelta(days=1)
        return datetime.combine(self.start, time.min), datetime.combine(
            end_exclusive, time.min
        )

    def holds(self, time_column: str) -> str:
        """Return a SQL filter limiting ``time_column`` to the period, as a range for predicate pushdown."""
        lower, upper = self.bounds
        return (
            f"({time_column} >= {literal(lower)} AND {time_column} < {literal(upper)})"
        )


@dataclass(frozen=True)
class Policy:
    """Business settings that differ between lenders."""

    prior_voice_campaigns: tuple[int, ...] = PRIOR_VOICE_CAMPAIGNS
    prior_chat_campaigns: tuple[int, ...] = PRIOR_CHAT_CAMPAIGNS
    # A response to a call is trusted only if the call lasted longer than this.
    trusted_call_seconds: float = 15.0
    # Settlement mentions are disregarded on blast calls shorter than this.
    brief_call_seconds: float = 60.0
    # Use structured responses to relabel the period's attempts and supply promise dates.
    response_aware: bool = False
    # Count a message as answered if the customer wrote in the chat after it was sent.
    infer_replies: bool = False


@dataclass(frozen=True)
class ReportRequest:
    """Report parameters for a single bank and period."""

    period: Period
    bank: int = DEFAULT_BANK
    policy: Policy = field(default_factory=Policy)

    def over(self, start: date | str, end: date | str) -> ReportRequest:
        """Return a copy of this request for the given period."""
        return replace(self, period=Period.of(start, end))
