"""UTC date and time arithmetic that does not depend on the session time zone."""

from datetime import date, datetime, timedelta, timezone

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def seconds_between(start: str, end: str) -> str:
    """Return the signed difference from ``start`` to ``end`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND})"


def elapsed_seconds(start: str, end: str) -> str:
    """Return elapsed seconds: 0 if the clock moved backwards, null if either timestamp is null."""
    return f"IF({end} < {start}, 0D, {seconds_between(start, end)})"


def add_seconds(timestamp: str, seconds: int | str) -> str:
    """Add a whole number of seconds to a timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * {MICROS_PER_SECOND}L)"


def period_index(timestamp: str, seconds: int) -> str:
    """Return the index, counted from the epoch, of the timestamp's period of length ``seconds``."""
    micros = f"unix_micros({timestamp})"
    period_micros = f"{seconds * MICROS_PER_SECOND}L"
    return f"(({micros} - pmod({micros}, {period_micros})) DIV {period_micros})"


def period_start(timestamp: str, seconds: int) -> str:
    """Floor a timestamp to a period of length ``seconds``, such as the UTC minute or hour."""
    return f"timestamp_seconds({period_index(timestamp, seconds)} * {seconds})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_index(timestamp, DAY)}))"


def truncate_utc_date(timestamp: str, unit: str) -> str:
    """Truncate a timestamp's UTC date to the ``day``, ``week`` (Monday), ``month`` or ``year``."""
    if unit not in ("day", "week", "month", "year"):
        raise ValueError(f"unit must be day, week, month or year, not {unit!r}")
    return (
        utc_date(timestamp)
        if unit == "day"
        else f"trunc({utc_date(timestamp)}, '{unit}')"
    )


def timestamp_literal(value: str | date) -> str:
    """Format an ISO 8601 date or timestamp as a SQL literal, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(str(value))
    parsed = parsed.replace(tzinfo=parsed.tzinfo or timezone.utc)
    return f"timestamp_micros({(parsed - _EPOCH) // timedelta(microseconds=1)}L)"


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
