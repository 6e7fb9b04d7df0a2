"""Time bucketing and ISO 8601 conversion, always in UTC regardless of the session time zone."""

from __future__ import annotations

MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3600

_ISO_INSTANT = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"


def window_start(timestamp: str, seconds: int) -> str:
    """Return the start of the tumbling window of length `seconds` that contains `timestamp`."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {seconds * 1_000_000}L))"


def format_iso(timestamp: str) -> str:
    """Format a timestamp like `2025-01-31T08:00:00.250000+00:00`, omitting a zero fraction."""
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    utc_datetime = f"string({epoch} + unix_seconds({timestamp}) * INTERVAL '1' SECOND)"
    micros = f"pmod(unix_micros({timestamp}), 1000000)"
    fraction = f"if({micros} = 0, '', concat('.', lpad(string({micros}), 6, '0')))"
    return f"concat(replace({utc_datetime}, ' ', 'T'), {fraction}, '+00:00')"


def parse_iso(text: str) -> str:
    """Parse a full ISO 8601 timestamp with a UTC offset; null for any other input."""
    return f"if({text} RLIKE r'{_ISO_INSTANT}', try_cast({text} AS timestamp), NULL)"
