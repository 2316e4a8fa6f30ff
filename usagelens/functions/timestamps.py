"""Date and time expressions: strict timestamp parsing, week labels, display dates.

Entries carry local wall-clock times with no zone, so every parsed value is a
``TIMESTAMP_NTZ`` and no expression here depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted stored forms: a bare date, or date and time with a space or 'T', an optional
# fraction of up to six digits and an optional trailing 'Z' or +HH:mm / -HH:mm offset (after
# a time only). Group 1 is the text without the offset.
TS_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}(?:\z|[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
    r"(?=(?:Z|[+-]\d{2}:\d{2})?\z)))"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: Column | str) -> Column:
    """Stored timestamp text to ``TIMESTAMP_NTZ``, row by row.

    Text outside the accepted forms, or naming an impossible date or time, gives NULL. An
    offset is dropped, keeping the wall-clock time. One regular expression both checks the
    form and cuts the offset; it gates the lenient cast, which alone would also take forms
    such as ``2025-7-7`` or ``10:00``.
    """
    core = F.regexp_extract(_col(c), TS_PATTERN, 1)
    return F.nullif(core, F.lit("")).try_cast("timestamp_ntz")


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; ``lit(datetime)`` would give a zoned timestamp."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def week_end(ts: Column | str) -> Column:
    """The Sunday closing the Monday-to-Sunday week of a timestamp, as a date."""
    return F.date_add(F.to_date(F.date_trunc("week", _col(ts))), 6)


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.to_date(F.date_trunc("month", _col(ts)))


def digest_window_end(ts: Column | str, hour: int = 8) -> Column:
    """End of the weekly window holding ``ts``: windows run from a Monday ``hour``:00 to the
    next, half open, and are named by their end."""
    ts = _col(ts)
    shift = F.make_dt_interval(F.lit(0), F.lit(hour))
    return F.date_trunc("week", ts - shift) + F.make_dt_interval(F.lit(7), F.lit(hour))


def iso_date(d: Column | str) -> Column:
    """A date rendered as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def display_date(raw: Column | str) -> Column:
    """MM/dd/yyyy of the parsed text, else the text before the first 'T'; NULL stays NULL."""
    raw = _col(raw)
    return F.coalesce(F.date_format(parse_ts(raw), "MM/dd/yyyy"), F.substring_index(raw, "T", 1))
