"""Clock columns of the feed.

Feed clocks are UTC text ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction of
one to six digits and a literal ``Z``.  Text that does not match that form, or
that names no real instant (a 61st minute, February 30), parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The accepted clock form: date, 'T', time, optional 1-6 digit fraction, 'Z'.
CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"

# Rendering of a timestamp to the second, as minute marks are written.
ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Day-first literal form used for ad-hoc range bounds, e.g. 2-3-2026T07:20:00.
DAY_FIRST_FORMAT = "d-M-yyyy'T'HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_clock(c) -> Column:
    """UTC timestamp of feed clock text, or null when the text is not a valid clock.

    The form is checked with a regular expression; the cast then rejects
    impossible instants.  ``Z`` makes the cast UTC whatever the session zone.
    """
    c = _col(c)
    return F.when(c.rlike(CLOCK_PATTERN), c.try_cast("timestamp"))


def iso_seconds(c) -> Column:
    """Render a timestamp as ``YYYY-MM-DDTHH:MM:SS`` (session zone, UTC in jobs)."""
    return F.date_format(_col(c), ISO_SECONDS_FORMAT)


def iso_utc_text(c) -> Column:
    """Render a timestamp as ISO text with microseconds trimmed and a ``Z``.

    ``2026-03-02T07:10:00Z``, ``2026-03-02T07:10:00.5Z``.
    """
    c = _col(c)
    base = F.date_format(c, ISO_SECONDS_FORMAT)
    frac = F.lpad(F.pmod(F.unix_micros(c), F.lit(1_000_000)).cast("string"), 6, "0")
    frac = F.regexp_replace(frac, "0+$", "")
    return F.when(c.isNotNull(), F.concat(base, F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)), F.lit("Z")))


def micros_between(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end``."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def seconds_between(start, end) -> Column:
    """Signed fractional seconds from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def parse_day_first(text: str) -> Column:
    """A timestamp literal written day-first, ``d-M-yyyyTHH:mm:ss`` (UTC in jobs)."""
    return F.to_timestamp(F.lit(text), DAY_FIRST_FORMAT)
