"""ISO-8601 duration text for signed microsecond intervals.

The fact table stores gaps as ``P{d}DT{h}H{m}M{s}S``: ``d`` is the floor of
the days, so a negative interval borrows a day (-3 s is ``P-1DT23H59M57S``);
hours, minutes and seconds are the non-negative remainder below it, and the
seconds carry a fraction of up to six digits with trailing zeros removed.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
_US_PER_MINUTE = 60_000_000
_US_PER_SECOND = 1_000_000


def iso_duration(us) -> Column:
    """Render a bigint microsecond interval as ISO duration text; null stays null."""
    us = F.col(us) if isinstance(us, str) else us
    # Floor division by whole days: the remainder is taken with pmod, so it is
    # never negative and the day count borrows for negative intervals.
    rem = F.pmod(us, F.lit(_US_PER_DAY))
    days = ((us - rem) / F.lit(_US_PER_DAY)).cast("long")
    hours = (rem / F.lit(_US_PER_HOUR)).cast("long")
    rem_h = rem % F.lit(_US_PER_HOUR)
    minutes = (rem_h / F.lit(_US_PER_MINUTE)).cast("long")
    rem_m = rem_h % F.lit(_US_PER_MINUTE)
    seconds = (rem_m / F.lit(_US_PER_SECOND)).cast("long")
    frac = F.regexp_replace(F.lpad((rem_m % F.lit(_US_PER_SECOND)).cast("string"), 6, "0"), "0+$", "")
    sec_text = F.when(frac == "", seconds.cast("string")).otherwise(F.concat(seconds.cast("string"), F.lit("."), frac))
    text = F.concat(
        F.lit("P"), days.cast("string"), F.lit("DT"),
        hours.cast("string"), F.lit("H"),
        minutes.cast("string"), F.lit("M"),
        sec_text, F.lit("S"),
    )
    return F.when(us.isNotNull(), text)
