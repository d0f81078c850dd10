"""Parsing of the exports' text timestamps, zone-free.

Each value's shape is checked with one anchored regular expression; the
fields are then split out and assembled with ``try_make_timestamp_ntz``, so
impossible dates become null instead of failing the job, and no session time
zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Survey call time: month/day/two-digit year, 12-hour clock, a space, AM or PM in capitals.
_SURVEY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2} [AP]M\z"

# Booking time: year-month-day hour:minute[:second]; fields may be unpadded.
_BOOKING = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} +[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?\z"


def parse_survey_time(c: Column) -> Column:
    """``M/D/YY h:mm AM|PM`` (one or two digits; year 20YY) to TIMESTAMP_NTZ.

    Blank, ISO-like and impossible values (month 13, hour 0 or 13) give null, and so does
    another way to write the half of the day, such as ``9:07pm``.
    """
    t = F.trim(c)
    ok = t.rlike(_SURVEY)
    # The fields split on single characters; ``get`` gives null (not an
    # error) on rows of another shape, which the shape check then rejects.
    parts = F.split(F.translate(t, "/ ", "::"), ":")
    month = F.get(parts, 0).try_cast("int")
    day = F.get(parts, 1).try_cast("int")
    year = F.get(parts, 2).try_cast("int") + 2000
    hour12 = F.get(parts, 3).try_cast("int")
    minute = F.substring(F.get(parts, 4), 1, 2).try_cast("int")
    pm = F.substring(t, -2, 2) == "PM"
    hour = F.when(hour12 == 12, 0).otherwise(hour12) + F.when(pm, 12).otherwise(0)
    valid = ok & hour12.between(1, 12) & (minute < 60)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )


def parse_booking_time(c: Column) -> Column:
    """Trimmed ``yyyy-M-d H:m[:s]`` text to TIMESTAMP_NTZ; anything else is null."""
    t = F.trim(c)
    ok = t.rlike(_BOOKING)
    # Once the shape is checked, the fields are the runs between separators.
    parts = F.split(t, "[-: ]+")
    sec = F.coalesce(F.get(parts, 5).try_cast("int"), F.lit(0))
    hour = F.get(parts, 3).try_cast("int")
    minute = F.get(parts, 4).try_cast("int")
    valid = ok & (hour < 24) & (minute < 60) & (sec < 60)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(
            F.get(parts, 0).try_cast("int"),
            F.get(parts, 1).try_cast("int"),
            F.get(parts, 2).try_cast("int"),
            hour,
            minute,
            sec,
        ),
    )


def wall_micros(t: Column) -> Column:
    """Microseconds of a wall-clock time since the start of 1970, without any time zone."""
    days = F.date_diff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (days * 24 + F.hour(t)) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
