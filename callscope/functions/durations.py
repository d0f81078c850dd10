"""Duration text such as ``00:04:16`` to seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly H:MM:SS or HH:MM:SS (``\z``: no trailing line break either).
_HMS = r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"


def hms_seconds(c: Column) -> Column:
    """Seconds of a ``H:MM:SS`` / ``HH:MM:SS`` text, read as a time of day.

    Hours must be below 24 and minutes and seconds below 60; anything else
    (``n/a``, ``-``, ``25:61:00``, ``0:01:5``, blank, null) gives null.  One
    regular expression checks the shape; the fields are then fixed-position
    substrings, which keeps the per-row cost of the call scan low.
    """
    h = F.substring_index(c, ":", 1).try_cast("long")
    m = F.substring(c, -5, 2).try_cast("long")
    s = F.substring(c, -2, 2).try_cast("long")
    ok = c.rlike(_HMS) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s)
