"""Label and phone-number normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_label(c: Column, default: str = "Missed") -> Column:
    """Trim ASCII spaces at both ends; null or empty becomes ``default``.

    Only U+0020 is trimmed: tabs and non-breaking spaces stay part of the label.
    """
    return F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit(default))


def phone_digits(c: Column) -> Column:
    """Every decimal digit of a free-form phone number, in order."""
    return F.regexp_replace(c, r"[^0-9]", "")


def phone_key(c: Column, width: int = 10) -> Column:
    """Last ``width`` digits of a phone number; null when it has fewer digits.

    ``+91-9000000001``, ``09000000001`` and `` 9000000001 `` share one key.
    """
    d = phone_digits(c)
    return F.when(F.length(d) >= width, F.substring(d, -width, width))
