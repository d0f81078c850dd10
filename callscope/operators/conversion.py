"""Call-to-booking conversion for the sales line.

A *lead-day* is a caller's first sales-like call of a date, keyed by the last
ten digits of the number.  It converts when the same key books between the
call date and seven days later; a same-day booking must come strictly after
the first call.

Skew: one forwarding number may carry a large share of all calls and
bookings.  Bookings are first reduced to one row per (key, date) holding the
date's latest booking time, which is all the same-day rule needs.  The far
fewer bookings are then expanded to the call dates they can convert and reduced
to one row per (key, call date), so each lead meets at most one row, whatever the
key distribution.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import date_lit, parse_booking_time, phone_key
from callscope.profile import Profile


def select_leads(line_calls: DataFrame, p: Profile) -> DataFrame:
    """Sales calls from the leads floor with a non-blank phone and a sales-like class.

    Lead classes are SQL ``LIKE`` patterns on the trimmed class, where ``_``
    matches any one character.
    """
    phone = F.trim(F.col("phone"))
    cls = F.trim(F.col("disposition_class"))
    like = reduce(or_, [cls.like(pat) for pat in p.lead_class_patterns])
    df = line_calls.filter(phone.isNotNull() & (phone != "") & like)
    if p.leads_from is not None:
        df = df.filter(F.col("call_date") >= date_lit(p.leads_from))
    return df


def first_calls(leads: DataFrame) -> DataFrame:
    """One row per (date, phone key): the earliest call time, cut to whole seconds."""
    keyed = leads.withColumn("phone_key", phone_key(F.col("phone"))).filter(F.col("phone_key").isNotNull())
    return keyed.groupBy("call_date", "phone_key").agg(
        F.min("call_time").alias("first")
    ).select("call_date", "phone_key", whole_seconds(F.col("first")).alias("first_call_time"))


def whole_seconds(t: Column) -> Column:
    """Without the fraction, and without passing through the session's time zone."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t))


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """``phone_key`` and ``booking_time`` of every parseable booking, duplicates collapsed.

    Only ``mobile`` and ``booking_confirm_time`` are used.  Rows with fewer than
    ten digits or an unreadable time are dropped.
    """
    return valid_bookings(bookings).distinct()


def valid_bookings(bookings: DataFrame) -> DataFrame:
    """The same with duplicates."""
    out = bookings.select(
        phone_key(F.col("mobile")).alias("phone_key"),
        parse_booking_time(F.col("booking_confirm_time")).alias("booking_time"),
    )
    return out.filter(F.col("phone_key").isNotNull() & F.col("booking_time").isNotNull())


def mark_converted(leads: DataFrame, bookings: DataFrame, days: int = 7) -> DataFrame:
    """Lead-days with whether a booking followed within ``days`` days.

    ``leads`` has ``call_date``, ``phone_key``, ``first_call_time``;
    ``bookings`` has ``phone_key``, ``booking_time``.  One booking may convert
    several lead-days; duplicate bookings change nothing.
    """
    per_day = bookings.groupBy("phone_key", F.to_date("booking_time").alias("booking_date")).agg(
        F.max("booking_time").alias("last_booking_time")
    )
    reach = per_day.select(
        "phone_key", "last_booking_time", F.explode(F.sequence(F.date_sub("booking_date", days), F.col("booking_date"))).alias("call_date")
    )
    last = reach.groupBy("call_date", "phone_key").agg(F.max("last_booking_time").alias("last_booking_time"))
    # A booking of a later date is later than any call of the date.
    converted = F.coalesce(F.col("first_call_time").isNull() | (F.col("last_booking_time") > F.col("first_call_time")), F.lit(False))
    return leads.join(last, ["call_date", "phone_key"], "left").select(
        "call_date", "phone_key", (F.col("last_booking_time").isNotNull() & converted).alias("converted")
    )


def converted_leads(leads: DataFrame, bookings: DataFrame, days: int = 7) -> DataFrame:
    """Only the lead-days that converted, as ``(call_date, phone_key)``."""
    return mark_converted(leads, bookings, days).filter("converted").select("call_date", "phone_key")


def first_conversions(leads: DataFrame, bookings: DataFrame, days: int = 7) -> DataFrame:
    """Lead-days with ``booking_time``, their earliest booking under the rule of :func:`mark_converted`, null if there is none.

    Of later dates only the first booking matters, so just the bookings of the call's own date are compared one by one.
    """
    booking_date = F.to_date("booking_time")
    per_day = bookings.groupBy("phone_key", booking_date.alias("booking_date")).agg(F.min("booking_time").alias("first"))
    dates = F.sequence(F.date_sub("booking_date", days), F.date_sub("booking_date", 1))
    later = per_day.select("phone_key", "first", F.explode(dates).alias("call_date")).groupBy("call_date", "phone_key").agg(F.min("first").alias("later"))
    key = ["call_date", "phone_key"]
    same = bookings.select("phone_key", booking_date.alias("call_date"), "booking_time").join(leads, key)
    after_call = F.col("first_call_time").isNull() | (F.col("booking_time") > F.col("first_call_time"))
    same = same.filter(after_call).groupBy(*key).agg(F.min("booking_time").alias("same"))
    return leads.join(same, key, "left").join(later, key, "left").select(*key, "first_call_time", F.coalesce("same", "later").alias("booking_time"))


def open_leads(leads: DataFrame, bookings: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Callers to ring back: those with lead-days that no booking up to ``as_of`` converted.

    ``days_left`` counts from ``as_of`` to the last date on which a booking
    would still convert the caller's latest open lead-day.
    """
    known = bookings.filter(F.to_date("booking_time") <= date_lit(as_of))
    still_open = mark_converted(leads, known, days).filter(~F.col("converted"))
    per_caller = still_open.groupBy("phone_key").agg(F.count(F.lit(1)).alias("open_days"), F.max("call_date").alias("last_call_date"))
    return per_caller.withColumn("days_left", F.date_diff(F.date_add("last_call_date", days), date_lit(as_of)))


def phone_keys(calls: DataFrame) -> DataFrame:
    """``call_id``, ``call_time`` and the ten-digit key of every call with a usable number."""
    return (
        calls.select("call_id", "call_time", phone_key(F.col("phone")).alias("phone_key"))
        .filter(F.col("phone_key").isNotNull())
    )

