"""What callers do over several calls: episodes of contact, calling again, and problems of new customers.

A forwarding number can make a tenth of all calls.  So calls are first reduced to a few
rows for each caller and date, which the calendar bounds; only these are
compared across dates, and no task ever gets all calls of one number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import date_lit
from callscope.operators.calls import add_durations, add_phone_key


def caller_episodes(labelled: DataFrame, as_of: dt.date) -> DataFrame:
    """Episodes of contact: a caller's calls, each at most 24 hours after the one before.

    ``labelled`` holds the line's calls with their class as ``l1``.  ``contacts`` counts
    distinct calls, ``answered`` tells whether an agent ever talked to the caller, and
    ``is_open`` whether more calls may still follow.
    """
    calls = add_durations(add_phone_key(labelled)).select("phone_key", "call_id", "call_date", "call_time", "l1", (F.col("talk_sec") > 0).alias("answered"))
    # A call may have rows on several dates: each row gets the date of the one before, to count the call once in an episode.
    earlier = F.lag("call_date").over(Window.partitionBy("phone_key", "call_id").orderBy("call_date"))
    calls = calls.withColumn("earlier", earlier)
    is_new = ~F.col("earlier").eqNullSafe(F.col("call_date"))
    dates = calls.groupBy("phone_key", "call_date", "l1", F.when(is_new, F.col("earlier")).alias("earlier")).agg(
        F.min("call_time").alias("first"),
        F.max("call_time").alias("last"),
        F.count(F.when(is_new, F.col("call_id"))).alias("contacts"),
        F.bool_or("answered").alias("answered"),
    )
    # Calls of one date lie less than a day apart, so each date belongs to one episode.
    order = Window.partitionBy("phone_key").orderBy("first")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") - before > F.expr("INTERVAL 24 HOURS"), F.lit(True))
    dates = dates.withColumn("starts", starts).withColumn("episode_start", F.max(F.when(F.col("starts"), F.col("first"))).over(order))
    not_counted = F.coalesce(F.col("earlier") < F.to_date("episode_start"), F.lit(True))
    return dates.groupBy("phone_key", "episode_start").agg(
        F.max("last").alias("episode_end"),
        F.sum(F.when(not_counted, F.col("contacts")).otherwise(0)).alias("contacts"),
        F.min(F.struct("first", "l1"))["l1"].alias("first_class"),
        F.count_distinct("l1").alias("classes"),
        F.coalesce(F.bool_or("answered"), F.lit(False)).alias("answered"),
        (F.to_date(F.max("last")) == date_lit(as_of)).alias("is_open"),
    )


def called_again(calls: DataFrame, days: int = 7) -> tuple[DataFrame, Column]:
    """The calls with ``nearby`` calls of their callers, and whether another call follows within ``days`` times 24 hours.

    ``calls`` has ``phone_key``, ``call_date``, ``call_time`` and ``call_id``; rows with the same id
    are one call.  Of each caller's date, the first and last times of two
    different calls are enough to decide this for every call, so ``nearby`` stays short.  It is null, and so is
    the answer, for calls without a caller or without any other call nearby.
    """
    call, on_date = F.struct("call_time", "call_id"), Window.partitionBy("phone_key", "call_date")
    known = calls.filter(F.col("phone_key").isNotNull())
    ends = known.select("phone_key", "call_date", call.alias("call"), F.min(call).over(on_date).alias("first"), F.max(call).over(on_date).alias("last"))

    def unlike(end: str) -> Column:
        return F.when(~F.col("call.call_id").eqNullSafe(F.col(f"{end}.call_id")), F.col("call"))

    dates = ends.groupBy("phone_key", "call_date").agg(
        F.array_compact(F.array(F.min("first"), F.min(unlike("first")))).alias("first"),
        F.array_compact(F.array(F.max("last"), F.max(unlike("last")))).alias("last"),
    )
    next_days = Window.partitionBy("phone_key").orderBy(F.unix_date("call_date")).rangeBetween(1, days)
    following = F.flatten(F.collect_list("first").over(next_days))
    nearby = dates.select("phone_key", "call_date", F.concat("last", following).alias("nearby")).filter(F.size("nearby") > 1)
    end = F.col("call_time") + F.make_interval(days=F.lit(days))
    again = F.exists("nearby", lambda c: (c.call_id != F.col("call_id")) & (c.call_time > F.col("call_time")) & (c.call_time <= end))
    return calls.join(nearby, ["phone_key", "call_date"], "left"), again


def new_customers(bookings: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Customers whose first booking is dated ``first`` to ``last``, with its time and plan.

    ``bookings`` has ``phone_key``, ``booking_time``, ``booking_id`` and ``plan_code``; of bookings at the
    same time the lowest id counts.
    """
    firsts = bookings.groupBy("phone_key").agg(F.min(F.struct("booking_time", "booking_id", "plan_code")).alias("b"))
    customers = firsts.select("phone_key", "b.booking_time", "b.plan_code")
    return customers.filter(F.to_date("booking_time").between(date_lit(first), date_lit(last)))


def new_customer_issues(customers: DataFrame, labelled: DataFrame, days: int = 30) -> DataFrame:
    """Per booking month, plan and call reason: how many new customers called about it in their first ``days`` days.

    Rows without a reason count callers of any reason, and are there even if nobody called.
    """
    reasons = add_phone_key(labelled).groupBy("phone_key", "call_date", "l1").agg(F.max("call_time").alias("last"))
    booked = F.to_date("booking_time")
    soon = (F.col("last") > F.col("booking_time")) & F.col("call_date").between(booked, F.date_add(booked, days))
    called = customers.join(reasons, "phone_key").filter(soon).groupBy("phone_key").agg(F.collect_set("l1").alias("reasons"))
    month = F.trunc(booked, "month").alias("booking_month")
    any_reason = F.array(F.struct(F.lit(None).cast("string").alias("l1"), F.col("reasons").isNotNull().alias("called")))
    each = F.transform(F.coalesce("reasons", F.array().cast("array<string>")), lambda r: F.struct(r.alias("l1"), F.lit(True).alias("called")))
    nodes = customers.join(called, "phone_key", "left").select(month, "plan_code", F.explode(F.concat(any_reason, each)).alias("n"))
    counts = nodes.groupBy("booking_month", "plan_code", "n.l1").agg(F.count(F.lit(1)).alias("n"), F.count_if("n.called").alias("callers"))
    everyone = F.max(F.when(F.col("l1").isNull(), F.col("n"))).over(Window.partitionBy("booking_month", "plan_code"))
    return counts.withColumn("customers", everyone).select(
        "booking_month", "plan_code", "l1", "customers", "callers", (F.col("callers") / F.col("customers") * 100.0).alias("callers_pct")
    )


def number_callers(daily: DataFrame) -> DataFrame:
    """``(phone_key, number)``: callers numbered without gaps, in the order of their first dates.

    ``daily`` has ``phone_key`` and ``call_date``.  Callers who are new on the same date are neighbours, so a date's bitmaps
    are few and dense.
    """
    first = daily.groupBy("phone_key").agg(F.min("call_date").alias("first_date"))
    per_date = first.groupBy("first_date").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("first_date").rowsBetween(Window.unboundedPreceding, -1)  # one row per date
    offsets = per_date.select("first_date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("first_date").orderBy("phone_key"))
    return first.withColumn("place", place).join(F.broadcast(offsets), "first_date").select("phone_key", (F.col("offset") + F.col("place")).alias("number"))


def caller_bitmaps(line_calls: DataFrame) -> DataFrame:
    """``(call_date, bucket, callers)``: each date's callers as bitmaps of 32,768 numbers.

    Unlike daily counts, bitmaps of several dates merge into an exact number of different callers.
    """
    daily = add_phone_key(line_calls).select("phone_key", "call_date").distinct()
    numbered = daily.join(number_callers(daily), "phone_key")
    bucket, position = F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number")
    return numbered.groupBy("call_date", bucket).agg(F.bitmap_construct_agg(position).alias("callers"))


def distinct_callers(bitmaps: DataFrame, periods: DataFrame) -> DataFrame:
    """Different callers of each period.  ``periods`` has ``call_date`` and further columns that name the period; they may overlap."""
    names = [c for c in periods.columns if c != "call_date"]
    merged = bitmaps.join(F.broadcast(periods), "call_date").groupBy(*names, "bucket").agg(F.bitmap_or_agg("callers").alias("callers"))
    return merged.groupBy(*names).agg(F.sum(F.bitmap_count("callers")).alias("callers"))
