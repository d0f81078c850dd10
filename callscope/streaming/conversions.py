"""Outcomes of sales leads kept current while calls and bookings stream in.

Both exports are read as one stream of events with a common checkpoint.  Two tables hold what has been seen:
``bookings`` by booking date and ``leads`` by call date.  A micro-batch adds its
bookings, then works out anew the outcomes of the lead-days that it can change, and replaces only the
partitions of those dates.

Nothing depends on the order of arrival: a booking may come before its call, and a late earlier call
corrects its lead-day.  No window is ever closed, so a row stamped in the future can't
cost another row.  Replaying a batch after a failure gives the same tables, as first times and sets of
bookings don't change by adding the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.functions import date_lit
from callscope.operators import calls as C
from callscope.operators import conversion as CV
from callscope.profile import Profile
from callscope.session import path_exists
from callscope.sources.sinks import write_partitioned

LEADS = "phone_key string, first_call_time timestamp_ntz, booking_time timestamp_ntz, call_date date"
BOOKINGS = "phone_key string, booking_time timestamp_ntz, booking_date date"


def sales_events(calls: DataFrame, bookings: DataFrame, p: Profile) -> DataFrame:
    """``phone_key`` with either ``first_call_time``, of a call that makes a lead, or ``booking_time``."""
    line = C.line_calls(calls, p, dt.date(9998, 12, 31))
    leads = C.add_phone_key(CV.select_leads(line, p)).select("phone_key", CV.whole_seconds(F.col("call_time")).alias("first_call_time"))
    return leads.unionByName(CV.valid_bookings(bookings), allowMissingColumns=True)


class OutcomeSink:
    """``foreachBatch`` sink that updates the tables under ``root``."""

    def __init__(self, root: str, days: int):
        self.root = root
        self.days = days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.distinct().persist()
        try:
            booked = events.filter(F.col("booking_time").isNotNull()).select("phone_key", "booking_time", F.to_date("booking_time").alias("booking_date"))
            leads = events.filter(F.col("first_call_time").isNotNull()).select("phone_key", "first_call_time", F.to_date("first_call_time").alias("call_date"))
            dates = _dates(booked, "booking_date")
            if dates:
                known = _table(spark, f"{self.root}/bookings", BOOKINGS).filter(F.col("booking_date").isin(dates))
                _replace_dates(known.unionByName(booked).distinct(), f"{self.root}/bookings", "booking_date")
            changed = {d - dt.timedelta(days=k) for d in dates for k in range(self.days + 1)} | set(_dates(leads, "call_date"))
            if changed:
                self._update_leads(spark, leads, sorted(changed))
        finally:
            events.unpersist()

    def _update_leads(self, spark: SparkSession, leads: DataFrame, dates: list[dt.date]) -> None:
        known = _table(spark, f"{self.root}/leads", LEADS).filter(F.col("call_date").isin(dates)).drop("booking_time")
        leads = known.unionByName(leads).groupBy("call_date", "phone_key").agg(F.min("first_call_time").alias("first_call_time"))
        reach = sorted({d + dt.timedelta(days=k) for d in dates for k in range(self.days + 1)})
        bookings = _table(spark, f"{self.root}/bookings", BOOKINGS).filter(F.col("booking_date").isin(reach)).drop("booking_date")
        _replace_dates(CV.first_conversions(leads, bookings, self.days), f"{self.root}/leads", "call_date")


def _dates(rows: DataFrame, column: str) -> list[dt.date]:
    """The dates in a column, as many as the calendar has."""
    return sorted(r[0] for r in rows.select(column).distinct().collect())


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _replace_dates(rows: DataFrame, path: str, date: str) -> None:
    """Replace the partitions of the rows' dates; they are read to the end before the old files go."""
    write_partitioned(rows.hint("rebalance", date), path, [date])


def run_conversions(
    spark: SparkSession, calls: DataFrame, bookings: DataFrame, p: Profile, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the outcome tables under ``root`` current from a stream of calls and one of bookings."""
    stream = sales_events(calls, bookings, p).writeStream.foreachBatch(OutcomeSink(root, p.conversion_days)).option("checkpointLocation", checkpoint)
    return (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")).start()


def lead_outcomes(spark: SparkSession, root: str, p: Profile, as_of: dt.date) -> DataFrame:
    """Each lead-day up to ``as_of``: converted with its first booking, still open, or lost."""
    still_open = F.col("call_date") >= date_lit(as_of - dt.timedelta(days=p.conversion_days))
    status = F.when(F.col("booking_time").isNotNull(), "converted").when(still_open, "open").otherwise("lost")
    leads = _table(spark, f"{root}/leads", LEADS).filter(F.col("call_date") <= date_lit(as_of))
    return leads.select("call_date", "phone_key", "first_call_time", "booking_time", status.alias("status"))
