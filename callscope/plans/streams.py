"""Registered streaming jobs: read the call table as a stream to the end,
then return the upserted table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from callscope.plans import DEFAULT_AS_OF
from callscope.profile import SALES, SERVICE
from callscope.session import work_dir
from callscope.sources import table_path
from callscope.sources.schemas import BOOKINGS_SCHEMA
from callscope.streaming import conversions
from callscope.streaming import intraday as S


def stream_intraday_service(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    root = work_dir(spark, "stream_intraday_service")
    source = S.stream_source(spark, table_path(data_dir, "calls"))
    q = S.run_service_slots(spark, source, SERVICE, as_of, f"{root}/slots", f"{root}/checkpoint")
    q.awaitTermination()
    return S.recent_slots(S.read_slots(spark, f"{root}/slots", S.SERVICE_SLOT_SCHEMA), SERVICE, as_of, 8).select(
        "call_date", "call_hour", "class", "code", "call_count"
    )


def stream_intraday_sales(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    root = work_dir(spark, "stream_intraday_sales")
    source = S.stream_source(spark, table_path(data_dir, "calls"))
    q = S.run_sales_slots(spark, source, SALES, as_of, f"{root}/slots", f"{root}/checkpoint")
    q.awaitTermination()
    return S.recent_slots(S.read_slots(spark, f"{root}/slots", S.SALES_SLOT_SCHEMA), SALES, as_of, 8).select(
        "call_date", "call_hour", "call_count", "agents_on_call"
    )


def stream_spike_flags(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    root = work_dir(spark, "stream_spike_flags")
    source = S.stream_source(spark, table_path(data_dir, "calls"))
    q = S.run_spike_flags(spark, source, SERVICE, as_of, f"{root}/slots", f"{root}/flags", f"{root}/checkpoint")
    q.awaitTermination()
    return S.read_slots(spark, f"{root}/flags", S.FLAG_SCHEMA).select(
        "call_date", "call_hour", "call_count", "baseline", "pct", "severity"
    )


def live_conversions(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each sales lead's outcome once calls and bookings are read to the end, both as streams."""
    root = work_dir(spark, "live_conversions")
    calls = S.stream_source(spark, table_path(data_dir, "calls"))
    bookings = S.stream_source(spark, table_path(data_dir, "bookings"), schema=BOOKINGS_SCHEMA)
    conversions.run_conversions(spark, calls, bookings, SALES, root, f"{root}/checkpoint").awaitTermination()
    return conversions.lead_outcomes(spark, root, SALES, as_of)
