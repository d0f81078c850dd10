"""Small call, survey and booking tables built by the tests.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from callscope.sources.schemas import BOOKINGS_SCHEMA, CALLS_SCHEMA, SURVEYS_SCHEMA

CALL_DEFAULTS = {
    "call_type": "inbound.call.dial",
    "queue_name": "high_pain_queue",
    "phone": "6000000001",
    "user_id": "ag0001",
    "user_name": "Test Agent",
    "disposition_class": "Refund",
    "disposition_code": "Status Check",
    "user_talk_time": "00:01:00",
    "acw_duration": "00:00:10",
    "ivr_time": "00:00:30",
    "customer_talk_time": "00:01:00",
    "hangup_details": "caller",
    "call_notes": None,
}


def calls(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        full = dict(CALL_DEFAULTS)
        full.update(r)
        full.setdefault("call_id", f"{i:012d}")
        out.append(tuple(full[f.name] for f in CALLS_SCHEMA.fields))
    return spark.createDataFrame(out, CALLS_SCHEMA)


def surveys(spark, rows: list[dict]):
    defaults = {"source_campaign": "customerSupportInbound", "queue_name": "high_pain_queue", "feedback_input": "5"}
    out = []
    for i, r in enumerate(rows):
        full = dict(defaults)
        full.update(r)
        full.setdefault("survey_id", i)
        out.append(tuple(full[f.name] for f in SURVEYS_SCHEMA.fields))
    return spark.createDataFrame(out, SURVEYS_SCHEMA)


def bookings(spark, rows: list[dict]):
    defaults = {"booking_channel": "app", "plan_code": "M-200"}
    out = []
    for i, r in enumerate(rows):
        full = dict(defaults)
        full.update(r)
        full.setdefault("booking_id", i)
        out.append(tuple(full[f.name] for f in BOOKINGS_SCHEMA.fields))
    return spark.createDataFrame(out, BOOKINGS_SCHEMA)


def at(day: dt.date, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute, second)
