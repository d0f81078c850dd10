"""Lead outcomes from two streams: any order of arrival, restarts, replays and clock errors."""

import datetime as dt
import os
import random

from callscope.plans.line import LineReport
from callscope.profile import SALES
from callscope.sources.schemas import BOOKINGS_SCHEMA
from callscope.streaming import conversions as CV
from callscope.streaming import intraday as S
from tests.builders import at, bookings, calls

TODAY = dt.date(2026, 7, 14)


def day(n: int) -> dt.date:
    return TODAY - dt.timedelta(days=n)


def lead(n: int, hour: int, phone: str) -> dict:
    return {"queue_name": "sales_queue", "disposition_class": "Sales-New", "call_time": at(day(n), hour), "phone": phone}


def booking(n: int, time: str, phone: str) -> dict:
    return {"mobile": phone, "booking_confirm_time": f"{day(n)} {time}"}


CALLS = [
    lead(10, 9, "6000000001"), lead(3, 9, "6000000001"), lead(3, 8, "+91-6000000001"), lead(20, 9, "6000000002"),
    lead(-40, 9, "6000000003"), lead(2, 9, "6000000003"), lead(1, 12, "6000000004"), lead(1, 12, "6000000004"), lead(12, 12, "6000000005"),
]
BOOKED = [
    booking(3, "08:30:00", "6000000001"), booking(3, "07:00:00", "6000000001"), booking(2, "07:00:00", "6000000001"), booking(12, "10:00:00", "6000000002"),
    booking(-90, "10:00:00", "6000000003"), booking(1, "12:00:00", "6000000004"), booking(5, "10:00:00", "6000000005"), booking(5, "09:00:00", "916000000005"),
]
# The booking before the first call of the day doesn't count for that day, the one after it does.
EXPECTED = [
    (day(20), "6000000002", at(day(20), 9), None, "lost"),
    (day(12), "6000000005", at(day(12), 12), at(day(5), 9), "converted"),
    (day(10), "6000000001", at(day(10), 9), at(day(3), 7), "converted"),
    (day(3), "6000000001", at(day(3), 8), at(day(3), 8, 30), "converted"),
    (day(2), "6000000003", at(day(2), 9), None, "open"),
    (day(1), "6000000004", at(day(1), 12), None, "open"),
]


def outcomes(spark, root):
    return sorted(map(tuple, CV.lead_outcomes(spark, root, SALES, TODAY).collect()))


def test_outcomes_do_not_depend_on_the_order_of_arrival(spark, scratch):
    for seed in range(3):
        root, chance = os.path.join(scratch, str(seed)), random.Random(seed)
        called, booked = chance.sample(CALLS, len(CALLS)), chance.sample(BOOKED, len(BOOKED))
        for part in range(2):  # a restart between the two halves
            calls(spark, called[part::2]).coalesce(1).write.parquet(f"{root}/calls/{part}")
            bookings(spark, booked[part::2]).coalesce(1).write.parquet(f"{root}/bookings/{part}")
            CV.run_conversions(
                spark, S.stream_source(spark, f"{root}/calls/*", 1), S.stream_source(spark, f"{root}/bookings/*", 1, BOOKINGS_SCHEMA),
                SALES, f"{root}/out", f"{root}/checkpoint",
            ).awaitTermination()
        assert outcomes(spark, f"{root}/out") == EXPECTED
    report = LineReport(calls(spark, CALLS), SALES, TODAY, bookings=bookings(spark, BOOKED))
    assert sorted(map(tuple, report.converted_leads.collect())) == [row[:2] for row in EXPECTED if row[4] == "converted"]


def test_a_replayed_batch_changes_nothing(spark, scratch):
    sink = CV.OutcomeSink(scratch, SALES.conversion_days)
    events = CV.sales_events(calls(spark, CALLS), bookings(spark, BOOKED), SALES)
    for batch_id in (0, 0, 1):
        sink(events, batch_id)
        assert outcomes(spark, scratch) == EXPECTED


def test_nothing_to_read(spark, scratch):
    assert outcomes(spark, scratch) == []
