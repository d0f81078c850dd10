"""Declared schemas of the raw exports.  All columns are nullable."""

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

CALLS_SCHEMA = StructType(
    [
        StructField("call_id", StringType()),
        StructField("call_time", TimestampNTZType()),
        StructField("call_type", StringType()),
        StructField("queue_name", StringType()),
        StructField("phone", StringType()),
        StructField("user_id", StringType()),
        StructField("user_name", StringType()),
        StructField("disposition_class", StringType()),
        StructField("disposition_code", StringType()),
        StructField("user_talk_time", StringType()),
        StructField("acw_duration", StringType()),
        StructField("ivr_time", StringType()),
        StructField("customer_talk_time", StringType()),
        StructField("hangup_details", StringType()),
        StructField("call_notes", StringType()),
    ]
)

SURVEYS_SCHEMA = StructType(
    [
        StructField("survey_id", LongType()),
        StructField("call_date_and_time", StringType()),
        StructField("source_campaign", StringType()),
        StructField("queue_name", StringType()),
        StructField("feedback_input", StringType()),
    ]
)

BOOKINGS_SCHEMA = StructType(
    [
        StructField("booking_id", LongType()),
        StructField("mobile", StringType()),
        StructField("booking_confirm_time", StringType()),
        StructField("booking_channel", StringType()),
        StructField("plan_code", StringType()),
    ]
)

# Columns a drill-through returns, in display order.
DRILL_COLUMNS = (
    "call_id",
    "call_time",
    "phone",
    "user_id",
    "user_name",
    "disposition_class",
    "disposition_code",
    "user_talk_time",
    "acw_duration",
    "customer_talk_time",
    "hangup_details",
    "call_notes",
)
