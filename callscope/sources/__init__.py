"""Sources and sinks: typed readers for the three exports, and writers."""

from callscope.sources.schemas import BOOKINGS_SCHEMA, CALLS_SCHEMA, SURVEYS_SCHEMA
from callscope.sources.readers import read_bookings, read_calls, read_rollup, read_surveys, read_table, table_path

__all__ = [
    "BOOKINGS_SCHEMA",
    "CALLS_SCHEMA",
    "SURVEYS_SCHEMA",
    "read_bookings",
    "read_calls",
    "read_rollup",
    "read_surveys",
    "read_table",
    "table_path",
]
