"""Typed readers.

Each reader binds the declared schema, so a column that drifts in type fails
at read time rather than deep inside a report.  Parquet and ORC bind by name;
CSV binds by position, so CSV input is read with a header and then selected
by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callscope.session import path_exists
from callscope.sources.schemas import BOOKINGS_SCHEMA, CALLS_SCHEMA, SURVEYS_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: StructType, fmt: str, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns; ``keep_text`` also keeps the text of CSV fields, as ``<name>_text``."""
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        cols = []
        for f in schema.fields:
            if f.name in raw.columns:
                cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        cols += [F.col(name).alias(f"{name}_text") for name in keep_text if name in raw.columns]
        return raw.select(*cols)
    return spark.read.schema(schema).format(fmt).load(path)


def read_calls(spark: SparkSession, path: str, fmt: str = "parquet", keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Call detail records with the declared 15-column schema."""
    return _read(spark, path, CALLS_SCHEMA, fmt, keep_text)


def read_surveys(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Satisfaction surveys; every column but the id is text."""
    return _read(spark, path, SURVEYS_SCHEMA, fmt)


def read_bookings(spark: SparkSession, path: str | None, fmt: str = "parquet") -> DataFrame:
    """Bookings download, by column name.  A missing download reads as no bookings."""
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], BOOKINGS_SCHEMA)
    return _read(spark, path, BOOKINGS_SCHEMA, fmt)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the three exports from a data folder of Parquet tables."""
    readers = {"calls": read_calls, "surveys": read_surveys, "bookings": read_bookings}
    return readers[name](spark, table_path(data_dir, name))


def read_rollup(
    spark: SparkSession,
    path: str,
    schema: StructType,
    defaults: dict[str, object] | None = None,
    required: bool = True,
    fmt: str = "parquet",
) -> DataFrame:
    """A saved aggregate (daily counts, KPIs, hourly counts...) typed to ``schema``.

    Columns are selected by name and cast; a column the saved table lacks
    takes its value from ``defaults`` (null without one), so tables written
    before a column was added still load.  A missing optional table reads as
    empty; a missing required one raises ``FileNotFoundError``.
    """
    defaults = defaults or {}
    if not path_exists(spark, path):
        if required:
            raise FileNotFoundError(f"required table missing: {path}")
        return spark.createDataFrame([], schema)
    if fmt == "csv":
        raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    cols = []
    for f in schema.fields:
        if f.name in raw.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
