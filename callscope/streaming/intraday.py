"""Intraday tables kept current by Structured Streaming.

Calls arrive as files in a folder (or any streaming source with the call
schema).  The stream scopes and labels them exactly like the batch jobs; each
micro-batch is counted per hourly slot and added to a Parquet table of slots:

* No call is ever too late.  Counts live in the slot table, not in windows that
  a watermark closes, so a call stamped in the future can't cost other calls; it
  is counted in its own slot and shown once its date has come.
* A version of the table names the last micro-batch it holds.  A batch that is
  replayed after a failure is already there and isn't added twice.
* ``foreachBatch`` publishes the table as a new version, so readers see all of a
  batch or nothing of it.
* Only the first date is fixed when a stream starts.  Later calls are always
  taken, midnight or not; the reporting date applies when slots are read.
* Progress lives in the checkpoint folder, so a stopped query restarts where it
  left off.  A new checkpoint reads the source from its start and begins a new table.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from callscope.functions import date_lit
from callscope.operators import calls as C
from callscope.operators import intraday as I
from callscope.profile import Profile
from callscope.session import delete_own_folder, read_text
from callscope.sources.schemas import CALLS_SCHEMA
from callscope.sources.sinks import TableSpec, current_manifest, publish_snapshot, read_snapshot

#: Versions of a slot table that stay for readers.
KEPT_VERSIONS = 3


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType = CALLS_SCHEMA) -> DataFrame:
    """Records, by default calls, as a stream from a folder of Parquet files.

    A path naming one file is read through a glob that matches exactly that
    file, since a file stream needs a folder or a pattern.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_pattern(spark, path))


def _as_pattern(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def scoped_stream(stream: DataFrame, p: Profile, as_of: dt.date, days: int) -> DataFrame:
    """The stream's calls from the first date of the lookback on, scoped and labelled as in batch."""
    return C.line_calls(stream, p, dt.date(9998, 12, 31), start=_first(p, as_of, days))


def service_slot_counts(line_calls: DataFrame, p: Profile) -> DataFrame:
    """Calls per (date, hour, class, code); the legacy label reads as missed."""
    labelled = I.intraday_labels(line_calls, p.with_(intraday_merge=False))
    return labelled.groupBy("call_date", "call_hour", "class", "code").agg(F.count(F.lit(1)).alias("call_count"))


def sales_slot_counts(line_calls: DataFrame, p: Profile) -> DataFrame:
    """Calls per (date, hour) and the set of agents who answered them, bounded by staff size."""
    agent = F.when(~C.missed_expr(p), F.col("user_id"))
    return line_calls.groupBy("call_date", "call_hour").agg(F.count(F.lit(1)).alias("call_count"), F.collect_set(agent).alias("agents"))


def total_slot_counts(line_calls: DataFrame, p: Profile) -> DataFrame:
    """Calls per (date, hour) over every hour, for the spike flags."""
    return line_calls.groupBy("call_date", "call_hour").agg(F.count(F.lit(1)).alias("call_count"))


class SlotSink:
    """``foreachBatch`` sink: adds each micro-batch's counts to a published table.

    The table holds the slots from ``first`` on.  Each batch becomes a version of
    its own; versions of this run that no reader can still need are removed.
    """

    def __init__(self, target: str, checkpoint: str, schema: StructType, first: dt.date, count: Callable[[DataFrame], DataFrame], after=None):
        self.target = target
        self.checkpoint = checkpoint
        self.schema = schema
        self.first = first
        self.count = count
        self.after = after
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = json.loads(read_text(spark, f"{self.checkpoint}/metadata"))["id"]
        held = (current_manifest(spark, self.target) or {}).get("note", {})
        if held.get("stream") != stream:
            held = {"batch": -1}
        if held["batch"] < batch_id:
            slots = self.count(batch)
            if held["batch"] >= 0:
                slots = slots.unionByName(read_snapshot(spark, self.target, "slots").filter(F.col("call_date") >= date_lit(self.first)), allowMissingColumns=True)
            table = TableSpec(self._added(slots).coalesce(1))
            publish_snapshot(spark, self.target, {"slots": table}, note={"stream": stream, "batch": batch_id})
            self.written.append(current_manifest(spark, self.target)["tables"]["slots"]["path"])
        while len(self.written) > KEPT_VERSIONS:
            delete_own_folder(spark, self.written.pop(0))
        if self.after is not None:
            self.after(spark, batch_id)

    def _added(self, slots: DataFrame) -> DataFrame:
        """One row per slot from the counts of several batches."""
        names = self.schema.fieldNames()
        totals = [F.sum("call_count").alias("call_count")]
        if "agents" in names:
            agents = F.array_distinct(F.flatten(F.collect_list("agents")))
            totals += [F.size(agents).cast("long").alias("agents_on_call"), agents.alias("agents")]
        keys = [n for n in names if n not in ("call_count", "agents_on_call", "agents")]
        return slots.groupBy(*keys).agg(*totals).select(*names)


SERVICE_SLOT_SCHEMA = StructType(
    [
        StructField("call_hour", IntegerType()),
        StructField("class", StringType()),
        StructField("code", StringType()),
        StructField("call_count", LongType()),
        StructField("call_date", DateType()),
    ]
)

SALES_SLOT_SCHEMA = StructType(
    [
        StructField("call_hour", IntegerType()),
        StructField("call_count", LongType()),
        StructField("agents_on_call", LongType()),
        StructField("agents", ArrayType(StringType())),
        StructField("call_date", DateType()),
    ]
)

TOTAL_SLOT_SCHEMA = StructType(
    [
        StructField("call_hour", IntegerType()),
        StructField("call_count", LongType()),
        StructField("call_date", DateType()),
    ]
)

FLAG_SCHEMA = StructType(
    [
        StructField("call_date", DateType()),
        StructField("call_hour", IntegerType()),
        StructField("call_count", LongType()),
        StructField("baseline", DoubleType()),
        StructField("pct", DoubleType()),
        StructField("severity", StringType()),
    ]
)


def _first(p: Profile, as_of: dt.date, days: int) -> dt.date:
    return max(p.history_from, as_of - dt.timedelta(days=days))


def _start(calls: DataFrame, sink: SlotSink, available_now: bool, name: str | None) -> StreamingQuery:
    w = calls.writeStream.foreachBatch(sink).option("checkpointLocation", sink.checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_service_slots(
    spark: SparkSession, source: DataFrame, p: Profile, as_of: dt.date, target: str, checkpoint: str,
    available_now: bool = True, name: str | None = None,
) -> StreamingQuery:
    sink = SlotSink(target, checkpoint, SERVICE_SLOT_SCHEMA, _first(p, as_of, 8), lambda calls: service_slot_counts(calls, p))
    return _start(scoped_stream(source, p, as_of, 8), sink, available_now, name)


def run_sales_slots(
    spark: SparkSession, source: DataFrame, p: Profile, as_of: dt.date, target: str, checkpoint: str,
    available_now: bool = True, name: str | None = None,
) -> StreamingQuery:
    sink = SlotSink(target, checkpoint, SALES_SLOT_SCHEMA, _first(p, as_of, 8), lambda calls: sales_slot_counts(calls, p))
    return _start(scoped_stream(source, p, as_of, 8), sink, available_now, name)


def recent_slots(slots: DataFrame, p: Profile, as_of: dt.date, days: int) -> DataFrame:
    """The stored slots that a report of ``as_of`` shows."""
    return slots.filter(F.col("call_date").between(date_lit(_first(p, as_of, days)), date_lit(as_of)))


def flags_from_slots(slots: DataFrame, p: Profile, as_of: dt.date) -> DataFrame:
    """Batch spike flags from stored per-slot totals (the slot table is small)."""
    slots = recent_slots(slots, p, as_of, p.intraday_lookback_days)
    dates = I.lookback_dates(slots)
    g = I.fill_hour_grid(slots.withColumnRenamed("call_count", "n"), dates, p, as_of)
    return I.hourly_severity(I.hourly_baseline(g, p), p)


def run_spike_flags(
    spark: SparkSession, source: DataFrame, p: Profile, as_of: dt.date | Callable[[], dt.date], slots_target: str, flags_target: str,
    checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Keep per-slot totals current and recompute the flags after each micro-batch.

    A query that runs for days takes ``as_of`` as a function that gives the
    current reporting date.
    """
    today = as_of if callable(as_of) else lambda: as_of

    def refresh_flags(spark: SparkSession, batch_id: int) -> None:
        flags = flags_from_slots(read_slots(spark, slots_target, TOTAL_SLOT_SCHEMA), p, today())
        publish_snapshot(spark, flags_target, {"slots": TableSpec(flags.coalesce(1))})

    start, days = today(), p.intraday_lookback_days
    sink = SlotSink(slots_target, checkpoint, TOTAL_SLOT_SCHEMA, _first(p, start, days), lambda calls: total_slot_counts(calls, p), after=refresh_flags)
    return _start(scoped_stream(source, p, start, days), sink, available_now, None)


def read_slots(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The newest complete version of a slot table."""
    return read_snapshot(spark, target, "slots").select(*schema.fieldNames())
