"""Running array code over the texts of a DataFrame, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callscope.session import delete_own_folder, work_dir

#: Bytes of text handled in one go; one longer text is handled alone.
SLICE_BYTES = 4 << 20
#: The same for work that needs many times the memory of its texts.
SMALL_SLICE = 1 << 20

#: Bytes of the batches in which rows travel to Python while a table is written.
BATCH_BYTES = "8m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_KEPT: dict[Hashable, Any] = {}


def kept(key: Hashable, load: Callable[[], Any]) -> Any:
    """A large object that this worker process keeps for later tasks, one at a time: another key frees it."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = load()
    return _KEPT[key]


def free_kept() -> None:
    _KEPT.clear()


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in order, in pieces whose texts together take ``limit`` bytes at most, or of one row."""
    sizes = batch.column(column).cast(pa.binary() if pa.types.is_string(batch.schema.field(column).type) else pa.large_binary())
    ends = np.cumsum(np.asarray(pa.compute.binary_length(sizes).fill_null(0), np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def map_texts(
    df: DataFrame,
    schema: StructType | str,
    make: Callable[[], Callable[[pa.RecordBatch], Sequence[pa.Array] | None]],
    text: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Replace each slice of rows by the columns that ``make()`` returns for it.

    ``make`` runs once for each task, so it can load what the task needs; its
    result gets one slice at a time and may return None for "no rows".
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for piece in slices(batch, text, limit):
                columns = work(piece)
                if columns is not None:
                    yield pa.RecordBatch.from_arrays(list(columns), names=names)

    return df.mapInArrow(run, schema)


def identified(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text, so that nothing else travels to Python and no other column can clash."""
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))


def document_key() -> F.Column:
    """The doc_id; where it is null, a number from 2 ** 62 that the text gives, so that equal texts without an id count as one document."""
    text = F.xxhash64(F.col("text").cast("string"))
    return F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(text, 2) + F.lit(1 << 62))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` from :func:`document_key`, ``text`` and the whole ``row`` of each document."""
    return docs.select(document_key().alias("doc_id"), F.col("text").cast("string").alias("text"), F.struct("*").alias("row"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: cuts the lineage and survives lost executors."""
    return stored_at(df, work_dir(df.sparkSession, f"llm/{job}"))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """Rows with long texts or lists go to Python in small batches, so that their number doesn't decide a task's memory."""
    conf = df.sparkSession.conf
    usual = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        conf.set(BATCH_SETTING, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new shared folder for tables that nothing needs once the block has ended; it goes then."""
    path = work_dir(spark, f"llm/{job}")
    try:
        yield path
    finally:
        delete_own_folder(spark, path)


def with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, int, int]]:
    """Rows ``first`` to ``last`` of each table in turn, with the row before and after them where there is one."""
    held, before = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([held, batch] if held is not None else [batch])
        if table.num_rows - 1 > before:
            yield table, before, table.num_rows - 1
        held = table.slice(max(table.num_rows - 2, 0)).combine_chunks().to_batches()[0]
        before = held.num_rows - 1
    if held is not None:
        yield pa.Table.from_batches([held]), before, held.num_rows


def lists(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A list column from its flat values and the n + 1 offsets of its rows."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
