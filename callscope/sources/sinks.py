"""Writers: partitioned tables, CSV and JSON exports, and versioned snapshots.

Snapshots make a refresh all-or-nothing without a table format: each publish
writes every table into a new version folder, checks it, and only then
writes the version's manifest.  Readers follow the newest manifest, so a
failed or half-written publish is never visible and the previous version
stays readable.  A manifest gets its name only once it is complete, and
readers skip any that can't be read.  Each publish has a data folder of its own,
so two at once don't touch each other's files.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from callscope.session import create_text, list_dir, read_text

log = logging.getLogger(__name__)

# Timestamp text used by the CSV export: microseconds kept, no zone.
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic overwrite): a rerun replaces, never
    appends twice, and other partitions stay untouched."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    finally:
        if old is None:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        else:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)


def _csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": CSV_TIMESTAMP,
        "multiLine": "true",
        "encoding": "UTF-8",
    }


def export_csv(df: DataFrame, path: str) -> None:
    """All rows as header CSV: null is an empty field; fields with a comma,
    quote or newline are quoted with quotes doubled; no whitespace trimming."""
    # An empty string is written as "" so that it reads back as empty, not null.
    df.write.mode("overwrite").options(**_csv_options()).option("emptyValue", '""').csv(path)


# Marks a quoted empty field while reading, so that it can be told apart from
# an unquoted empty field (null).
_EMPTY_MARK = "\u0001empty\u0001"


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an :func:`export_csv` folder back with the same rules: an empty
    field is null, a quoted empty field is the empty string."""
    df = spark.read.schema(schema).options(**_csv_options()).option("emptyValue", _EMPTY_MARK).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_json(df: DataFrame, path: str) -> None:
    """One JSON object per line with every column present, nulls as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(path)


def read_json_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)


class PublishError(RuntimeError):
    """A required table failed its checks; nothing was published."""


@dataclass(frozen=True)
class TableSpec:
    """A table to publish: a check on its row count, and whether failing it is fatal.

    A non-required table that can't be computed or fails its check keeps its
    previously published version.  ``partition_by`` names columns to store it by.
    """

    df: DataFrame
    check: Callable[[int], bool] = lambda n: True
    required: bool = True
    partition_by: tuple[str, ...] = ()


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_dir(spark, f"{root}/_manifests"):
        if name.endswith(".json") and name[:-5].isdigit():
            out.append(int(name[:-5]))
    return sorted(out)


def current_manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest manifest that is readable."""
    for version in reversed(_versions(spark, root)):
        try:
            found = json.loads(read_text(spark, f"{root}/_manifests/{version:08d}.json"))
        except ValueError:
            log.warning("manifest %d under %s is not readable; using the one before", version, root)
            continue
        return found
    return None


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The currently published version of table ``name``."""
    m = current_manifest(spark, root)
    if m is None or name not in m["tables"]:
        raise FileNotFoundError(f"no published table {name!r} under {root}")
    return spark.read.parquet(m["tables"][name]["path"])


def publish_snapshot(spark: SparkSession, root: str, tables: dict[str, TableSpec], note: dict | None = None) -> list[tuple[str, int]]:
    """Publish ``tables`` together as one new version; return ``(name, rows)``.

    ``note`` becomes visible together with the tables, as ``note`` of the manifest.

    Every table is written and counted first.  A required table failing its
    check raises :class:`PublishError` and leaves the current version as it
    was.  A non-required table failing its check only warns and keeps its
    previous version (or is left out when there is none).
    """
    data = f"{root}/_data/run={uuid.uuid4().hex}"
    entries: dict[str, dict] = {}
    kept = []
    for name, spec in tables.items():
        try:
            rows = _write_table(spec, f"{data}/{name}")
        except Exception as error:
            if spec.required:
                raise
            log.warning("table %s can't be written (%s); keeping the previous version", name, type(error).__name__)
            kept.append(name)
            continue
        if spec.check(rows):
            entries[name] = {"path": f"{data}/{name}", "rows": rows}
        elif spec.required:
            raise PublishError(f"table {name!r} failed its check with {rows} rows; nothing published")
        else:
            log.warning("table %s failed its check with %d rows; keeping the previous version", name, rows)
            kept.append(name)
    while True:
        before = (current_manifest(spark, root) or {"tables": {}})["tables"]
        current = entries | {name: before[name] for name in kept if name in before}
        version = max(_versions(spark, root), default=0) + 1
        manifest = json.dumps({"version": version, "tables": current, "note": note or {}}, sort_keys=True)
        if create_text(spark, f"{root}/_manifests/{version:08d}.json", manifest):
            return [(name, int(current[name]["rows"])) for name in tables if name in current]


def _write_table(spec: TableSpec, path: str) -> int:
    """Write one table and count what was written."""
    df = spec.df
    if spec.partition_by:
        # One task for each partition value, more for large ones.
        df = df.hint("rebalance", *spec.partition_by)
    df.write.mode("overwrite").partitionBy(*spec.partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()
