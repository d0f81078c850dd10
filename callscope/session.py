"""Session helpers: shared work folders and Hadoop file-system access.

Jobs that write (ingest, publish, export, streaming state) put their files in
a folder under ``spark.checkpoint.dir``, the shared location the cluster
names for lineage cuts and state.  Only when that setting is absent *and*
Spark runs in local mode is a fresh private folder created for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    base = tempfile.mkdtemp(prefix="callscope-")
    sc.setCheckpointDir(base)
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/callscope/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created earlier in the same run (a staging area)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small text file (a manifest or marker) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file whole or not at all; False when it exists already.

    The text goes to a hidden name beside it first, so readers never see a
    half-written file.
    """
    folder, _, name = path.rpartition("/")
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_text(spark, hidden, text)
    fs, p = _fs(spark, path)
    done = not fs.exists(p) and bool(fs.rename(_fs(spark, hidden)[1], p))
    if not done:
        delete_own_folder(spark, hidden)
    return done


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()

