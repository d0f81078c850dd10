"""From raw documents to packed training sequences, stage by stage.

Each stage works on all documents that the one before it kept.  ``run`` writes
each stage's result to the shared folder before the next one starts, so a lost executor costs
no finished stage, and removes it once the next result is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import decontaminate, near_duplicates, packing, repeats, toxicity
from callscope.llm.batches import read_table, stored_at
from callscope.llm.labelled import held_out
from callscope.session import delete_own_folder, work_dir

#: Bytes from which a repeated passage goes: some 50 words, of which near copies are free by then.
PASSAGE = 250


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels").where(~held_out()))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    return near_duplicates.keep_first(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that occur more than once leave the texts; every document stays, if only with the rest of its text."""
    cut = repeats.cut_repeats(docs, PASSAGE)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))
    return cut


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each remaining document lies in the training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs, before = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = work_dir(spark, f"llm/{name.replace(' ', '-')}")
        docs = stored_at(stage(spark, docs, folder), path)
        if before:
            delete_own_folder(spark, before)
        before = path
    return docs
