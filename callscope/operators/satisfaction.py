"""Satisfaction by call reason: each survey meets the call after which it was offered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import date_lit
from callscope.operators.daily import answered_expr, satisfied_expr

#: Reason of surveys whose call isn't known.
NO_CALL = "No call found"


def survey_outcomes(line_surveys: DataFrame, survey_calls: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per survey up to ``as_of``: its month, whether it was answered and satisfied, and its call, null if unknown."""
    surveys = line_surveys.filter(F.col("survey_date") <= date_lit(as_of)).select(
        "survey_id", F.trunc("survey_date", "month").alias("month"), answered_expr().alias("answered"), satisfied_expr().alias("satisfied")
    )
    call_id = F.nullif(F.trim("call_id"), F.lit(""))
    logged = survey_calls.groupBy("survey_id").agg(F.max(call_id).alias("call_id"))
    return surveys.dropDuplicates(["survey_id"]).join(logged, "survey_id", "left")


def satisfaction_by_reason(outcomes: DataFrame, labelled: DataFrame) -> DataFrame:
    """Surveys offered, answered and satisfied per month and reason (level 1: class, 2: code; level 0: all).

    A survey whose call has rows with different reasons counts once under each of them.
    """
    reasons = (
        outcomes.filter(F.col("call_id").isNotNull()).select("survey_id", "call_id")
        .join(labelled.select("call_id", "l1", "l2"), "call_id")
        .groupBy("survey_id").agg(F.collect_set(F.struct("l1", "l2")).alias("reasons"))
    )

    def node(level: int, l1, l2):
        none = F.lit(None).cast("string")
        return F.struct(F.lit(level).alias("level"), (none if l1 is None else l1).alias("l1"), (none if l2 is None else l2).alias("l2"))

    classes = F.coalesce(F.array_distinct(F.transform("reasons", lambda r: r.l1)), F.array(F.lit(NO_CALL)))
    known = F.coalesce("reasons", F.array().cast("array<struct<l1: string, l2: string>>"))
    codes = F.filter(known, lambda r: r.l2.isNotNull())
    nodes = F.concat(
        F.array(node(0, None, None)), F.transform(classes, lambda c: node(1, c, None)), F.transform(codes, lambda r: node(2, r.l1, r.l2))
    )
    rows = outcomes.join(reasons, "survey_id", "left").select("month", "answered", "satisfied", F.explode(nodes).alias("n"))
    out = rows.groupBy("month", "n.level", "n.l1", "n.l2").agg(
        F.count(F.lit(1)).alias("offered"), F.count_if("answered").alias("answered"), F.count_if("satisfied").alias("satisfied")
    )
    return out.withColumn("csat_pct", F.try_divide(F.col("satisfied") * 100.0, F.col("answered")))
