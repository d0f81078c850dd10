"""Forecast of calls per hour from the weekly rhythm of past calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions import date_lit

#: Past days that tell today's level, and how calls spread over weekdays and hours.
LEVEL_DAYS, RHYTHM_DAYS = 28, 84


def hourly_forecast(hourly: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """Expected calls for each hour of the ``days`` dates after ``as_of``.

    ``hourly`` has ``call_date``, ``call_hour`` and ``n``, the calls.  A forecast is the recent daily level,
    times the weight of the weekday, times the hour's share of that kind of day (Sunday or not).
    Only calls up to ``as_of`` are used, and dates without any call don't count.
    """
    age = F.date_diff(date_lit(as_of), F.col("call_date"))
    past = hourly.filter(age.between(0, RHYTHM_DAYS - 1)).select("call_date", "call_hour", "n", age.alias("age"), F.weekday("call_date").alias("weekday"))
    daily = past.groupBy("call_date", "age", "weekday").agg(F.sum("n").alias("n"))
    # Calls grow with time, so each date is compared with the four weeks around it before weekdays are.
    weeks = daily.groupBy(F.floor(F.col("age") / LEVEL_DAYS).alias("part")).agg(F.avg("n").alias("usual"))
    weights = (
        daily.withColumn("part", F.floor(F.col("age") / LEVEL_DAYS)).join(F.broadcast(weeks), "part")
        .groupBy("weekday").agg(F.avg(F.col("n") / F.col("usual")).alias("weight"))
    )
    sunday = F.col("weekday") == 6
    shares = past.groupBy(sunday.alias("sunday"), "call_hour").agg(F.sum("n").alias("n"))
    totals = shares.groupBy("sunday").agg(F.sum("n").alias("total"))
    shares = shares.join(F.broadcast(totals), "sunday").select("sunday", "call_hour", (F.col("n") / F.col("total")).alias("share"))
    level = daily.filter(F.col("age") < LEVEL_DAYS).agg(F.avg("n").alias("level"))
    first, last = date_lit(as_of + dt.timedelta(days=1)), date_lit(as_of + dt.timedelta(days=days))
    slots = (
        hourly.sparkSession.range(1)
        .select(F.explode(F.sequence(first, last)).alias("call_date"))
        .select("call_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("call_hour"), F.weekday("call_date").alias("weekday"))
        .withColumn("sunday", sunday)
    )
    forecast = F.coalesce(level.scalar() * F.coalesce("weight", F.lit(1.0)) * F.col("share"), F.lit(0.0))
    return slots.join(F.broadcast(weights), "weekday", "left").join(F.broadcast(shares), ["sunday", "call_hour"], "left").select(
        "call_date", "call_hour", forecast.alias("forecast")
    )


def plain_forecast(hourly: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """The yardstick: each date gets the mean calls of the hour over the last seven dates with calls."""
    known = hourly.filter(F.col("call_date") <= date_lit(as_of))
    recent = known.select("call_date").distinct().orderBy(F.desc("call_date")).limit(7)
    means = known.join(F.broadcast(recent), "call_date").groupBy("call_hour").agg((F.sum("n") / recent.select(F.count("*")).scalar()).alias("mean"))
    first, last = date_lit(as_of + dt.timedelta(days=1)), date_lit(as_of + dt.timedelta(days=days))
    slots = hourly.sparkSession.range(24).select(F.col("id").cast("int").alias("call_hour"), F.explode(F.sequence(first, last)).alias("call_date"))
    return slots.join(F.broadcast(means), "call_hour", "left").select("call_date", "call_hour", F.coalesce("mean", F.lit(0.0)).alias("forecast"))


def forecast_error(forecast: DataFrame, hourly: DataFrame) -> float:
    """Sum of squared differences from the calls that came; an hour without calls had none."""
    both = forecast.join(hourly.select("call_date", "call_hour", "n"), ["call_date", "call_hour"], "left")
    return both.agg(F.sum((F.coalesce("n", F.lit(0)) - F.col("forecast")) ** 2)).first()[0] or 0.0
