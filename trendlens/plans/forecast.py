"""Forecasts of a game's daily peak players.

A game's level is the average of the logarithms of its daily peaks, in which each sampled
day weighs less than the next by a constant factor.  That factor is the one that would have
forecast the newest week best.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.timeutil import EPOCH, to_utc_datetime, ts_literal, utc_day_number
from trendlens.operators.series import SERIES_KEY
from trendlens.plans.movers import latest_ts
from trendlens.sources.tables import read_snapshots

KEY = list(SERIES_KEY)
HORIZON_DAYS = 7
FACTORS = (0.4, 0.5, 0.6, 0.7, 0.8, 0.9)   # how much a sampled day weighs against the next
_USUAL = 0.7
_DAYS = 60                                 # sampled days of a level; older ones weigh next to nothing


def _levels(peaks: DataFrame, upto: int, factors) -> DataFrame:
    """Each series' level from its days up to ``upto``, as ``level0``, ``level1``, ... for each factor."""
    newest_first = Window.partitionBy(*KEY).orderBy(F.col("day").desc())
    recent = peaks.filter(F.col("day") <= upto).withColumn("age", F.row_number().over(newest_first)).filter(F.col("age") <= _DAYS)

    def level(factor: float) -> Column:
        weight = F.pow(F.lit(factor), F.col("age"))
        return F.sum(weight * F.log1p("peak")) / F.sum(weight)

    return recent.groupBy(*KEY).agg(*(level(f).alias(f"level{i}") for i, f in enumerate(factors)))


def best_factor(peaks: DataFrame, upto: int, factors=FACTORS) -> float:
    """The factor whose forecasts of the last week up to day ``upto`` were closest, on average over
    all series and days; a usual one if there is nothing to compare."""
    later = peaks.filter(F.col("day").between(upto - HORIZON_DAYS + 1, upto))
    errors = later.join(_levels(peaks, upto - HORIZON_DAYS, factors), KEY).agg(
        *(F.avg(F.abs(F.log1p("peak") - F.col(f"level{i}"))) for i in range(len(factors)))).first()
    return _USUAL if errors[0] is None else min(zip(errors, factors, strict=True))[1]


def forecast_players(snapshots: DataFrame, as_of) -> DataFrame:
    """Each series' greatest player count expected on each of the seven UTC dates after that of ``as_of``.

    Only samples up to ``as_of`` count, however few or old.  Returns category, place_id, day and forecast_players.
    """
    known = snapshots.filter(F.col("ts") <= ts_literal(as_of))
    peaks = known.groupBy(*KEY, utc_day_number(F.col("ts")).alias("day")).agg(F.max("player_count").alias("peak"))
    today = (to_utc_datetime(as_of) - EPOCH).days
    levels = _levels(peaks, today, [best_factor(peaks, today)])
    days = F.explode(F.sequence(F.lit(today + 1), F.lit(today + HORIZON_DAYS))).alias("day")
    return levels.select(*KEY, days, "level0").select(
        *KEY, F.date_from_unix_date("day").alias("day"), F.greatest(F.expm1("level0"), F.lit(0.0)).alias("forecast_players"))


def player_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the newest stored week from what was known before it."""
    snaps = read_snapshots(spark, tables_dir)
    return forecast_players(snaps, (latest_ts(snaps) or EPOCH + dt.timedelta(days=7)) - dt.timedelta(days=7))
