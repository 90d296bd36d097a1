"""How much a game is played: hours played, visits gained, effects of updates, and one history for a
game that is listed as several places.

Samples say how many play at one moment.  These jobs turn them into amounts per UTC day or week that do not
depend on how often collections ran.  Categories are taken together, since a game's players are the same in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day, utc_day_number
from trendlens.operators.components import connected_components
from trendlens.operators.series import bucket_width, with_prior
from trendlens.sources.landed import detail_updates
from trendlens.sources.tables import read_snapshots, read_table

MAX_STEP_HOURS = 168
EFFECT_HOURS = 168


def player_hours(snapshots: DataFrame, max_step_hours: int = MAX_STEP_HOURS) -> DataFrame:
    """Hours covered by samples, and hours played in them, per place and UTC day.

    Between two consecutive samples the count is taken to change in a straight line; steps over
    ``max_step_hours`` count for nothing.  A step is divided at midnight, so days without a sample of their own
    have rows too.  Columns: place_id, day, hours, player_hours.
    """
    samples = snapshots.groupBy("place_id", "ts").agg(F.max("player_count").alias("players")).withColumn("run_id", F.lit(0))
    steps = with_prior(samples, ["players"], keys=["place_id"], dedupe=False, bucket_micros=bucket_width(snapshots)).select(
        "place_id", F.unix_micros("prior.ts").alias("start"), F.unix_micros("ts").alias("end"),
        F.col("prior.players").alias("first"), F.col("players").alias("last"),
    ).filter(F.col("end") - F.col("start") <= max_step_hours * MICROS_PER_HOUR)
    first_day = utc_day_number(F.timestamp_micros("start"))
    last_day = utc_day_number(F.timestamp_micros(F.col("end") - 1))
    daily = steps.select("*", F.explode(F.sequence(first_day, last_day)).alias("day"))
    midnight = F.col("day").cast("long") * MICROS_PER_DAY
    parts = daily.withColumn("a", F.greatest("start", midnight)).withColumn("b", F.least("end", midnight + MICROS_PER_DAY))
    middle = ((F.col("a") - F.col("start")) + (F.col("b") - F.col("start"))) / (2 * (F.col("end") - F.col("start")))
    area = (F.col("b") - F.col("a")) * (F.col("first") + (F.col("last") - F.col("first")) * middle) / MICROS_PER_HOUR
    return parts.groupBy("place_id", F.date_from_unix_date("day").alias("day")).agg(
        (F.sum(F.col("b") - F.col("a")) / MICROS_PER_HOUR).alias("hours"), F.sum(area).alias("player_hours"))


def daily_visit_gains(snapshots: DataFrame) -> DataFrame:
    """Visits gained per place and UTC day since the latest earlier day with known visits.

    Null and zero visits are unknown.  A lowered total gives a negative gain; a place's first day has none.
    Columns: place_id, day, visits, prev_day, gained, gained_per_day.
    """
    daily = snapshots.filter("visits > 0").groupBy("place_id", utc_day(F.col("ts")).alias("day")).agg(F.max("visits").alias("visits"))
    before = Window.partitionBy("place_id").orderBy("day")    # one row a day, however many samples
    gained = F.col("visits") - F.lag("visits").over(before)
    return daily.select("*", F.lag("day").over(before).alias("prev_day"), gained.alias("gained")).withColumn(
        "gained_per_day", F.col("gained") / F.date_diff("day", "prev_day"))


def update_effects(details: DataFrame, snapshots: DataFrame, hours: int = EFFECT_HOURS) -> DataFrame:
    """Mean player count in the ``hours`` before and after each update of a game that has samples on both sides.

    Updates come from landed detail batches.  Samples and updates meet by game and stretch of ``hours``, so that
    a long history is read by many tasks.  Columns: universe_id, updated_at, before_samples, after_samples,
    before_players, after_players, change_pct (null if nobody played before).
    """
    width = hours * MICROS_PER_HOUR
    moment = F.unix_micros("ts")
    samples = snapshots.filter("universe_id is not null").groupBy("universe_id", "ts").agg(F.max("player_count").alias("players")).select(
        "universe_id", moment.alias("at"), "players", F.floor(moment / width).alias("stretch"))
    updated = F.unix_micros("updated_at")
    nearby = F.sequence(F.floor(updated / width) - 1, F.floor(updated / width) + 1)
    updates = detail_updates(details).select("universe_id", "updated_at", updated.alias("updated"), F.explode(nearby).alias("stretch"))
    met = updates.join(samples, ["universe_id", "stretch"]).filter(
        (F.col("at") >= F.col("updated") - width) & (F.col("at") < F.col("updated") + width))
    after = F.col("at") >= F.col("updated")
    sides = met.groupBy("universe_id", "updated_at").agg(
        F.count_if(~after).alias("before_samples"), F.count_if(after).alias("after_samples"),
        F.avg(F.when(~after, F.col("players"))).alias("before_players"), F.avg(F.when(after, F.col("players"))).alias("after_players"))
    change = (F.col("after_players") - F.col("before_players")) * 100 / F.col("before_players")
    return sides.filter("before_samples > 0 and after_samples > 0").withColumn(
        "change_pct", F.when(F.col("before_players") != 0, change))


def same_games(snapshots: DataFrame) -> DataFrame:
    """``place_id`` and ``game_id`` of all places that share a universe with others, directly or over several steps.

    ``game_id`` is the smallest place of the game.  Universes of 0 or below link nothing.
    """
    held = snapshots.filter("universe_id > 0").select("universe_id", "place_id").distinct()
    # a universe links its places through the smallest one, not each with each
    smallest = held.groupBy("universe_id").agg(F.min("place_id").alias("other"))
    edges = held.join(smallest, "universe_id").select(F.col("place_id").alias("node"), "other")
    return connected_components(edges).select(F.col("node").alias("place_id"), F.col("component").alias("game_id"))


def merged_game_histories(snapshots: DataFrame) -> DataFrame:
    """One row per game and UTC day, with all places that are the same game taken together.

    The peak is the greatest count of any place, not a sum: all places of a universe are given its figures.
    Columns: game_id, day, places, categories, peak_players, peak_ts (the earliest sample with that count).
    """
    peak = F.max(F.struct("player_count", (-F.unix_micros("ts")).alias("neg")))
    daily = snapshots.groupBy("place_id", "category", utc_day(F.col("ts")).alias("day")).agg(peak.alias("peak"))
    game = F.coalesce("game_id", "place_id").alias("game_id")
    return daily.join(same_games(snapshots), "place_id", "left").groupBy(game, "day").agg(
        F.count_distinct("place_id").alias("places"), F.sort_array(F.collect_set("category")).alias("categories"),
        F.max("peak").alias("peak")).select(
        "game_id", "day", "places", "categories", F.col("peak.player_count").alias("peak_players"),
        F.timestamp_micros(-F.col("peak.neg")).alias("peak_ts"))


def player_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_hours(read_snapshots(spark, tables_dir))


def daily_visit_gains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_visit_gains(read_snapshots(spark, tables_dir))


def update_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return update_effects(read_table(spark, tables_dir, "detail_responses"), read_snapshots(spark, tables_dir))


def merged_game_histories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_game_histories(read_snapshots(spark, tables_dir))
