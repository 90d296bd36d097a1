"""Planning of the next collection: which lookups a run still needs, and which keywords its rules lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.series import bucket_width, with_prior
from trendlens.plans.ingest import classify_listing, top_candidates
from trendlens.sources.landed import parse_listing, usable_universe
from trendlens.sources.rules import join_keywords, keyword_table, rules_fit_broadcast
from trendlens.sources.tables import read_rules, read_snapshots, read_table

MIN_CAUGHT = 5


def plan_universe_lookups(candidates: DataFrame, universe_responses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The universe of every candidate place as far as it was known when its run started.

    It was learned from stored samples and from usable lookups of any run; only what was learned strictly before
    the start counts.  The last one learned wins, then the greatest.
    Columns: run_id, place_id, universe_id, learned_at, needs_lookup.
    """
    asked = candidates.select("run_id", "place_id", "started_at").distinct()
    looked_up = universe_responses.select(
        "place_id", F.col("requested_at").alias("ts"), usable_universe(F.col("status"), F.col("body")).alias("universe_id"))
    learned = (snapshots.select("place_id", "ts", "universe_id").union(looked_up).filter("universe_id > 0")
               .join(asked.select("place_id").distinct(), "place_id", "left_semi")
               .groupBy("place_id", "ts").agg(F.max("universe_id").alias("universe_id")))
    # questions sort before what is learned at the same moment, so they never see it
    moments = learned.select("place_id", "ts", F.lit(1).alias("run_id"), "universe_id", F.lit(None).cast("long").alias("asked_by")).union(
        asked.select("place_id", "started_at", F.lit(0), F.lit(None).cast("long"), "run_id"))
    known = with_prior(moments, ["universe_id"], cond=F.col("asked_by").isNull(), keys=["place_id"], dedupe=False,
                       bucket_micros=bucket_width(snapshots))
    return known.filter(F.col("asked_by").isNotNull()).select(
        F.col("asked_by").alias("run_id"), "place_id", F.col("prior.universe_id").alias("universe_id"),
        F.col("prior.ts").alias("learned_at"), F.col("prior").isNull().alias("needs_lookup"))


def keyword_suggestions(entries: DataFrame, rules: DataFrame, min_caught: int = MIN_CAUGHT) -> DataFrame:
    """Words typical of the names that a category's keywords catch that also occur in names they miss.

    A place counts once, with its newest listed name.  ``caught`` places hold the word and a keyword, ``missed`` ones
    only the word, and enough players for the category.  ``lift`` is the share of caught places among those with the
    word against that among all places; it is above 1.  Columns: category, word, caught, missed, lift.
    """
    newest = F.max(F.struct("started_at", "run_id", "src_pos", "name", "players"))
    places = entries.groupBy("place_id").agg(newest.alias("e")).select("place_id", "e.name", "e.players")
    words = F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    caught = join_keywords(places, keyword_table(rules), rules_fit_broadcast(rules)).select(
        "category", "place_id", "name", "players", "min_players").distinct()

    # places by word and players: one row stands for all places that thresholds treat alike
    counted = places.select("players", F.explode(words).alias("word")).groupBy("word", "players").agg(F.count("*").alias("n"))
    with_word = counted.groupBy("word").agg(F.sum("n").alias("with_word"))
    enough = F.count_if(F.col("players") >= F.col("min_players"))
    typical = caught.select("category", "players", "min_players", F.explode(words).alias("word")).groupBy(
        "category", "min_players", "word").agg(F.count("*").alias("caught"), enough.alias("caught_large")).filter(F.col("caught") >= min_caught)
    large = counted.join(typical.select("word", "min_players").distinct(), "word").filter("players >= min_players").groupBy(
        "word", "min_players").agg(F.sum("n").alias("large"))
    totals = caught.groupBy("category").agg(F.count("*").cast("decimal(19,0)").alias("in_category"))
    everything = places.agg(F.count("*").cast("decimal(19,0)").alias("all_places"))
    judged = typical.join(large, ["word", "min_players"]).join(with_word, "word").join(totals, "category").crossJoin(F.broadcast(everything))
    share, usual = F.col("caught") * F.col("all_places"), F.col("with_word") * F.col("in_category")
    return judged.withColumn("missed", F.col("large") - F.col("caught_large")).filter((F.col("missed") >= 1) & (share > usual)).select(
        "category", "word", "caught", "missed", (share.cast("double") / usual.cast("double")).alias("lift"))


def plan_universe_lookups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = parse_listing(read_table(spark, tables_dir, "listing_docs"))
    candidates = top_candidates(classify_listing(listed, read_rules(spark, tables_dir)))
    return plan_universe_lookups(candidates, read_table(spark, tables_dir, "universe_responses"), read_snapshots(spark, tables_dir))


def keyword_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_suggestions(parse_listing(read_table(spark, tables_dir, "listing_docs")), read_rules(spark, tables_dir))
