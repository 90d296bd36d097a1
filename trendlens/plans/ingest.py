"""Ingest plans: turn landed runs into snapshot rows and append them to the store.

Per run and category: listing entries that meet the category's threshold (on
the listing count, inclusive) and contain one of its keywords become matches;
the 200 with the highest listing counts (ties in source order) are candidates;
each candidate is resolved to its universe and enriched from that universe's
detail record of the same run.  The stored count is the detail feed's
``playing`` when positive, else the listing count when positive, else the
candidate is skipped.  Name, visits and favorites come from the detail record
even when the count falls back.

All runs and categories are handled in one plan; every join and window is
keyed on the run, so runs never mix.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions.match import matches_any, meets_threshold
from trendlens.functions.numeric import mover_growth
from trendlens.operators.ranking import top_k
from trendlens.session import work_dir
from trendlens.sources import landed
from trendlens.sources.rules import (join_keywords, keyword_table, require_categories, rules_fit_broadcast,
                                     rules_table, with_every_category)
from trendlens.sources.runs import append_runs, read_runs
from trendlens.sources.schemas import INGESTED_COLUMNS, SNAPSHOT_COLUMNS
from trendlens.sources.tables import STORE_KEYS, read_store, read_table

MAX_CANDIDATES = 200


# ---------------------------------------------------------------- classification

def classify_listing(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Match every well-formed entry against every rule by threshold and keywords.

    Columns: run_id, category, src_pos, place_id, name, players (+ started_at).
    Rules are broadcast when their size check passes; otherwise keywords are
    joined to the names through their first three characters, an exact filter
    because a keyword can only occur in a name that contains its prefix.
    """
    table = rules_table(rules)
    cols = ["run_id", "started_at", "category", "src_pos", "place_id", "name", "players"]
    if rules_fit_broadcast(rules):
        cond = meets_threshold(entries["players"], table["min_players"]) & matches_any(entries["name"], table["keywords"])
        return entries.join(F.broadcast(table), cond, "inner").select(*cols)
    return (join_keywords(entries, keyword_table(rules), broadcast=False)
            .filter(meets_threshold(F.col("players"), F.col("min_players")))
            .dropDuplicates(["run_id", "category", "src_pos"]).select(*cols))


def top_candidates(classified: DataFrame, k: int = MAX_CANDIDATES) -> DataFrame:
    """Per (run_id, category) the ``k`` matches with the highest listing counts, ties by source order."""
    return top_k(classified, ["run_id", "category"], [F.col("players").desc(), F.col("src_pos")], k)


def rule_change_preview(entries: DataFrame, rules: DataFrame, proposed: DataFrame) -> DataFrame:
    """The games that ``proposed`` rules would start ('added') or stop ('dropped') collecting, per run and category.

    Both rule sets are judged in one pass over the listing entries, each with its own best candidates, so a game
    that newly matching ones push out is dropped too.  Name and players are those of the place's best rank.
    """
    sets = rules.select(F.concat(F.lit("-"), "category").alias("category"), "label", "min_players", "keywords").unionByName(
        proposed.select(F.concat(F.lit("+"), "category").alias("category"), "label", "min_players", "keywords"))
    best = best_candidates(top_candidates(classify_listing(entries, sets)))
    category = F.substring("category", F.lit(2), F.length("category"))
    return (best.groupBy("run_id", category.alias("category"), "place_id")
            .agg(F.count("*").alias("sets"), F.first("category").alias("side"), F.first("name").alias("name"), F.first("players").alias("players"))
            .filter("sets = 1")
            .select("run_id", "category", "place_id", F.when(F.col("side").startswith("+"), "added").otherwise("dropped").alias("change"), "name", "players"))


# ---------------------------------------------------------------- enrichment

def needed_details(details: DataFrame, mapped: DataFrame) -> DataFrame:
    """Detail records of the universes some candidate of the same run resolved to."""
    wanted = mapped.filter(F.col("universe_id").isNotNull()).select("run_id", "universe_id")
    return details.join(wanted, ["run_id", "universe_id"], "left_semi")


def attach_sources(candidates: DataFrame, universes: DataFrame, details: DataFrame) -> DataFrame:
    """Candidates with their universe, detail record and count source.

    Adds universe_id (null if unresolved), resolved, d_name, playing, visits,
    favorites, source ('enriched', 'fallback', 'skipped') and player_count.
    """
    u = universes.select("run_id", "place_id", "universe_id")
    mapped = candidates.select("run_id", "place_id").join(u, ["run_id", "place_id"], "inner")
    d = needed_details(details, mapped).select("run_id", "universe_id", F.col("name").alias("d_name"), "playing",
                       "visits", "favorites", F.lit(True).alias("has_detail"))
    joined = (candidates.join(u, ["run_id", "place_id"], "left")
              .join(d, ["run_id", "universe_id"], "left"))
    source = (F.when(F.col("playing") > 0, F.lit("enriched"))
               .when(F.col("players") > 0, F.lit("fallback"))
               .otherwise(F.lit("skipped")))
    count = (F.when(F.col("playing") > 0, F.col("playing"))
              .when(F.col("players") > 0, F.col("players")))
    return (joined.withColumn("resolved", F.col("universe_id").isNotNull())
            .withColumn("source", source).withColumn("player_count", count))


def best_candidates(candidates: DataFrame) -> DataFrame:
    """One candidate per (run_id, category, place_id): the best (lowest) rank."""
    keep = [c for c in candidates.columns if c not in ("run_id", "category", "place_id", "rank")]
    best = F.min(F.struct("rank", *keep)).alias("b")
    return (candidates.groupBy("run_id", "category", "place_id").agg(best)
            .select("run_id", "category", "place_id", "b.*"))


def candidate_sources(candidates: DataFrame, universes: DataFrame, details: DataFrame) -> DataFrame:
    """Where each candidate's count comes from (best rank per place)."""
    tagged = attach_sources(best_candidates(candidates), universes, details)
    return tagged.select("run_id", "category", "place_id", "rank", "universe_id", "source", "player_count")


def build_snapshots(candidates: DataFrame, universes: DataFrame, details: DataFrame) -> DataFrame:
    """Snapshot rows of the landed runs (skipped candidates give no row)."""
    return snapshots_of(attach_sources(best_candidates(candidates), universes, details))


def snapshots_of(tagged: DataFrame) -> DataFrame:
    """Snapshot rows from candidates with their sources, one per (run, category, place)."""
    return (tagged.filter(F.col("source") != "skipped")
            .select("run_id", "category", "place_id", "universe_id",
                    F.coalesce(F.col("d_name"), F.col("name")).alias("name"),
                    "player_count", "visits", "favorites",
                    F.lit(None).cast("long").alias("up_votes"),
                    F.lit(None).cast("long").alias("down_votes"),
                    F.col("started_at").alias("ts")))


def unresolved_places(candidates: DataFrame, universe_responses: DataFrame,
                      universes: DataFrame) -> DataFrame:
    """Candidates without a usable universe, with 'no_response' or 'unusable'."""
    best = best_candidates(candidates)
    u = universes.select("run_id", "place_id", "universe_id", F.lit(True).alias("responded"))
    return (best.join(u, ["run_id", "place_id"], "left")
            .filter(F.col("universe_id").isNull())
            .select("run_id", "category", "place_id", "players",
                    F.when(F.col("responded"), F.lit("unusable")).otherwise(F.lit("no_response")).alias("reason")))


def count_source_gap(candidates: DataFrame, universes: DataFrame, details: DataFrame) -> DataFrame:
    """Listing count against detail count for every enriched candidate (best rank per place)."""
    tagged = attach_sources(best_candidates(candidates), universes, details)
    return (tagged.filter(F.col("source") == "enriched")
            .select("run_id", "category", "place_id", F.col("players").alias("listing_players"),
                    F.col("playing").alias("detail_players"),
                    mover_growth(F.col("playing"), F.col("players")).alias("gap_pct")))


# ---------------------------------------------------------------- funnel

FUNNEL_COLUMNS = ["run_id", "category", "listed", "valid", "matched", "candidates", "resolved",
                  "unresolved", "enriched", "fallback", "skipped", "saved"]
FUNNEL_SCHEMA = T.StructType([T.StructField(c, T.StringType() if c == "category" else T.LongType()) for c in FUNNEL_COLUMNS])
QUARANTINE_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("src_pos", T.IntegerType()),
                                  T.StructField("raw_key", T.StringType()), T.StructField("reason", T.StringType())])


def ingest_funnel(docs: DataFrame, entries: DataFrame, classified: DataFrame,
                  tagged: DataFrame, rules: DataFrame) -> DataFrame:
    """Per landed run and configured category, how many games survive each step.

    ``docs`` is ``parse_listing_docs`` output, ``entries`` its ``listing_entries``,
    ``tagged`` every candidate rank with ``attach_sources`` columns.  Every run
    appears with every configured category, zeros included.
    """
    runs = docs.select("run_id", F.greatest(F.size("games"), F.lit(0)).cast("long").alias("listed"))
    grid = with_every_category(runs, rules)
    valid = (entries.filter(F.col("reason").isNull()).groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("valid")))
    matched = classified.groupBy("run_id", "category").agg(F.count(F.lit(1)).alias("matched"))
    per = tagged.groupBy("run_id", "category").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("resolved")).alias("resolved"),
        F.count_if(~F.col("resolved")).alias("unresolved"),
        F.count_if(F.col("source") == "enriched").alias("enriched"),
        F.count_if(F.col("source") == "fallback").alias("fallback"),
        F.count_if(F.col("source") == "skipped").alias("skipped"))
    out = (grid.join(valid, "run_id", "left").join(matched, ["run_id", "category"], "left")
           .join(per, ["run_id", "category"], "left"))
    zero = F.lit(0).cast("long")
    counts = ["valid", "matched", "candidates", "resolved", "unresolved", "enriched", "fallback", "skipped"]
    out = out.select("run_id", "category", "listed",
                     *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in counts])
    return out.withColumn("saved", F.col("enriched") + F.col("fallback")).select(*FUNNEL_COLUMNS)


# ---------------------------------------------------------------- store

def append_snapshots(rows: DataFrame, store_path: str, runs: DataFrame | None = None,
                     rules: DataFrame | None = None) -> None:
    """Append ingested rows to the store.

    Rerunning a run replaces its rows, never duplicates them.  ``runs`` and ``rules``
    name the runs and categories that were processed: what the store held for them
    goes, also where they yield no rows this time.  Read the store with ``read_store``.
    """
    covered = None if runs is None else with_every_category(runs, rules)
    append_runs(rows.select(*SNAPSHOT_COLUMNS), store_path, STORE_KEYS, covered)


def write_funnel(funnel: DataFrame, path: str) -> None:
    """Append the per-run funnel, replacing the rows of rerun runs.  Read it with ``read_funnel``."""
    append_runs(funnel, path, ["run_id"])


def read_funnel(spark: SparkSession, path: str) -> DataFrame:
    """The funnel that ``write_funnel`` kept; empty before the first run."""
    return read_runs(spark, path, FUNNEL_SCHEMA, ["run_id"])


def write_quarantine(quarantine: DataFrame, path: str, runs: DataFrame | None = None) -> None:
    """Keep unusable input apart, replacing the rows of the processed ``runs``, also of
    those without unusable input this time.  Read it with ``read_quarantine``."""
    append_runs(quarantine, path, ["run_id"], runs)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The unusable listing input that ``write_quarantine`` kept."""
    return read_runs(spark, path, QUARANTINE_SCHEMA, ["run_id"])


class LandedRuns:
    """The landed payloads of a set of runs and the frames derived from them.

    Parsed listing entries, the candidates, and these joined to their sources, are
    persisted once because several steps read them.
    """

    def __init__(self, listing_docs: DataFrame, universe_responses: DataFrame,
                 detail_responses: DataFrame, rules: DataFrame,
                 categories: Iterable[str] | None = None, persist: bool = True):
        requested = require_categories(rules, categories)
        if requested is not None:
            rules = rules.filter(F.col("category").isin(requested))
        self.rules = rules
        self.runs = listing_docs.select("run_id").distinct()
        self.docs = landed.parse_listing_docs(listing_docs)
        self.entries = landed.listing_entries(self.docs)
        if persist:
            self.entries = self.entries.persist()
        self.valid = (self.entries.filter(F.col("reason").isNull())
                      .select("run_id", "started_at", "src_pos", "place_id", "name", "players"))
        self.universe_responses = universe_responses
        self.universes = landed.parse_universe_responses(universe_responses)
        self.details = landed.parse_detail_records(detail_responses)
        self.classified = classify_listing(self.valid, rules)
        self.candidates = top_candidates(self.classified)
        if persist:
            self.candidates = self.candidates.persist()
        self._persist, self._tagged = persist, None

    def tagged(self) -> DataFrame:
        """Every candidate with its universe, detail record and count source."""
        if self._tagged is None:
            tagged = attach_sources(self.candidates, self.universes, self.details)
            self._tagged = tagged.persist() if self._persist else tagged
        return self._tagged

    def snapshots(self) -> DataFrame:
        # sources depend only on (run, place), so the best rank can be taken after attaching them
        return snapshots_of(best_candidates(self.tagged())).select(*INGESTED_COLUMNS)

    def funnel(self) -> DataFrame:
        return ingest_funnel(self.docs, self.entries, self.classified, self.tagged(), self.rules)

    def quarantine(self) -> DataFrame:
        bad_docs = (self.docs.filter(F.col("status") != "ok")
                    .select("run_id", F.lit(None).cast("int").alias("src_pos"),
                            F.lit(None).cast("string").alias("raw_key"), F.col("status").alias("reason")))
        bad = self.entries.filter(F.col("reason").isNotNull()).select("run_id", "src_pos", "raw_key", "reason")
        return bad_docs.unionByName(bad)

    def release(self) -> None:
        self.entries.unpersist()
        self.candidates.unpersist()
        if self._tagged is not None:
            self._tagged.unpersist()


def ingest_runs(landed_runs: LandedRuns, out_dir: str) -> dict[str, str]:
    """Append the runs' snapshot rows to ``out_dir/store`` and write the funnel and quarantine."""
    paths = {"store": f"{out_dir}/store", "funnel": f"{out_dir}/funnel",
             "quarantine": f"{out_dir}/listing_quarantine"}
    append_snapshots(landed_runs.snapshots(), paths["store"], landed_runs.runs, landed_runs.rules)
    write_funnel(landed_runs.funnel(), paths["funnel"])
    write_quarantine(landed_runs.quarantine(), paths["quarantine"], landed_runs.runs)
    return paths


# ---------------------------------------------------------------- jobs

def landed_runs(spark: SparkSession, tables_dir: str, persist: bool = False) -> LandedRuns:
    """The landed payloads in a folder of tables."""
    return LandedRuns(read_table(spark, tables_dir, "listing_docs"),
                      read_table(spark, tables_dir, "universe_responses"),
                      read_table(spark, tables_dir, "detail_responses"),
                      read_table(spark, tables_dir, "category_rules"), persist=persist)


def parse_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.parse_listing(read_table(spark, tables_dir, "listing_docs"))


def listing_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_dir(spark, "listing-quarantine")
    write_quarantine(landed.listing_quarantine(read_table(spark, tables_dir, "listing_docs")), path)
    return read_quarantine(spark, path)


def parse_universe_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.parse_universe_responses(read_table(spark, tables_dir, "universe_responses"))


def parse_detail_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.parse_detail_records(read_table(spark, tables_dir, "detail_responses"))


def classify_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = landed_runs(spark, tables_dir)
    return runs.classified.select("run_id", "category", "src_pos", "place_id", "name", "players")


def top_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = landed_runs(spark, tables_dir)
    return runs.candidates.select("run_id", "category", "rank", "src_pos", "place_id", "name", "players")


def unresolved_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = landed_runs(spark, tables_dir)
    return unresolved_places(runs.candidates, runs.universe_responses, runs.universes)


def candidate_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = landed_runs(spark, tables_dir)
    return candidate_sources(runs.candidates, runs.universes, runs.details)


def count_source_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = landed_runs(spark, tables_dir)
    return count_source_gap(runs.candidates, runs.universes, runs.details)


def ingest_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_runs(spark, tables_dir).funnel()


def ingest_landed_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed run into a fresh store and read the appended rows back."""
    runs = landed_runs(spark, tables_dir, persist=True)
    paths = ingest_runs(runs, work_dir(spark, "ingest"))
    runs.release()
    return read_store(spark, paths["store"]).select(*INGESTED_COLUMNS)
