"""Dashboard plans: newest figures, sample-based trend metrics, cards and export.

Trend metrics count *samples*, not hours: "24h" growth compares the newest two
samples, "7d" growth spans seven steps, and the peak covers the newest 60
samples.  Games that stopped being sampled keep their last figures.

Plan shape: one hash shuffle on (category, place_id).  The 60-sample tail is a
rank limit applied before that shuffle, and the metrics are array expressions
over each game's tail, so no self-join or per-game query is needed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.numeric import clean_visits, pct, pct_raw, round2, visit_ratio
from trendlens.functions.text import GAME_URL_PREFIX, game_url, iso_utc
from trendlens.functions.timeutil import from_micros, ts_literal
from trendlens.operators.ranking import rank_within
from trendlens.operators.series import SERIES_KEY, latest_rows, series_tail
from trendlens.sources.schemas import SNAPSHOT_COLUMNS
from trendlens.sources.tables import publish, read_rules, read_snapshots

HISTORY_SAMPLES = 60
KEY = list(SERIES_KEY)
DESCRIPTIVE = ["universe_id", "name", "visits", "favorites"]


# ---------------------------------------------------------------- newest rows

def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each game's newest stored row per category (greatest ts, then run_id), however old."""
    cols = [c for c in SNAPSHOT_COLUMNS if c not in KEY]
    return latest_rows(snapshots, KEY, cols).select(*SNAPSHOT_COLUMNS)


def leaderboard(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Games of each category ranked 1..n by their newest player count, then place_id.

    With ``as_of`` only rows at or before it count (the board as it stood then).
    """
    if as_of is not None:
        snapshots = snapshots.filter(F.col("ts") <= ts_literal(as_of))
    newest = latest_rows(snapshots, KEY, ["name", "player_count"])
    ranked = rank_within(newest, ["category"], [F.col("player_count").desc(), F.col("place_id")])
    return ranked.select("category", "rank", "place_id", "name",
                         F.col("player_count").alias("players"), "ts")


# ---------------------------------------------------------------- tails

def history_tail(snapshots: DataFrame, n: int = HISTORY_SAMPLES) -> DataFrame:
    """Each series' newest ``n`` samples, numbered 1 (oldest kept) .. n (newest)."""
    tail = series_tail(snapshots, n)
    w = Window.partitionBy(*KEY).orderBy("ts", "run_id")
    return tail.select(*KEY, F.row_number().over(w).alias("pos"), "ts",
                       F.col("player_count").alias("players"))


def series_histories(snapshots: DataFrame, n: int = HISTORY_SAMPLES) -> DataFrame:
    """Per series: ``hist`` (newest ``n`` samples as struct(ts, run_id, players), oldest first)
    and ``newest`` (descriptive fields of the newest row)."""
    w = Window.partitionBy(*KEY).orderBy(F.col("ts").desc(), F.col("run_id").desc())
    ranked = snapshots.withColumn("age", F.dense_rank().over(w)).filter(F.col("age") <= n)
    sample = F.struct("ts", "run_id", F.col("player_count").alias("players"))
    return ranked.groupBy(*KEY).agg(
        F.array_sort(F.array_distinct(F.collect_list(sample))).alias("hist"),
        F.min_by(F.struct(*DESCRIPTIVE), "age").alias("newest"),
    )


def trend_metrics(histories: DataFrame) -> DataFrame:
    """Sample-based metrics from ``hist`` arrays.  Adds n, players, growth_24h, growth_7d,
    acceleration, avg_growth_7d, peak_players, peak_ts, pct_from_peak, days_tracked.

    Inputs of every rounding are bound in an earlier projection so expressions stay
    small.
    """
    h = F.col("hist")
    n = F.size(h)
    last7 = F.least(n, F.lit(7))
    s1 = histories.select(
        "*",
        n.alias("n"),
        F.element_at(h, -1)["players"].alias("players"),
        F.try_element_at(h, F.lit(-2))["players"].alias("_p1"),
        F.try_element_at(h, F.lit(-3))["players"].alias("_p2"),
        F.when(n >= 8, F.try_element_at(h, F.lit(-8))["players"])
         .when(n >= 2, F.element_at(h, 1)["players"]).alias("_base7"),
        F.array_max(F.transform(h, lambda s: s["players"])).alias("peak_players"),
        F.slice(h, -last7, last7).alias("_win"),
    )
    win = F.col("_win")
    m = F.size(win)
    steps = F.zip_with(F.slice(win, 2, m - 1), F.slice(win, 1, m - 1),
                       lambda a, b: pct(a["players"], b["players"]))
    s2 = s1.select(
        "*",
        pct_raw(F.col("players"), F.col("_p1")).alias("_g24"),
        pct_raw(F.col("players"), F.col("_base7")).alias("_g7"),
        pct_raw(F.col("_p1"), F.col("_p2")).alias("_gy"),
        pct_raw(F.col("players"), F.col("peak_players")).alias("_pfp"),
        F.filter(steps, lambda g: g.isNotNull()).alias("_steps"),
        F.element_at(F.filter(h, lambda s: s["players"] == F.col("peak_players")), 1)["ts"].alias("peak_ts"),
    )
    s3 = s2.select(
        "*",
        F.when(F.col("n") >= 2, round2(F.col("_g24"))).alias("growth_24h"),
        F.when(F.col("n") >= 2, round2(F.col("_g7"))).alias("growth_7d"),
        round2(F.col("_gy")).alias("_gy2"),
        round2(F.col("_pfp")).alias("pct_from_peak"),
        F.when((F.col("n") >= 3) & (F.size("_steps") > 0),
               F.aggregate("_steps", F.lit(0.0), lambda acc, g: acc + g) / F.size("_steps")).alias("_mean"),
    )
    s4 = s3.select(
        "*",
        F.when((F.col("n") >= 3) & F.col("growth_24h").isNotNull() & F.col("_gy2").isNotNull(),
               F.col("growth_24h") - F.col("_gy2")).alias("_acc"),
    )
    out = s4.select(
        "*",
        round2(F.col("_acc")).alias("acceleration"),
        round2(F.col("_mean")).alias("avg_growth_7d"),
        F.col("n").alias("days_tracked"),
    )
    return out.drop("_p1", "_p2", "_base7", "_win", "_g24", "_g7", "_gy", "_pfp", "_steps",
                    "_gy2", "_mean", "_acc")


def growth_metrics(snapshots: DataFrame, n: int = HISTORY_SAMPLES) -> DataFrame:
    """Per series: n, players, growth_24h, growth_7d, acceleration, avg_growth_7d."""
    m = trend_metrics(series_histories(snapshots, n))
    return m.select(*KEY, "n", "players", "growth_24h", "growth_7d", "acceleration", "avg_growth_7d")


def peak_drawdown(snapshots: DataFrame, n: int = HISTORY_SAMPLES) -> DataFrame:
    """Per series: peak within the newest ``n`` samples, its earliest time, drawdown, sample count."""
    m = trend_metrics(series_histories(snapshots, n))
    return m.select(*KEY, "peak_players", "peak_ts", "pct_from_peak", "days_tracked")


CARD_COLUMNS = ["category", "place_id", "universe_id", "name", "players", "visits", "favorites",
                "growth_24h", "growth_7d", "acceleration", "avg_growth_7d", "peak_players",
                "peak_ts", "pct_from_peak", "days_tracked", "player_visit_ratio", "history", "url"]


def game_cards(snapshots: DataFrame, n: int = HISTORY_SAMPLES,
               url_prefix: str = GAME_URL_PREFIX) -> DataFrame:
    """One dashboard card per (category, place_id).

    Descriptive fields come from the newest row even when null there; zero visits
    are shown as null; the visit ratio needs visits > 0.
    """
    m = trend_metrics(series_histories(snapshots, n))
    visits = F.col("newest.visits")
    return m.select(
        *KEY,
        F.col("newest.universe_id").alias("universe_id"),
        F.col("newest.name").alias("name"),
        "players",
        clean_visits(visits).alias("visits"),
        F.col("newest.favorites").alias("favorites"),
        "growth_24h", "growth_7d", "acceleration", "avg_growth_7d",
        "peak_players", "peak_ts", "pct_from_peak", "days_tracked",
        visit_ratio(F.col("players"), visits).alias("player_visit_ratio"),
        F.transform("hist", lambda s: F.struct(s["ts"].alias("ts"), s["players"].alias("players"))).alias("history"),
        game_url(F.col("place_id"), url_prefix).alias("url"),
    )


# ---------------------------------------------------------------- category level

def category_game_counts(snapshots: DataFrame) -> DataFrame:
    """Distinct tracked games per category (two-level, so a hot game is pre-aggregated)."""
    return (snapshots.select(*KEY).distinct()
            .groupBy("category").agg(F.count(F.lit(1)).alias("total_games")))


def category_totals(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Games per configured category (0 when none) plus a total row with null category and label.

    A game in two categories counts in both; categories absent from the rules are not counted.
    """
    per = (rules.select("category", "label")
           .join(category_game_counts(snapshots), "category", "left")
           .select("category", "label", F.coalesce("total_games", F.lit(0)).cast("long").alias("total_games")))
    # the total starts from a row of its own, so that it is there without any rule
    start = per.sparkSession.createDataFrame([(None, None, 0)], per.schema)
    total = F.struct(F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("label"), "total_games")
    counted = per.select(F.explode(F.array(F.struct("category", "label", "total_games"), total)).alias("t")).select("t.*")
    return counted.union(start).groupBy("category", "label").agg(F.sum("total_games").alias("total_games"))


def _card_order(cards: DataFrame) -> DataFrame:
    """Cards numbered 1..n within their category: players descending, then place_id."""
    return rank_within(cards, ["category"], [F.col("players").desc(), F.col("place_id")])


def dashboard_categories(cards: DataFrame, rules: DataFrame, ranked: DataFrame | None = None,
                         chunk: int = 10_000) -> DataFrame:
    """Every configured category with label, game count and its place ids in card order
    (players descending, then place_id).

    The id list is one value per category, so its final assembly is one task
    per category; that task only concatenates chunks of ``chunk`` consecutive
    ranks, each gathered and sorted in parallel.  ``ranked`` is the output of
    the card ranking when the caller already has it.
    """
    ranked = _card_order(cards) if ranked is None else ranked
    pieces = ranked.groupBy("category", ((F.col("rank") - 1) / chunk).cast("long").alias("_chunk")).agg(
        F.count(F.lit(1)).alias("n"),
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "place_id"))), lambda s: s["place_id"]).alias("ids"))
    per = pieces.groupBy("category").agg(
        F.sum("n").alias("total_games"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_chunk", "ids"))),
                              lambda s: s["ids"])).alias("place_ids"))
    return (rules.select("category", "label").join(per, "category", "left")
            .select("category", "label",
                    F.coalesce("total_games", F.lit(0)).cast("long").alias("total_games"),
                    F.coalesce("place_ids", F.array().cast("array<bigint>")).alias("place_ids")))


def _json_ready(cards: DataFrame) -> DataFrame:
    """Cards with times as ISO-8601 UTC text, as the dashboard reads them."""
    return (cards.withColumn("peak_ts", iso_utc(F.col("peak_ts")))
            .withColumn("history", F.transform("history", lambda s: F.struct(
                iso_utc(s["ts"]).alias("ts"), s["players"].alias("players")))))


def write_dashboard(cards: DataFrame, rules: DataFrame, path: str,
                    updated_at: dt.datetime | None = None) -> str:
    """Publish a complete export under ``path`` and point ``path/_current`` at it.

    Layout of one export ``path/<export_id>/``:
    ``categories/`` one JSON line per configured category (updated_at, label,
    total_games, place_ids in card order) and ``cards/category=<key>/`` one JSON
    line per card with its ``rank``.  Null fields are kept, times are ISO-8601 UTC.
    The pointer is written last, so readers of ``_current`` always see a whole
    export; the previous export is replaced as a unit.  Returns the export folder.
    """
    spark = cards.sparkSession
    updated_at = (updated_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
    stamp = updated_at.isoformat()
    export_id = updated_at.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    target = f"{path.rstrip('/')}/{export_id}"
    ranked = _card_order(cards)
    cats = dashboard_categories(cards, rules, ranked).withColumn("updated_at", F.lit(stamp))
    cats.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(f"{target}/categories")
    (_json_ready(ranked).repartitionByRange("category", "rank").sortWithinPartitions("category", "rank")
     .write.mode("errorifexists").option("ignoreNullFields", False)
     .partitionBy("category").json(f"{target}/cards"))
    publish(spark, path, {"export_id": export_id, "updated_at": stamp})
    return target


def dashboard_document(cards: DataFrame, rules: DataFrame, updated_at: str) -> DataFrame:
    """The whole dashboard as one nested JSON document (a one-row DataFrame).

    This gathers every card into one value, so it is only for bounded inputs;
    ``write_dashboard`` is the scalable export.
    """
    ranked = _card_order(cards)
    card = F.struct(*[F.col(c) for c in CARD_COLUMNS if c != "category"])
    per = _json_ready(ranked).groupBy("category").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", card.alias("card")))),
                    lambda s: s["card"]).alias("games"))
    cats = dashboard_categories(cards, rules, ranked).join(per, "category", "left")
    entry = F.struct("label", "total_games",
                     F.coalesce("games", F.array()).alias("games"))
    doc = cats.agg(F.map_from_entries(F.collect_list(F.struct("category", entry))).alias("categories"))
    return doc.select(F.to_json(F.struct(F.lit(updated_at).alias("updated_at"), "categories"),
                                {"ignoreNullFields": "false"}).alias("document"))


# ---------------------------------------------------------------- whole history

def all_time_peaks(snapshots: DataFrame) -> DataFrame:
    """Per series over the whole stored history: samples (distinct ts), first and last ts,
    all-time peak with its earliest time, and the newest player count."""
    per_ts = snapshots.groupBy(*KEY, "ts").agg(
        F.max("player_count").alias("max_players"),
        F.max(F.struct("run_id", "player_count")).alias("last_in_ts"))
    return per_ts.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(F.struct(F.col("max_players"), (-F.unix_micros("ts")).alias("neg"))).alias("_peak"),
        F.max(F.struct("ts", "last_in_ts")).alias("_last"),
    ).select(*KEY, "samples", "first_ts", "last_ts",
             F.col("_peak.max_players").alias("peak_players"),
             F.timestamp_micros(-F.col("_peak.neg")).alias("peak_ts"),
             F.col("_last.last_in_ts.player_count").alias("last_players"))


# ---------------------------------------------------------------- jobs

def latest_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshots(read_snapshots(spark, tables_dir))


def history_tail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_tail(read_snapshots(spark, tables_dir))


def growth_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth_metrics(read_snapshots(spark, tables_dir))


def peak_drawdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_drawdown(read_snapshots(spark, tables_dir))


def game_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_cards(read_snapshots(spark, tables_dir))


def leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard(read_snapshots(spark, tables_dir))


def category_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_totals(read_snapshots(spark, tables_dir), read_rules(spark, tables_dir))


def all_time_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_time_peaks(read_snapshots(spark, tables_dir))


# ---------------------------------------------------------------- rankings built on cards

def visit_ratio_leaders(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Per category the ``top_n`` games by current players per 100,000 lifetime visits."""
    from trendlens.operators.ranking import top_k
    newest = latest_rows(snapshots, KEY, ["player_count", "visits"])
    rated = (newest.select(*KEY, F.col("player_count").alias("players"), "visits",
                           visit_ratio(F.col("player_count"), F.col("visits")).alias("player_visit_ratio"))
             .filter(F.col("player_visit_ratio").isNotNull()))
    return top_k(rated, ["category"], [F.col("player_visit_ratio").desc(), F.col("place_id")], top_n).select(
        "category", "rank", "place_id", "players", "visits", "player_visit_ratio")


def fastest_growers_7d(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Per category the ``top_n`` games by mean step growth over their last seven samples."""
    from trendlens.operators.ranking import top_k
    m = growth_metrics(snapshots).filter(F.col("avg_growth_7d").isNotNull())
    return top_k(m, ["category"], [F.col("avg_growth_7d").desc(), F.col("place_id")], top_n).select(
        "category", "rank", "place_id", "avg_growth_7d", "players")


def collapsing_games(snapshots: DataFrame, min_peak: int = 1000, drawdown: float = -50.0) -> DataFrame:
    """Games at least half below their peak of the newest 60 samples (peak at least ``min_peak``)."""
    m = trend_metrics(series_histories(snapshots))
    return (m.filter((F.col("peak_players") >= min_peak) & (F.col("pct_from_peak") <= drawdown))
            .select(*KEY, F.col("newest.name").alias("name"), "players", "peak_players", "peak_ts",
                    "pct_from_peak"))


def visit_ratio_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_ratio_leaders(read_snapshots(spark, tables_dir))


def fastest_growers_7d_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fastest_growers_7d(read_snapshots(spark, tables_dir))


def collapsing_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collapsing_games(read_snapshots(spark, tables_dir))


def leaderboard_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board as it stood at the midpoint of the stored period (a replay of the past)."""
    snaps = read_snapshots(spark, tables_dir)
    bounds = snaps.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if bounds["lo"] is None:
        return leaderboard(snaps)
    return leaderboard(snaps, from_micros((bounds["lo"] + bounds["hi"]) // 2))


def dashboard_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the export to a fresh folder and read its category summary back."""
    from trendlens.session import work_dir
    snaps = read_snapshots(spark, tables_dir)
    rules = read_rules(spark, tables_dir)
    cards = game_cards(snaps).checkpoint()
    path = work_dir(spark, "dashboard")
    target = write_dashboard(cards, rules, path)
    return (spark.read.schema("category string, label string, total_games bigint, place_ids array<bigint>, "
                              "updated_at string").json(f"{target}/categories")
            .select("category", "label", "total_games", "place_ids"))
