"""Games whose name closely imitates that of a game tracked earlier.

Names are compared by the share of three-letter pieces that they have in common.  Two names that
are similar enough share at least one of their rarest pieces, so only names that meet in one are compared.
Equal names are compared once, however many games have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.ranking import top_k
from trendlens.session import checkpoint_root
from trendlens.sources.tables import read_snapshots

MIN_SIMILARITY_PERCENT = 80


def plain_name(name: Column) -> Column:
    """A name's letters and digits in lower case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def name_pieces(name: Column, size: int = 3) -> Column:
    """The distinct substrings of ``size`` characters; a shorter name is its own only one."""
    return F.when(F.length(name) <= size, F.array(name)).otherwise(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(name) - size + 1, F.lit(1))), lambda i: F.substring(name, i, F.lit(size)))))


def similar_names(names: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """All pairs of the distinct, non-empty strings ``plain`` whose pieces are equal to ``percent`` or more.

    Returns ``plain``, ``other`` and ``similarity``, each pair in both directions and each name with itself.
    """
    pieces = names.select("plain", F.explode(name_pieces(F.col("plain"))).alias("piece"))
    rarity = pieces.groupBy("piece").agg(F.count("*").alias("names"))
    # of n pieces a similar name has at least percent * n, so one of the n - that + 1 rarest is shared
    size = F.size("pieces")
    needed = F.floor((size * percent + 99) / 100).cast("int")
    rarest = pieces.join(rarity, "piece").groupBy("plain").agg(F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("pieces")).select(
        "plain", size.alias("n"), F.explode(F.slice("pieces", F.lit(1), size - needed + 1)).alias("p")).select("plain", "n", "p.piece")
    other = rarest.select("piece", F.col("plain").alias("other"), F.col("n").alias("other_n"))
    met = rarest.join(other, "piece").filter((F.col("plain") < F.col("other")) & (
        F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent)).select("plain", "other", "n", "other_n").distinct()
    common = F.size(F.array_intersect(name_pieces(F.col("plain")), name_pieces(F.col("other"))))
    judged = met.withColumn("common", common).withColumn("all", F.col("n") + F.col("other_n") - F.col("common")).filter(
        F.col("common") * 100 >= F.col("all") * percent).select("plain", "other", (F.col("common") / F.col("all")).alias("similarity"))
    return judged.union(judged.select("other", "plain", "similarity")).union(names.select("plain", F.col("plain").alias("other"), F.lit(1.0)))


def copycat_games(snapshots: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Each place that imitates another, with its original: the most similar one that was tracked earlier.

    Of equally similar ones it is the first tracked, then the smallest ``place_id``.  A name is that of a place's newest sample.
    Places that were ever stored with the same universe are one game and not compared.
    """
    newest_first = F.struct(-F.unix_micros("ts"), -F.col("run_id"), "category", "name")
    checkpoint_root(snapshots.sparkSession)
    places = snapshots.groupBy("place_id").agg(
        F.min("ts").alias("first_ts"), F.min(newest_first)["name"].alias("name"), F.collect_set("universe_id").alias("universes"),
    ).withColumn("plain", plain_name(F.col("name"))).filter("plain != ''").checkpoint()

    # a place has at most so many that are the same game, so one more of the earliest of a name are enough
    held = places.select("place_id", F.explode("universes").alias("universe_id"))
    others = held.join(held.groupBy("universe_id").agg((F.count("*") - 1).alias("others")), "universe_id")
    same_game = others.groupBy("place_id").agg(F.sum("others").alias("n")).agg(F.max("n")).first()[0] or 0
    earliest = top_k(places, ["plain"], [F.col("first_ts"), F.col("place_id")], same_game + 1).select(
        F.col("plain").alias("other"), F.struct("first_ts", "place_id", "name", "universes").alias("o"))

    met = places.join(similar_names(places.select("plain").distinct(), percent), "plain").join(earliest, "other").filter(
        (F.struct("o.first_ts", "o.place_id") < F.struct("first_ts", "place_id")) & ~F.arrays_overlap("universes", "o.universes"))
    best = F.min(F.struct((-F.col("similarity")).alias("s"), "o.first_ts", "o.place_id", "o.name")).alias("o")
    return met.groupBy("place_id", "name", "first_ts").agg(best).select(
        "place_id", "name", "first_ts", F.col("o.place_id").alias("original_place_id"), F.col("o.name").alias("original_name"),
        (-F.col("o.s")).alias("similarity"))


def copycat_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copycat_games(read_snapshots(spark, tables_dir))
