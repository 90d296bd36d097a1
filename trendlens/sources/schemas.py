"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers apply these schemas so that a missing column or a
changed type fails loudly instead of silently changing results.
"""

from pyspark.sql import types as T

CATEGORY_RULES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("min_players", T.LongType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])

# One row per game, category and collection run.  ``ts`` is the run's start.
GAME_SNAPSHOTS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("place_id", T.LongType()),
    T.StructField("universe_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("player_count", T.LongType()),
    T.StructField("visits", T.LongType()),
    T.StructField("favorites", T.LongType()),
    T.StructField("up_votes", T.LongType()),
    T.StructField("down_votes", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
])

SNAPSHOT_COLUMNS = [f.name for f in GAME_SNAPSHOTS.fields]

LISTING_DOCS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

UNIVERSE_RESPONSES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("place_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DETAIL_RESPONSES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS = {
    "category_rules": CATEGORY_RULES,
    "game_snapshots": GAME_SNAPSHOTS,
    "listing_docs": LISTING_DOCS,
    "universe_responses": UNIVERSE_RESPONSES,
    "detail_responses": DETAIL_RESPONSES,
}

# Columns of the snapshot rows produced by an ingest run (store order plus run).
INGESTED_COLUMNS = ["run_id", "category", "place_id", "universe_id", "name",
                    "player_count", "visits", "favorites", "up_votes",
                    "down_votes", "ts"]

# JSON shapes of the landed payloads.
LISTING_BODY_DDL = "struct<games:map<string,string>>"
UNIVERSE_BODY_DDL = "struct<universeId:bigint>"
DETAIL_BODY_DDL = "struct<data:array<string>>"
DETAIL_RECORD_DDL = ("id bigint, rootPlaceId bigint, name string, playing bigint, "
                     "visits bigint, favoritedCount bigint")
DETAIL_TYPED_DDL = ("struct<data:array<struct<id:bigint, rootPlaceId:bigint, name:string, playing:bigint, "
                    "visits:bigint, favoritedCount:bigint>>>")
