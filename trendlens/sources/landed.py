"""Parsers for landed collection payloads.

A collection run lands three kinds of payload: one listing document, one HTTP
response per place-to-universe lookup and one response per batch of universe
detail ids.  These functions flatten them into typed rows.  JSON is parsed with
declared schemas by Spark's own reader; nothing is inferred and no Python runs
per row.

Landed rows can be repeated verbatim (a payload landed twice).  Repeats are
equal in the table's natural key, so they are removed by key or absorbed by
duplicate-insensitive aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.sources import schemas

_STRICT = {"allowSingleQuotes": "false"}

# Reasons a listing document or entry is set aside, in the order they are tested.
DOC_INVALID_JSON = "invalid_json"
DOC_NO_GAMES = "no_games"
ENTRY_REASONS = ["bad_key", "not_array", "short", "bad_name", "bad_players"]


def distinct_listing_docs(listing_docs: DataFrame) -> DataFrame:
    """One document per run; repeated landings of a run are identical copies."""
    return listing_docs.dropDuplicates(["run_id"])


def one_json_value(body: Column, ddl: str) -> Column:
    """``body`` read with the schema ``ddl`` if it is exactly one JSON value of that shape, else null.

    Spark's reader stops after the first value, so the body is read as the only element
    of an array; text that closes the array early breaks the object it is also put into.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{ddl}>", _STRICT)
    whole = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "_none string, _corrupt_record string",
                        {**_STRICT, "columnNameOfCorruptRecord": "_corrupt_record"})
    # bound to a name, as Spark would read the text once for the test and once more for the value
    only = F.get(F.transform(F.array(listed), lambda values: F.when(F.size(values) == 1, F.get(values, F.lit(0)))), F.lit(0))
    return F.when(whole["_corrupt_record"].isNull(), only)


def parse_listing_docs(listing_docs: DataFrame) -> DataFrame:
    """Parse each run's document once: status ('ok', 'no_games', 'invalid_json') and its games map.

    The games object is read as ``map<string,string>``: Spark keeps the members in
    source order (and keeps repeated keys), and each value is the compact JSON text
    of the entry, which the entry parser reads in a second, per-entry step.  A
    document that does not read as an object is checked once more to tell invalid
    JSON from another valid value.
    """
    docs = distinct_listing_docs(listing_docs)
    out = docs.select("run_id", "started_at", "body", one_json_value(F.col("body"), schemas.LISTING_BODY_DDL).alias("_p"))
    status = (F.when(F.col("_p.games").isNotNull(), F.lit("ok"))
               .when(F.col("_p").isNotNull() | one_json_value(F.col("body"), "string").isNotNull(), F.lit(DOC_NO_GAMES))
               .otherwise(F.lit(DOC_INVALID_JSON)))
    # a string that holds an array reads like an array; such documents are read by type
    typed = one_json_value(F.col("body"), "struct<games:map<string,variant>>")["games"]
    by_type = F.transform_values(typed, lambda _, v: F.when(F.schema_of_variant(v) != "STRING", F.to_json(v)))
    games = F.when(F.col("body").rlike(r':\s*"\s*\['), by_type).otherwise(F.col("_p.games"))
    return out.select("run_id", "started_at", status.alias("status"), F.when(status == "ok", games).alias("games"))


def listing_entries(parsed_docs: DataFrame) -> DataFrame:
    """Every entry of every games object with its parse outcome.

    Columns: run_id, started_at, src_pos (0-based position in the text), raw_key,
    place_id, name, players, reason (null for a usable entry).
    """
    # Each entry's slots are parsed inside the generator's input, so the parse
    # runs once per entry; filters on the outcome cannot be pushed below it.
    def entry(e, i):
        return F.struct(i.alias("src_pos"), e["key"].alias("raw_key"), e["value"].alias("raw"),
                        F.from_json(e["value"], "array<string>").alias("slots"))

    exploded = parsed_docs.select("run_id", "started_at",
                                  F.inline(F.transform(F.map_entries("games"), entry)))
    digits = F.regexp_extract("raw_key", r"^\s*([0-9]+)\s*$", 1)
    staged = exploded.select(
        "run_id", "started_at", "src_pos", "raw_key", "raw", "slots",
        F.when(digits != "", digits.try_cast("long")).alias("place_id"),
    )
    players_text = F.get(F.col("slots"), 1)
    players = F.when(players_text.rlike(r"\A-?[0-9]+\z"), players_text.try_cast("long"))
    reason = (F.when(F.col("place_id").isNull(), F.lit("bad_key"))
               .when(F.col("raw").isNull() | F.col("slots").isNull(), F.lit("not_array"))
               .when(F.size("slots") < 2, F.lit("short"))
               .when(~F.col("raw").startswith('["'), F.lit("bad_name"))
               .when(players.isNull(), F.lit("bad_players")))
    return staged.select(
        "run_id", "started_at", "src_pos", "raw_key", "place_id",
        F.get(F.col("slots"), 0).alias("name"), players.alias("players"), reason.alias("reason"),
    )


def parse_listing(listing_docs: DataFrame) -> DataFrame:
    """One row per well-formed listing entry, keeping source order.

    Columns: run_id, started_at, src_pos, place_id, name, players.
    """
    entries = listing_entries(parse_listing_docs(listing_docs))
    return (entries.filter(F.col("reason").isNull())
            .select("run_id", "started_at", "src_pos", "place_id", "name", "players"))


def listing_quarantine(listing_docs: DataFrame) -> DataFrame:
    """Every unusable document or entry with the first reason that applies.

    Columns: run_id, src_pos, raw_key, reason.  Documents that do not parse or
    have no games object give one row with null src_pos and raw_key.
    """
    docs = parse_listing_docs(listing_docs)
    bad_docs = (docs.filter(F.col("status") != "ok")
                .select("run_id", F.lit(None).cast("int").alias("src_pos"),
                        F.lit(None).cast("string").alias("raw_key"),
                        F.col("status").alias("reason")))
    bad_entries = (listing_entries(docs).filter(F.col("reason").isNotNull())
                   .select("run_id", "src_pos", "raw_key", "reason"))
    return bad_docs.unionByName(bad_entries)


def usable_universe(status: Column, body: Column) -> Column:
    """The universe id of a lookup response if it is usable (200, integer id > 0), else null."""
    uid = one_json_value(body, schemas.UNIVERSE_BODY_DDL)["universeId"]
    return F.when(status == 200, F.get(F.filter(F.array(uid), lambda u: u > 0), F.lit(0)))


def parse_universe_responses(universe_responses: DataFrame) -> DataFrame:
    """Resolve each requested (run_id, place_id) to its universe.

    The usable response with the latest requested_at wins; a pair without a usable
    response keeps a null universe_id.  ``max`` over (requested_at, id) absorbs
    repeated rows and combines map-side.
    """
    read = universe_responses.select("run_id", "place_id", "requested_at", usable_universe(F.col("status"), F.col("body")).alias("uid"))
    best = F.max(F.when(F.col("uid").isNotNull(), F.struct("requested_at", "uid")))
    return (read
            .groupBy("run_id", "place_id")
            .agg(best["uid"].alias("universe_id"))
            .withColumn("resolved", F.col("universe_id").isNotNull()))


def detail_records(detail_responses: DataFrame) -> DataFrame:
    """Every record of every usable detail batch, with its batch and position.

    The body is parsed once with the record schema (unneeded members such as the
    long descriptions are skipped, not materialised).  If that typed parse fails,
    which happens when any one record is malformed, the batch is parsed again
    record by record, so one bad record does not discard the rest of its batch.
    """
    ok = detail_responses.filter(F.col("status") == 200)
    typed = one_json_value(F.col("body"), schemas.DETAIL_TYPED_DDL)["data"]
    one_by_one = F.transform(one_json_value(F.col("body"), schemas.DETAIL_BODY_DDL)["data"],
                             lambda raw: F.from_json(raw, schemas.DETAIL_RECORD_DDL))
    exploded = ok.select("run_id", "batch", F.posexplode(F.coalesce(typed, one_by_one)).alias("pos", "r"))
    return (exploded.filter(F.col("r.id").isNotNull())
            .select("run_id", "batch", "pos",
                    F.col("r.id").alias("universe_id"),
                    F.col("r.rootPlaceId").alias("root_place_id"),
                    F.col("r.name").alias("name"),
                    F.col("r.playing").alias("playing"),
                    F.col("r.visits").alias("visits"),
                    F.col("r.favoritedCount").alias("favorites")))


def detail_updates(detail_responses: DataFrame) -> DataFrame:
    """When games were updated: the distinct universe_id and updated_at of all records of usable detail batches.

    Records without an integer id or a UTC time such as ``2026-05-03T12:34:56.789Z`` are left out; times are cut
    to microseconds.
    """
    data = one_json_value(F.col("body"), schemas.DETAIL_BODY_DDL)["data"]
    records = detail_responses.filter(F.col("status") == 200).select(
        F.inline(F.transform(data, lambda raw: F.from_json(raw, "id bigint, updated string"))))
    known = records.filter(F.col("updated").rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"))
    micros = F.regexp_replace("updated", r"(\.\d{6})\d+", "$1").try_cast("timestamp")
    return known.select(F.col("id").alias("universe_id"), micros.alias("updated_at")).dropna().distinct()


def parse_detail_records(detail_responses: DataFrame) -> DataFrame:
    """One detail record per (run_id, universe_id): the last received (greatest batch, position) wins.

    Columns: run_id, universe_id, root_place_id, name, playing, visits, favorites.
    """
    recs = detail_records(detail_responses)
    last = F.max(F.struct("batch", "pos", "root_place_id", "name", "playing", "visits", "favorites"))
    return (recs.groupBy("run_id", "universe_id").agg(last.alias("d"))
            .select("run_id", "universe_id",
                    F.col("d.root_place_id").alias("root_place_id"), F.col("d.name").alias("name"),
                    F.col("d.playing").alias("playing"), F.col("d.visits").alias("visits"),
                    F.col("d.favorites").alias("favorites")))
