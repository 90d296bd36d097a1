"""Rendering helpers for chat reports and the dashboard export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trend symbols by growth band, highest band first: rocket, fire, chart up,
# right arrow (U+27A1 U+FE0F) and chart down.
BAND_ROCKET = "\U0001F680"
BAND_FIRE = "\U0001F525"
BAND_UP = "\U0001F4C8"
BAND_FLAT = "➡️"
BAND_DOWN = "\U0001F4C9"
BAND_THRESHOLDS = [(50, BAND_ROCKET), (20, BAND_FIRE), (5, BAND_UP), (-5, BAND_FLAT)]

# Report wording: the game-controller symbol that opens a report, the unit word
# after each count, the period phrases and the notice sent when a category has
# no movers yet.
REPORT_ICON = "\U0001F3AE"
DEFAULT_UNIT = "players"
DAILY_SPAN = "since yesterday"
WEEKLY_SPAN = "past week"
NO_MOVERS_NOTICE = "No movers to report: no game has two samples in this period."
TITLE_TEMPLATE = "{label} — Top movers ({span})"

# Page of a game: this prefix followed by the decimal place id.
GAME_URL_PREFIX = "https://www.roblox.com/games/"

SAFE_NAME_LENGTH = 40


def trend_band(growth: Column) -> Column:
    """Trend symbol of a growth value; the first band whose lower bound it reaches."""
    expr = None
    for bound, symbol in BAND_THRESHOLDS:
        expr = F.when(growth >= bound, symbol) if expr is None else expr.when(growth >= bound, symbol)
    return expr.otherwise(BAND_DOWN)


def safe_name(name: Column, length: int = SAFE_NAME_LENGTH) -> Column:
    """Delete '*', turn '_' into a space, keep the first ``length`` code points."""
    return F.substring(F.translate(name, "_*", " "), 1, length)


def mover_entry(band: Column, name: Column, current: Column, growth: Column,
                unit: str = DEFAULT_UNIT) -> Column:
    """Two-line chat entry: symbol and bold name, then count and signed growth."""
    unit_lit = unit.replace("%", "%%")
    return F.format_string("%s *%s*\n   `%,6d` " + unit_lit + " (%+.1f%%)",
                           band, name, current, growth)


def report_title(label: Column, span: str) -> Column:
    """Report title for a category label and a period phrase."""
    before, after = TITLE_TEMPLATE.split("{label}")
    return F.concat(F.lit(before), label, F.lit(after.replace("{span}", span)))


def game_url(place_id: Column, prefix: str = GAME_URL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), place_id.cast("string"))


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text in UTC with microseconds and '+00:00'; a zero fraction is omitted.

    Exact in any session time zone, also in hours that its clock skips or repeats.
    """
    micros = F.unix_micros(ts)
    fraction = F.pmod(micros, F.lit(1_000_000))
    seconds = F.make_dt_interval(secs=((micros - fraction) / 1_000_000).cast("decimal(18,6)"))
    clock = F.replace((F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + seconds).cast("string"), F.lit(" "), F.lit("T"))
    return F.concat(clock, F.when(fraction > 0, F.format_string(".%06d", fraction)).otherwise(""), F.lit("+00:00"))
