"""Column-level helpers.  All are built-in Spark expressions (no Python UDFs)."""

from trendlens.functions.numeric import mover_growth, pct, round2, visit_ratio
from trendlens.functions.text import (game_url, iso_utc, mover_entry, report_title,
                                      safe_name, trend_band)
from trendlens.functions.timeutil import (hours_between, period_cutoff, utc_day,
                                          utc_hour, utc_midnight, utc_week_start)
from trendlens.functions.match import matches_any

__all__ = [
    "round2", "pct", "mover_growth", "visit_ratio", "trend_band", "safe_name",
    "mover_entry", "report_title", "game_url", "iso_utc", "utc_day", "utc_hour",
    "utc_midnight", "utc_week_start", "hours_between", "period_cutoff", "matches_any",
]
