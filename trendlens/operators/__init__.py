"""Reusable DataFrame operators for snapshot series."""

from trendlens.operators.series import (SERIES_KEY, distinct_samples, latest_rows,
                                        series_tail, with_prior)
from trendlens.operators.ranking import rank_within, top_k

__all__ = ["SERIES_KEY", "distinct_samples", "latest_rows", "series_tail", "with_prior",
           "rank_within", "top_k"]
