"""trendlens: popularity tracking for online-game listings on Spark.

The package turns landed collection payloads (listing documents, place to
universe lookups and detail batches) into an append-only snapshot store, and
derives dashboard cards, top-mover reports, audits and trend analyses from that
store.  Every job is a DataFrame plan; Python only builds the plan.

Sub-packages:

* ``sources``   - declared schemas, table readers, payload parsers and sinks.
* ``functions`` - Column-level helpers (rounding, growth, text rendering, UTC time).
* ``operators`` - reusable, skew-aware DataFrame building blocks for series.
* ``plans``     - the jobs: ingest, dashboard, movers, store audits, analyses.
* ``streaming`` - Structured Streaming versions of ingest and refresh jobs.
"""

__version__ = "0.1.0"
