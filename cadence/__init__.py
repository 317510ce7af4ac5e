"""cadence: star-schema ETL and listening analytics for music-streaming feeds on Spark.

The package turns raw activity logs and song metadata into fact and dimension
tables, answers keyed lookups and popularity questions over them, checks data
quality, and runs the same build incrementally with Structured Streaming.

Layout:
  sources/    readers for the feeds (typed tables, raw JSON and CSV lines)
  functions/  column expressions (time parts, casts, keys)
  operators/  reusable DataFrame operators (duplicate policies, ids, matching,
              sinks, quality checks, ordered scans)
  plans/      table builders, analytics and end-to-end jobs
  streaming/  incremental loads with Structured Streaming
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
