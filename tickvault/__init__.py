"""tickvault: price-bar ingestion, archiving and backfill as Spark jobs.

The library turns a stream of JSON bar messages into typed, partitioned
archives, keeps a deduplicated bar table current, reshapes provider answers
into publishable messages and rebuilds per-symbol history from recorded chart
responses.  Every transform is a ``DataFrame -> DataFrame`` function; sources
and sinks are thin adapters at the edges.
"""

__all__ = ["session", "jobs"]
