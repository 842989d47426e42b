"""dimloom: incremental, audited loads into slowly changing dimensions on Spark.

The package turns landing files into a typed, validated batch, merges the batch
into a versioned dimension (type 1, type 2 or both), publishes grouped and
running-total reports, and records every run in an audit log.  Every step is a
lazy DataFrame function; only the sinks and the load plan run actions.
"""

__all__ = ["functions", "operators", "plans", "schema", "session", "sources", "streaming"]
