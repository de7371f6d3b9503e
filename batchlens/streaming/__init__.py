"""Structured Streaming jobs for the live feed and incoming files.

Loggers send backlogs days late, and a global watermark would drop them depending on micro-batch
boundaries. These jobs therefore keep their state in tables partitioned by unit bucket and day,
rather than in an unbounded state store. A micro-batch reads and rewrites only the affected
partitions and commits all its tables together, so results are independent of arrival order,
micro-batch boundaries and restarts.

Each job has a ``start_...`` function, which returns the running query, and a ``stream_...`` query,
which processes all available data at a table location and returns the resulting table.
"""
