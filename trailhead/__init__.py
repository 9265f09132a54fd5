"""trailhead: trailer-yard and carrier logistics analytics as Spark DataFrame jobs.

The package turns raw logistics feeds (gate scans, yard pings, appointment
extracts, carrier files, carrier API responses, support-case spells and
weekly report extracts) into the tables an operations team reads: the live
yard snapshot and its history, enriched carrier dwell, the shipments table,
the shift tracker and the weekly metric report, plus the data-quality checks
around them.

Every operator is a function from DataFrames to a DataFrame and is planned by
Catalyst; jobs that write (snapshots, history, upserts, streams) take their
target paths as arguments.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
