"""rollcall: rolling activity and engagement metrics on Spark.

The library reduces an event log to daily per-user rows, folds each day into
compact newest-first history arrays (the cumulative table pattern), and reads
daily, weekly and monthly active users and trailing N-day totals from those
arrays without rescanning old events.  Everything is expressed as DataFrame
transformations so that Catalyst plans the work and it runs on any cluster.
"""

from rollcall.spec import ActivitySpec, Metric, DEFAULT_SPEC

__all__ = ["ActivitySpec", "Metric", "DEFAULT_SPEC"]
