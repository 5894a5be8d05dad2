"""Structured Streaming jobs.

These jobs do not use watermarks, because a report belongs to its event-time hour however late it
arrives. Spark's state store could therefore never evict state, so unbounded state is kept in tables
instead, and each micro-batch reads only the partitions it affects. Every job produces the same
tables regardless of batch boundaries and restarts.
"""
