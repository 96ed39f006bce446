"""starsync: keep a star-schema warehouse in step with full daily source extracts on Spark.

The library is a set of DataFrame functions. Sources are validated and conformed, dimensions keep
their full change history (slowly changing dimensions, type 2), facts are mirrored into the
warehouse by insert, update and delete, and every load writes an immutable snapshot of the
tables plus a report row per load.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
