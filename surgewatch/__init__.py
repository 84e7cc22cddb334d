"""surgewatch: coordinated-bot detection for search logs on Apache Spark.

The library finds (query, clicked URL) pairs whose current click distribution
surged against history, treats the users behind each pair as a group, and flags
groups that are either narrowly focused (traffic from one-query accounts) or
strongly correlated (a dominant leading singular component of the group's
query x user matrix). Every stage is a DataFrame -> DataFrame function so that
Catalyst plans the whole run and Spark distributes it.

Packages:
    sources    readers and writers: structured log, raw JSON lines, packed
               group matrices, stage text layouts
    functions  reusable column expressions (parsing, rounding, null-safe keys)
    operators  the analysis operators (clicks, shift, groups, spectral, ...)
    plans      whole jobs over a folder of tables, stage storage and resume
    streaming  Structured Streaming variants of the loaders and aggregates
"""

from surgewatch.params import DetectionParams

__all__ = ["DetectionParams"]
