"""Structured Streaming versions of the loaders and per-key aggregates.

State lives in Spark's state store (checkpointed under the run folder), and
every micro-batch's changed rows are upserted into a change-log table, so a
restarted stream resumes exactly where it stopped.
"""
