"""Reusable column expressions."""

from surgewatch.functions.columns import (
    group_join_condition,
    half_up_rate,
    numeric_time,
    numeric_text,
)

__all__ = ["group_join_condition", "half_up_rate", "numeric_time", "numeric_text"]
