"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plain decimal or scientific notation, as JSON and log writers print numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_text(text: Column) -> Column:
    """`text` as a double when, after trimming blanks, it is a finite number.

    Anything else (null, `n/a`, `NaN`, `Infinity`, hex or suffixed literals
    that Java would accept) gives null, so every engine reads the same rows.
    """
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    ok = trimmed.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def numeric_time(col: str = "time") -> Column:
    return numeric_text(F.col(col))


def half_up_rate(count: Column, total: Column, decimals: int = 3) -> Column:
    """count / total rounded half up to `decimals`, computed on integers.

    Rounding a double that sits on a tie is engine dependent; integer
    arithmetic is not.
    """
    scale = 10**decimals
    num = F.lit(2 * scale) * count.cast("long") + total.cast("long")
    den = F.lit(2) * total.cast("long")
    return (F.floor(num / den) / F.lit(scale)).cast("double")


def group_join_condition(left: DataFrame, right: DataFrame, keys=("query", "url")) -> Column:
    """Equality on the group key where a null URL (the no-click bucket) matches null.

    Spark plans `<=>` as an ordinary equi-join key, so this still gets a hash
    or sort-merge join.
    """
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def join_on(left: DataFrame, right: DataFrame, keys, how: str = "inner", null_safe=("url",)) -> DataFrame:
    """Join on named keys where the keys in `null_safe` match null to null.

    Keeps the left side's key columns; supports inner, left, left_semi and
    left_anti joins.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"]) if k in null_safe else (left[k] == renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])
