"""All matches of a pattern with their places, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PART = 500  # totals that are summed up one by one


def split_at_matches(text: Column, pattern: str, groups: int = 0) -> Column:
    """Leftmost matches that don't overlap, in order: array of structs of `gap`
    (the text since the match before), `found` and, for each group of the
    pattern, `group1`, ...

    Each search starts where the match before ended, so a text is read once
    from start to end. Null gives null."""
    searched = F.lit(rf"\G(?s:(.*?))({pattern})")
    parts = [F.regexp_extract_all(text, searched, F.lit(i + 1)) for i in range(groups + 2)]
    names = ["gap", "found", *[f"group{i + 1}" for i in range(groups)]]
    return F.arrays_zip(*[p.alias(n) for p, n in zip(parts, names, strict=True)])


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(values: Column) -> Column:
    """Sums of an array of integers up to each element.

    Lists grow by copying, so totals are built up in short parts."""

    def part(all_values: Column, i: Column) -> Column:
        total = lambda sum_so_far, v: sum_so_far + v
        before = F.aggregate(F.slice(all_values, F.lit(1), i * PART), F.lit(0), total)
        add = lambda totals, v: F.concat(totals, F.array(F.element_at(totals, -1) + v))
        return F.slice(F.aggregate(F.slice(all_values, i * PART + 1, F.lit(PART)), F.array(before), add), 2, PART)

    parts = lambda v: F.sequence(F.lit(0), F.ceil(F.size(v) / PART).cast("int") - 1)
    return let(values, lambda v: F.when(F.size(v) > 0, F.flatten(F.transform(parts(v), lambda i: part(v, i)))).otherwise(v))


def match_ends(matches: Column) -> Column:
    """Code points from the start of the text to the end of each match."""
    return running_totals(F.transform(matches, lambda m: F.length(m["gap"]) + F.length(m["found"])))


def length_read(matches: Column) -> Column:
    """Code points from the start of the text to the end of the last match."""
    return F.aggregate(matches, F.lit(0), lambda n, m: n + F.length(m["gap"]) + F.length(m["found"]))
