"""Credentials in texts, told apart from examples that everybody copies.

A credential belongs to one owner; a key from a manual or a tutorial turns up
with many. Candidates are therefore counted over the whole corpus by distinct
owners and repositories. Tokens that merely look random are reported as secrets
only if few owners have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.matches import let, match_ends, split_at_matches
from surgewatch.llm.tables import DOC, packed, read_columns, stored, unpacked

#: Name, pattern, group that holds the value (0: the whole match), least length of the value.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: A run of token characters with letters and digits; a candidate that only its owners can confirm.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}", 0, 20)
SHARED_BY = 3  # owners from which on a value counts as a copied example
COPIED_TO = 1000  # repositories from which on it does, whoever owns them


SPANS = "array<struct<start: int, rank: int, stop: int, value: bigint>>"


def spans_of_kind(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind whose value is long enough."""

    def span(m: Column, stop: Column) -> Column:
        value = m[f"group{group}" if group else "found"]
        hashed = F.when(F.length(value) >= least, F.xxhash64(value))
        return F.struct((stop - F.length(m["found"])).alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), hashed.alias("value"))

    def spans(matches: Column) -> Column:
        every = let(match_ends(matches), lambda ends: F.transform(matches, lambda m, i: span(m, F.get(ends, i))))
        return F.filter(every, lambda s: s["value"].isNotNull())

    return F.when(text.rlike(pattern), let(split_at_matches(text, pattern, group), spans)).otherwise(F.array().cast(SPANS))


def candidates(text: Column) -> Column:
    """Spans of all kinds by start, then kind: array of structs of start, rank
    (of the kind), stop (exclusive) and the hash of the value."""
    return F.array_sort(F.concat(*[spans_of_kind(text, i, *rest) for i, (_, *rest) in enumerate([*KINDS, OPAQUE])]))


def scan_secrets(
    docs: DataFrame, owner: str = "source", repository: str | None = None, shared_by: int = SHARED_BY, copied_to: int = COPIED_TO
) -> DataFrame:
    """Add `secrets`: array of structs of start, rank (0 assign, 1 access, 2
    hex, 3 opaque), stop, owners, repositories and live.

    `live` is false for values of `shared_by` or more owners, or in `copied_to`
    or more repositories: these are copied examples. Opaque tokens are listed only if live and outside all other spans.
    Without a `repository` column every document counts as one. A null text has
    no secrets; a null owner is one more owner."""
    rows = packed(docs).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows.withColumn("spans", candidates(F.col(DOC)["text"])).withColumn(DOC, F.col(DOC).dropFields("text")), "secret-spans")
    who = F.col(DOC)[owner].cast("string")
    where = F.col(DOC)[repository].cast("string") if repository else F.col("row").cast("string")
    each = rows.select(
        "row",
        F.coalesce(F.concat(F.lit("="), who), F.lit("")).alias("owner"),
        F.coalesce(F.concat(F.lit("="), where), F.lit("")).alias("repository"),
        F.explode("spans").alias("span"),
    )
    spread = each.groupBy(F.col("span.value").alias("value")).agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    live = (F.col("owners") < shared_by) & (F.col("repositories") < copied_to)
    rated = each.join(spread, F.col("span.value") == F.col("value")).select(
        "row", F.struct("span.start", "span.rank", "span.stop", "owners", "repositories", live.alias("live")).alias("secret")
    )
    listed = rated.groupBy("row").agg(F.array_sort(F.collect_list("secret")).alias("all"))
    base = F.filter("all", lambda s: s["rank"] < len(KINDS))
    apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    kept = F.filter("all", lambda s: (s["rank"] < len(KINDS)) | (s["live"] & apart(s)))
    none = F.array().cast(f"array<{rated.schema['secret'].dataType.simpleString()}>")
    joined = rows.join(listed.select("row", kept.alias("secrets")), "row", "left")
    return unpacked(joined, secrets=F.coalesce("secrets", none))


def span_text(secrets: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    kind = F.array(*[F.lit(k[0]) for k in [*KINDS, OPAQUE]])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", kind[s["rank"]], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: spans of assigned passwords and tokens, access keys and hex
    keys, with further tokens that few sources share, and how many of them look
    live."""
    found = scan_secrets(read_columns(spark, tables_dir, "documents", "doc_id", "source", "text"))
    of = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    base = F.filter("secrets", lambda s: s["rank"] < len(KINDS))
    return found.select(
        "doc_id",
        *[of(i).alias(f"n_{k[0]}") for i, k in enumerate(KINDS)],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )
