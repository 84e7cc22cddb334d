"""Campaigns behind several groups: member overlap, connected components and
similar-group search with MinHash sketches.

Group keys here are (query, url) pairs of bigint keys; the operators order
groups by that pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.plans.checkpoints import cut_lineage

GROUP = ["query", "url"]


def _g(prefix: str = ""):
    return F.struct(F.col(f"{prefix}query").alias("query"), F.col(f"{prefix}url").alias("url"))


def group_overlap(members: DataFrame) -> DataFrame:
    """Pairs of groups sharing members: shared count and Jaccard.

    Users with the same set of groups are first collapsed into one weighted
    signature, so a bot ring of thousands of accounts in the same groups
    contributes its pairs once. The pairs of a signature come from a
    self-join of its elements on the signature, which adaptive execution can
    split when one signature lists very many groups, instead of expanding
    them all inside one task.
    Output: query_a, url_a, query_b, url_b, shared, jaccard.
    """
    m = members.select(_g().alias("g"), "uid").distinct()
    sizes = m.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    sigs = (
        m.groupBy("uid")
        .agg(F.array_sort(F.collect_list("g")).alias("sig"))
        .filter(F.size("sig") > 1)
        .groupBy("sig")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    elems = sigs.select("sig", "w", F.posexplode("sig").alias("i", "g"))
    a = elems.select("sig", "w", F.col("i").alias("i"), F.col("g").alias("a"))
    b = elems.select("sig", F.col("i").alias("j"), F.col("g").alias("b"))
    pairs = (
        a.join(b, "sig")
        .filter(F.col("i") < F.col("j"))
        .groupBy("a", "b")
        .agg(F.sum("w").alias("shared"))
    )
    sa = sizes.select(F.col("g").alias("a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("g").alias("b"), F.col("n").alias("nb"))
    out = pairs.join(sa, "a").join(sb, "b")
    return out.select(
        F.col("a.query").alias("query_a"),
        F.col("a.url").alias("url_a"),
        F.col("b.query").alias("query_b"),
        F.col("b.url").alias("url_b"),
        F.col("shared").cast("long").alias("shared"),
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"),
    )


def campaign_components(groups: DataFrame, members: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Connected components of groups linked by shared members.

    Min-label propagation over the bipartite group-user graph, one round
    being two joins and two grouped minimums plus a pointer-jumping join on
    the group labels. Each round's labels are checkpointed (the label table
    has one row per group, far smaller than the memberships), so every round
    plans over a short lineage and a lost executor replays at most one round.
    Stops when no label changes.
    Output: query, url, comp_query, comp_url, n_groups, n_members.
    """
    edges = cut_lineage(members.select(_g().alias("g"), "uid").distinct())
    labels = cut_lineage(groups.select(_g().alias("g")).distinct().withColumn("label", F.col("g")))
    for _ in range(max_rounds):
        user_label = edges.join(labels, "g").groupBy("uid").agg(F.min("label").alias("ul"))
        pulled = edges.join(user_label, "uid").groupBy("g").agg(F.min("ul").alias("nl"))
        step = labels.join(pulled, "g", "left").select(
            "g", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"), F.col("label").alias("old")
        )
        # Pointer jumping: a group also takes its label's own label, so long
        # chains of overlapping groups collapse in logarithmically many rounds.
        parent = step.select(F.col("g").alias("_p"), F.col("label").alias("_pl"))
        nxt = step.join(parent, step["label"] == parent["_p"], "left").select(
            "g", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label"), "old"
        )
        nxt = cut_lineage(nxt)
        changed = nxt.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt.select("g", "label")
        if changed == 0:
            break
    else:
        raise ArithmeticError(f"campaign labels still change after {max_rounds} rounds")
    comp_groups = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_groups"))
    comp_members = edges.join(labels, "g").groupBy("label").agg(F.count_distinct("uid").alias("n_members"))
    out = labels.join(comp_groups, "label").join(comp_members, "label", "left")
    return out.select(
        F.col("g.query").alias("query"),
        F.col("g.url").alias("url"),
        F.col("label.query").alias("comp_query"),
        F.col("label.url").alias("comp_url"),
        F.col("n_groups").cast("long").alias("n_groups"),
        F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"),
    )


def minhash_signatures(members: DataFrame, num_hashes: int = 64) -> DataFrame:
    """MinHash signature of each group's member set: g, sig array<bigint>.

    Each membership is hashed with `num_hashes` seeds; the per-seed minimum
    aggregates partially on every executor before the shuffle.
    """
    m = members.select(_g().alias("g"), "uid").distinct()
    hashed = m.select("g", F.posexplode(F.array(*[F.xxhash64(F.col("uid"), F.lit(i)) for i in range(num_hashes)])).alias("i", "h"))
    mins = hashed.groupBy("g", "i").agg(F.min("h").alias("h"))
    return mins.groupBy("g").agg(F.sort_array(F.collect_list(F.struct("i", "h"))).alias("_s")).select(
        "g", F.transform("_s", lambda s: s["h"]).alias("sig")
    )


def similar_groups(
    members: DataFrame, min_jaccard: float = 0.5, num_hashes: int = 64, rows_per_band: int = 4
) -> DataFrame:
    """Pairs of groups with similar member sets, found without comparing all
    pairs: groups that agree on every MinHash of some band become candidates
    (locality-sensitive hashing), and candidates are verified with their
    exact Jaccard similarity. With 16 bands of 4 hashes, a pair with Jaccard
    0.8 becomes a candidate with probability above 0.999.
    Output: query_a, url_a, query_b, url_b, jaccard_est.
    """
    sigs = minhash_signatures(members, num_hashes)
    bands = num_hashes // rows_per_band
    banded = sigs.select(
        "g",
        F.posexplode(
            F.array(
                *[
                    F.xxhash64(F.lit(b), F.slice("sig", b * rows_per_band + 1, rows_per_band))
                    for b in range(bands)
                ]
            )
        ).alias("band", "bucket"),
    )
    a = banded.select(F.col("g").alias("a"), "band", "bucket")
    b = banded.select(F.col("g").alias("b"), "band", "bucket")
    cands = a.join(b, ["band", "bucket"]).filter(F.col("a") < F.col("b")).select("a", "b").distinct()
    m = members.select(_g().alias("g"), "uid").distinct()
    sizes = m.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    ma = m.select(F.col("g").alias("a"), "uid")
    mb = m.select(F.col("g").alias("b"), "uid")
    shared = cands.join(ma, "a").join(mb, ["b", "uid"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    scored = (
        shared.join(sizes.select(F.col("g").alias("a"), F.col("n").alias("na")), "a")
        .join(sizes.select(F.col("g").alias("b"), F.col("n").alias("nb")), "b")
        .withColumn("jaccard_est", F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared")))
        .filter(F.col("jaccard_est") >= F.lit(min_jaccard))
    )
    return scored.select(
        F.col("a.query").alias("query_a"),
        F.col("a.url").alias("url_a"),
        F.col("b.query").alias("query_b"),
        F.col("b.url").alias("url_b"),
        "jaccard_est",
    )
