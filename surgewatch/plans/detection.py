"""The detection run: from a search log to flagged (group, user) rows.

    log -> valid requests -> click events -> histogram -> distributions
        -> divergence -> suspicious pairs -> members -> user targets
    current requests of members -> user query counts (+ dictionary)
        -> profiles; members x query counts -> group cells -> focusness
    focused groups: every member with cells, score = focusness
    other groups with >= min_dim users and queries: leading component of the
        0/1 matrix; correlated when variance > min_variance; their k users
        nearest the component, score = variance
    current requests of members -> user statistics

Every stage output is written to the run folder. A run started again on the
same folder reads finished stages back and computes only the missing ones; a
fresh run first moves the previous folder aside as a backup. Any failing
stage raises, which stops the run.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.columns import join_on
from surgewatch.operators.clicks import click_events, click_histogram, with_earlier_clicks
from surgewatch.operators.groups import (
    classify_groups,
    group_cells,
    group_focusness,
    index_cells,
    query_dictionary,
    suspect_requests,
    suspicious_users,
    user_profiles,
    user_query_counts,
    user_targets,
)
from surgewatch.operators.profile import user_stats, with_request_flags
from surgewatch.operators.shift import (
    click_distributions,
    pair_members,
    query_divergence,
    suspicious_pairs,
)
from surgewatch.operators.spectral import (
    DEFAULT_MAX_TASK_CELLS,
    component_summary,
    correlated_groups,
    leading_loadings,
    select_bot_users,
    user_residuals,
)
from surgewatch.params import DetectionParams
from surgewatch.plans.store import StageStore
from surgewatch.sources.search_log import malformed_requests, valid_requests

GROUP = ["query", "url"]

STAGES = (
    "rejected",
    "histogram",
    "pairs",
    "members",
    "targets",
    "counters",
    "suspects",
    "user_queries",
    "dictionary",
    "profiles",
    "cells",
    "groups",
    "matrices",
    "user_stats",
    "loadings",
    "components",
    "bots",
    "flagged",
)


class StopRequested(RuntimeError):
    """Raised by a run asked to stop after a given stage."""


def compute_pairs(hist: DataFrame, params: DetectionParams) -> DataFrame:
    """Suspicious pairs from a histogram that has been materialised: the
    histogram feeds the per-query totals, the join back and the divergence,
    so it must not be recomputed from the log for each."""
    dist = click_distributions(hist, params.epsilon)
    div = query_divergence(dist)
    return suspicious_pairs(dist, div, params.min_kld, params.min_users)


def indexed_groups(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Every group's cells with dense zero-based row and column numbers and
    the group's routing, for the focused/remaining outputs. Kept long (one
    row per cell) so no group is gathered into one row; `pack_matrices`
    turns it into one packed row per group where an export needs that."""
    return join_on(index_cells(cells), groups.select(*GROUP, "focusness", "kind"), GROUP)


def flagged_users(cells: DataFrame, groups: DataFrame, bots: DataFrame, components: DataFrame) -> DataFrame:
    """Union of both branches: query, url, uid, kind, score."""
    focused = groups.filter(F.col("kind") == "focused").select(*GROUP, F.col("focusness").alias("score"))
    focused_members = join_on(cells.select(*GROUP, "uid").distinct(), focused, GROUP).select(
        *GROUP, "uid", F.lit("focused").alias("kind"), "score"
    )
    correlated = join_on(bots.select(*GROUP, "uid"), components.select(*GROUP, "variance"), GROUP).select(
        *GROUP, "uid", F.lit("correlated").alias("kind"), F.col("variance").alias("score")
    )
    return focused_members.unionByName(correlated)


def pipeline_counters(pairs: DataFrame, members: DataFrame, targets: DataFrame) -> DataFrame:
    """n_pairs, n_memberships, n_users and n_links (user-pair links listed by
    the user targets) in one row."""
    n_pairs = pairs.count()
    m = members.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("uid").alias("u")).first()
    n_links = targets.agg(F.sum("n_targets").alias("s")).first()["s"] or 0
    spark = pairs.sparkSession
    return spark.createDataFrame(
        [(n_pairs, m["n"], m["u"], n_links)], "n_pairs long, n_memberships long, n_users long, n_links long"
    )


def run_detection(
    spark: SparkSession,
    log: DataFrame,
    out_dir: str,
    params: DetectionParams = DetectionParams(),
    resume: bool = True,
    until: str | None = None,
    stop_after: str | None = None,
    max_task_cells: int = DEFAULT_MAX_TASK_CELLS,
    history: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Run (or resume) detection over `log` and return every stage output.

    log        structured search log (see sources.search_log)
    out_dir    run folder; finished stages of the same parameters and input
               files are read back, those of any other run are moved aside
    resume     False moves an existing run folder aside and starts afresh
    until      compute stages up to and including this one only
    stop_after raise StopRequested after this stage was written (tests a
               stopped run)
    history    clicks of earlier logs (query, url, clicks), added to the
               history period, so that those logs need no scan
    """
    store = StageStore(spark, out_dir)
    if not resume:
        store.back_up()
    inputs = [*store.file_states(log), *(store.file_states(history) if history is not None else [])]
    files = hashlib.sha256("\n".join(inputs).encode()).hexdigest()
    store.start_run({"params": asdict(params), "files": files, "max_task_cells": max_task_cells})
    out: dict[str, DataFrame] = {}

    def stage(name, compute, partition_by=None):
        out[name] = store.stage(name, compute, partition_by)
        if stop_after == name:
            raise StopRequested(name)
        return out[name]

    def finished(name):
        return until == name

    valid = valid_requests(log)
    events = click_events(valid)
    cutoff = params.cutoff

    stage("rejected", lambda: malformed_requests(log))
    if finished("rejected"):
        return out
    hist = stage("histogram", lambda: with_earlier_clicks(click_histogram(events, cutoff), history))
    if finished("histogram"):
        return out
    pairs = stage("pairs", lambda: compute_pairs(hist, params))
    if finished("pairs"):
        return out
    members = stage("members", lambda: pair_members(events, pairs, cutoff))
    if finished("members"):
        return out
    targets = stage("targets", lambda: user_targets(members))
    stage("counters", lambda: pipeline_counters(pairs, members, targets))
    if finished("targets"):
        return out
    # The suspects' current-folder requests feed three stages (query counts,
    # dictionary, statistics); writing them once saves two scans of the log.
    suspects = stage(
        "suspects",
        lambda: with_request_flags(suspect_requests(valid, suspicious_users(members)), params.default_limit).drop(
            "result"
        ),
    )
    if finished("suspects"):
        return out
    user_queries = stage("user_queries", lambda: user_query_counts(suspects, cutoff))
    stage("dictionary", lambda: query_dictionary(suspects, cutoff))
    if finished("user_queries") or finished("dictionary"):
        return out
    stage("profiles", lambda: user_profiles(targets, user_queries))
    if finished("profiles"):
        return out
    cells = stage("cells", lambda: group_cells(members, user_queries))
    groups = stage("groups", lambda: classify_groups(group_focusness(cells), params.min_focusness))
    if finished("groups") or finished("cells"):
        return out
    stage("matrices", lambda: indexed_groups(cells, groups), partition_by=["kind"])
    if finished("matrices"):
        return out
    stage("user_stats", lambda: user_stats(suspects))
    if finished("user_stats"):
        return out
    candidates = groups.filter(
        (F.col("kind") == "remaining")
        & (F.col("n_users") >= params.min_dim)
        & (F.col("n_queries") >= params.min_dim)
    )
    cand_cells = join_on(cells, candidates.select(*GROUP), GROUP, "left_semi")
    loadings = stage("loadings", lambda: leading_loadings(cand_cells, max_task_cells))
    components = stage("components", lambda: component_summary(cand_cells, loadings))
    if finished("components") or finished("loadings"):
        return out
    correlated = correlated_groups(components, params.min_variance)
    bots = stage(
        "bots", lambda: select_bot_users(user_residuals(cand_cells, loadings), correlated)
    )
    stage("flagged", lambda: flagged_users(cells, groups, bots, components))
    return out
