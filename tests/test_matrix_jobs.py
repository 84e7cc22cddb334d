"""Packed-matrix jobs against SQL, dense SVD, union-find and exact overlap."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from surgewatch.operators.spectral import leading_loadings
from surgewatch.functions.columns import join_on
from surgewatch.plans import matrix_jobs as M
from tests.sql_check import assert_same, duck

JOBS = [
    (M.validate_group_matrices, M.VALIDATE_GROUP_MATRICES_SQL),
    (M.unpack_matrices, M.UNPACK_MATRICES_SQL),
    (M.pack_matrices, M.PACK_MATRICES_SQL),
    (M.group_focusness, M.GROUP_FOCUSNESS_SQL),
    (M.classify_groups, M.CLASSIFY_GROUPS_SQL),
    (M.dedupe_query_dictionary, M.DEDUPE_QUERY_DICTIONARY_SQL),
    (M.decode_queries, M.DECODE_QUERIES_SQL),
    (M.member_stats, M.MEMBER_STATS_SQL),
    (M.top_shared, M.TOP_SHARED_SQL),
    (M.feature_averages, M.FEATURE_AVERAGES_SQL),
    (M.focused_group_report, M.FOCUSED_GROUP_REPORT_SQL),
    (M.group_account_age, M.GROUP_ACCOUNT_AGE_SQL),
    (M.shared_ip_hubs, M.SHARED_IP_HUBS_SQL),
    (M.group_overlap, M.GROUP_OVERLAP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matrix_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), duck(tables, sql))


@pytest.fixture(scope="module")
def stage(spark, sf001):
    cells = M.unpack_matrices(spark, sf001).persist()
    return cells, M.spectral_stage(cells)


def _dense(g):
    qs = sorted(g.row_query.unique())
    us = sorted(g.uid.unique())
    b = np.zeros((len(qs), len(us)))
    b[[qs.index(q) for q in g.row_query], [us.index(u) for u in g.uid]] = 1
    return qs, us, b


def test_spectral_matches_dense_svd(spark, stage):
    cells, s = stage
    kinds = {(r.query, r.url): r.kind for r in s["groups"].collect()}
    comps = {(r.query, r.url): r for r in s["components"].collect()}
    loads = {(r.query, r.url, r.row_query): r.u for r in s["loadings"].collect()}
    res = {(r.query, r.url, r.uid): r.residual for r in s["residuals"].collect()}
    bots = {}
    for r in s["bots"].collect():
        bots.setdefault((r.query, r.url), set()).add(r.uid)
    checked = 0
    for key, g in cells.toPandas().groupby(["query", "url"]):
        if kinds[key] != "candidate":
            assert key not in comps
            continue
        qs, us, b = _dense(g)
        uu, ss, _ = np.linalg.svd(b)
        u = np.abs(uu[:, 0])
        c = comps[key]
        assert c.sigma == pytest.approx(ss[0], abs=1e-9)
        assert c.variance == pytest.approx(ss[0] ** 2 / b.sum(), abs=1e-9)
        r = b.sum(axis=0) - (u @ b) ** 2
        assert sum(res[(key[0], key[1], x)] for x in us) == pytest.approx(b.sum() - ss[0] ** 2, abs=1e-8)
        if c.variance > 0.6:
            assert [loads[(key[0], key[1], q)] for q in qs] == pytest.approx(list(u), abs=1e-9)
            k = int(np.floor(len(us) * np.sqrt(c.variance) + 1e-9))
            chosen = sorted(range(len(us)), key=lambda j: (round(r[j], 9), us[j]))[:k]
            assert bots[key] == {us[j] for j in chosen}
            checked += 1
    assert checked > 0


def test_distributed_path_agrees(spark, stage):
    cells, s = stage
    cand = s["groups"].filter(F.col("kind") == "candidate").select("query", "url").limit(6)
    sub = join_on(s["cand_cells"], cand, ["query", "url"], "left_semi")
    dist = {(r.query, r.url, r.row_query): (r.u, r.sigma) for r in leading_loadings(sub, max_task_cells=0).collect()}
    local = {(r.query, r.url, r.row_query): (r.u, r.sigma) for r in s["loadings"].collect()}
    assert dist
    for k, (u, sig) in dist.items():
        assert u == pytest.approx(local[k][0], abs=1e-9) and sig == pytest.approx(local[k][1], abs=1e-9)


def _bots(s):
    found = defaultdict(set)
    for r in s["bots"].collect():
        found[r.query, r.url].add(r.uid)
    return found


def test_spectral_scan_records(spark, sf001, stage):
    cells, s = stage
    bots, by_bots, by_all = _bots(s), defaultdict(Counter), defaultdict(Counter)
    for c in cells.collect():
        by_bots[c.query, c.url][c.row_query] += c.submits * (c.uid in bots[c.query, c.url])
        by_all[c.query, c.url][c.row_query] += c.submits
    scan = {(r.query, r.url): r for r in M.spectral_group_scan(spark, sf001).collect()}
    assert len(scan) == s["correlated"].count() > 0
    for group, r in scan.items():
        assert r.bot_uids == sorted(bots[group]) and len(r.bot_uids) == r.k
        top = sorted(by_bots[group], key=lambda q: (-by_bots[group][q], q))[:100]
        assert r.top_queries == top
        assert r.group_submits == [by_all[group][q] for q in top]
        assert r.focusness <= 0.9 and r.variance > 0.6


def test_export_vectors_are_unit(spark, sf001):
    vec = M.export_leading_vectors(spark, sf001).groupBy("query", "url").agg(F.sum(F.col("u") * F.col("u")).alias("n"))
    norms = [r.n for r in vec.collect()]
    assert norms and all(abs(n - 1) < 1e-9 for n in norms)


def test_correlated_report(spark, sf001, stage):
    _, s = stage
    bots = _bots(s)
    stats = {r["uid"]: r for r in duck(sf001, "SELECT * FROM user_summaries")}
    rep = M.correlated_group_report(spark, sf001).collect()
    assert len(rep) == s["correlated"].count()
    for r in rep:
        members = bots[r.query, r.url]
        known = [stats[u] for u in members if u in stats]
        assert r.n_bots == len(members) and len(r.top_query_texts) >= 1
        for attr, pct in (("ip", r.top_ip_pct), ("ua", r.top_ua_pct)):
            holders = Counter(v for k in known for v in set(k[attr] or []))
            assert pct == pytest.approx(100 * max(holders.values(), default=0) / len(members))
        for trait, average in (("js", r.js_avg), ("rss", r.rss_avg), ("limit", r.limit_avg)):
            values = [k[trait] for k in known if k[trait] is not None]
            assert average == (pytest.approx(100 * sum(values) / len(values)) if values else None)


def _members(spark, tables):
    rows = duck(tables, "WITH " + M.MATRIX_CTE + "\nSELECT query, url, uid FROM mem")
    out = {}
    for r in rows:
        out.setdefault((r["query"], r["url"]), set()).add(r["uid"])
    return out


def test_campaigns_match_union_find(spark, sf001):
    groups = _members(spark, sf001)
    valid = [(r["query"], r["url"]) for r in duck(sf001, "WITH " + M.MATRIX_CTE + "\nSELECT query, url FROM ok")]
    parent = {g: g for g in valid}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_user = {}
    for g, us in groups.items():
        for u in us:
            by_user.setdefault(u, []).append(g)
    for gs in by_user.values():
        for g in gs[1:]:
            a, b = find(gs[0]), find(g)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for g in valid:
        comps.setdefault(find(g), []).append(g)
    got = {(r.query, r.url): r for r in M.campaign_components(spark, sf001).collect()}
    assert len(got) == len(valid)
    for root, gs in comps.items():
        members = set().union(*[groups.get(g, set()) for g in gs])
        for g in gs:
            r = got[g]
            assert (r.comp_query, r.comp_url) == min(gs)
            assert r.n_groups == len(gs) and r.n_members == len(members)


def test_similar_groups_against_exact(spark, sf001):
    groups = _members(spark, sf001)
    keys = sorted(groups)
    exact = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            inter = len(groups[a] & groups[b])
            if inter:
                exact[(a, b)] = inter / len(groups[a] | groups[b])
    got = {((r.query_a, r.url_a), (r.query_b, r.url_b)): r.jaccard_est for r in M.similar_groups_sketch(spark, sf001).collect()}
    high = [p for p, j in exact.items() if j >= 0.8]
    assert high and sum(p in got for p in high) >= 0.9 * len(high)
    for p, est in got.items():
        assert exact.get(p, 0.0) >= 0.5 and abs(est - exact[p]) <= 0.1


def test_group_reports_written(spark, sf001):
    blocks = M.write_group_reports(spark, sf001).collect()
    assert blocks and all(b.block.endswith("-" * 40) for b in blocks)
    assert {b.kind for b in blocks} == {"focused", "correlated"}


def test_hot_tie_ranking_matches_window(spark, stage):
    from pyspark.sql import Window

    from surgewatch.operators.spectral import select_bot_users

    cells, s = stage
    w = Window.partitionBy("query", "url").orderBy(F.round("residual", 9), "uid")
    ref = (
        join_on(s["residuals"], s["correlated"].select("query", "url", "k"), ["query", "url"])
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= F.col("k"))
        .select("query", "url", "uid", "rank", "residual")
    )
    hot = select_bot_users(s["residuals"], s["correlated"], hot_tie=1)
    assert set(map(tuple, hot.collect())) == set(map(tuple, ref.collect())) == set(map(tuple, s["bots"].collect()))


def test_index_cells_hot_path_matches(spark, stage):
    from surgewatch.operators.groups import index_cells

    cells, _ = stage
    a = set(map(tuple, index_cells(cells).collect()))
    b = set(map(tuple, index_cells(cells, hot_group=1).collect()))
    assert a == b and len(a) == cells.count()


def test_campaign_chain(spark):
    from surgewatch.operators.campaigns import campaign_components

    # A made-up chain of 40 groups, each sharing one member with the next.
    members = spark.createDataFrame(
        [(i, 0, f"u{i}") for i in range(40)] + [(i + 1, 0, f"u{i}") for i in range(39)], "query long, url long, uid string"
    )
    groups = members.select("query", "url").distinct()
    rows = campaign_components(groups, members).collect()
    assert len(rows) == 40
    assert {(r.comp_query, r.n_groups, r.n_members) for r in rows} == {(0, 40, 40)}
