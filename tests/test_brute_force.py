"""Spark operators against a plain-Python restatement on a random log.

The log is made up for the test; it mixes every kind of odd row: bad and
padded times, missing fields, empty result lists, empty click lists, clicked
results without a URL and repeated rows.
"""

import math
import random
from collections import defaultdict

import pytest

from surgewatch.operators.clicks import click_events, click_histogram
from surgewatch.operators.shift import click_distributions, query_divergence, suspicious_pairs
from surgewatch.sources.search_log import valid_requests
from tests.builders import log_frame, request

CUTOFF = 1000.0
EPS = 0.001


def random_log(seed=11, n=400):
    rng = random.Random(seed)
    rows = []
    for rid in range(n):
        t = rng.choice([rng.uniform(900, 1100), rng.uniform(900, 1100), None, "n/a", " 1000 ", 999.999])
        query = rng.choice(["a", "b", "c", "A", " a", None] + ["d"] * 3)
        uid = rng.choice([f"u{i}" for i in range(12)] + [None])
        result = []
        for _ in range(rng.randint(0, 3)):
            url = rng.choice(["x", "y", "z", None])
            clicks = rng.choice([None, None, [], ["c"], ["c", "c"], ["c"] * 3])
            if url is None and clicks is not None and rng.random() < 0.7:
                url = "x"
            result.append((url, clicks))
        if rng.random() < 0.05:
            result = None
        rows.append(request(rid, t, query=query, uid=uid, result=result))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    return rows


def python_pairs(rows, min_kld, min_users):
    hist = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        _, _, t, query, user, result = r[:6]
        try:
            tv = float(str(t).strip())
        except (TypeError, ValueError):
            continue
        if not math.isfinite(tv) or query is None or user is None or user.get("id") is None or result is None:
            continue
        if any(x["clicks"] is not None and x["url"] is None for x in result):
            continue
        clicked = [x for x in result if x["clicks"] is not None]
        facts = [(x["url"], len(x["clicks"])) for x in clicked] if clicked else [(None, 1)]
        for url, w in facts:
            if w == 0:
                continue
            h = hist[(query, url)]
            if tv < CUTOFF:
                h[0] += w
            else:
                h[1] += w
                h[2].add(user["id"])
    by_query = defaultdict(list)
    for (q, url), (hh, cc, users) in hist.items():
        by_query[q].append((url, hh, cc, len(users)))
    kld, pairs = {}, set()
    for q, items in by_query.items():
        C = sum(c for _, _, c, _ in items)
        if C == 0:
            continue
        H = sum(h for _, h, _, _ in items)
        N = len(items)
        Z = sum(1 for _, h, _, _ in items if h == 0)
        scored = []
        total = 0.0
        for url, h, c, users in items:
            p = c / C
            qv = 1.0 / N if Z == N else (EPS if h == 0 else h / (H * (1 + Z * EPS)))
            if p > qv:
                total += p * math.log(p / qv)
            scored.append((url, h, c, users, p, qv))
        k = total + math.log(C / (1 + H))
        kld[q] = k
        for url, h, c, users, p, qv in scored:
            if k > min_kld and users > min_users and (p > qv or c > h):
                pairs.add((q, url))
    return hist, kld, pairs


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_pairs_match_python(spark, seed):
    rows = random_log(seed)
    log = log_frame(spark, rows)
    events = click_events(valid_requests(log))
    hist = click_histogram(events, CUTOFF)
    dist = click_distributions(hist, EPS)
    div = query_divergence(dist)
    exp_hist, exp_kld, exp_pairs = python_pairs(rows, 0.05, 1)

    got_hist = {(r.query, r.url): (r.hist_clicks, r.cur_clicks, r.n_users) for r in hist.collect()}
    assert got_hist == {k: (v[0], v[1], len(v[2])) for k, v in exp_hist.items()}
    got_kld = {r.query: r.kld for r in div.collect()}
    assert got_kld.keys() == exp_kld.keys()
    assert all(abs(got_kld[q] - exp_kld[q]) < 1e-9 for q in got_kld)
    got_pairs = {(r.query, r.url) for r in suspicious_pairs(dist, div, 0.05, 1).collect()}
    assert exp_pairs and got_pairs == exp_pairs


def test_user_stats_match_python(spark):
    from surgewatch.operators.profile import user_stats, with_request_flags

    rng = random.Random(5)
    rows = []
    for rid in range(300):
        t = rng.uniform(900, 1100)
        rows.append(
            request(
                rid,
                round(t, 3),
                query=rng.choice(["a", "b", "c"]),
                uid=rng.choice(["u1", "u2", "u3", "u4"]),
                created=rng.choice([800, 850, None]),
                ip=rng.choice(["1", "2", None]),
                ua=rng.choice(["A", "", None]),
                rss=rng.choice([None, None, "false", "1"]),
                limit=rng.choice(["10", "10", "10.0", "50", None]),
                js=rng.choice(["0", "3", None, "n/a"]),
                result=[("x", ["c"])],
                source="current",
            )
        )
    got = {r.uid: r for r in user_stats(with_request_flags(valid_requests(log_frame(spark, rows)))).collect()}
    per = defaultdict(list)
    for r in rows:
        per[r[4]["id"]].append(r)

    def rate(k, n):
        return math.floor((2000 * k + n) / (2 * n)) / 1000

    for uid, rs in per.items():
        g = got[uid]
        n = len(rs)
        assert g.reqs == n
        assert g.no_js_rate == rate(sum(1 for r in rs if r[10] == "0"), n)
        assert g.rss_rate == rate(sum(1 for r in rs if r[8] is not None), n)
        assert g.limit_rate == rate(sum(1 for r in rs if r[9] is not None and r[9] != "10"), n)
        assert g.queries == sorted({r[3] for r in rs})
        assert g.uas == sorted({r[7] or "" for r in rs})
        assert g.ips == sorted({r[6] for r in rs if r[6] is not None})
        latest = max(rs, key=lambda r: (float(r[2]), -1 if r[4]["created"] is None else r[4]["created"]))
        assert g.created == latest[4]["created"]
        if g.created is None:
            assert g.tspan is None
        else:
            assert g.tspan == pytest.approx(round(float(latest[2]) - g.created, 2), abs=0.006)
