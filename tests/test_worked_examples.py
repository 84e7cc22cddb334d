"""Worked examples with values computed by hand from the definitions."""

import math

import pytest
from pyspark.sql import functions as F

from surgewatch.operators.clicks import click_facts
from surgewatch.operators.groups import group_focusness, user_query_counts
from surgewatch.operators.profile import user_stats, with_request_flags
from surgewatch.operators.shift import click_distributions, query_divergence
from surgewatch.plans.matrix_jobs import spectral_stage
from surgewatch.params import DetectionParams
from surgewatch.sources.search_log import malformed_requests, valid_requests
from tests.builders import log_frame, request

C = ["c"]


def test_click_facts_cases(spark):
    rows = [
        request(1, 1000.0, result=[("x", C + C), ("y", None)]),
        request(2, 1000.0, result=[("x", C), ("y", C)]),
        request(3, 1000.0, result=[("x", None)]),
        request(4, 1000.0, result=[]),
        request(5, 1000.0, result=[("x", [])]),
        request(6, 999.999, result=[("x", C)]),
        request(7, 1000, result=None),
        request(8, "n/a", result=[("x", C)]),
        request(9, 1000.0, result=[(None, C)]),
        request(1, 1000.0, result=[("x", C + C), ("y", None)]),  # a repeated row of request 1
    ]
    log = log_frame(spark, rows)
    facts = {(r.request_id, r.url): (r.weight, r.is_current) for r in click_facts(valid_requests(log), 1000).collect()}
    assert facts == {
        (1, "x"): (4, True),
        (2, "x"): (1, True),
        (2, "y"): (1, True),
        (3, None): (1, True),
        (4, None): (1, True),
        (6, "x"): (1, False),
    }
    rejects = {r.request_id: (r.reason, r.copies) for r in malformed_requests(log).collect()}
    assert rejects == {7: ("result", 1), 8: ("time", 1), 9: ("url", 1)}
    # a request whose only result has an empty click list still counts as a submit
    valid = valid_requests(log).filter(F.col("request_id") == 5)
    assert user_query_counts(valid, 1000).collect()[0].submits == 1


def _hist(spark, pairs):
    rows = [("q", f"u{i}", h, c, 1) for i, (h, c) in enumerate(pairs)]
    return spark.createDataFrame(rows, "query string, url string, hist_clicks long, cur_clicks long, n_users long")


@pytest.mark.parametrize(
    "hist,cur,q,kld",
    [
        ([8, 2, 0], [2, 0, 8], [0.799201, 0.199800, 0.001], 5.252379),
        ([0, 0], [3, 1], [0.5, 0.5], 1.690393),
        ([5, 5], [5, 5], [0.5, 0.5], -0.095310),
        ([5, 5], [50, 50], [0.5, 0.5], 2.207275),
        ([90, 10], [1, 9], [0.9, 0.1], -0.335033),
        ([0], [1], [1.0], 0.0),
    ],
)
def test_divergence_cases(spark, hist, cur, q, kld):
    dist = click_distributions(_hist(spark, list(zip(hist, cur))), 0.001)
    got_q = [r.q for r in dist.orderBy("url").collect()]
    assert got_q == pytest.approx(q, abs=1e-6)
    (row,) = query_divergence(dist).collect()
    assert row.kld == pytest.approx(kld, abs=1e-6)


def test_history_only_query_is_not_scored(spark):
    dist = click_distributions(_hist(spark, [(4, 0)]), 0.001)
    assert dist.count() == 0


def _cells(spark, entries, group=("promo", "x")):
    rows = [(group[0], group[1], u, q, s) for u, q, s in entries]
    return spark.createDataFrame(rows, "query string, url string, uid string, row_query string, submits long")


def test_focusness_cases(spark):
    f1 = group_focusness(_cells(spark, [("a", "promo", 10), ("b", "promo", 9), ("c", "promo", 1), ("c", "news", 1)]))
    assert f1.collect()[0].focusness == pytest.approx(19 / 21)
    f2 = group_focusness(_cells(spark, [("a", "promo", 9), ("b", "promo", 9), ("c", "promo", 1), ("c", "news", 1)]))
    assert f2.collect()[0].focusness == pytest.approx(0.9)
    f3 = group_focusness(_cells(spark, [("a", "p", 1), ("a", "n", 2), ("b", "p", 3), ("b", "m", 1)]))
    assert f3.collect()[0].focusness == 0.0


F4 = {
    "q1": {"a": 5, "b": 4, "c": 6, "d": 5, "e": 1},
    "q2": {"a": 2, "b": 3, "c": 2, "d": 1},
    "q3": {"a": 1, "b": 1, "c": 2},
    "q4": {"e": 7},
}


def test_leading_component_example(spark):
    cells = _cells(spark, [(u, q, s) for q, row in F4.items() for u, s in row.items()])
    s = spectral_stage(cells, DetectionParams(min_focusness=0.9))
    (comp,) = s["components"].collect()
    assert comp.sigma == pytest.approx(3.296643, abs=1e-6)
    assert comp.energy == pytest.approx(0.914324, abs=1e-6)
    assert comp.variance == pytest.approx(0.835989, abs=1e-6)
    (corr,) = s["correlated"].collect()
    assert corr.k == 4
    u = {r.row_query: r.u for r in s["loadings"].collect()}
    assert [u[q] for q in ("q1", "q2", "q3", "q4")] == pytest.approx([0.653445, 0.587225, 0.473066, 0.066220], abs=1e-6)
    res = {r.uid: r.residual for r in s["residuals"].collect()}
    assert [res[x] for x in "abcde"] == pytest.approx([0.063109] * 3 + [0.460737, 1.482083], abs=1e-6)
    assert sorted(r.uid for r in s["bots"].collect()) == ["a", "b", "c", "d"]
    top = {r.row_query: (r.bot_submits, r.group_submits, r.rank) for r in s["top_queries"].collect()}
    assert top == {"q1": (20, 21, 1), "q2": (8, 8, 2), "q3": (4, 4, 3), "q4": (0, 7, 4)}


def test_full_matrix_and_half_explained(spark):
    full = _cells(spark, [(u, q, 1) for q in ("q1", "q2", "q3") for u in "abcd"])
    s = spectral_stage(full, DetectionParams())
    (c,) = s["correlated"].collect()
    assert c.variance == pytest.approx(1.0) and c.k == 4
    assert all(abs(r.residual) < 1e-9 for r in s["residuals"].collect())
    rows = []
    for i, u in enumerate("abcd"):
        rows += [(u, "shared", 1), (u, f"p{2 * i}", 1), (u, f"p{2 * i + 1}", 1)]
    s = spectral_stage(_cells(spark, rows), DetectionParams())
    (c,) = s["components"].collect()
    assert c.variance == pytest.approx(0.5)
    assert s["correlated"].count() == 0


def test_user_statistics_example(spark):
    rows = [
        request(1, 990.0, query="y", uid="a", ip="1", ua="A", limit="10", js="0"),
        request(2, 1000.0, query="x", uid="a", ip="1", ua=None, limit="10", js="0"),
        request(3, 1010.5, query="x", uid="a", ip="2", ua="A", rss="false", limit="50", js="3"),
    ]
    log = log_frame(spark, [r[:1] + ("current",) + r[2:] for r in rows])
    (st,) = user_stats(with_request_flags(valid_requests(log))).collect()
    assert (st.reqs, st.no_js_rate, st.rss_rate, st.limit_rate) == (3, 0.667, 0.333, 0.333)
    assert st.queries == ["x", "y"] and st.ips == ["1", "2"] and st.uas == ["", "A"]
    assert st.created == 900 and st.tspan == pytest.approx(110.5)
    counts = {(r.query, r.submits) for r in user_query_counts(valid_requests(log), 1000).collect()}
    assert counts == {("x", 2)}


def test_rate_rounding_is_half_up(spark):
    from surgewatch.functions.columns import half_up_rate

    df = spark.createDataFrame([(201, 400), (1, 3), (2, 3), (1, 8)], "c long, n long")
    got = [r.r for r in df.select(half_up_rate(F.col("c"), F.col("n")).alias("r")).collect()]
    assert got == [0.503, 0.333, 0.667, 0.125]
    assert not any(math.isnan(x) for x in got)
