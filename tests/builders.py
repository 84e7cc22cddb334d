"""Small hand-built inputs for the tests. All rows are made up for the tests."""

from __future__ import annotations

from surgewatch.sources.search_log import SEARCH_LOG_SCHEMA


def request(rid, time, query="promo", uid="a", result=(), created=900, ip="10.0.0.1", ua="A",
            rss=None, limit="10", js="0", source=None, cutoff=1000):
    if source is None:
        try:
            source = "current" if float(str(time).strip()) >= cutoff else "history"
        except (TypeError, ValueError):
            source = "current"
    user = None if uid is None and created is None else {"id": uid, "created": created}
    res = None if result is None else [{"url": u, "clicks": c} for u, c in result]
    return (rid, source, None if time is None else str(time), query, user, res, ip, ua, rss, limit, js)


def log_frame(spark, rows):
    return spark.createDataFrame(rows, SEARCH_LOG_SCHEMA)
