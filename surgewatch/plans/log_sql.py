"""SQL building blocks that state what the log jobs return, for DuckDB over
the same tables registered as views under their names.

They restate the rules in set-based SQL, independently of the DataFrame code,
and the tests compare the two.
"""

from __future__ import annotations

from surgewatch.params import DetectionParams

NUMBER_REGEX = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def valid_cte() -> str:
    """`valid`: valid rows with typed time; `events`: weighted click facts."""
    return f"""
valid AS (
  SELECT request_id, source, TRY_CAST(trim(time) AS DOUBLE) AS t, query,
         "user".id AS uid, "user".created AS created, result, ip, ua, rss,
         "limit" AS lim, js_events
  FROM search_log
  WHERE regexp_full_match(trim(time), '{NUMBER_REGEX}')
    AND isfinite(TRY_CAST(trim(time) AS DOUBLE))
    AND query IS NOT NULL AND "user".id IS NOT NULL AND result IS NOT NULL
    AND len(list_filter(result, lambda r: r.clicks IS NOT NULL AND r.url IS NULL)) = 0
),
events AS (
  SELECT request_id, query, uid, t, r.url AS url, CAST(len(r.clicks) AS BIGINT) AS w
  FROM (SELECT request_id, query, uid, t, unnest(result) AS r FROM valid)
  WHERE r.clicks IS NOT NULL AND len(r.clicks) > 0
  UNION ALL
  SELECT request_id, query, uid, t, NULL AS url, CAST(1 AS BIGINT) AS w FROM valid
  WHERE len(list_filter(result, lambda r: r.clicks IS NOT NULL)) = 0
)"""


def shift_cte(p: DetectionParams) -> str:
    """`hist`, `dist`, `div` and `scored` on top of `events`."""
    c, e = p.cutoff, p.epsilon
    return f"""
hist AS (
  SELECT query, url,
         CAST(sum(CASE WHEN t < {c} THEN w ELSE 0 END) AS BIGINT) AS hist_clicks,
         CAST(sum(CASE WHEN t >= {c} THEN w ELSE 0 END) AS BIGINT) AS cur_clicks,
         count(DISTINCT CASE WHEN t >= {c} THEN uid END) AS n_users
  FROM events GROUP BY query, url
),
tot AS (
  SELECT query, sum(cur_clicks) AS C, sum(hist_clicks) AS H, count(*) AS N,
         count(*) FILTER (WHERE hist_clicks = 0) AS Z
  FROM hist GROUP BY query HAVING sum(cur_clicks) > 0
),
dist AS (
  SELECT h.*, C, H, N, Z, CAST(cur_clicks AS DOUBLE) / C AS p,
         CASE WHEN Z = N THEN 1.0 / N WHEN hist_clicks = 0 THEN {e}
              ELSE CAST(hist_clicks AS DOUBLE) / (H * (1 + Z * {e})) END AS q
  FROM hist h JOIN tot USING (query)
),
div AS (
  SELECT query, sum(CASE WHEN p > q THEN p * ln(p / q) ELSE 0 END) + ln(CAST(C AS DOUBLE) / (1 + H)) AS kld,
         CAST(C AS BIGINT) AS cur_total, CAST(H AS BIGINT) AS hist_total, CAST(N AS BIGINT) AS n_urls
  FROM dist GROUP BY query, C, H, N
),
scored AS (
  SELECT d.query, d.url, v.kld, d.n_users, d.p - d.q AS rel_change,
         d.cur_clicks - d.hist_clicks AS abs_change, d.cur_clicks, d.hist_clicks, d.p, d.q
  FROM dist d JOIN div v USING (query)
)"""


def pairs_cte(p: DetectionParams) -> str:
    """`pairs` and `members` on top of `scored` and `events`."""
    return f"""
pairs AS (
  SELECT query, url, kld, n_users, rel_change, abs_change, cur_clicks FROM scored
  WHERE kld > {p.min_kld} AND n_users > {p.min_users} AND (p > q OR cur_clicks > hist_clicks)
),
members AS (
  SELECT DISTINCT e.query, e.url, e.uid FROM events e
  JOIN pairs s ON e.query = s.query AND e.url IS NOT DISTINCT FROM s.url
  WHERE e.t >= {p.cutoff}
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)
