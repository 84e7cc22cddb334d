"""Reports, evidence, timelines and clean histories against plain Python."""

from collections import defaultdict

import pytest
from surgewatch.operators.neighbours import accounts_like_flagged
from surgewatch.params import DetectionParams
from surgewatch.plans.detection import run_detection
from surgewatch.sources.search_log import valid_requests

CUTOFF = DetectionParams().cutoff


@pytest.fixture(scope="module")
def run(spark, data_root, tmp_path_factory):
    """One detection run over the smallest market log; the jobs resume it."""
    tables, out_dir = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("runs") / "market")
    log = spark.read.parquet(f"{tables}/market_log.parquet")
    flagged = run_detection(spark, log, out_dir)["flagged"].collect()
    assert {r.kind for r in flagged} == {"focused", "correlated"}
    return tables, out_dir, flagged, valid_requests(log).collect()


def half_up(part: int, whole: int) -> float:
    return (2000 * part + whole) // (2 * whole) / 1000


def of_groups(flagged) -> dict:
    groups = defaultdict(set)
    for r in flagged:
        groups[r.query, r.url].add(r.uid)
    return groups


def test_overwritten_log_starts_a_new_run(spark, data_root, tmp_path):
    log = spark.read.parquet(f"{data_root}/sf0.001/search_log.parquet")
    path = str(tmp_path / "log")
    log.coalesce(1).write.parquet(path)
    (file,) = (f for f in (tmp_path / "log").iterdir() if f.suffix == ".parquet")
    count = lambda: run_detection(spark, spark.read.parquet(path), str(tmp_path / "run"), until="histogram")["histogram"].count()
    before = count()
    other = tmp_path / "other"
    log.limit(50).coalesce(1).write.parquet(str(other))
    (new,) = (f for f in other.iterdir() if f.suffix == ".parquet")
    (tmp_path / "log" / f".{file.name}.crc").unlink()  # the checksum of the content that is replaced
    file.write_bytes(new.read_bytes())
    assert count() < before


def alike_by_comparing_all(sets: dict, bots: set, percent: int = 80) -> dict:
    sets = {uid: queries for uid, queries in sets.items() if len(queries) >= 3}
    expected = {}
    for uid, own in sets.items():
        near = [(-len(own & sets[b]) / len(own | sets[b]), b) for b in bots & sets.keys() if 100 * len(own & sets[b]) >= percent * len(own | sets[b])]
        if near and uid not in bots:
            expected[uid] = (len(own), len(near), -min(near)[0], min(near)[1])
    return expected


def test_accounts_at_the_least_similarity(spark):
    sets = {"bot": "abcd", "twin": "abcd", "four of five": "abcde", "three of five": "abcef", "two": "ab", "part": "abc", "far": "xyz", "long": "abcdefghij", "bot2": "abcdefgh"}
    rows = [(uid, q) for uid, queries in sets.items() for q in queries * 2]
    bots = ["bot", "bot2", "bot2", "without requests"]
    out = accounts_like_flagged(spark.createDataFrame(rows, "uid string, query string"), spark.createDataFrame([(b,) for b in bots], "uid string"))
    found = {r.uid: tuple(r)[1:] for r in out.collect()}
    assert found == alike_by_comparing_all({u: set(q) for u, q in sets.items()}, set(bots))
    assert found.keys() == {"twin", "four of five", "long"}
