"""The detection run at a lowered user threshold, so the sample tables yield
pairs, groups and flagged users."""

import numpy as np
import pytest

from surgewatch.params import DetectionParams
from surgewatch.plans.detection import STAGES, StopRequested, run_detection
from surgewatch.plans.store import StageStore
from surgewatch.sources.tables import read_table

P = DetectionParams(min_users=10)


def test_stopped_stage_leaves_nothing_behind(spark, sf001):
    import os
    import tempfile

    d = tempfile.mkdtemp(prefix="surgewatch-stop-")
    log = read_table(spark, sf001, "search_log")
    with pytest.raises(StopRequested):
        run_detection(spark, log, d, P, stop_after="members")
    store = StageStore(spark, d)
    assert store.completed(STAGES) == ["rejected", "histogram", "pairs", "members"]
    assert not os.listdir(os.path.join(d, "_incomplete"))


def test_restart_reads_finished_stages_back(spark, sf001):
    import os
    import tempfile

    d = tempfile.mkdtemp(prefix="surgewatch-reread-")
    log = read_table(spark, sf001, "search_log")
    with pytest.raises(StopRequested):
        run_detection(spark, log, d, P, stop_after="cells")
    stamps = {n: os.stat(os.path.join(d, n)).st_mtime_ns for n in ("histogram", "pairs", "members", "cells")}
    run_detection(spark, log, d, P)
    assert stamps == {n: os.stat(os.path.join(d, n)).st_mtime_ns for n in stamps}
    assert StageStore(spark, d).completed(STAGES) == list(STAGES)


def test_failed_stage_stops_the_run(spark, sf001, monkeypatch):
    import tempfile

    import surgewatch.plans.detection as det

    def broken(*_):
        raise RuntimeError("stage failed")

    monkeypatch.setattr(det, "group_cells", broken)
    d = tempfile.mkdtemp(prefix="surgewatch-fail-")
    with pytest.raises(RuntimeError, match="stage failed"):
        run_detection(spark, read_table(spark, sf001, "search_log"), d, P)
    done = StageStore(spark, d).completed(STAGES)
    assert "profiles" in done and "cells" not in done and "flagged" not in done
