"""Sketched jobs stay within their stated rank error of the exact answers."""

import os

import numpy as np
import pytest

from tasador import schema as S
from tasador.plans import analysis_jobs
from tasador.plans.listings import clean_dev


def _values(spark, folder, col):
    rows = clean_dev(spark, folder).select(col).collect()
    return np.sort(np.array([r[0] for r in rows if r[0] is not None], dtype=float))


def _within(vals, q, p, eps=0.001):
    lo = np.percentile(vals, max(p - eps, 0) * 100, method="linear")
    hi = np.percentile(vals, min(p + eps, 1) * 100, method="linear")
    return lo - 1e-9 <= q <= hi + 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_cap_bounds_rank_error(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r["column"]: r for r in analysis_jobs.approx_cap_bounds(spark, path).collect()}
    for col in S.COUNT_COLS:
        vals = _values(spark, path, col)
        assert _within(vals, got[col]["lower"], 0.01) and _within(vals, got[col]["upper"], 0.99)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_box_stats_rank_error(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    for r in analysis_jobs.approx_box_stats(spark, path).collect():
        vals = _values(spark, path, r["column"])
        assert r["n"] == len(vals)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _within(vals, r[name], p), (r["column"], name)
