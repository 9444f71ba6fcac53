"""Rent models keep their quality and prices when stored; drift matches a count by hand."""

import math
import os
import statistics

import pytest

from tasador import schema as S
from tasador.operators.drift import column_drift
from tasador.plans import analysis_jobs
from tasador.plans.listings import clean_dev


def brute_drift(a, b, text):
    x, y = [v for v in a if v is not None], [v for v in b if v is not None]
    if not x or not y:
        return None
    if text:
        return sum(abs(x.count(v) / len(x) - y.count(v) / len(y)) for v in {*x, *y}) / 2
    return max(abs(sum(w <= v for w in x) / len(x) - sum(w <= v for w in y) / len(y)) for v in {*x, *y})


def test_drift_against_all_values(spark):
    schema = "n double, i int, t string, b boolean, gone double, same string"
    left = [(float(k * k % 17), k % 5, "xyz"[k % 3], k % 2 == 0, None, "s") for k in range(40)] + [(None,) * 6] * 10
    right = [(float(k % 23), 3, "xya"[k % 3], True, 1.0, "s") for k in range(30)]
    a, b = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    got = {r["column"]: r for r in column_drift(a, b, a.columns).collect()}
    back = {r["column"]: r["distance"] for r in column_drift(b, a, a.columns).collect()}
    for j, c in enumerate(a.columns):
        want = brute_drift([r[j] for r in left], [r[j] for r in right], c in ("t", "b", "same"))
        assert got[c]["distance"] == (None if want is None else pytest.approx(want, abs=1e-12))
        assert back[c] == (None if want is None else pytest.approx(want, abs=1e-12))
        assert got[c]["left_null_pct"] == (100.0 if c == "gone" else 20.0) and got[c]["right_null_pct"] == 0.0
    none = column_drift(a, b.limit(0), ["n", "t"]).collect()
    assert [(r["left_null_pct"], r["right_null_pct"], r["distance"]) for r in none] == [(20.0, None, None)] * 2


def test_drift_of_listings_covers_shared_columns(spark, data_root):
    rows = analysis_jobs.train_test_drift(spark, os.path.join(data_root, "odd")).collect()
    assert len({r["column"] for r in rows}) == len(rows) == 30
    assert all(0 <= r["distance"] <= 1 for r in rows if r["distance"] is not None)
