"""Distributed exact quantiles against a brute-force NumPy computation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.operators import quantiles as Q
from tasador.operators.explore import flag_box_stats


def brute(values, p):
    return float(np.percentile(np.asarray(values, dtype=float), p * 100, method="linear"))


@pytest.mark.parametrize("parts", [1, 7])
def test_exact_quantiles_with_a_hot_value_and_groups(spark, parts):
    rng = np.random.default_rng(11)
    rows = []
    for g, n in (("a", 3000), ("b", 7), ("c", 1)):
        vals = rng.normal(100, 30, n).round(2)
        if g == "a":
            vals[: n // 3] = 42.0
        rows += [(g, float(v)) for v in vals]
    rows += [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["g"]: r for r in Q.exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("a", "b", "c"):
        vals = [v for gg, v in rows if gg == g and v is not None and v == v]
        assert got[g]["n"] == len(vals)
        for j, p in enumerate(probs):
            assert got[g][f"q{j}"] == pytest.approx(brute(vals, p), rel=1e-12)


def test_approximate_quantiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(5)
    vals = rng.lognormal(11, 0.7, 20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = Q.approx_quantiles(df, [], "v", [0.25, 0.5, 0.75]).first()
    s = np.sort(vals)
    for j, p in enumerate((0.25, 0.5, 0.75)):
        lo, hi = brute(s, p - 0.001), brute(s, p + 0.001)
        assert lo <= r[f"q{j}"] <= hi


def test_box_stats_per_flag_state_and_few_values_are_shuffled(spark):
    rng = np.random.default_rng(3)
    rents = rng.lognormal(11, 0.7, 4000)
    rows = [(bool(i % 2) if i % 5 else None, float(v)) for i, v in enumerate(rents)]
    df = spark.createDataFrame(rows, "a boolean, rent double")
    got = {r["state"]: r for r in flag_box_stats(df, ["a"], "rent").collect()}
    for state, flag in (("true", True), ("false", False), ("unknown", None)):
        v = np.sort(np.log1p([x for f, x in rows if f is flag]))
        q1, q3 = brute(v, 0.25), brute(v, 0.75)
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = v[(v >= low) & (v <= high)]
        assert tuple(got[state])[2:] == pytest.approx(
            (len(v), q1, brute(v, 0.5), q3, inside.min(), inside.max(), len(v) - len(inside)), rel=1e-12)


def test_only_values_near_a_wanted_rank_are_counted_one_by_one(spark, monkeypatch):
    seen, ranked = [], Q._ranked
    monkeypatch.setattr(Q, "_ranked", lambda values: seen.append(values.rows.count()) or ranked(values))
    values = spark.range(1, 20_001).select(F.col("id").cast("double").alias("v"))
    assert Q.exact_quantiles(values, [], "v", [0.5]).first()["q0"] == 10_000.5
    assert seen[0] < 20


def test_narrow_ranges_are_counted_only_around_a_wanted_rank(spark, monkeypatch):
    found, look_up = [], Q.look_up

    def noted(*args, **kw):
        found.append(look_up(*args, **kw))
        return found[-1]

    monkeypatch.setattr(Q, "look_up", noted)
    values = spark.range(1, 20_001).select(F.exp(F.col("id") / 2000).alias("v"))
    assert Q.exact_quantiles(values, [], "v", [0.5]).first()["q0"] == pytest.approx((math.exp(5.0) + math.exp(5.0005)) / 2, rel=1e-12)
    in_wide, in_narrow = (rows.count() for rows in found)
    assert in_narrow <= in_wide < 200
