"""Edge cases of the cleaning, feature and exploration rules, on small built rows."""

import math

import pytest
from pyspark.sql import functions as F

from tasador.operators import cleaning as C
from tasador.operators import explore as E
from tasador.operators import features as FE
from tasador.operators import profiling as P
from tasador.operators import quantiles as Q


def col_values(df, name):
    return [r[0] for r in df.select(name).collect()]


def test_flag_spellings(spark):
    vals = [" Sí ", "\tsi", "YES", "1.0", "1", "SÍ", "sí ", "No", "0", "0.0", " no",
            "true", "2", "1.00", "", None, "sí", "N/D"]
    want = [True] * 7 + [False] * 4 + [None] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, f string")
    out = C.normalize_flags(df, ["f"]).orderBy("i")
    assert col_values(out, "f") == want


def test_flag_from_doubles_and_booleans(spark):
    df = spark.createDataFrame([(1.0, True), (0.0, False), (float("nan"), None), (None, True)],
                               "d double, b boolean")
    out = C.normalize_flags(df, ["d", "b"]).collect()
    assert [r["d"] for r in out] == [True, False, None, None]
    assert [r["b"] for r in out] == [True, False, None, True]


def test_merge_is_three_valued_or(spark):
    df = spark.createDataFrame([(0, True, None), (1, False, None), (2, False, False), (3, None, None)],
                               "i int, a boolean, b boolean")
    out = C.merge_flags(df, "a", "b", "SUM").orderBy("i")
    assert out.columns == ["i", "SUM"]
    assert col_values(out, "SUM") == [True, None, False, None]


def test_any_flag_counts_null_as_false(spark):
    df = spark.createDataFrame([(0, True, None), (1, False, None), (2, False, False), (3, None, None)],
                               "i int, a boolean, b boolean")
    out = C.any_flag(df, ["a", "b", "absent"], "Lux").orderBy("i")
    assert col_values(out, "Lux") == [True, False, False, False]
    assert C.any_flag(df, ["absent"], "Lux").columns == df.columns


def test_age_text(spark):
    vals = ["A Estrenar", "A ESTRENAR", "15 años", "-5", "2.5", "10 a 20", " a estrenar", "sin dato",
            "Más de 50 años", None]
    want = [0.0, 0.0, 15.0, 5.0, 2.0, 10.0, None, None, 50.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, a string")
    assert col_values(C.parse_age(df, "a").orderBy("i"), "a") == want


def test_listing_month(spark):
    vals = ["2021-02-01", "2020-12-31 12:00:00", "junk", "2021-13-01", "2021-03", "2021-02-30", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, m string")
    out = C.date_features(df, "m", "2021-01-01").orderBy("i").collect()
    months = [r["meses_desde_comienzo"] for r in out]
    assert months[0] == pytest.approx(31 / 30.44)
    assert months[1] == pytest.approx(-1 / 30.44)
    assert months[4] == pytest.approx(59 / 30.44)
    assert [r["mes_listing"] for r in out] == [2, 12, None, None, 3, None, None]
    assert months[2] is None and months[3] is None and months[5] is None
    assert "m" not in out[0].asDict()


def test_negatives_zeros_and_parts(spark):
    df = spark.createDataFrame([(-1.0, 0.0, 2.0, 3.0), (0.0, 5.0, 2.0, 2.0), (2.0, 3.0, None, 3.0),
                                (float("nan"), 0.0, 0.0, 2.0)],
                               "g double, area double, rooms double, beds double")
    neg = C.null_negatives(df, ["g"]).collect()
    assert [r["g"] for r in neg] == [None, 0.0, 2.0, None]
    zero = C.null_zero(df, ["area"]).collect()
    assert [r["area"] for r in zero] == [None, 5.0, 3.0, None]
    over = C.null_part_over_total(df, "rooms", "beds").collect()
    assert [r["beds"] for r in over] == [None, 2.0, 3.0, None]


def test_zero_rooms_are_nulled_before_the_part_check(spark):
    cfg = C.CleaningConfig(zero_room_cols=("rooms",), room_inconsistency_cols=("rooms", "beds"))
    df = spark.createDataFrame([(0.0, 2.0)], "rooms double, beds double")
    r = C.clean(df, cfg).first()
    assert r["rooms"] is None and r["beds"] == 2.0


def test_negative_rule_keeps_text(spark):
    df = spark.createDataFrame([("-3",), ("abc",), ("4",)], "x string")
    assert col_values(C.null_negatives(df, ["x"]), "x") == [None, "abc", "4"]


def test_duplicates_with_nulls_and_nan(spark):
    rows = [(1, None, float("nan"))] * 3 + [(2, "a", 1.0)]
    df = spark.createDataFrame(rows, "a int, b string, c double")
    r = C.duplicate_count(df).first()
    assert (r["n_rows"], r["n_distinct"], r["n_duplicates"]) == (4, 2, 2)
    assert C.drop_duplicates(df).count() == 2


def test_log_cap_and_scale(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (-2.0,), (None,)], "x double")
    assert col_values(FE.log_transform(df, ["x"]), "x") == [0.0, None, None, None]
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    cap = FE.fit_capping(df, ["x"], (0.01, 0.99))
    assert cap["x"]["lower"] == pytest.approx(1.03) and cap["x"]["upper"] == pytest.approx(9.79)
    capped = col_values(FE.apply_capping(df, cap), "x")
    assert capped[0] == pytest.approx(1.03) and capped[3] == pytest.approx(9.79) and capped[4] is None
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    sc = FE.fit_scaling(df, ["x", "k"])
    out = FE.apply_scaling(df, sc).collect()
    assert [r["x"] for r in out] == pytest.approx([-1.0, 0.0, 1.0])
    assert [r["k"] for r in out] == [None, None, None]
    one = FE.fit_scaling(spark.createDataFrame([(1.0,)], "x double"), ["x"])
    assert one["x"]["std"] is None


def test_fit_then_apply_equals_fit_on_training_data(spark):
    df = spark.createDataFrame([(float(i % 17), float(i) * 1.5) for i in range(200)], "a double, b double")
    cfg = FE.PreprocessingConfig(log_transform_cols=("b",), cap_outliers_cols=("a", "b"),
                                 standardize_cols=("a",))
    model = FE.fit(df, cfg)
    again = FE.PreprocessModel.from_json(model.to_json())
    out = FE.transform(df, again, cfg)
    caps = out.agg(F.min("b"), F.max("b")).first()
    assert caps[0] >= model.capping["b"]["lower"] - 1e-12
    assert caps[1] <= model.capping["b"]["upper"] + 1e-12
    z = out.agg(F.avg("a"), F.stddev_samp("a")).first()
    assert z[0] == pytest.approx(0.0, abs=1e-9) and z[1] == pytest.approx(1.0)


def test_low_variance_threshold_is_strict(spark):
    rows = [("Sí",)] + [("No",)] * 9
    out = P.low_variance_flags(spark.createDataFrame(rows, "f string"), ["f"]).first()
    assert out["true_pct"] == pytest.approx(10.0) and out["low_variance"] is False
    rows = [("Sí",)] + [("No",)] * 10
    assert P.low_variance_flags(spark.createDataFrame(rows, "f string"), ["f"]).first()["low_variance"]


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 4.0), (None, 9.0), (5.0, 5.0)],
                               "x double, y double")
    out = {(r["col_a"], r["col_b"]): (r["r"], r["n"]) for r in E.correlation_matrix(df, ["x", "y"]).collect()}
    assert out[("x", "y")][0] == pytest.approx(0.960769, abs=1e-6)
    assert out[("x", "y")][1] == 3 and out[("y", "x")] == out[("x", "y")]
    assert out[("x", "x")] == (1.0, 4)
    const = spark.createDataFrame([(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "x double, y double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in E.correlation_matrix(const, ["x", "y"]).collect()}
    assert got[("x", "y")] is None and got[("y", "y")] is None


def test_box_statistics(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = E.column_box_stats(df, ["x"]).first()
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((1.75, 2.5, 4.75))
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 4.75, 1)


def test_top_categories_other_is_the_rest(spark):
    rows = [(1,)] + [(2,)] * 5 + [(3,)] * 9
    out = E.top_categories(spark.createDataFrame(rows, "k int"), ["k"], top_n=2).orderBy("position")
    assert [(r["label"], r["n"], r["position"]) for r in out.collect()] == \
        [("3", 9, 1), ("2", 5, 2), ("Other", 1, 3)]
    small = E.top_categories(spark.createDataFrame(rows, "k int"), ["k"], top_n=15).orderBy("position")
    assert [r["label"] for r in small.collect()] == ["1", "2", "3"]


def test_flag_median_impact(spark):
    df = spark.createDataFrame([(10.0, False, False), (20.0, None, False), (30.0, True, False)],
                               "y double, f boolean, never boolean")
    got = {r["flag"]: r["impact_pct"] for r in E.flag_median_impact(df, ["f", "never"], "y").collect()}
    assert got["f"] == pytest.approx(50.0) and got["never"] == 0.0


def test_histogram_matches_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.lognormal(11, 0.6, 3000), np.full(1000, 90000.0)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    out = Q.histogram(Q.long_values(df, ["v"]), ["column"], "v").orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins="auto")
    assert [r["n"] for r in out] == list(counts)
    assert [r["lo"] for r in out] == pytest.approx(list(edges[:-1]))
    assert out[0]["mean"] == pytest.approx(vals.mean())


def test_density_matches_direct_sum(spark):
    import numpy as np
    vals = [1.0, 2.0, 2.0, 3.5, 7.0, 8.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    out = Q.density_curve(Q.long_values(df, ["v"]), ["column"], "v").orderBy("i").collect()
    a = np.array(vals)
    n, s = len(a), a.std(ddof=1)
    h = s * n ** -0.2
    for r in (out[0], out[77], out[199]):
        want = np.exp(-0.5 * ((r["x"] - a) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want)
