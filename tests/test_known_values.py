"""Reports, samples and features against values worked out in plain Python, without the library's code."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tasador import schema as S
from tasador.operators.explore import sample_rows
from tasador.operators.profiling import categorical_report
from tasador.plans import analysis_jobs, cleaning_jobs


def test_categorical_report_of_known_answers(spark):
    rows = [("Si", "x"), ("no", "x"), ("NO", None), ("sí", "y"), (None, "si "), ("1", "z")] + [("No", "x")] * 34
    got = {r["column"]: r for r in categorical_report(spark.createDataFrame(rows, "pool string, other string"), ["pool", "other"]).collect()}
    pool, other = got["pool"], got["other"]
    assert (pool["n_values"], pool["n_null"], pool["null_pct"], pool["is_flag"]) == (7, 1, 2.5, True)
    assert pool["true_pct"] == pytest.approx(100 * 2 / 38) and pool["false_pct"] == pytest.approx(100 * 36 / 38)
    assert pool["low_variance"] is True
    assert (other["n_values"], other["n_null"], other["is_flag"], other["true_pct"]) == (5, 1, False, None)


def test_sample_is_exact_seeded_and_whole(spark):
    rows = spark.createDataFrame([(i % 40, "a" if i % 2 else None) for i in range(400)], "x int, y string")
    one, again, other = (list(map(tuple, sample_rows(rows, 100, seed).collect())) for seed in (1, 1, 2))
    assert len(one) == 100 and one == again and Counter(one) != Counter(other)
    there = Counter(map(tuple, rows.collect()))
    assert all(n <= there[row] for row, n in Counter(one).items())
    assert Counter(map(tuple, sample_rows(rows, 5000, 1).collect())) == there
    assert sample_rows(rows.limit(0), 5, 1).count() == 0


def test_clean_to_features_values(spark, data_root):
    """Logs, capping at the 1st and 99th percentiles and standard scores, from the cleaned table's own values."""
    folder = os.path.join(data_root, "sf0.001")
    clean = [r.asDict() for r in cleaning_jobs.raw_to_clean(spark, folder).collect()]
    got = analysis_jobs.clean_to_features(spark, folder)
    assert got.columns == [*S.CLEAN_SCHEMA.names, "LuxuryAmenities"] and got.count() == len(clean)

    def wanted(column):
        values = [None if r[column] is None else float(r[column]) for r in clean]
        if column in ("precio_pesos_constantes", "STotalM2", "SConstrM2", "Antiguedad"):
            values = [None if x is None or x <= -1 else math.log1p(x) for x in values]
        known = sorted(x for x in values if x is not None)
        if column in ("Dormitorios", "Banos", "Ambientes", "Cocheras", "STotalM2", "SConstrM2"):
            ends = []
            for p in (0.01, 0.99):
                at = p * (len(known) - 1)
                low = known[math.floor(at)]
                ends.append(low + (at % 1) * (known[min(math.floor(at) + 1, len(known) - 1)] - low))
            values = [None if x is None else min(max(x, ends[0]), ends[1]) for x in values]
            known = [x for x in values if x is not None]
        if column in ("id_grid", "STotalM2", "SConstrM2", "Antiguedad", "LONGITUDE", "LATITUDE"):
            mean = math.fsum(known) / len(known)
            deviation = math.sqrt(math.fsum((x - mean) ** 2 for x in known) / (len(known) - 1))
            values = [None if x is None else (x - mean) / deviation for x in values]
        return sorted(x for x in values if x is not None)

    for column in ("precio_pesos_constantes", "STotalM2", "Antiguedad", "Banos", "Cocheras", "LONGITUDE", "id_grid", "mes_listing"):
        found = sorted(float(r[0]) for r in got.select(column).where(F.col(column).isNotNull()).collect())
        assert found == pytest.approx(wanted(column), rel=1e-7, abs=1e-7), column
    luxury = Counter(any(r[x] for x in ("BusinessCenter", "Recepcion", "Estacionamiento", "Jacuzzi", "CanchaTennis")) for r in clean)
    assert Counter(r[0] for r in got.select("LuxuryAmenities").collect()) == luxury
