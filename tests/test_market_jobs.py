"""Market jobs against plain Python on the same listings."""

import math
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from tasador import schema as S
from tasador.operators import market as MK
from tasador.plans import market_jobs as MJ
from tasador.plans.listings import clean_once, clean_test

PLACE = [S.LON, S.LAT]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def clean(spark, folder):
    return [r.asDict() for r in clean_once(spark, folder).collect()]


def folded(name):
    return unicodedata.normalize("NFC", name).lower().strip() or None if name is not None else None


def logged(x):
    return math.log1p(x) if x is not None and x > -1 else None


def checked(rows):
    """Each row with its fences and verdict."""
    peers = defaultdict(list)
    for r in rows:
        if logged(r[S.TARGET]) is not None:
            peers[folded(r[MK.NEIGHBOURHOOD]), r["Ambientes"]].append(logged(r[S.TARGET]))
    for r in rows:
        values, y = peers.get((folded(r[MK.NEIGHBOURHOOD]), r["Ambientes"])), logged(r[S.TARGET])
        low = high = None
        if values:
            q1, q3 = np.quantile(values, [0.25, 0.75])
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        edge = y is not None and min(abs(y - low), abs(y - high)) < 1e-9
        yield r, low, high, None if y is None else "plausible" if edge or low <= y <= high else "low" if y < low else "high"


def rounded(values):
    return [f"{x:.6g}" if isinstance(x, float) else str(x) for x in values]


def test_implausible_rents(spark, folder, clean):
    want = [(*r.values(), *(None if x is None else math.expm1(x) for x in (low, high)), verdict) for r, low, high, verdict in checked(clean)]
    got = MJ.implausible_rents(spark, folder)
    assert got.columns == [*S.CLEAN_SCHEMA.names, "rent_low", "rent_high", "rent_check"]
    assert sorted(map(rounded, got.collect())) == sorted(map(rounded, want))
    assert {"low", "high", "plausible", None} == {x[-1] for x in want}


def test_rent_index_is_least_squares(spark, folder, clean):
    sizes = [logged(r["STotalM2"]) for r in clean if logged(r["STotalM2"]) is not None]
    low, high = np.quantile(sizes, [0.01, 0.99])
    zones = defaultdict(list)
    for r, _, _, verdict in checked(clean):
        x = logged(r["STotalM2"])
        if verdict == "plausible" and None not in (x, r["year"], r["mes_listing"]):
            zones[r[S.ZONE]].append(((r["year"], r["mes_listing"]), min(max(x, low), high), logged(r[S.TARGET])))
    want = {}
    for zone, rows in zones.items():
        months = sorted({m for m, _, _ in rows})
        design = np.array([[*(float(m == k) for k in months), x] for m, x, _ in rows])
        level = np.linalg.lstsq(design, np.array([y for _, _, y in rows]), rcond=None)[0][:-1]
        count = design[:, :-1].sum(axis=0)
        if np.ptp(design[:, -1]) == 0:
            continue
        for m, n, a in zip(months, count, level):
            want[zone, *m] = n, 100 * math.exp(a - (count @ level) / count.sum())
    got = {tuple(r)[:3]: tuple(r)[3:] for r in MJ.rent_index_by_zone(spark, folder).collect()}
    assert set(got) >= set(want) and len(want) > 50
    for key, (n, index) in want.items():
        assert got[key] == (n, pytest.approx(index, rel=1e-6)), key


def test_rent_index_of_flats_of_one_size(spark):
    rows = spark.createDataFrame([(None, 2021, 1, 1.0, 3.3), (None, 2021, 2, 2.0, 4.4), ("a", 2021, 1, 1.0, 3.0), ("a", None, 1, 9.0, 3.0),
                                  ("a", 2021, 1, None, 3.0)], "zone string, year int, month int, y double, x double")
    month = ["year", "month"]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in MK.rent_index(rows, "zone", month, rows["y"], rows["x"]).collect()}
    assert got == {(None, 2021, 1): (1, pytest.approx(100 * math.exp(-0.5))), (None, 2021, 2): (1, pytest.approx(100 * math.exp(0.5))),
                   ("a", 2021, 1): (1, 100.0)}
    assert MK.rent_index(rows.limit(0), "zone", month, rows["y"], rows["x"]).count() == 0


def test_hot_spots(spark):
    rng = np.random.default_rng(3)
    cells = [(-58.4 + i * 0.00218, -34.6 + j * 0.0018, float(i + rng.normal())) for i in range(8) for j in range(8) if (i + j) % 5]
    cells.append((-57.0, -34.0, 2.0))

    def metres(a, b):
        x, y, u, v = map(math.radians, (*a[:2], *b[:2]))
        return 2 * 6371000 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))

    x, n = np.array([c[2] for c in cells]), len(cells)
    schema = "LONGITUDE double, LATITUDE double, mean_value double"
    got = {tuple(r)[:2]: tuple(r)[2:] for r in MK.hot_spots(spark.createDataFrame(cells, schema), 300).collect()}
    assert len(got) == n
    for a in cells:
        near = np.array([b[2] for b in cells if metres(a, b) <= 300])
        k = len(near)
        z = k * (near.mean() - x.mean()) / (x.std() * math.sqrt(k * (n - k) / (n - 1)))
        assert got[a[:2]] == (k, pytest.approx(near.mean()), pytest.approx(z))
    for few in ([cells[0]], [(*c[:2], 1.0) for c in cells], cells[:2]):  # one place, equal values, all within reach
        assert {r["z"] for r in MK.hot_spots(spark.createDataFrame(few, schema), 300).collect()} == {None}
    assert MK.hot_spots(spark.createDataFrame([], schema), 300).count() == 0


def most(values):
    counts = Counter(v for v in values if None not in (v if isinstance(v, tuple) else (v,)))
    return min(counts, key=lambda v: (-counts[v], v.encode() if isinstance(v, str) else v)) if counts else None


def restored(listings, known):
    at, of = defaultdict(list), defaultdict(list)
    for r in known:
        at[r[S.LON], r[S.LAT]].append(r["id_grid"])
        of[r["id_grid"]].append(r)
    for r in listings:
        new = dict(r)
        if r["id_grid"] is None and None not in (r[S.LON], r[S.LAT]):
            new["id_grid"] = most(at[r[S.LON], r[S.LAT]])
        if new["id_grid"] is not None:
            cell = of[new["id_grid"]]
            for x in MK.NAMES:
                new[x] = most([c[x] for c in cell]) if r[x] is None else r[x]
            if None in (r[S.LON], r[S.LAT]):
                new[S.LON], new[S.LAT] = most([(c[S.LON], c[S.LAT]) for c in cell]) or (r[S.LON], r[S.LAT])
        yield [*new.values(), "+".join(x for x in r if r[x] is None and new[x] is not None)]


def test_restored_places(spark, folder, clean):
    want = list(restored([r.asDict() for r in clean_test(spark, folder).collect()], clean))
    assert sorted(map(rounded, MJ.restore_missing_places(spark, folder).collect())) == sorted(map(rounded, want))
    assert len({x[-1] for x in want}) > 3


def test_restored_places_of_odd_rows(spark, monkeypatch):
    schema = "id_grid long, LONGITUDE double, LATITUDE double, ITE_ADD_CITY_NAME string, ITE_ADD_STATE_NAME string, ITE_ADD_NEIGHBORHOOD_NAME string"
    known = [(1, 1.0, 2.0, "b", "é", None), (1, 1.0, 2.0, "a", "z", None), (2, 1.0, 2.0, "", None, "n"), (None, 5.0, 5.0, "c", "c", "c"),
             (3, 3.0, None, "d", "d", "d"), (1, 0.5, 9.0, None, None, None), (1, 0.5, 9.0, None, None, None)]
    asked = [(None, 1.0, 2.0, None, None, None), (1, 7.0, None, None, "own", None), (None, None, 2.0, None, None, None),
             (3, None, None, None, None, None), (None, 5.0, 5.0, None, None, None), (9, None, None, None, None, None)]
    names = [x.split()[0] for x in schema.split(", ")]
    want = sorted(map(str, restored([dict(zip(names, r)) for r in asked], [dict(zip(names, r)) for r in known])))
    for limit in (MK.BROADCAST_ROWS, 0):
        monkeypatch.setattr(MK, "BROADCAST_ROWS", limit)
        got = MK.restore_places(spark.createDataFrame(asked, schema), spark.createDataFrame(known, schema))
        assert sorted(str(list(r)) for r in got.collect()) == want
