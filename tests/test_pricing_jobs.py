"""Rents per amenity selection, comparable rents and the training table against plain Python."""

import math
import os
import unicodedata
from collections import defaultdict
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tasador import schema as S
from tasador.plans import pricing_jobs as PJ
from tasador.plans.listings import clean_once, clean_test, dev_features


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def quantile(values, p):
    """Linear interpolation between order statistics."""
    values = sorted(values)
    at = p * (len(values) - 1)
    low = math.floor(at)
    return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def folded(name):
    return unicodedata.normalize("NFC", name).lower().strip() or None if isinstance(name, str) else None


def close(got, want):
    assert set(got) == set(want)
    for key in want:
        for a, b in zip(got[key], want[key], strict=True):
            assert a == pytest.approx(b, rel=1e-9) if b is not None else a is None, key


def test_amenity_prices(spark, folder):
    flags = ["Amoblado", "Gimnasio", "Pileta", "SUM"]
    clean = clean_once(spark, folder)
    rents = defaultdict(list)
    for name, rent, *has in clean.select("ITE_ADD_NEIGHBORHOOD_NAME", S.TARGET, *flags).collect():
        own = [x for x, y in zip(flags, has) if y]
        if rent is not None:
            for k in range(len(own) + 1):
                for chosen in combinations(own, k):
                    rents[folded(name), "+".join(chosen)].append(rent)
    want = {}
    for (name, chosen), values in rents.items():
        base, mine = quantile(rents[name, ""], 0.5), quantile(values, 0.5)
        want[name, chosen] = len(values), mine, 100 * (mine - base) / base
    rows = PJ.amenity_prices(clean, flags).collect()
    assert len(rows) == len(want)
    close({tuple(r)[:2]: tuple(r)[2:] for r in rows}, want)


def test_nearby_rents(spark, folder):
    listings, clean = clean_test(spark, folder).where("id % 4 = 0"), clean_once(spark, folder)
    flats = clean.select("LONGITUDE", "LATITUDE", "Ambientes", S.TARGET).dropna().toPandas()
    lon, lat = (flats[x].map(math.radians).to_numpy() for x in ("LONGITUDE", "LATITUDE"))
    want = {}
    for r in listings.select("id", "LONGITUDE", "LATITUDE", "Ambientes").collect():
        want[r["id"]] = 0, None, None, None
        if None in tuple(r):
            continue
        x, y = math.radians(r["LONGITUDE"]), math.radians(r["LATITUDE"])
        cosine = pd.Series(math.sin(y) * pd.Series(lat).map(math.sin) + math.cos(y) * pd.Series(lat).map(math.cos) * pd.Series(lon - x).map(math.cos))
        near = flats[(cosine.clip(upper=1).map(math.acos) * 6371000 <= 500).to_numpy() & (flats["Ambientes"] == r["Ambientes"])][S.TARGET]
        if len(near):
            want[r["id"]] = len(near), *(quantile(near, p) for p in (0.25, 0.5, 0.75))
    close({r["id"]: tuple(r)[1:] for r in PJ.nearby_rents(listings, clean).collect()}, want)
    assert any(x[0] > 3 for x in want.values())


def test_training_matrix(spark, folder):
    rows = [r.asDict() for r in dev_features(spark, folder).where(F.col(S.TARGET).isNotNull()).collect()]
    listed = {new: sorted({folded(r[old]) for r in rows} - {None}) for old, new in PJ.LISTED.items()}

    def level(r, column):
        name, month = folded(r[column]), r["meses_desde_comienzo"]
        past = [x for m, x in by_name[column, name] if m < month] if name and month is not None else []
        return sum(past) / len(past) if past else None

    by_name = defaultdict(list)
    for r in rows:
        for column in PJ.LEVELLED:
            if r["meses_desde_comienzo"] is not None:
                by_name[column, folded(r[column])].append((r["meses_desde_comienzo"], r[S.TARGET]))

    def wanted(r):
        return (r[S.TARGET], *(r[x] for x in PJ.TRAINING_NUMBERS), *(None if r[x] is None else int(r[x]) for x in PJ.TRAINING_FLAGS),
                int(any(r[x] for x in PJ.TRAINING_LUXURY)), *([int(folded(r[old]) == x) for x in listed[new]] for old, new in PJ.LISTED.items()),
                *(level(r, x) for x in PJ.LEVELLED))

    def key(row):
        return [str(round(x, 6)) if isinstance(x, float) else str(x) for x in row]

    got = PJ.training_matrix(spark, folder)
    assert got.columns[:2] == ["target", "STotalM2"] and got.columns[-4:] == ["zone", "unit_type", "city_level", "neighbourhood_level"]
    assert sorted(key(r) for r in got.collect()) == sorted(key(wanted(r)) for r in rows)

    # Test listings get the same columns from what the training run stored.
    scored = PJ.scoring_matrix(spark, folder)
    assert scored.columns == ["id", *got.columns[1:]]
    asked = {r["id"]: r.asDict() for r in PJ.test_features(spark, folder).collect()}
    found = scored.collect()
    assert len(found) == len(asked)
    for r in found:
        for column, name in PJ.LEVELLED.items():
            assert r[name] == (pytest.approx(level(asked[r["id"]], column)) if level(asked[r["id"]], column) is not None else None)
