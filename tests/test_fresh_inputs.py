"""Jobs read their tables as they are now, and say so when they can't finish."""

import os
import statistics
import unicodedata

import pytest

from tasador import schema as S
from tasador.operators import quantiles as Q
from tasador.operators.profiling import categorical_report
from tasador.plans import analysis_jobs, cleaning_jobs, drops_jobs, listings
from tasador.streaming.drops_stream import DropsStream, drops_source, run_to_end


def test_appended_rows_are_seen(spark, data_root, scratch):
    dev = spark.read.parquet(os.path.join(data_root, "sf0.001", "rentals_dev.parquet"))
    table = f"file:{scratch}/rentals_dev.parquet"
    dev.limit(300).write.parquet(f"{table}/part=1")
    before = cleaning_jobs.drop_duplicates(spark, f"file:{scratch}").count()
    boxes = {r["column"]: r["n"] for r in analysis_jobs.box_stats(spark, f"file:{scratch}").collect()}
    version = listings.model_path(spark, f"file:{scratch}")
    first = analysis_jobs.preprocess_fit(spark, f"file:{scratch}").collect()
    dev.write.parquet(f"{table}/part=2")
    assert cleaning_jobs.drop_duplicates(spark, f"file:{scratch}").count() > before
    again = {r["column"]: r["n"] for r in analysis_jobs.box_stats(spark, f"file:{scratch}").collect()}
    assert all(again[c] > n for c, n in boxes.items())
    assert listings.model_path(spark, f"file:{scratch}") != version
    assert analysis_jobs.preprocess_fit(spark, f"file:{scratch}").collect() != first


def test_stored_preprocessing_is_reused(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    fitted = listings.fit_preprocess(spark, folder)
    monkeypatch.setattr(listings, "fit_preprocess", None)
    assert listings.preprocess_model(spark, folder).capping == fitted.capping


def test_stream_limit_is_an_error_and_resumes(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    root = f"{scratch}/stream"
    with pytest.raises(TimeoutError):
        run_to_end(DropsStream(spark, root), drops_source(spark, os.path.join(folder, "rental_drops.parquet")), timeout_s=0.01)
    n = drops_jobs.run_stream(spark, folder, root=root).clean_table().count()
    assert n > 0
    assert drops_jobs.run_stream(spark, folder, root=root).clean_table().count() == n


def test_sketched_median_of_small_groups(spark):
    rows = [(size, float(v * v)) for size in range(1, 40) for v in range(size)]
    got = {r["k"]: r["q0"] for r in Q.approx_quantiles(
        spark.createDataFrame(rows, "k int, v double"), ["k"], "v", [0.5]).collect()}
    assert got == {k: statistics.median(v for n, v in rows if n == k) for k in got}


def test_categorical_report_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a string")
    assert [(r["column"], r["present"]) for r in categorical_report(empty, ["a", "b"]).collect()] == [
        ("a", True), ("b", False)]


def test_neighbourhood_medians(spark, data_root):
    folder = os.path.join(data_root, "odd")
    groups: dict = {}
    for r in listings.clean_dev(spark, folder).select("ITE_ADD_NEIGHBORHOOD_NAME", S.TARGET, "STotalM2").collect():
        name = unicodedata.normalize("NFC", r[0]).lower().strip() if r[0] else None
        groups.setdefault(name or None, []).append((r[1], r[1] / r[2] if r[1] is not None and r[2] else None))
    got = {r["neighbourhood"]: r for r in analysis_jobs.rent_price_by_neighbourhood_median(spark, folder).collect()}
    assert set(got) == set(groups)
    for name, rows in groups.items():
        assert got[name]["n_listings"] == len(rows)
        for i, field in enumerate(("median_rent", "median_rent_m2")):
            known = [x[i] for x in rows if x[i] is not None]
            assert got[name][field] == (pytest.approx(statistics.median(known)) if known else None)


def test_second_run_is_what_readers_get(spark, data_root, scratch):
    """The cleaned table is replaced under its name, and its report comes with it."""
    name, folder = f"{scratch}/clean", f"file:{scratch}"
    dev = spark.read.parquet(os.path.join(data_root, "sf0.001", "rentals_dev.parquet"))
    dev.limit(50).unionByName(dev.limit(50)).write.parquet(f"{scratch}/rentals_dev.parquet")
    first = cleaning_jobs.raw_to_clean(spark, folder, name)
    few = first.count()
    dev.write.mode("append").parquet(f"{scratch}/rentals_dev.parquet")
    want = cleaning_jobs.clean_once(spark, folder).select(S.CLEAN_SCHEMA.names)
    got = cleaning_jobs.raw_to_clean(spark, folder, name)
    assert few <= 50 and first.count() == few
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    report = {(r["measure"], r["column"]): r["value"] for r in cleaning_jobs.cleaning_report(spark, name).collect()}
    assert report.pop(("rows", None)) == dev.count() + 100
    assert report.pop(("repeated_rows", None)) == dev.count() + 100 - got.count()
    assert report == {(r["rule"], r["column"]): r["n_nulled"] for r in cleaning_jobs.cleaning_audit(spark, folder).collect()}
    for _ in range(2):
        exported = cleaning_jobs.clean_csv_export(spark, folder, f"{scratch}/csv")
        assert exported.exceptAll(want).count() == want.exceptAll(exported).count() == 0
    assert cleaning_jobs.cleaning_report(spark, f"{scratch}/none").count() == 0
