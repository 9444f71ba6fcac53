"""CSV export ingest: the JVM-side parse against Python's csv module, and the stream.

The delivery rows below are made up for the tests.
"""

import csv
import datetime as dt
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import compare
from tasador import schema as S
from tasador.operators import cleaning as C
from tasador.sources import drops as D
from tasador.streaming.drops_stream import DropsStream, drops_source, run_to_end

HEADER = ",".join(S.RAW_NAMES)


def _record(i, **over):
    vals = {n: "" for n in S.RAW_NAMES}
    vals.update({"id_grid": str(260000 + i), "MesListing": "2021-03-01", "STotalM2": "50.0",
                 "Amoblado": "Sí", "ITE_ADD_NEIGHBORHOOD_NAME": f"Barrio {i}",
                 "precio_pesos_constantes": str(100000 + i)})
    vals.update(over)
    return ",".join(vals[n] for n in S.RAW_NAMES)


def _files():
    # Made-up export files exercising quoting, line ends and malformed records.
    good = "\n".join([HEADER, _record(1), _record(2, ITE_ADD_NEIGHBORHOOD_NAME='"Villa ""Alta"", Sur"'),
                      _record(3, STotalM2='"55,5"', Banos="NA", Cocheras="N/A"),
                      _record(4, ITE_ADD_NEIGHBORHOOD_NAME='"Dos\nlineas"'), ""])
    crlf = "﻿" + "\r\n".join([HEADER, _record(5), _record(6, year="2022"),
                                    _record(7) + ",extra", _record(8)[: -10], "", ""])
    cut = "\n".join([HEADER, _record(9), _record(10, ITE_ADD_CITY_NAME='"sin cerrar')])
    return [(1, "export_2021-03_a.csv", dt.datetime(2021, 4, 2), good),
            (2, "export_2021-03_b.csv", dt.datetime(2021, 4, 3), crlf),
            (3, "export_2021-04_c.csv", dt.datetime(2021, 5, 2), cut),
            (4, "export_2021-03_a.csv", dt.datetime(2021, 5, 9), good)]


def _python_parse(content):
    text = content.lstrip("﻿")
    rows = list(csv.reader(io.StringIO(text, newline="")))
    body = rows[1:]
    while body and body[-1] == []:
        body.pop()
    return body


def test_parse_matches_python_csv(spark):
    files = _files()
    df = spark.createDataFrame(files, D.DROPS_SCHEMA)
    recs = D.records(D.first_deliveries(df))
    got = {(r["file_name"], r["record_no"]): r for r in D.parse_listings(recs).collect()}
    bad = {(r["file_name"], r["record_no"]): r for r in D.quarantine(recs).collect()}
    for _, name, _, content in files[:3]:
        for no, fields in enumerate(_python_parse(content), start=1):
            key = (name, no)
            if name.endswith("c.csv") and no == 2:
                assert bad[key]["reason"] == "open_quote" and bad[key]["n_fields"] is None
                continue
            if len(fields) != 45:
                assert bad[key]["reason"] == "field_count" and bad[key]["n_fields"] == len(fields)
                continue
            row = got[key]
            for (col, typ), raw in zip(S.RAW_COLUMNS, fields):
                want = None if raw in D.NULL_TOKENS else raw
                if want is not None and typ == "double":
                    want = float(want) if want.replace(".", "", 1).lstrip("-").isdigit() else None
                elif want is not None and typ in ("bigint", "int"):
                    want = int(want)
                assert row[col] == want, (key, col)
    assert len(got) + len(bad) == sum(len(_python_parse(c)) for _, _, _, c in files[:3])
    assert got[("export_2021-03_a.csv", 4)]["ITE_ADD_NEIGHBORHOOD_NAME"] == "Dos\nlineas"
    assert got[("export_2021-03_a.csv", 2)]["ITE_ADD_NEIGHBORHOOD_NAME"] == 'Villa "Alta", Sur'


def test_redelivered_files(spark):
    df = spark.createDataFrame(_files(), D.DROPS_SCHEMA)
    out = D.redelivered_files(df).collect()
    assert [(r["file_name"], r["n_deliveries"], r["same_content"]) for r in out] == \
        [("export_2021-03_a.csv", 2, True)]


def _write_drops(folder, rows, start):
    os.makedirs(folder, exist_ok=True)
    for i, r in enumerate(rows):
        t = pa.table({"drop_id": [r["drop_id"]], "file_name": [r["file_name"]],
                      "received_at": pa.array([r["received_at"]], pa.timestamp("us")),
                      "content": [r["content"]]})
        path = os.path.join(folder, f"drop_{start + i:05d}.parquet")
        pq.write_table(t, path)
        stamp = 1_600_000_000 + start + i
        os.utime(path, (stamp, stamp))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_survives_restart_and_matches_batch(spark, data_root, scratch, folder):
    drops = spark.read.parquet(os.path.join(data_root, folder, "rental_drops.parquet"))
    rows = [r.asDict() for r in drops.orderBy("received_at", "drop_id").collect()]
    src = os.path.join(scratch, "incoming")
    half = max(1, len(rows) // 2)
    _write_drops(src, rows[:half], 0)
    root = os.path.join(scratch, "out")
    stream = DropsStream(spark, root)
    run_to_end(stream, drops_source(spark, src, max_files_per_trigger=1))
    _write_drops(src, rows[half:], half)
    restarted = DropsStream(spark, root)
    run_to_end(restarted, drops_source(spark, src, max_files_per_trigger=1))

    listings = D.parse_listings(D.records(D.first_deliveries(drops))).select(*S.RAW_NAMES)
    want = C.clean(C.drop_duplicates(listings))
    got = restarted.clean_table()
    assert got.columns == want.columns
    assert compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    audit_want = C.cleaning_audit(C.drop_duplicates(listings)).collect()
    audit_got = {(r["rule"], r["column"]): r["n_nulled"] for r in restarted.audit_table().collect()}
    assert audit_got == {(r["rule"], r["column"]): r["n_nulled"] for r in audit_want}
    monthly = restarted.monthly_table().collect()
    zone = F.col(S.ZONE).cast("string")
    direct = want.where(F.col("year").isNotNull() & F.col("mes_listing").isNotNull()) \
        .groupBy("year", "mes_listing", zone.alias("zone")) \
        .agg(F.count(F.lit(1)).alias("n"), F.median(S.TARGET).alias("median_price")).collect()
    assert compare([tuple(r) for r in monthly], [tuple(r) for r in direct]) is None


def test_table_of_part_files_streams_like_one_file(spark, data_root, scratch):
    from tasador.plans import drops_jobs
    path = os.path.join(data_root, "sf0.001")
    for table in ("rentals_dev", "rental_drops"):
        spark.read.parquet(os.path.join(path, f"{table}.parquet")).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (drops_jobs.drops_to_clean_stream, drops_jobs.stream_cleaning_audit, drops_jobs.stream_monthly_median_rent,
                drops_jobs.stream_drop_features):
        one, parts = ([tuple(r) for r in job(spark, x).collect()] for x in (path, scratch))
        assert one and compare(one, parts) is None, job.__name__


def test_late_record_changes_its_own_month(spark, scratch):
    # Made-up deliveries; the second one brings a late record for March.
    files = [[_record(1, year="2021", precio_pesos_constantes="10"), _record(2, year="2021", precio_pesos_constantes="20"),
              _record(3, year="2021", MesListing="2021-05-01", precio_pesos_constantes="7")],
             [_record(4, year="2021", precio_pesos_constantes="90"), _record(1, year="2021", precio_pesos_constantes="10")]]
    stream, src = DropsStream(spark, os.path.join(scratch, "out")), os.path.join(scratch, "incoming")
    for i, records in enumerate(files):
        _write_drops(src, [{"drop_id": i, "file_name": f"f{i}.csv", "received_at": dt.datetime(2021, 6, 1 + i),
                            "content": "\n".join([HEADER, *records])}], i)
        run_to_end(stream, drops_source(spark, src))
        found = {r["mes_listing"]: (r["n"], r["median_price"]) for r in stream.monthly_table().collect()}
        assert found == {3: (2 + i, 15.0 + 5 * i), 5: (1, 7.0)}
    last = stream.read("rents").agg(F.max("batch_id")).first()[0]
    assert [r["mes_listing"] for r in stream.monthly_table(since=last).collect()] == [3]


def test_record_hash_tells_where_a_value_is_missing(spark):
    from tasador.streaming.drops_stream import record_hash
    empty = {n: None for n in S.RAW_NAMES}
    rows = [empty | x for x in ({"STotalM2": 5.0}, {"SConstrM2": 5.0}, {"Banos": 0.0}, {"Banos": -0.0}, {})]
    hashes = [r[0] for r in spark.createDataFrame(rows, S.RAW_SCHEMA).select(record_hash(1)).collect()]
    assert len(set(hashes)) == 4 and hashes[2] == hashes[3]


def _python_value(raw, typ):
    import re
    if raw in D.NULL_TOKENS:
        return None
    if typ == "string":
        return raw
    plain = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", raw)
    if not plain:
        return None
    if typ == "double":
        return float(raw)
    v = float(raw)
    if re.fullmatch(r"[+-]?[0-9]+", raw):
        return int(raw)
    return int(v) if v == int(v) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_of_delivered_files_matches_python_csv(spark, data_root, folder):
    drops = spark.read.parquet(os.path.join(data_root, folder, "rental_drops.parquet"))
    recs = D.records(D.first_deliveries(drops))
    got = {(r["file_name"], r["record_no"]): tuple(r)[2:] for r in D.parse_listings(recs).collect()}
    bad = {(r["file_name"], r["record_no"]): r for r in D.quarantine(recs).collect()}
    firsts = {}
    for r in sorted(drops.collect(), key=lambda r: (r["received_at"], r["drop_id"])):
        firsts.setdefault(r["file_name"], r["content"])
    n = 0
    for name, content in firsts.items():
        body = _python_parse(content)
        for no, fields in enumerate(body, start=1):
            n += 1
            key = (name, no)
            if len(fields) != 45:
                assert key in bad, key
                continue
            if key in bad:
                assert bad[key]["reason"] == "open_quote" and no == len(body), key
                continue
            want = tuple(_python_value(v, t) for v, (_, t) in zip(fields, S.RAW_COLUMNS))
            assert got[key] == want, key
    assert n == len(got) + len(bad)


def test_stream_with_a_fully_malformed_first_file(spark, scratch):
    # A made-up delivery whose only record has too few fields, then a good one.
    bad = "\n".join([HEADER, "1,2,3", ""])
    good = "\n".join([HEADER, _record(1, year="2021"), _record(2, year="2021"), ""])
    rows = [{"drop_id": 1, "file_name": "f1.csv", "received_at": dt.datetime(2021, 2, 1), "content": bad},
            {"drop_id": 2, "file_name": "f2.csv", "received_at": dt.datetime(2021, 2, 2), "content": good}]
    src = os.path.join(scratch, "incoming")
    _write_drops(src, rows, 0)
    stream = DropsStream(spark, os.path.join(scratch, "out"))
    run_to_end(stream, drops_source(spark, src, max_files_per_trigger=1))
    assert stream.clean_table().count() == 2
    assert stream.read("quarantine").count() == 1
    assert stream.monthly_table().count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_records_cover_every_listing_record(spark, data_root, folder):
    from tasador.plans import drops_jobs
    path = os.path.join(data_root, folder)
    late = drops_jobs.drops_late_records(spark, path)
    total = late.agg(F.sum("n")).first()[0] or 0
    assert total == drops_jobs.drops_to_listings(spark, path).count()
    keys = late.select("received_month", "lag_months").distinct().count()
    assert keys == late.count()
