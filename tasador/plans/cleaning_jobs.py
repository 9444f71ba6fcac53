"""Cleaning jobs over the raw listings.

Each job takes (spark, folder) and returns a DataFrame.  The single-step jobs
apply one cleaning rule to the raw dev table as delivered; ``raw_to_clean`` is
the full job that de-duplicates, cleans, reports and writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tasador import schema as S
from tasador.operators import cleaning as C
from tasador.operators import profiling as P
from tasador.plans.listings import clean_once, clean_test, dedup_dev, raw_dev, with_luxury
from tasador.session import work_path
from tasador.sources.csv_io import read_csv_folder, write_csv_folder
from tasador.sources.published import latest, publish

FINAL = C.FINAL_CONFIG


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dev listings without the fourteen empty, constant or weak columns."""
    return C.drop_columns(raw_dev(spark, folder), S.DROP_COLS)


def normalize_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dev listings with the twenty amenity flags as three-valued booleans."""
    return C.normalize_flags(raw_dev(spark, folder), S.FLAG_COLS)


def merge_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flags parsed, then the two party-room flags merged into SUM."""
    return C.merge_flags(normalize_flags(spark, folder), "SalonDeUsosMul", "SalonFiestas", "SUM")


def parse_age(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dev listings with the building age as a number of years."""
    return C.parse_age(raw_dev(spark, folder), "Antiguedad")


def date_features(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dev listings with the listing month replaced by two numeric features."""
    return C.date_features(raw_dev(spark, folder), "MesListing", "2021-01-01")


def null_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Negative garage and bathroom counts nulled."""
    return C.null_negatives(raw_dev(spark, folder), ["Cocheras", "Banos"])


def null_zero_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Zero total and built areas nulled."""
    return C.null_zero(raw_dev(spark, folder), ["STotalM2", "SConstrM2"], "zero_surface")


def null_zero_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Zero room counts nulled."""
    return C.null_zero(raw_dev(spark, folder), ["Ambientes"], "zero_rooms")


def null_count_over_total(spark: SparkSession, folder: str) -> DataFrame:
    """Bedroom counts above the room count nulled."""
    return C.null_part_over_total(raw_dev(spark, folder), "Ambientes", "Dormitorios",
                                  "room_inconsistency")


def null_area_over_total(spark: SparkSession, folder: str) -> DataFrame:
    """Built areas above the total area nulled."""
    return C.null_part_over_total(raw_dev(spark, folder), "STotalM2", "SConstrM2",
                                  "surface_inconsistency")


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw dev row cleaned, repeated rows kept."""
    return C.clean(raw_dev(spark, folder), FINAL)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Values nulled per repair rule and column by the cleaning job."""
    return C.cleaning_audit(dedup_dev(spark, folder), FINAL)


def luxury_amenities(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned dev listings with the LuxuryAmenities flag."""
    return with_luxury(clean_once(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of the raw dev table."""
    return C.duplicate_count(raw_dev(spark, folder))


def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct raw dev row."""
    return dedup_dev(spark, folder)


def clean_test_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Test listings cleaned row by row, every id kept."""
    return clean_test(spark, folder)


def clean_csv_export(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Publish the cleaned listings under ``name`` as a headed CSV folder, and read back the latest."""
    def write(path: str) -> list:
        write_csv_folder(clean_once(spark, folder), path)
        return []

    version = publish(spark, name or work_path(spark, "clean_csv"), write)
    return read_csv_folder(spark, version["path"], S.CLEAN_SCHEMA)


def publish_clean(spark: SparkSession, folder: str, name: str, cfg: C.CleaningConfig = FINAL) -> Row:
    """De-duplicate and clean the dev listings and publish them under ``name``, replacing what was there.

    The report says how many raw rows there were, how many of them repeated
    another one, and how many values each repair nulled.  The counts are observed
    while the table is written, so they cost no scan of their own.
    """
    def write(path: str) -> list[tuple[str, str | None, int]]:
        n_rows = P.row_count(raw_dev(spark, folder))
        parsed = C.parse_phase(dedup_dev(spark, folder), cfg)
        repairs = C.audit_expressions(parsed, cfg)
        seen = Observation("repairs")
        parsed = parsed.observe(seen, F.count(F.lit(1)).alias("n_distinct"),
                                *[e.alias(f"a{i}") for i, (_, _, e) in enumerate(repairs)])
        C.repair(parsed, cfg).write.mode("errorifexists").parquet(path)
        got = seen.get
        return [("rows", None, n_rows), ("repeated_rows", None, n_rows - int(got["n_distinct"])),
                *((rule, column, int(got[f"a{i}"])) for i, (rule, column, _) in enumerate(repairs))]

    return publish(spark, name, write)


def raw_to_clean(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Publish the cleaned 31-column dev listings under ``name``, with their report, and read them back."""
    version = publish_clean(spark, folder, name or work_path(spark, "clean_listings"))
    return spark.read.schema(S.CLEAN_SCHEMA).parquet(version["path"])


def cleaning_report(spark: SparkSession, name: str) -> DataFrame:
    """What the latest cleaning run under ``name`` reported: ``measure, column, value``."""
    found = latest(spark, name)
    return spark.createDataFrame(found["report"] if found else [], "measure string, column string, value long")
