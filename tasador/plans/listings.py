"""Shared building blocks of the listing jobs: load, clean, prepare.

Each function takes the SparkSession and the folder holding the Parquet tables
(``rentals_dev``, ``rentals_test``, ``rental_drops``) and returns a lazy
DataFrame, except where a statistic must be fitted first.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import schema as S
from tasador.operators import cleaning as C
from tasador.operators import features as FE
from tasador.session import path_exists, read_table, stored, work_path

DEV, TEST, DROPS = "rentals_dev", "rentals_test", "rental_drops"
#: The columns that the feature preprocessing learns from.
FITTED = list(dict.fromkeys([*S.LOG_COLS, *S.COUNT_COLS, *S.AREA_COLS, *S.SCALE_COLS]))


def raw_dev(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DEV)


def raw_test(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEST)


def dedup_dev(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw dev rows (all 45 columns, NULL = NULL, NaN = NaN)."""
    return C.drop_duplicates(raw_dev(spark, folder))


def clean_once(spark: SparkSession, folder: str, cfg: C.CleaningConfig = C.FINAL_CONFIG,
               columns: list[str] | None = None) -> DataFrame:
    """The cleaned dev listings, one for each distinct raw row, not stored; only ``columns`` of them if any are named."""
    return C.clean_distinct(raw_dev(spark, folder), cfg, columns)


def clean_dev(spark: SparkSession, folder: str, columns: list[str] | None = None,
              cfg: C.CleaningConfig = C.FINAL_CONFIG) -> DataFrame:
    """The cleaned dev listings for jobs that pass over them more than once.

    Only ``columns`` are stored for the job that asks, all without any; every
    call starts from the table as it is then.
    """
    return stored(clean_once(spark, folder, cfg, columns))


def clean_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test listings cleaned row by row with the dev rules; every id kept."""
    return C.clean(raw_test(spark, folder), C.FINAL_CONFIG)


def data_version(table: DataFrame) -> str:
    """Names the state of a table's files: it changes when one is added, replaced or removed.

    Spark lists the files, so any file system and partitioned folders will do.
    """
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr(tuple(state)).encode()).hexdigest()[:16]


def _fitted_path(spark: SparkSession, folder: str, kind: str) -> str:
    """Where parameters learned on the dev listings lie; the name changes with the data and with the configuration."""
    settings = hashlib.sha1(repr((C.FINAL_CONFIG, FE.FEATURE_CONFIG)).encode()).hexdigest()[:8]
    return work_path(spark, kind, f"{data_version(raw_dev(spark, folder))}-{settings}")


def model_path(spark: SparkSession, folder: str) -> str:
    return _fitted_path(spark, folder, "preprocess")


def encodings_path(spark: SparkSession, folder: str) -> str:
    return _fitted_path(spark, folder, "encodings")


def fit_preprocess(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> FE.PreprocessModel:
    """Fit the feature preprocessing on the cleaned dev listings and store it for later sessions."""
    model = FE.fit(clean_dev(spark, folder, FITTED) if clean is None else clean, FE.FEATURE_CONFIG)
    model.save(spark, model_path(spark, folder))
    return model


def preprocess_model(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> FE.PreprocessModel:
    """The preprocessing last stored for the dev listings as they are now, fitted if there is none."""
    path = model_path(spark, folder)
    return FE.PreprocessModel.load(spark, path) if path_exists(spark, path) else fit_preprocess(spark, folder, clean)


def features_of(df: DataFrame, model: FE.PreprocessModel) -> DataFrame:
    """Replay the preprocessing and add LuxuryAmenities (one projection)."""
    return C.any_flag(FE.transform(df, model, FE.FEATURE_CONFIG), S.LUXURY_COLS, "LuxuryAmenities")


def dev_features(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """clean_to_features rows: fitted on, and applied to, the cleaned dev listings; only ``columns`` if any are named."""
    needed = None if columns is None else [c for c in S.CLEAN_SCHEMA.names if c in {*columns, *FITTED, *S.LUXURY_COLS}]
    clean = clean_dev(spark, folder, needed)
    found = features_of(clean, preprocess_model(spark, folder, clean))
    return found if columns is None else found.select(columns)


def test_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned test listings with the dev preprocessing replayed (never refitted)."""
    model = preprocess_model(spark, folder)
    return features_of(clean_test(spark, folder), model)


def with_luxury(df: DataFrame) -> DataFrame:
    return C.any_flag(df, S.LUXURY_COLS, "LuxuryAmenities")

