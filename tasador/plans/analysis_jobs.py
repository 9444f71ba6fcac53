"""Profiling, exploration and feature jobs over the rental listings.

Each job takes (spark, folder) and returns a DataFrame; the folder holds the
``rentals_dev`` and ``rentals_test`` Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import schema as S
from tasador.functions.names import folded_name
from tasador.operators import cleaning as C
from tasador.operators import explore as E
from tasador.operators import features as FE
from tasador.operators import profiling as P
from tasador.operators import quantiles as Q
from tasador.operators.drift import column_drift
from tasador.plans.listings import (clean_dev, clean_once, clean_test, dedup_dev, dev_features, features_of,
                                    fit_preprocess, model_path, preprocess_model, raw_dev, raw_test,
                                    test_features, with_luxury)
from tasador.session import stored, work_path

# ---------------------------------------------------------------- profiling


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the raw dev table before and after de-duplication."""
    return P.table_shape(raw_dev(spark, folder))


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type and non-missing count of every raw column."""
    return P.column_info(raw_dev(spark, folder))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct value of the categorical raw columns with its share of rows."""
    return P.value_frequencies(raw_dev(spark, folder), S.CATEGORICAL_COLS)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per raw column."""
    return P.null_profile(raw_dev(spark, folder))


def detect_flag_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which categorical raw columns look like yes/no flags."""
    return P.detect_flag_columns(raw_dev(spark, folder), S.CATEGORICAL_COLS)


def low_variance_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag-like columns whose yes or no share is under ten percent."""
    return P.low_variance_flags(raw_dev(spark, folder), S.CATEGORICAL_COLS)


def categorical_report(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per categorical raw column."""
    return P.categorical_report(raw_dev(spark, folder), S.CATEGORICAL_COLS)


def describe_all(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every distinct raw row's columns."""
    return P.describe(stored(dedup_dev(spark, folder)))


def approx_describe_all(spark: SparkSession, folder: str) -> DataFrame:
    """describe_all with sketched quartiles and distinct counts."""
    return P.describe(stored(dedup_dev(spark, folder)), approx=True)


def describe_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every cleaned column."""
    return P.describe(clean_dev(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five test listings with the smallest id."""
    return P.preview_rows(raw_test(spark, folder), "id", 5)


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the raw dev and test tables against their expected columns and types."""
    return P.schema_check(
        spark, {"rentals_dev": raw_dev(spark, folder), "rentals_test": raw_test(spark, folder)},
        {"rentals_dev": S.RAW_COLUMNS, "rentals_test": S.TEST_COLUMNS},
        required={"rentals_dev": [S.TARGET, S.LON, S.LAT], "rentals_test": [S.LON, S.LAT]})


# ---------------------------------------------------------------- exploration


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of the cleaned numeric columns."""
    return E.column_box_stats(clean_dev(spark, folder, S.BOX_COLS), S.BOX_COLS)


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics from sketched quartiles."""
    return E.column_box_stats(clean_dev(spark, folder, S.BOX_COLS), S.BOX_COLS, approx=True)


def flag_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Log-rent box statistics per cleaned flag and state."""
    return E.flag_box_stats(clean_dev(spark, folder, [*S.CLEAN_FLAGS, S.TARGET]), S.CLEAN_FLAGS, S.TARGET)


def first_pass_flag_price_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Log-rent box statistics for all twenty flags under the first cleaning configuration."""
    first = clean_dev(spark, folder, [*S.FLAG_COLS, S.TARGET], C.FIRST_CONFIG)
    return E.flag_box_stats(first, S.FLAG_COLS, S.TARGET)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise Pearson correlations of the cleaned numeric features and rent."""
    return E.correlation_matrix(clean_dev(spark, folder, S.NUMERIC_FEATURES + [S.TARGET]), S.NUMERIC_FEATURES + [S.TARGET])


def correlation_after_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise correlations of the prepared features and the logged rent."""
    return E.correlation_matrix(dev_features(spark, folder, [*S.SCALE_COLS, S.TARGET]), S.SCALE_COLS + [S.TARGET])


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of rent clipped to its 5th and 95th percentiles."""
    lv = Q.long_values(clean_dev(spark, folder, [S.TARGET]), [S.TARGET])
    return Q.histogram(lv, ["column"], "v", clip_probs=(0.05, 0.95))


def clipped_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms of the ten numeric features clipped to their 1st and 99th percentiles."""
    lv = Q.long_values(clean_dev(spark, folder, S.NUMERIC_FEATURES), S.NUMERIC_FEATURES)
    return Q.histogram(lv, ["column"], "v", clip_probs=(0.01, 0.99))


def log_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of ln(1 + rent)."""
    logged = FE.log_transform(clean_dev(spark, folder, [S.TARGET]), [S.TARGET])
    return Q.histogram(Q.long_values(logged, [S.TARGET]), ["column"], "v")


def density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of the clipped rent at 200 points."""
    lv = Q.long_values(clean_dev(spark, folder, [S.TARGET]), [S.TARGET])
    return Q.density_curve(lv, ["column"], "v", clip_probs=(0.05, 0.95))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 values of the place and unit columns, the rest as Other."""
    return E.top_categories(clean_dev(spark, folder, S.PLACE_CATEGORIES), S.PLACE_CATEGORIES, 15)


def eda_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 values of the categorical features after preprocessing."""
    return E.top_categories(dev_features(spark, folder, S.FEATURE_CATEGORIES), S.FEATURE_CATEGORIES, 15)


def flag_median_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Median-rent impact of each amenity flag."""
    clean = clean_dev(spark, folder, [*S.CLEAN_FLAGS, S.TARGET])
    return E.flag_median_impact(with_luxury(clean), S.IMPACT_FLAGS, S.TARGET)


def eda_flag_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Median impact of each flag on the prepared features (logged rent)."""
    return E.flag_median_impact(dev_features(spark, folder, [*S.IMPACT_FLAGS, S.TARGET]), S.IMPACT_FLAGS, S.TARGET)


def category_median_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Median-rent impact of each category value."""
    return E.category_median_impact(clean_dev(spark, folder, S.IMPACT_CATEGORIES + [S.TARGET]), S.IMPACT_CATEGORIES, S.TARGET)


def approx_category_median_impact(spark: SparkSession, folder: str) -> DataFrame:
    """category_median_impact from sketched medians."""
    return E.category_median_impact(clean_dev(spark, folder, S.IMPACT_CATEGORIES + [S.TARGET]), S.IMPACT_CATEGORIES, S.TARGET,
                                    approx=True)


def eda_category_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Category impact on the prepared features (logged rent, capped counts)."""
    return E.category_median_impact(dev_features(spark, folder, [*S.IMPACT_CATEGORIES, S.TARGET]), S.IMPACT_CATEGORIES, S.TARGET)


def geo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Rent map points: centroid and clipped, logged rent."""
    return E.geo_points(clean_dev(spark, folder, [S.LON, S.LAT, S.TARGET]), S.LON, S.LAT, S.TARGET, (0.05, 0.99))


def geo_cell_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rent map per centroid: listings and mean clipped log rent."""
    return E.geo_cell_summary(geo_points(spark, folder), S.LON, S.LAT)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded sample of 10,000 rent map points."""
    return E.sample_rows(geo_points(spark, folder), 10000, 42)


# ---------------------------------------------------------------- features


def log_transform(spark: SparkSession, folder: str) -> DataFrame:
    """ln(1 + x) of rent, areas and age on the cleaned listings."""
    return FE.log_transform(clean_once(spark, folder), S.LOG_COLS)


def _bounds_frame(spark, capping: dict) -> DataFrame:
    return spark.createDataFrame([(c, b.get("lower"), b.get("upper")) for c, b in capping.items()],
                                 "column string, lower double, upper double")


def cap_outliers_fit(spark: SparkSession, folder: str) -> DataFrame:
    """1st and 99th percentile bounds of the count columns on cleaned dev listings."""
    return _bounds_frame(spark, FE.fit_capping(clean_dev(spark, folder, S.COUNT_COLS), S.COUNT_COLS, (0.01, 0.99)))


def approx_cap_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Capping bounds from sketched quantiles."""
    return _bounds_frame(spark, FE.fit_capping(clean_once(spark, folder, columns=S.COUNT_COLS + S.AREA_COLS), S.COUNT_COLS + S.AREA_COLS,
                                               (0.01, 0.99), approx=True))


def cap_outliers_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Test listings' counts clipped to the dev bounds."""
    capping = FE.fit_capping(clean_dev(spark, folder, S.COUNT_COLS), S.COUNT_COLS, (0.01, 0.99))
    return FE.apply_capping(clean_test(spark, folder), capping)


def standardize_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and sample deviation of six columns on cleaned dev listings."""
    sc = FE.fit_scaling(clean_once(spark, folder, columns=S.SCALE_COLS), S.SCALE_COLS)
    return spark.createDataFrame([(c, p["n"], p["mean"], p["std"]) for c, p in sc.items()],
                                 "column string, n bigint, mean double, std double")


def standardize_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Test listings standardised with the dev moments."""
    sc = FE.fit_scaling(clean_once(spark, folder, columns=S.SCALE_COLS), S.SCALE_COLS)
    return FE.apply_scaling(clean_test(spark, folder), sc)


def preprocess_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Learned capping bounds and scaling moments, persisted for replay."""
    fit_preprocess(spark, folder)
    return FE.PreprocessModel.saved(spark, model_path(spark, folder))


def clean_to_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Model features of the cleaned dev listings, written and read back."""
    clean = clean_dev(spark, folder)
    model = fit_preprocess(spark, folder, clean)
    out = out or work_path(spark, "features", unique=True)
    features_of(clean, model).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def test_to_features(spark: SparkSession, folder: str) -> DataFrame:
    """Test listings cleaned and prepared with the stored dev preprocessing."""
    return test_features(spark, folder)


def train_test_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the cleaned test listings differ from the cleaned dev listings, column by column."""
    dev, test = clean_dev(spark, folder), stored(clean_test(spark, folder))
    found = column_drift(dev, test, [c for c in dev.columns if c in test.columns])
    return found.withColumnsRenamed({"left_null_pct": "dev_null_pct", "right_null_pct": "test_null_pct"})


def rent_price_by_neighbourhood_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median rent and rent per square metre of each neighbourhood, with counts and position.

    Spellings that differ in case, padding or the encoding of accents are one
    neighbourhood; listings without one are a group of their own.
    """
    name = folded_name("ITE_ADD_NEIGHBORHOOD_NAME")
    clean = clean_once(spark, folder, columns=["ITE_ADD_NEIGHBORHOOD_NAME", "STotalM2", "LONGITUDE", "LATITUDE", S.TARGET])
    rows = stored(clean.select(
        name.alias("neighbourhood"), F.col(S.TARGET).alias("rent"),
        F.try_divide(F.col(S.TARGET), F.col("STotalM2")).alias("rent_m2"), "LONGITUDE", "LATITUDE"))
    placed = F.col("LONGITUDE").isNotNull() & F.col("LATITUDE").isNotNull()
    out = rows.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg(F.when(placed, F.col("LONGITUDE"))).alias("longitude"),
        F.avg(F.when(placed, F.col("LATITUDE"))).alias("latitude"))
    for value in ("rent", "rent_m2"):
        median = Q.exact_quantiles(rows.select("neighbourhood", value), ["neighbourhood"], value, [0.5])
        out = Q.join_on_keys(out, median.select(
            "neighbourhood", F.col("n").alias(f"n_{value}"), F.col("q0").alias(f"median_{value}")), ["neighbourhood"], "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return out.select("neighbourhood", "n_listings", count("n_rent"), "median_rent", count("n_rent_m2"),
                      "median_rent_m2", "longitude", "latitude")
