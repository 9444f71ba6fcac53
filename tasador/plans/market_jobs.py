"""Jobs on the state of the rental market: implausible rents, the rent index, hot spots and restored places.

Each job takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador import schema as S
from tasador.operators import features as FE
from tasador.operators import market as MK
from tasador.plans.analysis_jobs import geo_cell_summary
from tasador.plans.listings import clean_dev, clean_test

#: How far the surroundings of a grid cell reach, in metres: its eight neighbours.
SURROUNDINGS = 300.0


def implausible_rents(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned listing with the rents that are plausible for its neighbourhood and rooms, and a verdict on its own."""
    return MK.check_rents(clean_dev(spark, folder))


def rent_index_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Rents per zone and month for flats of equal size; 100 is the zone's average."""
    clean = clean_dev(spark, folder, [MK.NEIGHBOURHOOD, S.ZONE, "Ambientes", "STotalM2", "year", "mes_listing", S.TARGET])
    bounds = FE.fit_capping(FE.log_transform(clean, ["STotalM2"]), ["STotalM2"], FE.FEATURE_CONFIG.cap_percentiles)
    return MK.plausible_rent_index(clean, bounds["STotalM2"])


def rent_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Where high and low rents cluster on the map, and how far beyond chance."""
    return MK.hot_spots(geo_cell_summary(spark, folder), SURROUNDINGS)


def restore_missing_places(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned test listings with cells, coordinates and place names that dev listings of the same cell tell."""
    return MK.restore_places(clean_test(spark, folder), clean_dev(spark, folder, ["id_grid", S.LON, S.LAT, *MK.NAMES]))
