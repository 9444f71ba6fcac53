"""Questions about the rental market: rents that can't be right, rents over time, and where they cluster.

Each operator reduces the listings to a table of groups (neighbourhoods, months,
grid cells) before anything is compared, so a hot group is one row of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador import schema as S
from tasador.functions.columns import clip, log1p_safe
from tasador.functions.names import folded_name
from tasador.operators.overlap import near_pairs
from tasador.operators.quantiles import BROADCAST_ROWS, exact_quantiles, look_up
from tasador.session import reliable_checkpoint

#: How far a box plot's fences lie from its box, in heights of the box.
FENCE = 1.5

CITY, NEIGHBOURHOOD = "ITE_ADD_CITY_NAME", "ITE_ADD_NEIGHBORHOOD_NAME"
NAMES = [CITY, S.ZONE, NEIGHBOURHOOD]


# ---------------------------------------------------------------- rents


def check_rents(clean: DataFrame) -> DataFrame:
    """Adds ``rent_low, rent_high, rent_check``: whether a rent is plausible among its peers.

    Peers share the neighbourhood, however it is spelt, and the number of rooms;
    NULL is a value of its own in both.  The limits are the box-plot fences of
    ln(1 + rent) among all peers.  A missing rent, or one at or below -1, is not
    judged; limits are NULL where no peer has a rent.
    """
    rows = clean.withColumns({"_place": folded_name(NEIGHBOURHOOD), "_rooms": F.col("Ambientes"), "_y": log1p_safe(F.col(S.TARGET))})
    quartiles = exact_quantiles(rows.select("_place", "_rooms", "_y"), ["_place", "_rooms"], "_y", [0.25, 0.75])
    reach = (F.col("q1") - F.col("q0")) * FENCE
    fences = quartiles.select("_place", "_rooms", (F.col("q0") - reach).alias("_lower"), (F.col("q1") + reach).alias("_upper"))
    y = F.col("_y")
    verdict = F.when(y < F.col("_lower"), "low").when(y > F.col("_upper"), "high").when(y.isNotNull(), "plausible")
    return look_up(rows, fences, ["_place", "_rooms"], most=BROADCAST_ROWS).select(
        *clean.columns, F.expm1("_lower").alias("rent_low"), F.expm1("_upper").alias("rent_high"), verdict.alias("rent_check"))


def rent_index(rows: DataFrame, group: str, month: list[str], rent: Column, size: Column) -> DataFrame:
    """``group, month..., n, rent_index``: rents per group and month for flats of equal size, 100 on average.

    Per group, the logged ``rent`` is a level of its month plus one slope times the
    logged ``size``, by least squares.  The slope comes from what varies inside
    the months, so counts, means and co-moments per month are all it takes.  It is
    0 if sizes don't vary inside any month.  Rows without a rent, a size or a
    month are left out; a NULL group is a group.
    """
    known = rows.select(group, *month, rent.alias("_y"), size.alias("_x")).dropna(subset=["_y", "_x", *month])
    months = known.groupBy(group, *month).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_x").alias("_x"), F.avg("_y").alias("_y"),
        F.covar_pop("_x", "_y").alias("_xy"), F.var_pop("_x").alias("_xx"))
    whole = Window.partitionBy(group)
    slope = F.coalesce(F.try_divide(F.sum(F.col("n") * F.col("_xy")).over(whole), F.sum(F.col("n") * F.col("_xx")).over(whole)), F.lit(0.0))
    levels = months.withColumn("_level", F.col("_y") - slope * F.col("_x"))
    average = F.sum(F.col("n") * F.col("_level")).over(whole) / F.sum("n").over(whole)
    return levels.select(group, *month, "n", (F.exp(F.col("_level") - average) * 100).alias("rent_index"))


def plausible_rent_index(clean: DataFrame, bounds: dict) -> DataFrame:
    """The rent index of each zone over its plausible rents; logged areas are clipped to ``bounds``."""
    size = clip(log1p_safe(F.col("STotalM2")), bounds["lower"], bounds["upper"])
    found = rent_index(check_rents(clean).where("rent_check = 'plausible'"), S.ZONE, ["year", "mes_listing"], log1p_safe(F.col(S.TARGET)), size)
    return found.withColumnRenamed(S.ZONE, "zone")


# ---------------------------------------------------------------- places


def hot_spots(cells: DataFrame, metres: float, value: str = "mean_value") -> DataFrame:
    """``LONGITUDE, LATITUDE, n_cells, local_mean, z``: the Getis-Ord Gi* statistic of every place.

    ``cells`` has one row per place.  ``z`` compares the mean of all places at most
    ``metres`` away, the place itself included, with chance: above 0 high values
    cluster, below 0 low ones.  It is NULL if there is nothing to compare with: one
    place alone, all places within reach, or equal values everywhere.
    """
    cells = reliable_checkpoint(cells.select(F.col(S.LON).alias("lon"), F.col(S.LAT).alias("lat"), F.col(value).alias("x")))
    n, mean, spread = cells.agg(F.count("x"), F.avg("x"), F.stddev_pop("x")).first()
    places = cells.select("lon", "lat")
    near = cells.select(F.col("lon").alias("near_lon"), F.col("lat").alias("near_lat"), "x")
    found = near_pairs(places, places, metres).join(near, ["near_lon", "near_lat"]).groupBy("lon", "lat").agg(
        F.count(F.lit(1)).alias("k"), F.avg("x").alias("local_mean"))
    k, others = F.col("k"), max(n - 1, 1)
    chance = F.sqrt(k * (F.lit(n) - k) / F.lit(others)) * F.lit(spread).cast("double")
    return found.select(F.col("lon").alias(S.LON), F.col("lat").alias(S.LAT), k.alias("n_cells"), "local_mean",
                        F.try_divide(k * (F.col("local_mean") - F.lit(mean).cast("double")), chance).alias("z"))


def _most_frequent(count: str, *values: str) -> Column:
    """Per group, the values with the largest count, the smaller ones of equals; only rows where none is NULL."""
    known = F.lit(True)
    for x in values:
        known = known & F.col(x).isNotNull()
    return F.min(F.when(known, F.struct((-F.col(count)).alias("_c"), *values)))


def restore_places(listings: DataFrame, known: DataFrame) -> DataFrame:
    """Fills missing cells, coordinates and place names of ``listings`` from ``known`` listings in the same grid cell.

    A listing without a cell takes the one that its exact coordinates mostly have.
    Then each missing name becomes the cell's most frequent one, and a position
    that lacks a coordinate the cell's most frequent position.  What no known
    listing tells stays NULL.  ``filled`` names the columns that were filled, in
    table order, joined by ``+``.
    """
    place = [S.LON, S.LAT]
    counted = reliable_checkpoint(known.groupBy("id_grid", *place, *NAMES).agg(F.count(F.lit(1)).alias("n")))
    at = counted.where(" and ".join(f"{x} is not null" for x in ("id_grid", *place))).groupBy(*place, "id_grid").agg(F.sum("n").alias("n"))
    cells = at.groupBy(*place).agg(_most_frequent("n", "id_grid")["id_grid"].alias("_cell"))
    rows = look_up(listings, cells, place, most=BROADCAST_ROWS).withColumn("_cell", F.coalesce("id_grid", "_cell"))

    # One row per cell, column and value; positions count as a pair.
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    told = [F.struct(F.lit(x).alias("what"), F.col(x).alias("text"), number.alias("x"), number.alias("y")) for x in NAMES]
    told.append(F.struct(F.lit("place").alias("what"), text.alias("text"), F.col(S.LON).alias("x"), F.col(S.LAT).alias("y")))
    values = counted.where("id_grid is not null").select(F.col("id_grid").alias("_cell"), "n", F.explode(F.array(*told)).alias("t")).groupBy(
        "_cell", "t.what", "t.text", "t.x", "t.y").agg(F.sum("n").alias("n"))
    wide = values.select("_cell", "n", "x", "y", *(F.when(F.col("what") == x, F.col("text")).alias(x) for x in NAMES)).groupBy("_cell").agg(
        *(_most_frequent("n", x)[x].alias(f"_{x}") for x in NAMES), _most_frequent("n", "x", "y").alias("_place"))
    rows = look_up(rows, wide, ["_cell"], most=BROADCAST_ROWS)

    lacks = F.col(S.LON).isNull() | F.col(S.LAT).isNull()
    new = {"id_grid": F.col("_cell"), **{x: F.coalesce(x, f"_{x}") for x in NAMES},
           **{x: F.when(lacks, F.coalesce(F.col(f"_place.{y}"), F.col(x))).otherwise(F.col(x)) for x, y in zip(place, "xy")}}
    filled = F.concat_ws("+", *(F.when(F.col(x).isNull() & new[x].isNotNull(), F.lit(x)) for x in listings.columns if x in new))
    return rows.select(*(new.get(x, F.col(x)).alias(x) for x in listings.columns), filled.alias("filled"))
