"""Rents of comparable flats, rents per selection of amenities, and the table that rent models train on.

Each job takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import schema as S
from tasador.functions.names import folded_name
from tasador.operators.encoding import Encodings
from tasador.operators.overlap import near_pairs, shared_quantiles
from tasador.plans.listings import clean_once, clean_test, dev_features, encodings_path, test_features
from tasador.session import path_exists, reliable_checkpoint, stored, work_path

#: How far a comparable flat may lie from a listing, in metres.
NEARBY = 500.0
#: Amenities whose presence makes a flat a luxury one in the training table.
TRAINING_LUXURY = ["BusinessCenter", "Jacuzzi", "CanchaTennis"]
TRAINING_NUMBERS = ["STotalM2", "Dormitorios", "Banos", "Ambientes", "Cocheras", "LONGITUDE", "LATITUDE", "year",
                    "meses_desde_comienzo", "mes_listing"]
TRAINING_FLAGS = ["Amoblado", "Gimnasio", "Laundry", "Calefaccion", "AireAC", "Estacionamiento", "Seguridad", "Pileta", "SUM"]
#: The names that are encoded: their column in the listings, and in the training table.
LISTED = {"ITE_ADD_STATE_NAME": "zone", "ITE_TIPO_PROD": "unit_type"}
LEVELLED = {"ITE_ADD_CITY_NAME": "city_level", "ITE_ADD_NEIGHBORHOOD_NAME": "neighbourhood_level"}


def amenity_prices(clean: DataFrame, flags: list[str] = S.CLEAN_FLAGS) -> DataFrame:
    """Median rent per neighbourhood and selection of ``flags`` that at least one listing has.

    A listing matches every subset of its amenities.  Rents are counted per
    neighbourhood and exact set of amenities, and each set is linked to its
    subsets, so no listing is copied for a selection.
    """
    have = sum((F.when(F.col(x), F.lit(1 << i)).otherwise(0) for i, x in enumerate(flags)), F.lit(0))
    member = F.struct(folded_name("ITE_ADD_NEIGHBORHOOD_NAME").alias("name"), have.alias("have"))
    rents = reliable_checkpoint(clean.where(F.col(S.TARGET).isNotNull()).select(member.alias("member"), F.col(S.TARGET).alias("v"))
                                .groupBy("member", "v").agg(F.count("*").alias("c")))
    bits = F.filter(F.array(*(F.lit(1 << i) for i in range(len(flags)))), lambda x: x.bitwiseAND(F.col("member.have")) != 0)
    subsets = F.aggregate(bits, F.array(F.lit(0)), lambda done, bit: F.concat(done, F.transform(done, lambda x: x + bit)))
    links = reliable_checkpoint(rents.select("member").distinct().select("member", F.explode(subsets).alias("selected")).select(
        F.struct("member.name", "selected").alias("group"), "member"))
    found = reliable_checkpoint(shared_quantiles(rents, links, [0.5]).select("group.*", "n", F.col("q0").alias("median_rent")))
    base = found.where("selected = 0").select(F.col("name").alias("_name"), F.col("median_rent").alias("base"))
    label = F.concat_ws("+", *(F.when(F.col("selected").bitwiseAND(F.lit(1 << i)) != 0, F.lit(x)) for i, x in enumerate(flags)))
    return found.join(base, F.col("name").eqNullSafe(F.col("_name"))).select(
        F.col("name").alias("neighbourhood"), label.alias("amenities"), "n", "median_rent",
        (F.try_divide(F.col("median_rent") - F.col("base"), F.col("base")) * 100).alias("change_pct"))


def amenity_combination_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The amenity dashboard: median rent per neighbourhood for every selection of amenities."""
    return amenity_prices(clean_once(spark, folder, columns=["ITE_ADD_NEIGHBORHOOD_NAME", *S.CLEAN_FLAGS, S.TARGET]))


def nearby_rents(listings: DataFrame, clean: DataFrame, metres: float = NEARBY) -> DataFrame:
    """Quartiles of the rents of all flats with as many rooms at most ``metres`` from each listing.

    Distances are taken between distinct places, and rents are counted per place
    and number of rooms, so a tower with very many flats is one place.
    """
    place = [F.col("LONGITUDE").alias("lon"), F.col("LATITUDE").alias("lat"), F.col("Ambientes").alias("rooms")]
    known = "lon is not null and lat is not null and rooms is not null"
    rents = reliable_checkpoint(clean.where(F.col(S.TARGET).isNotNull()).select(*place, F.col(S.TARGET).alias("v")).where(known)
                                .groupBy("lon", "lat", "rooms", "v").agg(F.count("*").alias("c")))
    asked = stored(listings.select("id", *place))
    groups = asked.where(known).select("lon", "lat", "rooms").distinct()
    pairs = near_pairs(groups.select("lon", "lat").distinct(), rents.select("lon", "lat").distinct(), metres)
    held = rents.select(F.col("lon").alias("near_lon"), F.col("lat").alias("near_lat"), "rooms").distinct()
    links = reliable_checkpoint(groups.join(pairs, ["lon", "lat"]).join(held, ["near_lon", "near_lat", "rooms"]).select(
        F.struct("lon", "lat", "rooms").alias("group"),
        F.struct(F.col("near_lon").alias("lon"), F.col("near_lat").alias("lat"), "rooms").alias("member")))
    values = rents.select(F.struct("lon", "lat", "rooms").alias("member"), "v", "c")
    found = shared_quantiles(values, links, [0.25, 0.5, 0.75]).select("group.*", "n", "q0", "q1", "q2")
    return asked.join(found, ["lon", "lat", "rooms"], "left").select(
        "id", F.coalesce("n", F.lit(0)).cast("long").alias("n_comparables"), F.col("q0").alias("q1_rent"),
        F.col("q1").alias("median_rent"), F.col("q2").alias("q3_rent"))


def comparable_rents(spark: SparkSession, folder: str) -> DataFrame:
    """Every test listing priced by the flats nearby with as many rooms."""
    return nearby_rents(clean_test(spark, folder), clean_once(
        spark, folder, columns=["LONGITUDE", "LATITUDE", "Ambientes", S.TARGET]))


# ---------------------------------------------------------------- the training table


def _named(features: DataFrame) -> DataFrame:
    return features.withColumns({x: folded_name(x) for x in (*LISTED, *LEVELLED)})


def encode_listings(features: DataFrame, encodings: Encodings) -> DataFrame:
    """Prepared listings as numbers alone; ``target`` comes first where there is one."""
    luxury = F.greatest(*(F.coalesce(F.col(x), F.lit(False)) for x in TRAINING_LUXURY)).cast("int")
    rows = _named(features)
    for column, name in LEVELLED.items():
        rows = encodings.with_level(rows, column, "meses_desde_comienzo", name)
    target = [F.col(S.TARGET).alias("target")] if S.TARGET in features.columns else []
    key = ["id"] if "id" in features.columns else []
    return rows.select(*key, *target, *TRAINING_NUMBERS, *(F.col(x).cast("int").alias(x) for x in TRAINING_FLAGS),
                       luxury.alias("LuxuryAmenities"), *(encodings.one_hot(x).alias(name) for x, name in LISTED.items()),
                       *LEVELLED.values())


def _fit_encodings(spark: SparkSession, folder: str, features: DataFrame) -> Encodings:
    found = Encodings.fit(_named(features), list(LISTED), list(LEVELLED), "meses_desde_comienzo", S.TARGET)
    path = encodings_path(spark, folder)
    if not path_exists(spark, path):
        found.save(path)
    return found


def training_matrix(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The all-numeric table that rent models train on, written and read back; its encodings are stored."""
    features = stored(dev_features(spark, folder).where(F.col(S.TARGET).isNotNull()))
    out = out or work_path(spark, "training", unique=True)
    encode_listings(features, _fit_encodings(spark, folder, features)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def scoring_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The test listings in the columns of the training table, by the stored encodings."""
    path = encodings_path(spark, folder)
    if path_exists(spark, path):
        encodings = Encodings.load(spark, path)
    else:
        encodings = _fit_encodings(spark, folder, dev_features(spark, folder).where(F.col(S.TARGET).isNotNull()))
    return encode_listings(test_features(spark, folder), encodings)
