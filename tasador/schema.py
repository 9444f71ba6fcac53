"""Column names, types and configuration defaults of the rental listing tables.

The raw export has 45 columns; the cleaning job keeps 31 of them.  The lists
below are the ones the cleaning and exploration jobs work on by default; every
operator takes its column lists as parameters, so these are only defaults.
"""

from __future__ import annotations

from pyspark.sql import types as T

TARGET = "precio_pesos_constantes"
LON, LAT = "LONGITUDE", "LATITUDE"
ZONE = "ITE_ADD_STATE_NAME"

# The 45 raw columns in export order, with the types a CSV reader infers.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("id_grid", "bigint"),
    ("MesListing", "string"),
    ("TIPOPROPIEDAD", "string"),
    ("STotalM2", "double"),
    ("SConstrM2", "double"),
    ("Dormitorios", "double"),
    ("Banos", "double"),
    ("Ambientes", "double"),
    ("SitioOrigen", "string"),
    ("Amoblado", "string"),
    ("Antiguedad", "string"),
    ("Cisterna", "string"),
    ("AccesoInternet", "string"),
    ("BusinessCenter", "string"),
    ("Gimnasio", "string"),
    ("Laundry", "string"),
    ("Calefaccion", "string"),
    ("SalonDeUsosMul", "string"),
    ("AireAC", "string"),
    ("Recepcion", "string"),
    ("Estacionamiento", "string"),
    ("Jacuzzi", "string"),
    ("AreaJuegosInfantiles", "string"),
    ("Chimenea", "string"),
    ("Ascensor", "string"),
    ("SalonFiestas", "string"),
    ("Seguridad", "string"),
    ("Pileta", "string"),
    ("Cocheras", "double"),
    ("PistaJogging", "double"),
    ("EstacionamientoVisitas", "string"),
    ("Lobby", "double"),
    ("LocalesComerciales", "double"),
    ("SistContraIncendios", "string"),
    ("AreaParrillas", "double"),
    ("CanchaTennis", "string"),
    ("AreaCine", "string"),
    ("ITE_ADD_CITY_NAME", "string"),
    ("ITE_ADD_STATE_NAME", "string"),
    ("ITE_ADD_NEIGHBORHOOD_NAME", "string"),
    ("ITE_TIPO_PROD", "string"),
    ("LONGITUDE", "double"),
    ("LATITUDE", "double"),
    ("year", "int"),
    ("precio_pesos_constantes", "double"),
]
RAW_NAMES = [name for name, _ in RAW_COLUMNS]
RAW_TYPES = dict(RAW_COLUMNS)

# The test listings: a listing id, then every raw column but the target.
TEST_COLUMNS: list[tuple[str, str]] = [("id", "bigint")] + [c for c in RAW_COLUMNS if c[0] != TARGET]

_SPARK_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
                "string": T.StringType(), "boolean": T.BooleanType()}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType for a list of (name, type name) pairs."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in columns])


RAW_SCHEMA = struct_of(RAW_COLUMNS)
TEST_SCHEMA = struct_of(TEST_COLUMNS)

# Columns the profiling report treats as categorical.
CATEGORICAL_COLS = [
    "TIPOPROPIEDAD", "MesListing", "SitioOrigen", "Amoblado", "Cisterna", "AccesoInternet",
    "BusinessCenter", "Gimnasio", "Laundry", "Calefaccion", "SalonDeUsosMul", "AireAC",
    "Recepcion", "Estacionamiento", "Jacuzzi", "AreaJuegosInfantiles", "Chimenea", "Ascensor",
    "SalonFiestas", "Seguridad", "Pileta", "EstacionamientoVisitas", "SistContraIncendios",
    "CanchaTennis", "AreaCine", "ITE_ADD_CITY_NAME", "ITE_ADD_STATE_NAME",
    "ITE_ADD_NEIGHBORHOOD_NAME", "ITE_TIPO_PROD",
]

# The twenty amenity flags of the raw export.
FLAG_COLS = [
    "Amoblado", "Gimnasio", "Laundry", "Calefaccion", "SalonDeUsosMul", "AireAC", "Recepcion",
    "Estacionamiento", "Jacuzzi", "Seguridad", "Pileta", "Cisterna", "BusinessCenter",
    "AreaJuegosInfantiles", "Chimenea", "Ascensor", "SalonFiestas", "EstacionamientoVisitas",
    "CanchaTennis", "AccesoInternet",
]

# Columns that are empty, constant or useless in the raw export.
FIRST_DROP_COLS = [
    "PistaJogging", "Lobby", "LocalesComerciales", "AreaParrillas", "TIPOPROPIEDAD",
    "SistContraIncendios", "AreaCine", "SitioOrigen",
]
# Flags that showed no useful effect on rent in the first exploratory pass.
WEAK_FLAG_COLS = ["Cisterna", "AreaJuegosInfantiles", "Chimenea", "EstacionamientoVisitas",
                  "AccesoInternet", "Ascensor"]
DROP_COLS = FIRST_DROP_COLS + WEAK_FLAG_COLS

# The 31 cleaned columns, in output order, and the flags that survive cleaning.
CLEAN_COLUMNS: list[tuple[str, str]] = [
    ("id_grid", "bigint"), ("STotalM2", "double"), ("SConstrM2", "double"),
    ("Dormitorios", "double"), ("Banos", "double"), ("Ambientes", "double"),
    ("Amoblado", "boolean"), ("Antiguedad", "double"), ("BusinessCenter", "boolean"),
    ("Gimnasio", "boolean"), ("Laundry", "boolean"), ("Calefaccion", "boolean"),
    ("AireAC", "boolean"), ("Recepcion", "boolean"), ("Estacionamiento", "boolean"),
    ("Jacuzzi", "boolean"), ("Seguridad", "boolean"), ("Pileta", "boolean"),
    ("Cocheras", "double"), ("CanchaTennis", "boolean"), ("ITE_ADD_CITY_NAME", "string"),
    ("ITE_ADD_STATE_NAME", "string"), ("ITE_ADD_NEIGHBORHOOD_NAME", "string"),
    ("ITE_TIPO_PROD", "string"), ("LONGITUDE", "double"), ("LATITUDE", "double"),
    ("year", "int"), ("precio_pesos_constantes", "double"), ("SUM", "boolean"),
    ("meses_desde_comienzo", "double"), ("mes_listing", "int"),
]
CLEAN_SCHEMA = struct_of(CLEAN_COLUMNS)
CLEAN_FLAGS = ["Amoblado", "BusinessCenter", "Gimnasio", "Laundry", "Calefaccion", "AireAC",
               "Recepcion", "Estacionamiento", "Jacuzzi", "Seguridad", "Pileta", "CanchaTennis",
               "SUM"]

# Exploration defaults.
NUMERIC_FEATURES = ["id_grid", "STotalM2", "SConstrM2", "Dormitorios", "Banos", "Ambientes",
                    "Antiguedad", "Cocheras", "LONGITUDE", "LATITUDE"]
COUNT_COLS = ["Dormitorios", "Banos", "Ambientes", "Cocheras"]
AREA_COLS = ["STotalM2", "SConstrM2"]
LOG_COLS = [TARGET, "STotalM2", "SConstrM2", "Antiguedad"]
SCALE_COLS = ["id_grid", "STotalM2", "SConstrM2", "Antiguedad", "LONGITUDE", "LATITUDE"]
LUXURY_COLS = ["BusinessCenter", "Recepcion", "Estacionamiento", "Jacuzzi", "CanchaTennis"]
IMPACT_FLAGS = ["Amoblado", "BusinessCenter", "Gimnasio", "Laundry", "Calefaccion", "AireAC",
                "Recepcion", "Estacionamiento", "Jacuzzi", "Seguridad", "Pileta", "CanchaTennis",
                "LuxuryAmenities"]
IMPACT_CATEGORIES = ["Dormitorios", "Banos", "Ambientes", "Cocheras", "ITE_ADD_STATE_NAME",
                     "ITE_TIPO_PROD", "year", "mes_listing"]
FEATURE_CATEGORIES = ["Dormitorios", "Banos", "Ambientes", "Amoblado", "BusinessCenter",
                      "Gimnasio", "Laundry", "Calefaccion", "AireAC", "Recepcion",
                      "Estacionamiento", "Jacuzzi", "Seguridad", "Pileta", "Cocheras",
                      "CanchaTennis", "ITE_ADD_STATE_NAME", "ITE_TIPO_PROD", "year",
                      "meses_desde_comienzo", "mes_listing"]
PLACE_CATEGORIES = ["ITE_ADD_CITY_NAME", "ITE_ADD_NEIGHBORHOOD_NAME", "ITE_ADD_STATE_NAME",
                    "ITE_TIPO_PROD", "Ambientes", "mes_listing"]
BOX_COLS = ["STotalM2", "SConstrM2", "Dormitorios", "Banos", "Ambientes", "Antiguedad",
            "Cocheras", TARGET]
