"""Reference SQL (DuckDB dialect) stating what the listing jobs return.

The statements read the tables registered as views under their own names
(``rentals_dev``, ``rentals_test``).  They are built once, at import, from a
few shared fragments -- the cleaning rules are written a single time in SQL
and reused by every statement that starts from cleaned rows.  Tests run them
with DuckDB and compare with the Spark jobs; the jobs never use them.
"""

from __future__ import annotations

from tasador import schema as S

# Unicode white space, as matched at both ends of a flag value.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _q(c: str) -> str:
    return f'"{c}"'


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({_q(c)}) THEN NULL ELSE {_q(c)} END"


def _flag(c: str) -> str:
    t = f"lower(regexp_replace(CAST({_q(c)} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g'))"
    return (f"CASE WHEN {t} IN ('1', '1.0', 'sí', 'si', 'yes') THEN true "
            f"WHEN {t} IN ('0', '0.0', 'no') THEN false END")


def _age(c: str) -> str:
    return (f"CASE WHEN lower({_q(c)}) = 'a estrenar' THEN 0.0 ELSE "
            f"TRY_CAST(NULLIF(regexp_extract({_q(c)}, '([0-9]+)', 1), '') AS DOUBLE) END")


def _moment(c: str) -> str:
    x = _q(c)
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}') THEN TRY_CAST({x} || '-01' AS TIMESTAMP) "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN TRY_CAST({x} AS TIMESTAMP) END")


def _months(m: str) -> str:
    return f"CAST(datediff('day', DATE '2021-01-01', CAST({m} AS DATE)) AS DOUBLE) / 30.44::DOUBLE"


def _month(m: str) -> str:
    return f"CAST(month({m}) AS INTEGER)"


def parsed_sql(src: str, drop, flags, merge: bool, keep_target: bool = True,
               lead=()) -> str:
    """SELECT of the parse phase (drop, flags, merge, age, month, NaN to NULL) over ``src``."""
    out = []
    for c in lead:
        out.append(f"{_q(c)}")
    for name, typ in S.RAW_COLUMNS:
        if name in drop or name == "MesListing":
            continue
        if name == S.TARGET and not keep_target:
            continue
        if merge and name in ("SalonDeUsosMul", "SalonFiestas"):
            continue
        if name in flags:
            out.append(f"{_flag(name)} AS {_q(name)}")
        elif name == "Antiguedad":
            out.append(f"{_age(name)} AS {_q(name)}")
        elif typ == "double":
            out.append(f"{_nan(name)} AS {_q(name)}")
        else:
            out.append(_q(name))
    if merge:
        out.append(f"({_flag('SalonDeUsosMul')}) OR ({_flag('SalonFiestas')}) AS \"SUM\"")
    m = _moment("MesListing")
    out.append(f"{_months(m)} AS meses_desde_comienzo")
    out.append(f"{_month(m)} AS mes_listing")
    return f"SELECT {', '.join(out)} FROM {src}"


def _repaired(src_sql: str, cols) -> str:
    """The repair rules, in order, over a parsed SELECT; returns a SELECT of ``cols``."""
    step1 = (f"SELECT * REPLACE ("
             f"CASE WHEN Cocheras < 0 THEN NULL ELSE Cocheras END AS Cocheras, "
             f"CASE WHEN Banos < 0 THEN NULL ELSE Banos END AS Banos, "
             f"CASE WHEN STotalM2 = 0 THEN NULL ELSE STotalM2 END AS STotalM2, "
             f"CASE WHEN SConstrM2 = 0 THEN NULL ELSE SConstrM2 END AS SConstrM2, "
             f"CASE WHEN Ambientes = 0 THEN NULL ELSE Ambientes END AS Ambientes) FROM ({src_sql})")
    step2 = (f"SELECT * REPLACE ("
             f"CASE WHEN Dormitorios > Ambientes THEN NULL ELSE Dormitorios END AS Dormitorios, "
             f"CASE WHEN SConstrM2 > STotalM2 THEN NULL ELSE SConstrM2 END AS SConstrM2) FROM ({step1})")
    return f"SELECT {', '.join(_q(c) for c in cols)} FROM ({step2})"


CLEAN_NAMES = [n for n, _ in S.CLEAN_COLUMNS]
FLAGS_FINAL = [f for f in S.FLAG_COLS if f not in S.DROP_COLS]

# Cleaned dev listings: distinct raw rows, then the row-by-row rules.
CLEAN_DEV = _repaired(parsed_sql("(SELECT DISTINCT * FROM rentals_dev)", S.DROP_COLS,
                                 S.FLAG_COLS, True), CLEAN_NAMES)
# Every raw dev row cleaned, repeats kept.
CLEAN_ROWS = _repaired(parsed_sql("rentals_dev", S.DROP_COLS, S.FLAG_COLS, True), CLEAN_NAMES)
# Test listings cleaned row by row.
CLEAN_TEST = _repaired(parsed_sql("rentals_test", S.DROP_COLS, S.FLAG_COLS, True,
                                  keep_target=False, lead=("id",)),
                       ["id"] + [c for c in CLEAN_NAMES if c != S.TARGET])


def _replace_all(exprs: dict) -> str:
    """SELECT over rentals_dev with some columns replaced, order kept."""
    cols = [f"{exprs[n]} AS {_q(n)}" if n in exprs else _q(n) for n in S.RAW_NAMES]
    return f"SELECT {', '.join(cols)} FROM rentals_dev"


DROP_COLUMNS = f"SELECT {', '.join(_q(c) for c in S.RAW_NAMES if c not in S.DROP_COLS)} FROM rentals_dev"
NORMALIZE_FLAGS = _replace_all({c: _flag(c) for c in S.FLAG_COLS})
MERGE_FLAGS = (f"SELECT * EXCLUDE (SalonDeUsosMul, SalonFiestas), "
               f"SalonDeUsosMul OR SalonFiestas AS \"SUM\" FROM ({NORMALIZE_FLAGS})")
PARSE_AGE = _replace_all({"Antiguedad": _age("Antiguedad")})
DATE_FEATURES = (f"SELECT * EXCLUDE (MesListing), {_months(_moment('MesListing'))} AS meses_desde_comienzo, "
                 f"{_month(_moment('MesListing'))} AS mes_listing FROM rentals_dev")
NULL_NEGATIVES = _replace_all({c: f"CASE WHEN isnan({_q(c)}) OR {_q(c)} < 0 THEN NULL ELSE {_q(c)} END"
                               for c in ("Cocheras", "Banos")})
NULL_ZERO_AREAS = _replace_all({c: f"CASE WHEN isnan({_q(c)}) OR {_q(c)} = 0 THEN NULL ELSE {_q(c)} END"
                                for c in ("STotalM2", "SConstrM2")})
NULL_ZERO_COUNTS = _replace_all({"Ambientes": "CASE WHEN isnan(Ambientes) OR Ambientes = 0 THEN NULL ELSE Ambientes END"})
NULL_COUNT_OVER_TOTAL = _replace_all({
    "Ambientes": _nan("Ambientes"),
    "Dormitorios": "CASE WHEN isnan(Dormitorios) THEN NULL WHEN NOT isnan(Ambientes) AND Dormitorios > Ambientes THEN NULL ELSE Dormitorios END"})
NULL_AREA_OVER_TOTAL = _replace_all({
    "STotalM2": _nan("STotalM2"),
    "SConstrM2": "CASE WHEN isnan(SConstrM2) THEN NULL WHEN NOT isnan(STotalM2) AND SConstrM2 > STotalM2 THEN NULL ELSE SConstrM2 END"})
LUXURY_AMENITIES = (f"SELECT *, " + " OR ".join(f"coalesce({_q(c)}, false)" for c in S.LUXURY_COLS)
                    + f" AS LuxuryAmenities FROM ({CLEAN_DEV})")
DUPLICATE_COUNT = ("SELECT CAST(count(*) AS BIGINT) AS n_rows, "
                   "CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM rentals_dev)) AS BIGINT) AS n_distinct, "
                   "CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rentals_dev)) AS BIGINT) "
                   "AS n_duplicates FROM rentals_dev")
DROP_DUPLICATES = "SELECT DISTINCT * FROM rentals_dev"
TABLE_SHAPE = ("SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows, 45 AS n_columns FROM rentals_dev "
               "UNION ALL SELECT 'deduplicated', CAST(count(*) AS BIGINT), 45 FROM (SELECT DISTINCT * FROM rentals_dev)")

_PARSED_DEDUP = parsed_sql("(SELECT DISTINCT * FROM rentals_dev)", S.DROP_COLS, S.FLAG_COLS, True)
CLEANING_AUDIT = f"""
WITH p AS ({_PARSED_DEDUP}),
s1 AS (SELECT *, CASE WHEN STotalM2 = 0 THEN NULL ELSE STotalM2 END AS t2,
              CASE WHEN SConstrM2 = 0 THEN NULL ELSE SConstrM2 END AS c2,
              CASE WHEN Ambientes = 0 THEN NULL ELSE Ambientes END AS a2 FROM p)
SELECT 'negative' AS rule, 'Cocheras' AS "column", CAST(count_if(Cocheras < 0) AS BIGINT) AS n_nulled FROM s1
UNION ALL SELECT 'negative', 'Banos', CAST(count_if(Banos < 0) AS BIGINT) FROM s1
UNION ALL SELECT 'zero_surface', 'STotalM2', CAST(count_if(STotalM2 = 0) AS BIGINT) FROM s1
UNION ALL SELECT 'zero_surface', 'SConstrM2', CAST(count_if(SConstrM2 = 0) AS BIGINT) FROM s1
UNION ALL SELECT 'zero_rooms', 'Ambientes', CAST(count_if(Ambientes = 0) AS BIGINT) FROM s1
UNION ALL SELECT 'room_inconsistency', 'Dormitorios', CAST(count_if(Dormitorios > a2) AS BIGINT) FROM s1
UNION ALL SELECT 'surface_inconsistency', 'SConstrM2', CAST(count_if(c2 > t2) AS BIGINT) FROM s1
"""


def _missing(c: str, typ: str) -> str:
    return f"({_q(c)} IS NULL OR isnan({_q(c)}))" if typ == "double" else f"({_q(c)} IS NULL)"


COLUMN_INFO = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{n}' AS \"column\", '{t}' AS dtype, "
    f"CAST(count_if(NOT {_missing(n, t)}) AS BIGINT) AS non_null FROM rentals_dev"
    for i, (n, t) in enumerate(S.RAW_COLUMNS))
NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{n}' AS \"column\", CAST(count_if({_missing(n, t)}) AS BIGINT) AS n_null, "
    f"100.0 * count_if({_missing(n, t)}) / count(*) AS null_pct FROM rentals_dev"
    for n, t in S.RAW_COLUMNS)
VALUE_FREQUENCIES = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({_q(c)} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n, "
    f"100.0 * count(*) / (SELECT count(*) FROM rentals_dev) AS pct FROM rentals_dev GROUP BY {_q(c)}"
    for c in S.CATEGORICAL_COLS)
DETECT_FLAG_COLUMNS = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", coalesce(bool_or(lower({_q(c)}) IN ('si', 'sí', 'no')), false) AS is_flag "
    f"FROM rentals_dev" for c in S.CATEGORICAL_COLS)
_YESNO = " UNION ALL ".join(
    f"SELECT '{c}' AS col, coalesce(bool_or(lower({_q(c)}) IN ('si', 'sí', 'no')), false) AS is_flag, "
    f"count_if(lower({_q(c)}) IN ('si', 'sí', 'yes')) AS y, count_if(lower({_q(c)}) = 'no') AS n "
    f"FROM rentals_dev" for c in S.CATEGORICAL_COLS)
LOW_VARIANCE_FLAGS = f"""
SELECT col AS "column",
       CASE WHEN y + n > 0 THEN 100.0 * y / (y + n) END AS true_pct,
       CASE WHEN y + n > 0 THEN 100.0 * n / (y + n) END AS false_pct,
       coalesce(CASE WHEN y + n > 0 THEN 100.0 * y / (y + n) < 10 OR 100.0 * n / (y + n) < 10 END, false)
         AS low_variance
FROM ({_YESNO}) WHERE is_flag
"""


def _long(src: str, cols, key="column", val="v") -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS {key}, CAST({_q(c)} AS DOUBLE) AS {val} FROM ({src})" for c in cols)


BOX_STATS = f"""
WITH l AS ({_long(CLEAN_DEV, S.BOX_COLS)}),
q AS (SELECT "column", count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l WHERE v IS NOT NULL GROUP BY "column"),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lof, q3 + 1.5 * (q3 - q1) AS hif FROM q)
SELECT f."column", CAST(f.n AS BIGINT) AS n, q1, median, q3,
       least(min(v) FILTER (WHERE v >= lof), q1) AS whisker_lo,
       greatest(max(v) FILTER (WHERE v <= hif), q3) AS whisker_hi,
       CAST(count_if(v < lof OR v > hif) AS BIGINT) AS n_outliers
FROM f JOIN l ON l."column" = f."column" AND l.v IS NOT NULL
GROUP BY f."column", f.n, q1, median, q3
"""


def _flag_boxes(clean_sql: str, flags) -> str:
    longs = " UNION ALL ".join(
        f"SELECT '{c}' AS flag, CASE WHEN {_q(c)} THEN 'true' WHEN NOT {_q(c)} THEN 'false' ELSE 'unknown' END "
        f"AS state, CASE WHEN {_q(S.TARGET)} > -1 THEN ln(1 + {_q(S.TARGET)}) END AS v FROM ({clean_sql})"
        for c in flags)
    return f"""
WITH l AS (SELECT * FROM ({longs}) WHERE v IS NOT NULL),
q AS (SELECT flag, state, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY flag, state),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lof, q3 + 1.5 * (q3 - q1) AS hif FROM q)
SELECT f.flag, f.state, CAST(f.n AS BIGINT) AS n, q1, median, q3,
       least(min(v) FILTER (WHERE v >= lof), q1) AS whisker_lo,
       greatest(max(v) FILTER (WHERE v <= hif), q3) AS whisker_hi,
       CAST(count_if(v < lof OR v > hif) AS BIGINT) AS n_outliers
FROM f JOIN l ON l.flag = f.flag AND l.state = f.state
GROUP BY f.flag, f.state, f.n, q1, median, q3
"""


FLAG_BOX_STATS = _flag_boxes(CLEAN_DEV, S.CLEAN_FLAGS)
_FIRST_CLEAN = _repaired(parsed_sql("(SELECT DISTINCT * FROM rentals_dev)", S.FIRST_DROP_COLS,
                                    S.FLAG_COLS, False),
                         [n for n in S.RAW_NAMES if n not in S.FIRST_DROP_COLS and n != "MesListing"])
FIRST_PASS_FLAG_PRICE_BOXES = _flag_boxes(_FIRST_CLEAN, S.FLAG_COLS)

CAP_OUTLIERS_FIT = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", quantile_cont({_q(c)}, 0.01) AS lower, quantile_cont({_q(c)}, 0.99) AS upper "
    f"FROM ({CLEAN_DEV})" for c in S.COUNT_COLS)
STANDARDIZE_FIT = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count({_q(c)}) AS BIGINT) AS n, avg({_q(c)}) AS mean, "
    f"stddev_samp({_q(c)}) AS std FROM ({CLEAN_DEV})" for c in S.SCALE_COLS)


def _corr(src: str, cols) -> str:
    parts = []
    for a in cols:
        for b in cols:
            both = f"{_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL"
            varying = (f"min({_q(a)}) FILTER (WHERE {both}) < max({_q(a)}) FILTER (WHERE {both}) AND "
                       f"min({_q(b)}) FILTER (WHERE {both}) < max({_q(b)}) FILTER (WHERE {both})")
            r = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({_q(b)}, {_q(a)})))"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                         f"CASE WHEN count_if({both}) >= 2 AND {varying} THEN {r} END AS r, "
                         f"CAST(count_if({both}) AS BIGINT) AS n FROM c")
    return f"WITH c AS MATERIALIZED ({src}) " + " UNION ALL ".join(parts)


CORRELATION_MATRIX = _corr(CLEAN_DEV, S.NUMERIC_FEATURES + [S.TARGET])

LOG_TRANSFORM = (f"SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN {_q(c)} > -1 THEN ln(1 + {_q(c)}) END AS {_q(c)}" for c in S.LOG_COLS)
    + f") FROM ({CLEAN_DEV})")

_IMPACT_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({_q(c)} AS VARCHAR) AS value, TRY_CAST({_q(c)} AS DOUBLE) AS k, "
    f"{_q(S.TARGET)} AS y FROM ({CLEAN_DEV}) WHERE {_q(c)} IS NOT NULL" for c in S.IMPACT_CATEGORIES)
CATEGORY_MEDIAN_IMPACT = f"""
WITH m AS (SELECT quantile_cont({_q(S.TARGET)}, 0.5) AS big_m FROM ({CLEAN_DEV})),
g AS (SELECT "column", value, max(k) AS k, quantile_cont(y, 0.5) AS median FROM ({_IMPACT_LONG})
      GROUP BY "column", value),
i AS (SELECT g.*, CASE WHEN big_m IS NULL OR big_m = 0 THEN NULL ELSE 100.0 * (median - big_m) / big_m END
              AS impact_pct FROM g, m)
SELECT "column", value, median, impact_pct,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY
            CASE WHEN "column" IN ('ITE_ADD_STATE_NAME', 'ITE_TIPO_PROD') THEN NULL ELSE k END ASC NULLS LAST,
            CASE WHEN "column" IN ('ITE_ADD_STATE_NAME', 'ITE_TIPO_PROD') THEN impact_pct END DESC NULLS LAST,
            value ASC) AS INTEGER) AS position
FROM i
"""

_LUX = LUXURY_AMENITIES
FLAG_MEDIAN_IMPACT = f"""
WITH m AS (SELECT quantile_cont({_q(S.TARGET)}, 0.5) AS big_m FROM ({_LUX})),
f AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS flag, quantile_cont({_q(S.TARGET)}, 0.5) FILTER (WHERE {_q(c)}) AS med FROM ({_LUX})"
    for c in S.IMPACT_FLAGS)}),
i AS (SELECT flag, CASE WHEN big_m IS NULL OR big_m = 0 THEN NULL WHEN med IS NULL THEN 0.0
                        ELSE 100.0 * (med - big_m) / big_m END AS impact_pct FROM f, m)
SELECT flag, impact_pct, CAST(row_number() OVER (ORDER BY impact_pct DESC NULLS LAST, flag) AS INTEGER)
       AS position FROM i
"""

GEO_POINTS = f"""
WITH c AS ({CLEAN_DEV}),
b AS (SELECT quantile_cont({_q(S.TARGET)}, 0.05) AS lo, quantile_cont({_q(S.TARGET)}, 0.99) AS hi FROM c),
v AS (SELECT LONGITUDE, LATITUDE, least(greatest({_q(S.TARGET)}, lo), hi) AS y FROM c, b
      WHERE {_q(S.TARGET)} IS NOT NULL)
SELECT LONGITUDE, LATITUDE, CASE WHEN y > -1 THEN ln(1 + y) END AS value FROM v
WHERE LONGITUDE IS NOT NULL AND LATITUDE IS NOT NULL AND y > -1
"""
GEO_CELL_SUMMARY = (f"SELECT LONGITUDE, LATITUDE, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean_value "
                    f"FROM ({GEO_POINTS}) GROUP BY LONGITUDE, LATITUDE")
PREVIEW_ROWS = "SELECT * FROM rentals_test ORDER BY id LIMIT 5"

def _describe(src: str, columns) -> str:
    parts = []
    for name, typ in columns:
        if typ in ("double", "bigint", "int"):
            x = f"CASE WHEN isnan(CAST({_q(name)} AS DOUBLE)) THEN NULL ELSE CAST({_q(name)} AS DOUBLE) END"
            parts.append(
                f"SELECT '{name}' AS \"column\", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, "
                f"stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q25, "
                f"quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max, "
                f"CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq "
                f"FROM (SELECT {x} AS x FROM c)")
        else:
            v = f"CAST({_q(name)} AS VARCHAR)"
            grp = f"(SELECT {v} AS v, count(*) AS n FROM c WHERE {_q(name)} IS NOT NULL GROUP BY 1)"
            parts.append(
                f"SELECT '{name}', CAST(count({_q(name)}) AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL, NULL, "
                f"CASE WHEN count({_q(name)}) = 0 THEN NULL ELSE CAST(count(DISTINCT {v}) AS BIGINT) END, "
                f"(SELECT v FROM {grp} ORDER BY n DESC, v ASC LIMIT 1), "
                f"(SELECT CAST(n AS BIGINT) FROM {grp} ORDER BY n DESC, v ASC LIMIT 1) FROM c")
    return f"WITH c AS MATERIALIZED ({src}) " + " UNION ALL ".join(parts)


DESCRIBE_ALL = _describe("SELECT DISTINCT * FROM rentals_dev", S.RAW_COLUMNS)
DESCRIBE_CLEAN = _describe(CLEAN_DEV, S.CLEAN_COLUMNS)


def _top(src: str, columns, top_n: int = 15) -> str:
    types = dict(S.CLEAN_COLUMNS)
    longs = []
    for c in columns:
        num = types[c] in ("double", "bigint", "int", "boolean")
        key = f"CAST(CAST({_q(c)} AS INTEGER) AS DOUBLE)" if types[c] == "boolean" else (
            f"CAST({_q(c)} AS DOUBLE)" if num else "CAST(NULL AS DOUBLE)")
        longs.append(f"SELECT '{c}' AS col, {'true' if num else 'false'} AS num, "
                     f"CAST({_q(c)} AS VARCHAR) AS label, {key} AS k FROM c WHERE {_q(c)} IS NOT NULL")
    return f"""
WITH c AS MATERIALIZED ({src}),
l AS ({" UNION ALL ".join(longs)}),
g AS (SELECT col, num, label, k, count(*) AS n FROM l GROUP BY col, num, label, k),
t AS (SELECT col, count(*) AS d, sum(n) AS total FROM g GROUP BY col),
r AS (SELECT g.*, t.d, t.total,
             row_number() OVER (PARTITION BY g.col ORDER BY n DESC, k ASC NULLS LAST, label ASC) AS rn,
             row_number() OVER (PARTITION BY g.col ORDER BY k ASC, label ASC) AS rv
      FROM g JOIN t USING (col)),
kept AS (SELECT col, label, n, CASE WHEN d <= {top_n} AND num THEN rv ELSE rn END AS position
         FROM r WHERE rn <= {top_n})
SELECT col AS "column", label, CAST(n AS BIGINT) AS n, CAST(position AS INTEGER) AS position FROM kept
UNION ALL
SELECT t.col, 'Other', CAST(t.total - (SELECT sum(n) FROM kept WHERE kept.col = t.col) AS BIGINT), {top_n + 1}
FROM t WHERE t.d > {top_n}
"""


TOP_CATEGORIES = _top(CLEAN_DEV, S.PLACE_CATEGORIES)


def _histogram(values_sql: str, clip) -> str:
    """Equal-width histogram of (column, v) rows; bins by the automatic width rule."""
    lo_p, hi_p = clip if clip else (0.0, 1.0)
    return f"""
WITH r AS MATERIALIZED (SELECT "column", v FROM ({values_sql}) WHERE v IS NOT NULL AND NOT isnan(v)),
b AS (SELECT "column", count(*) AS n, quantile_cont(v, {lo_p}) AS a, quantile_cont(v, {hi_p}) AS b
      FROM r GROUP BY "column"),
x AS (SELECT r."column", least(greatest(v, a), b) AS cv FROM r JOIN b USING ("column")),
s AS (SELECT "column", avg(cv) AS mean, quantile_cont(cv, 0.25) AS q25, quantile_cont(cv, 0.75) AS q75
      FROM x GROUP BY "column"),
p AS (SELECT b.*, s.mean, CASE WHEN b.b > b.a THEN CAST(ceil((b.b - b.a) / least(
          (b.b - b.a) / (log2(n) + 1.0),
          greatest(2.0 * (q75 - q25) * pow(n, -1.0 / 3.0), (b.b - b.a) / sqrt(n) / 2.0))) AS BIGINT)
          ELSE 1 END AS k
      FROM b JOIN s USING ("column")),
i0 AS (SELECT x."column", cv, p.a, p.b, p.k, (p.b - p.a) / p.k AS step,
              least(greatest(CAST(floor(((cv - p.a) / (p.b - p.a)) * p.k) AS BIGINT), 0), p.k - 1) AS idx
       FROM x JOIN p USING ("column") WHERE p.b > p.a),
i1 AS (SELECT *, CASE WHEN cv < idx * step + a THEN idx - 1 ELSE idx END AS j FROM i0),
i2 AS (SELECT "column", CASE WHEN j != k - 1 AND cv >= (CASE WHEN j + 1 >= k THEN b ELSE (j + 1) * step + a END)
                         THEN j + 1 ELSE j END + 1 AS bin FROM i1
       UNION ALL SELECT x."column", 1 FROM x JOIN p USING ("column") WHERE NOT p.b > p.a),
c AS (SELECT "column", bin, count(*) AS n FROM i2 GROUP BY "column", bin),
bins AS (SELECT "column", a, b, k, mean, unnest(range(1, k + 1)) AS bin FROM p)
SELECT bins."column", CAST(bins.bin AS INTEGER) AS bin,
       (bins.bin - 1) * ((b - a) / k) + a AS lo,
       CASE WHEN bins.bin = k THEN b ELSE bins.bin * ((b - a) / k) + a END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n, mean
FROM bins LEFT JOIN c ON c."column" = bins."column" AND c.bin = bins.bin
"""


HISTOGRAM = _histogram(_long(CLEAN_DEV, [S.TARGET]), (0.05, 0.95))
CLIPPED_HISTOGRAMS = _histogram(_long(CLEAN_DEV, S.NUMERIC_FEATURES), (0.01, 0.99))
LOG_PRICE_HISTOGRAM = _histogram(
    f"SELECT '{S.TARGET}' AS \"column\", CASE WHEN {_q(S.TARGET)} > -1 THEN ln(1 + {_q(S.TARGET)}) END AS v "
    f"FROM ({CLEAN_DEV})", None)


# Query name -> reference statement.
REFERENCE_SQL = {
    "drop_columns": DROP_COLUMNS,
    "normalize_flags": NORMALIZE_FLAGS,
    "merge_flags": MERGE_FLAGS,
    "parse_age": PARSE_AGE,
    "date_features": DATE_FEATURES,
    "null_negatives": NULL_NEGATIVES,
    "null_zero_areas": NULL_ZERO_AREAS,
    "null_zero_counts": NULL_ZERO_COUNTS,
    "null_count_over_total": NULL_COUNT_OVER_TOTAL,
    "null_area_over_total": NULL_AREA_OVER_TOTAL,
    "clean_rows": CLEAN_ROWS,
    "raw_to_clean": CLEAN_DEV,
    "clean_csv_export": CLEAN_DEV,
    "clean_test_listings": CLEAN_TEST,
    "luxury_amenities": LUXURY_AMENITIES,
    "duplicate_count": DUPLICATE_COUNT,
    "drop_duplicates": DROP_DUPLICATES,
    "cleaning_audit": CLEANING_AUDIT,
    "table_shape": TABLE_SHAPE,
    "column_info": COLUMN_INFO,
    "null_profile": NULL_PROFILE,
    "value_frequencies": VALUE_FREQUENCIES,
    "detect_flag_columns": DETECT_FLAG_COLUMNS,
    "low_variance_flags": LOW_VARIANCE_FLAGS,
    "box_stats": BOX_STATS,
    "flag_box_stats": FLAG_BOX_STATS,
    "first_pass_flag_price_boxes": FIRST_PASS_FLAG_PRICE_BOXES,
    "cap_outliers_fit": CAP_OUTLIERS_FIT,
    "standardize_fit": STANDARDIZE_FIT,
    "correlation_matrix": CORRELATION_MATRIX,
    "log_transform": LOG_TRANSFORM,
    "category_median_impact": CATEGORY_MEDIAN_IMPACT,
    "flag_median_impact": FLAG_MEDIAN_IMPACT,
    "geo_points": GEO_POINTS,
    "geo_cell_summary": GEO_CELL_SUMMARY,
    "preview_rows": PREVIEW_ROWS,
    "describe_all": DESCRIBE_ALL,
    "describe_clean": DESCRIBE_CLEAN,
    "top_categories": TOP_CATEGORIES,
    "histogram": HISTOGRAM,
    "clipped_histograms": CLIPPED_HISTOGRAMS,
    "log_price_histogram": LOG_PRICE_HISTOGRAM,
}
