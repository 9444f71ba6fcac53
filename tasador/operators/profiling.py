"""Column profiling: shape, types, missing values, value frequencies, flag detection.

Each report reads the table once: per-column statistics are expressions of a
single aggregation, or of one ``groupBy(column, value)`` over the stacked
columns (map-side combined, so a value repeated a billion times is one row
before the shuffle).  Only one-row totals reach the driver.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.functions.columns import nan_to_null
from tasador.operators.cleaning import copies
from tasador.operators.quantiles import approx_quantiles, exact_quantiles, long_values

# Lower-cased values that mark a column as a yes/no flag (not trimmed).
FLAG_MARKERS = ["si", "sí", "no"]
# Lower-cased answers counted as yes / no when measuring how unbalanced a flag is.
YES_ANSWERS = ["si", "sí", "yes"]
NO_ANSWERS = ["no"]


def _q(c: str):
    return F.col(f"`{c}`")


def _is_float(dt) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _missing(c: str, dt):
    """NULL, or NaN in a floating-point column."""
    x = _q(c)
    return (x.isNull() | F.isnan(x)) if _is_float(dt) else x.isNull()


def row_count(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).first()[0])


def table_shape(raw: DataFrame) -> DataFrame:
    """Row and column counts before and after removing repeated rows, in one shuffle."""
    tot = copies(raw).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw"),
                          F.count(F.lit(1)).cast("bigint").alias("dedup"))
    ncol = len(raw.columns)
    return tot.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("n_rows"),
                 F.lit(ncol).alias("n_columns")),
        F.struct(F.lit("deduplicated").alias("stage"), F.col("dedup").alias("n_rows"),
                 F.lit(ncol).alias("n_columns")))).alias("s")).select("s.*")


def column_info(df: DataFrame) -> DataFrame:
    """(position, column, dtype, non_null) for every column, in one aggregation."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(~_missing(f.name, f.dataType)).alias(f"c{i}")
                   for i, f in enumerate(fields)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("dtype"),
                 F.col(f"c{i}").cast("bigint").alias("non_null"))
        for i, f in enumerate(fields)])).alias("s")).select("s.*")


def null_profile(df: DataFrame) -> DataFrame:
    """(column, n_null, null_pct): missing values per column, in one aggregation."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(f.name, f.dataType)).alias(f"c{i}")
                   for i, f in enumerate(fields)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"c{i}").cast("bigint").alias("n_null"),
                 F.try_divide(F.lit(100.0) * F.col(f"c{i}"), F.col("_rows")).alias("null_pct"))
        for i, f in enumerate(fields)])).alias("s")).select("s.*")


def _stack_text(df: DataFrame, cols) -> DataFrame:
    """(column, value) rows with values as exact text; NULL stays NULL."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _q(c).cast("string").alias("value")) for c in cols
    ])).alias("s")).select("s.column", "s.value")


def value_counts_text(df: DataFrame, cols) -> DataFrame:
    """(column, value, n): every distinct text value per column, NULL included."""
    return _stack_text(df, cols).groupBy("column", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


def value_frequencies(df: DataFrame, cols) -> DataFrame:
    """(column, value, n, pct): count and share of all rows of each distinct value."""
    found = [c for c in cols if c in df.columns]
    rows = row_count(df)
    vc = value_counts_text(df, found)
    return vc.withColumn("pct", F.try_divide(F.lit(100.0) * F.col("n"), F.lit(float(rows))))


def _flag_aggs(c: str):
    low = F.lower(_q(c).cast("string"))
    return [F.coalesce(F.max(low.isin(FLAG_MARKERS)), F.lit(False)),
            F.count_if(low.isin(YES_ANSWERS)), F.count_if(low.isin(NO_ANSWERS))]


def _flag_table(df: DataFrame, cols) -> DataFrame:
    """(column, is_flag, n_yes, n_no) in one aggregation."""
    aggs = []
    for i, c in enumerate(cols):
        f, y, n = _flag_aggs(c)
        aggs += [f.alias(f"f{i}"), y.alias(f"y{i}"), n.alias(f"n{i}")]
    agg = df.agg(*aggs)
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"f{i}").alias("is_flag"),
                 F.col(f"y{i}").cast("bigint").alias("n_yes"),
                 F.col(f"n{i}").cast("bigint").alias("n_no"))
        for i, c in enumerate(cols)])).alias("s")).select("s.*")


def detect_flag_columns(df: DataFrame, cols) -> DataFrame:
    """(column, is_flag): some lower-cased (untrimmed) value is 'si', 'sí' or 'no'."""
    found = [c for c in cols if c in df.columns]
    return _flag_table(df, found).select("column", "is_flag")


def _shares(yes, no, threshold: float):
    total = yes + no
    tp = F.when(total > 0, F.lit(100.0) * yes / total)
    fp = F.when(total > 0, F.lit(100.0) * no / total)
    low = F.coalesce((tp < threshold) | (fp < threshold), F.lit(False))
    return tp, fp, low


def low_variance_flags(df: DataFrame, cols, threshold: float = 10.0) -> DataFrame:
    """(column, true_pct, false_pct, low_variance) for the flag-like columns."""
    found = [c for c in cols if c in df.columns]
    t = _flag_table(df, found).where("is_flag")
    tp, fp, low = _shares(F.col("n_yes"), F.col("n_no"), threshold)
    return t.select("column", tp.alias("true_pct"), fp.alias("false_pct"), low.alias("low_variance"))


def categorical_report(df: DataFrame, cols, threshold: float = 10.0) -> DataFrame:
    """One summary row per listed column, absent ones included with present = false."""
    spark = df.sparkSession
    found = [c for c in cols if c in df.columns]
    missing = [c for c in cols if c not in df.columns]
    if missing:
        warnings.warn(f"categorical_report: columns not found: {', '.join(missing)}", stacklevel=2)
    rows = row_count(df)
    vc = value_counts_text(df, found)
    low = F.lower(F.col("value"))
    per = vc.groupBy("column").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.max(low.isin(FLAG_MARKERS)), F.lit(False)).alias("is_flag"),
        F.coalesce(F.sum(F.when(low.isin(YES_ANSWERS), F.col("n"))), F.lit(0)).alias("_y"),
        F.coalesce(F.sum(F.when(low.isin(NO_ANSWERS), F.col("n"))), F.lit(0)).alias("_no"))
    tp, fp, lowv = _shares(F.col("_y"), F.col("_no"), threshold)
    flag = F.col("is_flag")
    per = per.select("column", F.lit(True).alias("present"), "n_values", "n_null",
                     F.try_divide(F.lit(100.0) * F.col("n_null"), F.lit(float(rows))).alias("null_pct"),
                     "is_flag", F.when(flag, tp).alias("true_pct"), F.when(flag, fp).alias("false_pct"),
                     F.when(flag, lowv).alias("low_variance"))
    names = spark.createDataFrame([(c, i, c in found) for i, c in enumerate(cols)],
                                  "column string, _pos int, present boolean")
    out = names.join(per.drop("present"), "column", "left")
    return out.select("column", "present",
                      "n_values", "n_null", "null_pct", "is_flag", "true_pct", "false_pct",
                      "low_variance", "_pos").orderBy("_pos").drop("_pos")


# ---------------------------------------------------------------- describe

DESCRIBE_SCHEMA = ("column string, count bigint, mean double, std double, min double, q25 double, "
                   "q50 double, q75 double, max double, n_unique bigint, top string, freq bigint")


def describe(df: DataFrame, approx: bool = False, accuracy: int = 10000,
             rsd: float = 0.005) -> DataFrame:
    """Summary statistics of every column.

    Numbers: count (not NULL or NaN), mean, sample std, min, interpolated
    quartiles, max.  Other columns (text, booleans): count, distinct values,
    the most frequent value (ties: smallest in binary order) and its count.
    With ``approx`` the quartiles come from a sketch and the distinct count
    from HyperLogLog++.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    num = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    other = [f.name for f in fields if not isinstance(f.dataType, T.NumericType)]
    parts = []
    if num:
        aggs = []
        for i, c in enumerate(num):
            x = nan_to_null(_q(c).cast("double"))
            aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                     F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                     F.max(x).alias(f"hi{i}")]
        base = df.agg(*aggs).select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("bigint").alias("count"),
                     F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                     F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(num)])).alias("s")).select("s.*")
        lv = long_values(df, num)
        qf = approx_quantiles if approx else exact_quantiles
        q = qf(lv, ["column"], "v", [0.25, 0.5, 0.75]).select(
            "column", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))
        nums = base.join(q, "column", "left").select(
            "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max",
            F.lit(None).cast("bigint").alias("n_unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq"))
        parts.append(nums)
    if other:
        vc = value_counts_text(df, other).where(F.col("value").isNotNull())
        per = vc.groupBy("column").agg(
            F.sum("n").cast("bigint").alias("count"),
            F.count(F.lit(1)).cast("bigint").alias("n_unique"),
            F.min_by(F.struct(F.col("value"), F.col("n")),
                     F.struct((-F.col("n")).alias("k1"), F.col("value").alias("k2"))).alias("_top"))
        if approx:
            hll = _stack_text(df, other).groupBy("column").agg(
                F.approx_count_distinct("value", rsd).cast("bigint").alias("_hll"))
            per = per.join(hll, "column", "left").withColumn("n_unique", F.col("_hll")).drop("_hll")
        names = spark.createDataFrame([(c,) for c in other], "column string")
        oth = names.join(per, "column", "left").select(
            "column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            *[F.lit(None).cast("double").alias(k) for k in
              ["mean", "std", "min", "q25", "q50", "q75", "max"]],
            F.col("n_unique"), F.col("_top.value").alias("top"),
            F.col("_top.n").cast("bigint").alias("freq"))
        parts.append(oth)
    if not parts:
        return spark.createDataFrame([], DESCRIBE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``key`` order (a top-n sort, no full sort)."""
    return df.orderBy(_q(key)).limit(n)


def schema_check(spark: SparkSession, tables: dict, expected: dict,
                 required: dict | None = None) -> DataFrame:
    """Compare table schemas with the expected (name, type) lists.

    One row per (table_name, column) expected or present, with status 'ok',
    'missing', 'type_mismatch' or 'unexpected'.  Missing and unexpected columns
    raise a warning; a missing required column (target, coordinates) raises.
    """
    rows = []
    for tname, df in tables.items():
        exp = expected[tname]
        found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        exp_names = [n for n, _ in exp]
        for name, etype in exp:
            ftype = found.get(name)
            status = "missing" if ftype is None else ("ok" if ftype == etype else "type_mismatch")
            rows.append((tname, name, etype, ftype, status))
        for name, ftype in found.items():
            if name not in exp_names:
                rows.append((tname, name, None, ftype, "unexpected"))
        bad = [r[1] for r in rows if r[0] == tname and r[4] in ("missing", "unexpected")]
        if bad:
            warnings.warn(f"schema_check: {tname}: missing or unexpected columns: {', '.join(bad)}",
                          stacklevel=2)
        need = (required or {}).get(tname, [])
        lost = [c for c in need if c not in found]
        if lost:
            raise ValueError(f"{tname} lacks required columns: {', '.join(lost)}")
    return spark.createDataFrame(
        rows, "table_name string, column string, expected_type string, found_type string, status string")
