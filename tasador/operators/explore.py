"""Exploratory statistics: the tables behind the exploration charts.

Correlations, top categories, median impact of flags and categories, box
statistics per flag state, histograms and density curves, and the rent map
points.  Per-column work is stacked into one (column, value) stream so the
table is scanned once however many columns are asked for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.functions.columns import clip, log1p_safe, nan_to_null
from tasador.operators import quantiles as Q


def _q(c: str):
    return F.col(f"`{c}`")


# ---------------------------------------------------------------- correlations

_SUMS = ["n", "x", "y", "xx", "yy", "xy"]
_ENDS = ["x_low", "x_high", "y_low", "y_high"]


def _co_moments(cols: list[str]):
    """Adds up a partition: per pair of columns, sums and extremes over the rows where both are known."""
    size = len(cols)
    left, right = np.triu_indices(size)

    def add(batches):
        sums, ends = np.zeros((6, size, size)), np.full((4, size, size), np.inf)
        for batch in batches:
            rows = np.column_stack([x.to_numpy(zero_copy_only=False).astype(float) for x in batch.columns])
            known = ~np.isnan(rows)
            zeroed, mask = np.where(known, rows, 0.0), known.astype(float)
            once, twice = zeroed.T @ mask, (zeroed ** 2).T @ mask
            sums += np.stack([mask.T @ mask, once, once.T, twice, twice.T, zeroed.T @ zeroed])
            if len(rows):
                for j in range(size):
                    both = known & known[:, [j]]
                    low = np.where(both, rows, np.inf).min(axis=0)
                    high = np.where(both, -rows, np.inf).min(axis=0)
                    ends[:, :, j] = np.minimum(ends[:, :, j], np.stack([low, high, ends[2, :, j], ends[3, :, j]]))
        ends[2:] = ends[:2].transpose(0, 2, 1)
        found = [*sums[:, left, right], *ends[:, left, right]]
        yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), *map(pa.array, found)], ["i", "j", *_SUMS, *_ENDS])

    return add


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows: (col_a, col_b, r, n).

    Every task adds its rows up to one block of sums per pair of columns, by
    matrix products over masked values, and the blocks are added.  Values are
    taken from their column's mean, which keeps the sums of squares exact; so
    ``df`` is read twice.  r is NULL below two rows or when either column is
    constant on them, and a defined diagonal is exactly 1.
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, r double, n long")
    values = df.select(*(nan_to_null(_q(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)))
    means = values.agg(*(F.avg(c).alias(c) for c in values.columns)).first()
    blocks = values.select(*((F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in values.columns)).mapInArrow(
        _co_moments(cols), ", ".join(["i long", "j long", *(f"{x} double" for x in _SUMS + _ENDS)]))
    found = blocks.groupBy("i", "j").agg(*(F.sum(x).alias(x) for x in _SUMS), *(F.min(x).alias(x) for x in _ENDS))
    n = F.col("n")

    def spread(product: str, a: str, b: str):
        return F.col(product) - F.try_divide(F.col(a) * F.col(b), n)

    # The high ends are kept as negatives, so that both ends are minima.
    varying = (F.col("x_low") < -F.col("x_high")) & (F.col("y_low") < -F.col("y_high"))
    r = F.try_divide(spread("xy", "x", "y"), F.sqrt(spread("xx", "x", "x") * spread("yy", "y", "y")))
    r = F.when((n >= 2) & varying, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))))
    name = F.array(*map(F.lit, cols))
    base = found.select(name[F.col("i").cast("int")].alias("a"), name[F.col("j").cast("int")].alias("b"), r.alias("r"), n.cast("bigint").alias("n"))
    # Each pair of different columns is listed both ways.
    ways = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b"))).otherwise(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return base.select(F.explode(ways).alias("pair"), "r", "n").select(
        F.col("pair.a").alias("col_a"), F.col("pair.b").alias("col_b"), "r", "n")


# ---------------------------------------------------------------- top categories

def top_categories(df: DataFrame, cols, top_n: int = 15) -> DataFrame:
    """(column, label, n, position): value counts with the tail grouped as 'Other'.

    Up to ``top_n`` values are all listed, ordered by value for number and
    boolean columns and by count otherwise; with more values the ``top_n`` most
    frequent are kept and 'Other' carries the rest.  The per-column ranking is
    a row_number filtered on its rank, which Spark limits per task before the
    shuffle, so a column with millions of values never lands in one task.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in cols if c in df.columns]
    spark = df.sparkSession

    def key(c):
        dt = types[c]
        if isinstance(dt, T.BooleanType):
            return _q(c).cast("int").cast("double")
        if isinstance(dt, T.NumericType):
            return nan_to_null(_q(c).cast("double"))
        return F.lit(None).cast("double")

    def label(c):
        dt = types[c]
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            return nan_to_null(_q(c)).cast("string")
        return _q(c).cast("string")

    numeric = [c for c in cols if isinstance(types[c], (T.NumericType, T.BooleanType))]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), label(c).alias("label"), key(c).alias("key"))
        for c in cols])).alias("s")).select("s.*").where(F.col("label").isNotNull())
    counts = long.groupBy("column", "label", "key").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column").agg(F.sum("n").alias("_total"),
                                          F.count(F.lit(1)).alias("_d"))
    rank = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("key").asc_nulls_last(),
                                                F.col("label").asc())
    top = counts.withColumn("_rn", F.row_number().over(rank)).where(F.col("_rn") <= top_n)
    top = top.join(F.broadcast(totals), "column")
    is_num = F.col("column").isin(numeric) if numeric else F.lit(False)
    by_value = Window.partitionBy("column").orderBy(F.col("key").asc(), F.col("label").asc())
    top = top.withColumn("position", F.when((F.col("_d") <= top_n) & is_num,
                                            F.row_number().over(by_value)).otherwise(F.col("_rn")))
    kept = top.groupBy("column").agg(F.sum("n").alias("_kept"))
    other = totals.where(F.col("_d") > top_n).join(kept, "column").select(
        "column", F.lit("Other").alias("label"),
        (F.col("_total") - F.col("_kept")).alias("n"), F.lit(top_n + 1).alias("position"))
    out = top.select("column", "label", "n", "position").unionByName(other)
    return out.select("column", "label", F.col("n").cast("bigint").alias("n"),
                      F.col("position").cast("int").alias("position"))


# ---------------------------------------------------------------- median impact

def flag_median_impact(df: DataFrame, flags, target: str, approx: bool = False,
                       accuracy: int = 10000) -> DataFrame:
    """(flag, impact_pct, position): how far each flag's median target is from the overall median.

    0 when the flag has no true row with a target; NULL when the overall
    median is 0 or undefined.  The overall median and every flag's median come
    from one quantile pass: each row is stacked once for the overall series
    (key "") and once per flag that is true on it.
    """
    flags = [c for c in flags if c in df.columns]
    spark = df.sparkSession
    y = nan_to_null(_q(target).cast("double"))
    long = df.select(y.alias("v"), F.explode(F.array(F.lit(""), *[
        F.when(_q(c).cast("boolean"), F.lit(c)) for c in flags])).alias("flag")) \
        .where(F.col("flag").isNotNull() & F.col("v").isNotNull())
    if approx:
        med = Q.approx_quantiles(long, ["flag"], "v", [0.5], accuracy)
    else:
        med = Q.exact_quantiles(long, ["flag"], "v", [0.5])
    med = med.select("flag", F.col("q0").alias("m")).cache()
    overall = med.where(F.col("flag") == "").collect()
    big_m = overall[0]["m"] if overall else None
    names = spark.createDataFrame([(c,) for c in flags], "flag string")
    out = names.join(med.where(F.col("flag") != ""), "flag", "left")
    bm = F.lit(big_m).cast("double")
    imp = F.when(bm.isNull() | (bm == 0), F.lit(None).cast("double")) \
        .when(F.col("m").isNull(), F.lit(0.0)).otherwise(F.lit(100.0) * (F.col("m") - bm) / bm)
    out = out.select("flag", imp.alias("impact_pct"))
    w = Window.orderBy(F.col("impact_pct").desc_nulls_last(), F.col("flag"))
    return out.withColumn("position", F.row_number().over(w).cast("int"))


def category_median_impact(df: DataFrame, cols, target: str, approx: bool = False,
                           accuracy: int = 10000) -> DataFrame:
    """(column, value, median, impact_pct, position) for each non-null category value.

    The overall median counts rows whose key is NULL.  Number columns are
    ordered by value, others by impact descending (NULL impacts last).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in cols if c in df.columns]
    y = nan_to_null(_q(target).cast("double"))

    def label(c):
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            return nan_to_null(_q(c)).cast("string")
        return _q(c).cast("string")

    def key(c):
        if isinstance(types[c], T.NumericType):
            return nan_to_null(_q(c).cast("double"))
        return F.lit(None).cast("double")

    numeric = [c for c in cols if isinstance(types[c], T.NumericType)]
    overall = F.struct(F.lit("").alias("column"), F.lit("").alias("value"),
                       F.lit(None).cast("double").alias("key"))
    long = df.select(y.alias("y"), F.explode(F.array(overall, *[
        F.struct(F.lit(c).alias("column"), label(c).alias("value"), key(c).alias("key"))
        for c in cols])).alias("s")).select("s.column", "s.value", "s.key", "y") \
        .where(F.col("value").isNotNull())
    groups = long.where(F.col("column") != "").groupBy("column", "value").agg(
        F.max("key").alias("key"))
    with_y = long.where(F.col("y").isNotNull())
    if approx:
        med = Q.approx_quantiles(with_y, ["column", "value"], "y", [0.5], accuracy)
    else:
        med = Q.exact_quantiles(with_y, ["column", "value"], "y", [0.5])
    med = med.select("column", "value", F.col("q0").alias("median")).cache()
    top = med.where(F.col("column") == "").collect()
    big_m = top[0]["median"] if top else None
    out = groups.join(med.where(F.col("column") != ""), ["column", "value"], "left")
    bm = F.lit(big_m).cast("double")
    out = out.withColumn("impact_pct", F.when(bm.isNull() | (bm == 0), F.lit(None).cast("double"))
                         .otherwise(F.lit(100.0) * (F.col("median") - bm) / bm))
    is_num = F.col("column").isin(numeric) if numeric else F.lit(False)
    w = Window.partitionBy("column").orderBy(
        F.when(is_num, F.col("key")).asc(),
        F.when(~is_num, F.col("impact_pct")).desc_nulls_last(),
        F.col("value").asc())
    return out.select("column", "value", "median", "impact_pct",
                      F.row_number().over(w).cast("int").alias("position"))


# ---------------------------------------------------------------- box statistics

def flag_box_stats(df: DataFrame, flags, target: str) -> DataFrame:
    """Box statistics of ln(1 + target) per flag and state (true, false, unknown).

    ``df`` is read several times.  A row is unfolded into its flags' states only
    inside the task that reads it.
    """
    flags = [c for c in flags if c in df.columns]

    def state(c):
        return F.when(_q(c).cast("boolean"), "true").when(~_q(c).cast("boolean"), "false").otherwise("unknown")

    long = df.select(log1p_safe(_q(target)).alias("v"), F.explode(F.array(*(
        F.struct(F.lit(c).alias("flag"), state(c).alias("state")) for c in flags))).alias("s"))
    return Q.box_stats(long.select("s.flag", "s.state", "v"), ["flag", "state"], "v").select("flag", "state", *Q.BOX_FIELDS)


def column_box_stats(df: DataFrame, cols, approx: bool = False) -> DataFrame:
    """Box statistics of each listed numeric column over its non-null values."""
    cols = [c for c in cols if c in df.columns]
    return Q.box_stats(Q.long_values(df, cols), ["column"], "v", approx=approx)


# ---------------------------------------------------------------- rent map

def geo_points(df: DataFrame, lon: str, lat: str, target: str, clip_probs=(0.05, 0.99),
               log: bool = True) -> DataFrame:
    """(lon, lat, value): target clipped to its own quantiles, then ln(1 + x).

    The quantiles are over every non-null target, rows without coordinates
    included; rows lacking a target or a coordinate are then left out.
    """
    for c in (lon, lat, target):
        if c not in df.columns:
            raise ValueError(f"geo_points: column {c} not found")
    y = nan_to_null(_q(target).cast("double"))
    val = y
    if clip_probs:
        q = Q.exact_quantiles(df.select(y.alias("v")), [], "v", list(clip_probs)).collect()
        lo, hi = (q[0]["q0"], q[0]["q1"]) if q else (None, None)
        val = clip(y, lo, hi)
    if log:
        val = log1p_safe(val)
    x, yy = nan_to_null(_q(lon).cast("double")), nan_to_null(_q(lat).cast("double"))
    out = df.select(x.alias(lon), yy.alias(lat), val.alias("value"))
    return out.where(F.col(lon).isNotNull() & F.col(lat).isNotNull() & F.col("value").isNotNull())


def geo_cell_summary(points: DataFrame, lon: str, lat: str) -> DataFrame:
    """(lon, lat, n, mean_value) per centroid; partial aggregation absorbs hot cells."""
    return points.groupBy(lon, lat).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                        F.avg("value").alias("mean_value"))


def sample_rows(df: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    """A reproducible sample of exactly min(n, rows) rows without replacement.

    Rows are ranked by a 64-bit hash of the seed, the row and its number among
    equal rows, so each copy is drawn by itself.  Equal rows are counted first
    and the count unfolded again, which holds no group of copies in one task.
    """
    cols = [_q(c) for c in df.columns]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    single = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    return single.orderBy(F.xxhash64(F.lit(seed), *cols, "_copy"), *cols, "_copy").limit(n).drop("_copy")
