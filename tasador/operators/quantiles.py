"""Distributed quantiles and the statistics built on them.

``F.percentile`` keeps every distinct value of a group in one task's memory,
which does not hold for a continuous column over billions of rows or for a
group that holds a third of the table.  The exact path here never gathers a
series in one place, and shuffles only the values near a wanted rank:

1. count the values of each series per wide value range, with map-side
   combining, find the ranges that hold the wanted ranks, and do the same once
   more for narrow ranges inside these; so a task keeps few counts per series,
   however many values it reads;
2. count each distinct value of the narrow ranges alone, range-partition these counts
   and checkpoint them, so the partition ids are fixed rank buckets every later
   branch agrees on;
3. total the counts per (partition, range) and turn them into rank offsets;
4. a running sum inside each partition and range gives every value its rank
   interval; only the values covering a wanted rank survive the filter.

The values are read twice for the first step and once for the second, so a
table that is costly to compute should be stored first.

Quantiles use linear interpolation between order statistics: for sorted
values v_0..v_(n-1), quantile p is v_i + f (v_(i+1) - v_i) with i + f = p (n - 1).

The approximate path uses Spark's ``percentile_approx`` sketch (bounded memory
per group, mergeable) at a stated rank accuracy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.functions.columns import nan_to_null
from tasador.session import reliable_checkpoint

_SERIES = "_series"
#: Value ranges per unit of the natural logarithm in which ranks are first looked for; each spans about 0.02 per cent.
RANGES = 4096
#: Narrow ranges in each of the wide ones that are counted first.
NARROW = 128
#: Rows of a lookup table that is sent to every task; a larger one is joined by a shuffle.
BROADCAST_ROWS = 50_000


def long_values(df: DataFrame, cols, key: str = "column", value: str = "v") -> DataFrame:
    """Stack numeric columns into (key, value) rows, values as doubles, NaN as NULL."""
    items = [F.struct(F.lit(c).alias(key), nan_to_null(F.col(f"`{c}`").cast("double")).alias(value))
             for c in cols]
    return df.select(F.explode(F.array(*items)).alias("_kv")).select(f"_kv.{key}", f"_kv.{value}")


def join_on_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping one copy of the keys."""
    r = right.select(*[F.col(f"`{k}`").alias(f"_rk_{i}") for i, k in enumerate(keys)],
                     *[F.col(f"`{c}`") for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        c = left[f"`{k}`"].eqNullSafe(r[f"_rk_{i}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*[f"_rk_{i}" for i in range(len(keys))])


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left", most: int = BROADCAST_ROWS) -> DataFrame:
    """Adds the other columns of ``table`` to ``rows``, NULL where it has no such keys; a NULL key equals a NULL key.

    A table of up to ``most`` rows is sent to every task.
    """
    table = reliable_checkpoint(table)
    return join_on_keys(rows, F.broadcast(table) if table.count() <= most else table, keys, how)


@dataclass
class Series:
    """The known values of each series: keys..., value, and ``_c``, how many equal values a row stands for."""

    rows: DataFrame
    keys: list[str]
    value: str


def series(long_df: DataFrame, keys, value: str, count: str | None = None) -> Series:
    """The values of ``long_df`` by ``keys``, as doubles; NULL and NaN are left out.

    Each row stands for ``count`` equal values if that column is named.
    """
    known = long_df.withColumn(value, nan_to_null(F.col(value).cast("double"))).where(F.col(value).isNotNull())
    own = [F.col(f"`{k}`") for k in keys] or [F.lit(0).alias(_SERIES)]
    c = F.col(count).cast("bigint") if count else F.lit(1).cast("bigint")
    return Series(known.select(*own, value, c.alias("_c")), list(keys) or [_SERIES], value)


def value_range(v: Column, ranges: int) -> Column:
    """A whole number that never falls as ``v`` grows; ``ranges`` of them for each unit of the natural logarithm."""
    return F.floor(F.signum(v) * F.log1p(F.abs(v)) * ranges)


def _ranked(values: Series) -> DataFrame:
    """Every distinct value with its 0-based rank interval [_start, _end) in its series."""
    keys, v = values.keys, values.value
    counts = values.rows.groupBy(*keys, v).agg(F.sum("_c").alias("_c"))
    counts = reliable_checkpoint(counts.repartitionByRange(*keys, v).withColumn("_pid", F.spark_partition_id()))
    part = counts.groupBy("_pid", *keys).agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    part = part.withColumn("_off", F.coalesce(F.sum("_pc").over(before), F.lit(0)))
    run = Window.partitionBy("_pid", *keys).orderBy(v).rowsBetween(Window.unboundedPreceding, 0)
    r = join_on_keys(counts.withColumn("_run", F.sum("_c").over(run)), part.drop("_pc"), ["_pid", *keys])
    return r.withColumn("_end", F.col("_off") + F.col("_run")).withColumn("_start", F.col("_end") - F.col("_c"))


def _places(probs):
    """Per quantile: its position among _n sorted values, and the ranks at and after it."""
    last = F.col("_n") - 1
    for p in probs:
        position = F.lit(float(p)) * last.cast("double")
        low = F.least(F.greatest(F.floor(position).cast("bigint"), F.lit(0)), last)
        yield position, low, F.least(low + 1, last)


def _holds(rank: Column) -> Column:
    return (F.col("_start") <= rank) & (rank < F.col("_end"))


def order_stats(values: Series, probs) -> DataFrame:
    """Per series: n and, for each p_j, the order statistics around rank p_j (n - 1).

    Columns: keys..., n, and for each j: lo{j}, hi{j}, f{j} (fraction) and q{j},
    the interpolated quantile.  Series without values have no row.
    """
    keys, v = values.keys, values.value
    wanted = reduce(Column.__or__, [_holds(rank) for _, low, high in _places(probs) for rank in (low, high)])
    rows = values.rows.withColumn("_range", value_range(F.col(v), RANGES)).withColumn("_wide", F.floor(F.col("_range") / NARROW))
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy("_wide").rowsBetween(Window.unboundedPreceding, 0)
    wide = rows.groupBy(*keys, "_wide").agg(F.sum("_c").alias("_c")).select(
        *keys, "_wide", "_c", F.sum("_c").over(whole).alias("_n"), F.sum("_c").over(upto).alias("_end"))
    wide = reliable_checkpoint(wide.withColumn("_start", F.col("_end") - F.col("_c")).where(wanted).select(
        *keys, "_wide", "_n", F.col("_start").alias("_before")))

    inside = Window.partitionBy(*keys, "_wide").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = look_up(rows, wide.select(*keys, "_wide"), [*keys, "_wide"], "left_semi").groupBy(*keys, "_wide", "_range").agg(
        F.sum("_c").alias("_c")).withColumn("_end", F.sum("_c").over(inside))
    ranges = join_on_keys(ranges, wide, [*keys, "_wide"]).withColumn("_end", F.col("_end") + F.col("_before"))
    ranges = reliable_checkpoint(ranges.withColumn("_start", F.col("_end") - F.col("_c")).where(wanted).select(
        *keys, "_range", "_n", F.col("_start").alias("_before")))

    near = look_up(rows.drop("_wide"), ranges.select(*keys, "_range"), [*keys, "_range"], "left_semi")
    r = join_on_keys(_ranked(Series(near, [*keys, "_range"], v)), ranges, [*keys, "_range"])
    r = r.withColumns({"_start": F.col("_start") + F.col("_before"), "_end": F.col("_end") + F.col("_before")})
    sel = []
    for j, (position, low, high) in enumerate(_places(probs)):
        sel += [F.max(F.when(_holds(low), F.col(v))).alias(f"lo{j}"), F.max(F.when(_holds(high), F.col(v))).alias(f"hi{j}"),
                F.max(position - low).alias(f"f{j}")]
    out = r.where(wanted).groupBy(*keys).agg(F.max("_n").cast("bigint").alias("n"), *sel)
    return out.withColumns({f"q{j}": interpolate(F.col(f"lo{j}"), F.col(f"hi{j}"), F.col(f"f{j}")) for j in range(len(probs))})


def interpolate(lo: Column, hi: Column, f: Column) -> Column:
    """lo + f (hi - lo), exactly lo when f is 0."""
    return F.when(f == 0, lo).otherwise(lo + f * (hi - lo))


def exact_quantiles(long_df: DataFrame, keys, value: str, probs, count: str | None = None) -> DataFrame:
    """keys..., n, q0..q(k-1): exact interpolated quantiles of ``value`` per series."""
    vc = series(long_df, keys, value, count)
    st = order_stats(vc, probs)
    out = st.select(*vc.keys, "n", *[f"q{j}" for j in range(len(probs))])
    return out.drop(_SERIES) if _SERIES in vc.keys else out


def approx_quantiles(long_df: DataFrame, keys, value: str, probs,
                     accuracy: int = 10000) -> DataFrame:
    """keys..., n, q0..: sketched quantiles with rank error about 1 / accuracy.

    A sketch answers with a data value at or just below the rank.  Asked from
    both ends, it gives the values around the rank, and their mean is returned:
    the exact median for groups that the sketch holds whole.
    """
    keys = list(keys)
    df = long_df.withColumn(value, nan_to_null(F.col(value).cast("double"))) \
        .where(F.col(value).isNotNull())
    low = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    high = F.percentile_approx(-F.col(value), [1 - float(p) for p in probs], accuracy)
    g = df.groupBy(*keys) if keys else df.groupBy()
    out = g.agg(F.count(F.lit(1)).alias("n"), low.alias("_low"), high.alias("_high"))
    return out.select(*keys, "n", *[((F.col("_low")[j] - F.col("_high")[j]) / 2).alias(f"q{j}") for j in range(len(probs))])


# ---------------------------------------------------------------- box statistics

BOX_FIELDS = ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]


def _whiskers(counts: DataFrame, quart: DataFrame, keys, value: str) -> DataFrame:
    """Whiskers and outliers from (keys, value, _c) and per-series quartiles."""
    quart = reliable_checkpoint(quart)
    j = look_up(counts, quart, keys, "inner")
    iqr = F.col("q3") - F.col("q1")
    lof = F.col("q1") - F.lit(1.5) * iqr
    hif = F.col("q3") + F.lit(1.5) * iqr
    v = F.col(value)
    agg = j.groupBy(*keys).agg(
        F.min(F.when(v >= lof, v)).alias("_wlo"),
        F.max(F.when(v <= hif, v)).alias("_whi"),
        F.sum(F.when((v < lof) | (v > hif), F.col("_c")).otherwise(0)).cast("bigint").alias("n_outliers"))
    out = join_on_keys(quart, agg, keys)
    return out.select(*keys, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                      F.least(F.col("_wlo"), F.col("q1")).alias("whisker_lo"),
                      F.greatest(F.col("_whi"), F.col("q3")).alias("whisker_hi"),
                      "n_outliers")


def box_stats(long_df: DataFrame, keys, value: str, approx: bool = False,
              accuracy: int = 10000, count: str | None = None) -> DataFrame:
    """Box-plot statistics per series: n, quartiles, whiskers and outlier count.

    Whiskers sit at the most extreme values within 1.5 IQR of the box, or at
    the quartile when that value lies inside the box.
    """
    vc = series(long_df, keys, value, count)
    probs = [0.25, 0.5, 0.75]
    if approx:
        q = approx_quantiles(vc.rows, vc.keys, value, probs, accuracy)
    else:
        q = order_stats(vc, probs).select(*vc.keys, "n", "q0", "q1", "q2")
    ks = vc.keys
    quart = q.select(*ks, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                     F.col("q2").alias("q3"))
    out = _whiskers(vc.rows, quart, ks, value)
    return out.drop(_SERIES) if _SERIES in ks else out


# ---------------------------------------------------------------- histograms

def bin_count(n: int, a: float, b: float, q25: float, q75: float) -> int:
    """Number of equal bins: width min(Sturges, max(Freedman-Diaconis, sqrt width / 2))."""
    if n <= 0:
        return 0
    if not (b > a):
        return 1
    span = b - a
    ws = span / (math.log2(n) + 1.0)
    wf = 2.0 * (q75 - q25) * n ** (-1.0 / 3.0)
    wq = span / math.sqrt(n)
    w = min(ws, max(wf, wq / 2.0))
    if not w > 0:
        return 1
    return max(1, int(math.ceil(span / w)))


def bin_index(v: Column, a: Column, b: Column, k: Column) -> Column:
    """1-based bin of ``v`` among k equal bins over [a, b]: [lo, hi), the last closed."""
    step = (b - a) / k

    def edge(i: Column) -> Column:
        return F.when(i >= k, b).otherwise(i.cast("double") * step + a)

    idx = F.floor(((v - a) / (b - a)) * k).cast("int")
    idx = F.least(F.greatest(idx, F.lit(0)), k - 1)
    idx = F.when(v < edge(idx), idx - 1).otherwise(idx)
    idx = F.when((v >= edge(idx + 1)) & (idx != k - 1), idx + 1).otherwise(idx)
    return F.when(k <= 1, F.lit(1)).otherwise(idx + 1)


def histogram_params(long_df: DataFrame, keys, value: str, clip_probs=None):
    """Per-series clip bounds, quartiles of the clipped values and bin counts.

    Returns (Series, list of dicts) -- one small dict per series.
    """
    vc = series(long_df, keys, value)
    probs = list(clip_probs) if clip_probs else [0.0, 1.0]
    probs += [0.25, 0.75]
    st = order_stats(vc, probs).collect()
    params = []
    for row in st:
        d = row.asDict()
        a, b = d["q0"], d["q1"]
        def clipped(j):
            lo, hi, f = d[f"lo{j}"], d[f"hi{j}"], d[f"f{j}"]
            lo, hi = min(max(lo, a), b), min(max(hi, a), b)
            return lo if f == 0 else lo + f * (hi - lo)
        q25, q75 = clipped(2), clipped(3)
        n = int(d["n"])
        params.append({"keys": [d[k] for k in vc.keys], "n": n, "a": float(a), "b": float(b),
                       "q25": q25, "q75": q75, "k": bin_count(n, a, b, q25, q75)})
    return vc, params


def _params_frame(spark, vc: Series, params) -> DataFrame:
    schema_keys = ", ".join(f"`{k}` {t}" for k, t in
                            zip(vc.keys, [dict(vc.rows.dtypes)[k] for k in vc.keys]))
    rows = [tuple(p["keys"]) + (p["n"], p["a"], p["b"], p["k"]) for p in params]
    return spark.createDataFrame(rows, f"{schema_keys}, _hn bigint, _a double, _b double, _k int")


def histogram(long_df: DataFrame, keys, value: str, clip_probs=None,
              key_name: str = "column") -> DataFrame:
    """Equal-width histogram per series, empty bins included.

    Values are optionally clipped (not filtered) to their own quantiles.  One
    row per bin: key, bin (1..k), lo, hi, n, and the mean of all the (clipped)
    values of the series.
    """
    spark = long_df.sparkSession
    vc, params = histogram_params(long_df, keys, value, clip_probs)
    if not params:
        return spark.createDataFrame([], f"{key_name} string, bin int, lo double, hi double, "
                                         "n bigint, mean double")
    pf = _params_frame(spark, vc, params)
    j = join_on_keys(vc.rows, F.broadcast(pf), vc.keys)
    cv = F.least(F.greatest(F.col(vc.value), F.col("_a")), F.col("_b"))
    j = j.withColumn("_cv", cv).withColumn("bin", bin_index(F.col("_cv"), F.col("_a"),
                                                            F.col("_b"), F.col("_k")))
    counts = j.groupBy(*vc.keys, "bin").agg(F.sum("_c").alias("_bn"),
                                            F.sum(F.col("_cv") * F.col("_c")).alias("_bs"))
    sums = counts.groupBy(*vc.keys).agg(F.sum("_bs").alias("_s"))
    bins = pf.select(*vc.keys, "_hn", "_a", "_b", "_k",
                     F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("bin"))
    step = (F.col("_b") - F.col("_a")) / F.col("_k")
    out = join_on_keys(bins, counts.drop("_bs"), [*vc.keys, "bin"], how="left")
    out = join_on_keys(out, sums, vc.keys, how="left")
    key_col = F.col(vc.keys[0]) if vc.keys != [_SERIES] else F.lit(None).cast("string")
    return out.select(
        key_col.alias(key_name),
        F.col("bin").cast("int").alias("bin"),
        ((F.col("bin") - 1).cast("double") * step + F.col("_a")).alias("lo"),
        F.when(F.col("bin") == F.col("_k"), F.col("_b"))
        .otherwise(F.col("bin").cast("double") * step + F.col("_a")).alias("hi"),
        F.coalesce(F.col("_bn"), F.lit(0)).cast("bigint").alias("n"),
        (F.col("_s") / F.col("_hn")).alias("mean"))


def density_curve(long_df: DataFrame, keys, value: str, clip_probs=None, points: int = 200,
                  key_name: str = "column") -> DataFrame:
    """Gaussian kernel density of the (clipped) values at ``points`` even points.

    Bandwidth h = s n^(-1/5) (Scott), s the sample standard deviation.  All
    points are evaluated in one aggregation over the distinct values: each
    distinct value is paired with the fixed grid of ``points`` positions (a
    constant, not data) and the kernel sums are combined map-side per point.
    count_scale multiplies the density by n and the histogram's bin width.
    """
    spark = long_df.sparkSession
    vc, params = histogram_params(long_df, keys, value, clip_probs)
    schema = f"{key_name} string, i int, x double, density double, count_scale double"
    frames = []
    for p in params:
        if p["n"] < 2:
            continue
        a, b, n, k = p["a"], p["b"], p["n"], p["k"]
        cond = None
        for kcol, kval in zip(vc.keys, p["keys"]):
            c = F.col(kcol).eqNullSafe(F.lit(kval))
            cond = c if cond is None else cond & c
        sub = vc.rows.where(cond).groupBy(vc.value).agg(F.sum("_c").alias("_c"))
        cv = F.least(F.greatest(F.col(vc.value), F.lit(a)), F.lit(b))
        sub = sub.withColumn("_cv", cv)
        raw = long_df.where(cond) if vc.keys != [_SERIES] else long_df
        rv = nan_to_null(F.col(value).cast("double"))
        s = raw.where(rv.isNotNull()).agg(
            F.stddev_samp(F.least(F.greatest(rv, F.lit(a)), F.lit(b)))).first()[0] or 0.0
        if not s > 0:
            continue
        h = s * n ** (-0.2)
        xs = [a + i * (b - a) / (points - 1) for i in range(points)]
        norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
        width = (b - a) / k if k else 0.0
        label = p["keys"][0] if vc.keys != [_SERIES] else None
        grid = sub.select("_c", "_cv", F.posexplode(F.array(*[F.lit(x) for x in xs])).alias("i", "x"))
        kern = F.exp(F.lit(-0.5) * F.pow((F.col("x") - F.col("_cv")) / F.lit(h), 2))
        stacked = grid.groupBy("i", "x").agg(
            (F.sum(F.col("_c") * kern) * F.lit(norm)).alias("density"))
        frames.append(stacked.select(F.lit(label).cast("string").alias(key_name), "i", "x", "density",
                                     (F.col("density") * F.lit(n * width)).alias("count_scale")))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
