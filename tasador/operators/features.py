"""Feature preprocessing fitted on training listings and replayed on new ones.

Fitting runs two small aggregate jobs (capping quantiles, then scaling
moments); only those statistics reach the driver.  Applying is a single
projection with the fitted values as literals, so it never shuffles and never
refits on the data it transforms.
"""

from __future__ import annotations

import json
import time
import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import schema as S
from tasador.functions.columns import clip, log1p_safe, nan_to_null, zscore
from tasador.operators.quantiles import exact_quantiles, long_values, approx_quantiles


def _present(df: DataFrame, cols, step: str) -> list[str]:
    found = [c for c in cols if c in df.columns]
    missing = [c for c in cols if c not in df.columns]
    if missing:
        warnings.warn(f"{step}: columns not found and skipped: {', '.join(missing)}", stacklevel=3)
    return found


@dataclass(frozen=True)
class PreprocessingConfig:
    """Which preprocessing steps to run.  Empty tuples skip a step."""

    log_transform_cols: tuple[str, ...] = ()
    cap_outliers_cols: tuple[str, ...] = ()
    cap_percentiles: tuple[float, float] = (0.01, 0.99)
    standardize_cols: tuple[str, ...] = ()


# The feature preparation of the exploration: log the skewed columns, cap counts
# and areas at the 1st and 99th percentiles, standardise six numeric columns.
FEATURE_CONFIG = PreprocessingConfig(
    log_transform_cols=tuple(S.LOG_COLS),
    cap_outliers_cols=tuple(S.COUNT_COLS + S.AREA_COLS),
    cap_percentiles=(0.01, 0.99),
    standardize_cols=tuple(S.SCALE_COLS),
)


@dataclass
class PreprocessModel:
    """Learned parameters: capping bounds and scaling moments per column."""

    capping: dict = field(default_factory=dict)   # column -> {"lower": x, "upper": y}
    scaling: dict = field(default_factory=dict)   # column -> {"mean": m, "std": s, "n": n}

    def to_json(self) -> str:
        return json.dumps({"capping": self.capping, "scaling": self.scaling}, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "PreprocessModel":
        d = json.loads(text)
        return cls(capping=d.get("capping", {}), scaling=d.get("scaling", {}))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The parameters as a table: (kind, column, lower, upper, mean, std)."""
        rows = [("capping", c, p.get("lower"), p.get("upper"), None, None)
                for c, p in self.capping.items()]
        rows += [("scaling", c, None, None, p.get("mean"), p.get("std"))
                 for c, p in self.scaling.items()]
        return spark.createDataFrame(
            rows, "kind string, column string, lower double, upper double, mean double, std double")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "PreprocessModel":
        m = cls()
        for r in df.collect():
            if r["kind"] == "capping":
                m.capping[r["column"]] = {"lower": r["lower"], "upper": r["upper"]}
            elif r["kind"] == "scaling":
                m.scaling[r["column"]] = {"mean": r["mean"], "std": r["std"]}
        return m

    def save(self, spark: SparkSession, path: str) -> None:
        """Add to the small Parquet table at ``path``; :meth:`load` takes the parameters saved last."""
        saved = self.to_frame(spark).withColumn("saved_at", F.lit(time.time_ns()))
        saved.coalesce(1).write.mode("append").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreprocessModel":
        return cls.from_frame(cls.saved(spark, path))

    @staticmethod
    def saved(spark: SparkSession, path: str) -> DataFrame:
        """The table of the parameters saved last at ``path``."""
        table = spark.read.parquet(path)
        last = table.agg(F.max("saved_at")).first()[0]
        return table.where(F.col("saved_at") == last).drop("saved_at")


def log_transform(df: DataFrame, cols) -> DataFrame:
    """ln(1 + x) on the listed columns; NULL at or below -1."""
    found = _present(df, cols, "log_transform")
    return df.withColumns({c: log1p_safe(F.col(f"`{c}`")) for c in found}) if found else df


def fit_capping(df: DataFrame, cols, percentiles=(0.01, 0.99), approx: bool = False,
                accuracy: int = 10000) -> dict:
    """Exact (or sketched) quantile bounds per column, in one distributed job."""
    found = _present(df, cols, "cap_outliers")
    if not found:
        return {}
    lv = long_values(df, found)
    if approx:
        q = approx_quantiles(lv, ["column"], "v", list(percentiles), accuracy)
    else:
        q = exact_quantiles(lv, ["column"], "v", list(percentiles))
    got = {r["column"]: (r["q0"], r["q1"]) for r in q.collect()}
    return {c: {"lower": got.get(c, (None, None))[0], "upper": got.get(c, (None, None))[1]}
            for c in found}


def apply_capping(df: DataFrame, capping: dict) -> DataFrame:
    """Clip to stored bounds; NULL stays NULL and a NULL bound does not clip."""
    found = _present(df, list(capping), "apply_capping")
    return df.withColumns({
        c: clip(nan_to_null(F.col(f"`{c}`").cast("double")), capping[c].get("lower"),
                capping[c].get("upper"))
        for c in found}) if found else df


def fit_scaling(df: DataFrame, cols) -> dict:
    """Count, mean and sample standard deviation of each column, in one aggregation."""
    found = _present(df, cols, "standardize")
    if not found:
        return {}
    aggs = []
    for i, c in enumerate(found):
        x = nan_to_null(F.col(f"`{c}`").cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    r = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(found):
        n = int(r[f"n{i}"])
        std = r[f"s{i}"] if n >= 2 else None
        if std is not None and std != std:
            std = None
        out[c] = {"n": n, "mean": r[f"m{i}"] if n > 0 else None, "std": std}
    return out


def apply_scaling(df: DataFrame, scaling: dict) -> DataFrame:
    """(x - mean) / std with stored values; NULL when std is 0 or unknown."""
    found = _present(df, list(scaling), "apply_standardization")
    return df.withColumns({
        c: zscore(nan_to_null(F.col(f"`{c}`").cast("double")), scaling[c].get("mean"),
                  scaling[c].get("std"))
        for c in found}) if found else df


def fit(df: DataFrame, cfg: PreprocessingConfig = FEATURE_CONFIG,
        approx: bool = False) -> PreprocessModel:
    """Learn capping bounds on logged values, then moments on logged, capped values."""
    model = PreprocessModel()
    work = log_transform(df, cfg.log_transform_cols) if cfg.log_transform_cols else df
    if cfg.cap_outliers_cols:
        model.capping = fit_capping(work, cfg.cap_outliers_cols, cfg.cap_percentiles, approx=approx)
        work = apply_capping(work, model.capping)
    if cfg.standardize_cols:
        model.scaling = fit_scaling(work, cfg.standardize_cols)
    return model


def transform(df: DataFrame, model: PreprocessModel,
              cfg: PreprocessingConfig = FEATURE_CONFIG) -> DataFrame:
    """Replay log, capping and scaling on any data, with no refit: one projection."""
    out = log_transform(df, cfg.log_transform_cols) if cfg.log_transform_cols else df
    if cfg.cap_outliers_cols and model.capping:
        out = apply_capping(out, model.capping)
    if cfg.standardize_cols and model.scaling:
        out = apply_scaling(out, model.scaling)
    return out
