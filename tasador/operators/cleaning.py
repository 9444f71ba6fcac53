"""Config-driven cleaning of raw listings.

Every step is a ``DataFrame -> DataFrame`` function that keeps every row and
needs no shuffle; ``clean`` chains them in a fixed order.  Steps skip (with a
warning) the columns that are absent, so one configuration can serve tables
that have already lost some columns.

The repair rules (negative counts, zero areas and rooms, parts above totals)
are expressed once as a map from column name to expression, so the cleaned
projection and the audit of how many values each rule nulled come from the
same definitions.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador import schema as S
from tasador.functions.columns import (age_years, flag_value, listing_moment, months_since,
                                       nan_to_null)


def present(df: DataFrame, cols, step: str = "") -> list[str]:
    """The listed columns that exist in ``df`` (exact names); warn about the rest."""
    have = set(df.columns)
    found = [c for c in cols if c in have]
    missing = [c for c in cols if c not in have]
    if missing:
        warnings.warn(f"{step}: columns not found and ignored: {', '.join(missing)}", stacklevel=3)
    return found


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


@dataclass(frozen=True)
class CleaningConfig:
    """Which cleaning steps to run, and on which columns.  ``None`` skips a step."""

    cols_to_drop: tuple[str, ...] | None = None
    bool_cols: tuple[str, ...] | None = None
    amenities_to_combine: tuple[str, str, str] | None = None  # (col1, col2, new name)
    age_col: str | None = None
    date_features: tuple[str, str] | None = None  # (date column, start date)
    negative_val_cols: tuple[str, ...] | None = None
    zero_surface_cols: tuple[str, ...] | None = None
    zero_room_cols: tuple[str, ...] | None = None
    room_inconsistency_cols: tuple[str, str] | None = None  # (total, part)
    surface_inconsistency_cols: tuple[str, str] | None = None  # (total, built)
    nan_to_null: bool = True
    months_col: str = "meses_desde_comienzo"
    month_col: str = "mes_listing"

    def with_changes(self, **kw) -> "CleaningConfig":
        return replace(self, **kw)


# The first configuration of the exploration: drop empty columns, parse all flags.
FIRST_CONFIG = CleaningConfig(
    cols_to_drop=tuple(S.FIRST_DROP_COLS),
    bool_cols=tuple(S.FLAG_COLS),
    age_col="Antiguedad",
    date_features=("MesListing", "2021-01-01"),
    negative_val_cols=("Cocheras", "Banos"),
    zero_surface_cols=("STotalM2", "SConstrM2"),
    zero_room_cols=("Ambientes",),
    room_inconsistency_cols=("Ambientes", "Dormitorios"),
    surface_inconsistency_cols=("STotalM2", "SConstrM2"),
)
# The final configuration: also drop weak flags and merge the two party-room flags.
FINAL_CONFIG = FIRST_CONFIG.with_changes(
    cols_to_drop=tuple(S.DROP_COLS),
    bool_cols=tuple(c for c in S.FLAG_COLS if c not in S.DROP_COLS),
    amenities_to_combine=("SalonDeUsosMul", "SalonFiestas", "SUM"),
)


# ---------------------------------------------------------------- reshape and parse steps

def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Drop the listed columns that exist; names match exactly, case included."""
    gone = set(present(df, cols, "drop_columns"))
    if not gone:
        return df
    return df.select([_q(c) for c in df.columns if c not in gone])


def normalize_flags(df: DataFrame, cols, true_tokens=None, false_tokens=None) -> DataFrame:
    """Turn flag columns written in mixed spellings into three-valued booleans."""
    found = present(df, cols, "normalize_flags")
    kw = {}
    if true_tokens is not None:
        kw["true_tokens"] = true_tokens
    if false_tokens is not None:
        kw["false_tokens"] = false_tokens
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: flag_value(_q(c), types[c], **kw) for c in found}) if found else df


def merge_flags(df: DataFrame, col1: str, col2: str, new_name: str) -> DataFrame:
    """Append ``col1 OR col2`` (three-valued) as ``new_name`` and drop both sources."""
    if col1 not in df.columns or col2 not in df.columns:
        warnings.warn(f"merge_flags: {col1} or {col2} not found; nothing merged", stacklevel=2)
        return df
    keep = [_q(c) for c in df.columns if c not in (col1, col2, new_name)]
    return df.select(*keep, (_q(col1) | _q(col2)).alias(new_name))


def parse_age(df: DataFrame, col: str) -> DataFrame:
    """Replace the free-text building age by a number of years."""
    if col not in df.columns:
        warnings.warn(f"parse_age: {col} not found", stacklevel=2)
        return df
    dtype = df.schema[col].dataType
    return df.withColumn(col, age_years(_q(col), dtype))


def date_features(df: DataFrame, date_col: str, start: str,
                  months_col: str = "meses_desde_comienzo",
                  month_col: str = "mes_listing") -> DataFrame:
    """Replace a listing month by months since ``start`` and the calendar month."""
    if date_col not in df.columns:
        warnings.warn(f"date_features: {date_col} not found", stacklevel=2)
        return df
    t = listing_moment(_q(date_col))
    keep = [_q(c) for c in df.columns if c not in (date_col, months_col, month_col)]
    return df.select(*keep, months_since(t, start).alias(months_col),
                     F.month(t).cast("int").alias(month_col))


def nan_to_null_all(df: DataFrame, cols=None) -> DataFrame:
    """NaN becomes NULL in every floating-point column (or the listed ones)."""
    floats = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType))
              and (cols is None or f.name in cols)]
    return df.withColumns({c: nan_to_null(_q(c)) for c in floats}) if floats else df


# ---------------------------------------------------------------- repair rules

def _numeric(c: Column) -> Column:
    return c.try_cast("double")


def _rule_negative(cur: Column) -> Column:
    return _numeric(cur) < 0


def _rule_zero(cur: Column) -> Column:
    return _numeric(cur) == 0


def repair_rules(cfg: CleaningConfig, columns) -> list[tuple[str, str, str | None]]:
    """The repair steps of ``cfg`` that apply to ``columns``, in pipeline order.

    Each entry is (rule name, column repaired, other column or None).
    """
    have = set(columns)
    rules: list[tuple[str, str, str | None]] = []
    for name, cols in (("negative", cfg.negative_val_cols),
                       ("zero_surface", cfg.zero_surface_cols),
                       ("zero_rooms", cfg.zero_room_cols)):
        for c in cols or ():
            if c in have:
                rules.append((name, c, None))
            else:
                warnings.warn(f"{name}: column {c} not found", stacklevel=3)
    for name, pair in (("room_inconsistency", cfg.room_inconsistency_cols),
                       ("surface_inconsistency", cfg.surface_inconsistency_cols)):
        if pair:
            total, part = pair
            if total in have and part in have:
                rules.append((name, part, total))
            else:
                warnings.warn(f"{name}: {total} or {part} not found", stacklevel=3)
    return rules


def _apply_rules(df: DataFrame, rules) -> tuple[dict[str, Column], list[tuple[str, str, Column]]]:
    """Expressions of every column after the repairs, and the condition of each repair."""
    cur: dict[str, Column] = {c: _q(c) for c in df.columns}
    conds: list[tuple[str, str, Column]] = []
    for rule, col, other in rules:
        if rule == "negative":
            cond = _rule_negative(cur[col])
        elif rule in ("zero_surface", "zero_rooms"):
            cond = _rule_zero(cur[col])
        else:
            cond = _numeric(cur[col]) > _numeric(cur[other])
        conds.append((rule, col, cond))
        cur[col] = F.when(cond, F.lit(None)).otherwise(cur[col]).cast(df.schema[col].dataType)
    return cur, conds


def null_negatives(df: DataFrame, cols) -> DataFrame:
    """Null values whose numeric reading is below zero (text that is not a number stays)."""
    cfg = CleaningConfig(negative_val_cols=tuple(cols))
    return repair(nan_to_null_all(df, cols), cfg)


def null_zero(df: DataFrame, cols, rule: str = "zero_surface") -> DataFrame:
    """Null values equal to zero, which mean 'not recorded'."""
    key = "zero_surface_cols" if rule == "zero_surface" else "zero_room_cols"
    cfg = CleaningConfig(**{key: tuple(cols)})
    return repair(nan_to_null_all(df, cols), cfg)


def null_part_over_total(df: DataFrame, total: str, part: str,
                         rule: str = "room_inconsistency") -> DataFrame:
    """Null ``part`` where it is strictly greater than ``total``; NULL on either side keeps it."""
    key = "room_inconsistency_cols" if rule == "room_inconsistency" else "surface_inconsistency_cols"
    cfg = CleaningConfig(**{key: (total, part)})
    return repair(nan_to_null_all(df, [total, part]), cfg)


def repair(df: DataFrame, cfg: CleaningConfig) -> DataFrame:
    """Run the repair rules of ``cfg`` in their fixed order."""
    rules = repair_rules(cfg, df.columns)
    if not rules:
        return df
    cur, _ = _apply_rules(df, rules)
    return df.select([cur[c].alias(c) for c in df.columns])


def audit_expressions(df: DataFrame, cfg: CleaningConfig) -> list[tuple[str, str, Column]]:
    """(rule, column, count expression) for each repair of ``cfg`` on ``df``.

    Each count is the number of values the rule nulls, on the data as its step
    sees it (after the earlier repairs).  NaN was already turned into NULL by
    the parse phase, so it is never counted.
    """
    rules = repair_rules(cfg, df.columns)
    _, conds = _apply_rules(df, rules)
    return [(rule, col, F.count_if(F.coalesce(cond, F.lit(False)))) for rule, col, cond in conds]


# ---------------------------------------------------------------- pipeline

def parse_phase(df: DataFrame, cfg: CleaningConfig) -> DataFrame:
    """The reshape and parse steps of ``cfg``: drop, flags, merge, age, month, NaN."""
    if cfg.cols_to_drop is not None:
        df = drop_columns(df, cfg.cols_to_drop)
    if cfg.bool_cols is not None:
        df = normalize_flags(df, cfg.bool_cols)
    if cfg.amenities_to_combine is not None:
        df = merge_flags(df, *cfg.amenities_to_combine)
    if cfg.age_col is not None:
        df = parse_age(df, cfg.age_col)
    if cfg.date_features is not None:
        df = date_features(df, cfg.date_features[0], cfg.date_features[1],
                           cfg.months_col, cfg.month_col)
    if cfg.nan_to_null:
        df = nan_to_null_all(df)
    return df


def clean(df: DataFrame, cfg: CleaningConfig = FINAL_CONFIG) -> DataFrame:
    """Apply every step of ``cfg`` row by row, in the fixed order; rows are kept."""
    return repair(parse_phase(df, cfg), cfg)


def cleaning_audit(df: DataFrame, cfg: CleaningConfig = FINAL_CONFIG) -> DataFrame:
    """Values nulled per repair rule and column, as (rule, column, n_nulled).

    One aggregation over the parsed rows; rules that null nothing give 0.
    """
    parsed = parse_phase(df, cfg)
    exprs = audit_expressions(parsed, cfg)
    spark = df.sparkSession
    if not exprs:
        return spark.createDataFrame([], "rule string, column string, n_nulled bigint")
    agg = parsed.agg(*[e.alias(f"c{i}") for i, (_, _, e) in enumerate(exprs)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column"),
                 F.col(f"c{i}").cast("bigint").alias("n_nulled"))
        for i, (rule, col, _) in enumerate(exprs)]))
    return agg.select(stack.alias("r")).select("r.*")


def any_flag(df: DataFrame, cols, name: str = "LuxuryAmenities") -> DataFrame:
    """Append ``name``: true if any listed flag is true, NULL counted as false.

    Flags that are absent are ignored; if none exists no column is added.
    """
    found = present(df, cols, "any_flag")
    if not found:
        return df
    expr = None
    for c in found:
        term = F.coalesce(_q(c).cast("boolean"), F.lit(False))
        expr = term if expr is None else (expr | term)
    return df.withColumn(name, expr)


#: Rows that one task compares when repeated rows are looked for.
ROWS_PER_TASK = 250_000
#: Up to so many tasks Spark writes shuffled rows as they come; for more, it first sorts them in memory.
UNSORTED_TASKS = 200


def row_hash(df: DataFrame, seed: int) -> Column:
    """A hash of whole rows that tells a missing value from its neighbours', and takes -0.0 as 0.0."""
    values = [_q(f.name) + F.lit(0.0) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else _q(f.name) for f in df.schema.fields]
    return F.xxhash64(F.lit(seed), F.array(*(_q(c).isNull() for c in df.columns)), F.struct(*values))


def _dealt_by_row(keyed: DataFrame, n_rows: int) -> DataFrame:
    """``keyed``, of ``n_rows`` rows, dealt out by the hash ``_row``, so that equal rows meet.

    The number of tasks grows with the table and the memory of each stays the
    same: ``ROWS_PER_TASK`` rows, or up to four times as many where that avoids a sort.
    Nearly all rows are distinct, so looking for copies before the shuffle would
    fill a task's memory and find next to nothing.
    """
    tasks = math.ceil(n_rows / ROWS_PER_TASK)
    if tasks > UNSORTED_TASKS:
        tasks = max(UNSORTED_TASKS, math.ceil(tasks / 4))
    return keyed.repartition(max(1, tasks), "_row")


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULL equals NULL and NaN equals NaN); ``df`` is counted first."""
    return _dealt_by_row(df.withColumn("_row", row_hash(df, 1)), df.count()).dropDuplicates().drop("_row")


def _sources(cfg: CleaningConfig, columns) -> set[str]:
    """The raw columns that the cleaned ``columns`` depend on."""
    found = set(columns)
    if cfg.amenities_to_combine and cfg.amenities_to_combine[2] in found:
        found |= set(cfg.amenities_to_combine[:2])
    if cfg.date_features and found & {cfg.months_col, cfg.month_col}:
        found.add(cfg.date_features[0])
    for pair in (cfg.room_inconsistency_cols, cfg.surface_inconsistency_cols):
        if pair and pair[1] in found:
            found.add(pair[0])
    return found


def clean_distinct(raw: DataFrame, cfg: CleaningConfig = FINAL_CONFIG, columns: list[str] | None = None) -> DataFrame:
    """The distinct rows of ``raw``, cleaned; only their ``columns`` if any are named.

    Rows are told apart by 128 bits of hash of all their values.  So only the
    columns that the result depends on are shuffled, and different rows that look
    equal in these are all kept.  ``raw`` is counted first.
    """
    columns = clean(raw, cfg).columns if columns is None else columns
    needed = _sources(cfg, columns)
    keyed = raw.select(row_hash(raw, 1).alias("_row"), row_hash(raw, 2).alias("_row2"), *(_q(c) for c in raw.columns if c in needed))
    rows = _dealt_by_row(keyed, raw.count()).dropDuplicates().select(*(
        _q(f.name) if f.name in needed else F.lit(None).cast(f.dataType).alias(f.name) for f in raw.schema.fields))
    return clean(rows, cfg).select(*map(_q, columns))


def copies(df: DataFrame) -> DataFrame:
    """``_n``, the number of times that a row occurs, for each distinct row; rows are told apart by 128 bits of hash."""
    keyed = df.select(row_hash(df, 1).alias("_row"), row_hash(df, 2).alias("_row2"))
    return _dealt_by_row(keyed, df.count()).groupBy("_row", "_row2").agg(F.count(F.lit(1)).alias("_n"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """(n_rows, n_distinct, n_duplicates) over all columns, in one shuffle."""
    return copies(df).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
                          F.count(F.lit(1)).cast("bigint").alias("n_distinct")) \
        .withColumn("n_duplicates", (F.col("n_rows") - F.col("n_distinct")).cast("bigint"))
