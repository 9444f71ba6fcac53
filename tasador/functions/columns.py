"""Column expressions shared by the cleaning, feature and exploration jobs.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
functions, so whole projections stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens read as yes / no in amenity flags (compared after trimming and lower-casing).
TRUE_TOKENS = ["1", "1.0", "sí", "si", "yes"]
FALSE_TOKENS = ["0", "0.0", "no"]
# Text meaning a brand-new building in the age column (compared ignoring case only).
BRAND_NEW = "a estrenar"

# The Unicode white-space characters (tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space).
UNICODE_SPACES = ("\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
                  + "".join(chr(c) for c in range(0x2000, 0x200B))
                  + "\u2028\u2029\u202f\u205f\u3000")
# A listing month: ISO date with an optional time, or year and month only.
_MONTH_TEXT = r"^[0-9]{4}-[0-9]{2}(-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so missing values have one representation."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def strip_unicode(c: str | Column) -> Column:
    """Remove Unicode white space at both ends (plain ``trim`` leaves tabs and no-break spaces)."""
    return F.btrim(col_of(c).cast("string"), F.lit(UNICODE_SPACES))


def flag_value(c: str | Column, dtype: T.DataType | None = None,
               true_tokens=TRUE_TOKENS, false_tokens=FALSE_TOKENS) -> Column:
    """Three-valued boolean from a flag written in mixed spellings.

    The text is trimmed of Unicode white space and lower-cased; ``true_tokens``
    give true, ``false_tokens`` false, anything else NULL.  A column that is
    already boolean passes through unchanged.
    """
    c = col_of(c)
    if isinstance(dtype, T.BooleanType):
        return c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        c = nan_to_null(c)
    t = F.lower(strip_unicode(c))
    # Trimming is costly, and most flags are written without spaces around them.
    plain = F.lower(c.cast("string"))
    return (F.when(plain.isin([x for x in true_tokens if x == x.strip()]), F.lit(True))
            .when(plain.isin([x for x in false_tokens if x == x.strip() and x not in true_tokens]), F.lit(False))
            .when(t.isin(list(true_tokens)), F.lit(True))
            .when(t.isin(list(false_tokens)), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def age_years(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Building age in years from free text.

    ``a estrenar`` in any case (not trimmed) is 0; otherwise the first run of
    ASCII digits read as a whole number; no digits gives NULL.  Numeric columns
    pass through as doubles.
    """
    c = col_of(c)
    if isinstance(dtype, T.NumericType):
        return nan_to_null(c.cast("double"))
    s = c.cast("string")
    digits = F.regexp_extract(s, "([0-9]+)", 1)
    return (F.when(F.lower(s) == F.lit(BRAND_NEW), F.lit(0.0))
            .otherwise(F.when(digits != "", digits.try_cast("double"))))


def listing_moment(c: str | Column) -> Column:
    """Parse a listing month: ``YYYY-MM-DD[ HH:MM:SS]`` or ``YYYY-MM``; else NULL."""
    s = col_of(c).cast("string")
    return F.when(s.rlike(_MONTH_TEXT), s.try_cast("timestamp_ntz"))


def months_since(moment: Column, start: str) -> Column:
    """Whole days from ``start`` to ``moment`` (rounded down) divided by 30.44."""
    days = F.datediff(F.to_date(moment), F.to_date(F.lit(start)))
    return days.cast("double") / F.lit(30.44)


def log1p_safe(c: str | Column) -> Column:
    """ln(1 + x), NULL for NULL, NaN and x <= -1 (never an infinity or NaN)."""
    x = nan_to_null(col_of(c).cast("double"))
    return F.when(x > -1.0, F.log1p(x))


def clip(c: str | Column, lower, upper) -> Column:
    """Clip to [lower, upper]; NULL stays NULL and a NULL bound does not clip."""
    x = col_of(c)
    out = x
    if lower is not None:
        out = F.when(out < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(out > F.lit(upper), F.lit(upper)).otherwise(out)
    return F.when(x.isNotNull(), out)


def zscore(c: str | Column, mean, std) -> Column:
    """(x - mean) / std; NULL when x is NULL or std is 0 or unknown."""
    x = col_of(c).cast("double")
    if mean is None or std is None or std == 0 or std != std:
        return F.lit(None).cast("double")
    return (x - F.lit(float(mean))) / F.lit(float(std))
