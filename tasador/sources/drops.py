"""Ingest of CSV export files delivered as rows of (drop_id, file_name, received_at, content).

Each delivery holds one whole CSV file.  Parsing is row-local and runs in the
JVM: one regular expression cuts the file text into records (a quoted field
may hold commas, doubled quotes and line breaks), a second cuts each record
into fields, and higher-order array functions drop the header and any final
empty lines.  No shuffle and no Python worker is involved, so the same
expressions work on a batch DataFrame and on a stream.

Records with other than 45 fields, or with a quote still open at the end of
the file, go to a quarantine table with their position and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador import schema as S
from tasador.functions.columns import listing_moment

DROPS_SCHEMA = T.StructType([
    T.StructField("drop_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("content", T.StringType(), False),
])

# Tokens that mean a missing value in an export field.
NULL_TOKENS = ["", "NA", "N/A", "NaN", "null", "None"]

# One field: a quoted field (doubled quotes inside, anything after the closing
# quote kept, or open until the end of the file), or unquoted text.
_FIELD = r'(?:"(?:[^"]++|"")*+(?:"[^,\n]*+|\z)|[^,\n]*+)'
# One record: fields separated by commas, ending at a line feed or the end.
_RECORD = r"(" + _FIELD + r"(?:," + _FIELD + r")*+)(?:\n|\z)"
_FIELDS = r",(" + _FIELD + r")"
_CLOSED = r'(?s)^"(?:[^"]++|"")*+"[^,\n]*+$'
_QUOTED_PARTS = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def first_deliveries(drops: DataFrame) -> DataFrame:
    """Keep the earliest delivery (received_at, then drop_id) of each file name.

    The choice is made on the narrow (file_name, received_at, drop_id)
    columns; the file contents are then kept by a semi-join on drop_id.
    """
    first = drops.groupBy("file_name").agg(
        F.min_by("drop_id", F.struct("received_at", "drop_id")).alias("drop_id"))
    return drops.join(first.select("drop_id"), "drop_id", "left_semi")


def _unquote(tok: Column) -> Column:
    inner = F.regexp_extract(tok, _QUOTED_PARTS, 1)
    tail = F.regexp_extract(tok, _QUOTED_PARTS, 2)
    return F.when(tok.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)) \
        .otherwise(tok)


def records(drops: DataFrame) -> DataFrame:
    """One row per data record: file_name, drop_id, received_at, record_no, raw, fields.

    ``raw`` is the record text without its line end; ``fields`` the field
    tokens as written (quotes included); ``open_quote`` marks a record whose
    quoted field runs to the end of the file.
    """
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    recs = F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1))
    indexed = F.transform(recs, lambda r, i: F.struct((i + 1).alias("i"), r.alias("r")))
    last = F.aggregate(indexed, F.lit(0),
                       lambda acc, x: F.when(F.regexp_replace(x["r"], "\r$", "") != "", x["i"])
                       .otherwise(acc))
    body = F.slice(recs, 2, F.greatest(last - 1, F.lit(0)))
    out = drops.select("file_name", "drop_id", "received_at",
                       F.posexplode(body).alias("pos", "raw"))
    raw = F.regexp_replace(F.col("raw"), "\r$", "")
    toks = F.regexp_extract_all(F.concat(F.lit(","), raw), F.lit(_FIELDS), F.lit(1))
    open_q = F.exists(toks, lambda t: t.startswith('"') & ~t.rlike(_CLOSED))
    return out.select("file_name", "drop_id", "received_at",
                      (F.col("pos") + 1).cast("int").alias("record_no"), raw.alias("raw"),
                      toks.alias("fields"), open_q.alias("open_quote"))


def _value(tok: Column) -> Column:
    """The field's value: quotes removed, a missing-value token as NULL."""
    v = _unquote(tok)
    return F.when(v.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(v)


def _typed(v: Column, dtype: str) -> Column:
    """A field value in the table's type; a number that is not plain becomes NULL."""
    if dtype == "string":
        return v
    if dtype == "double":
        return F.when(v.rlike(_PLAIN_NUMBER), v.try_cast("double"))
    d = v.try_cast("double")
    return F.when(v.rlike(_PLAIN_INTEGER), v.try_cast(dtype)) \
        .when(v.rlike(_PLAIN_NUMBER) & (d == F.floor(d)), d.try_cast(dtype))


def parse_listings(recs: DataFrame, keep=()) -> DataFrame:
    """Well-formed records as typed 45-column listings, keyed by (file_name, record_no).

    The fields are unquoted by one array transform per record, then each
    column is a small cast of its array slot, which keeps the projection
    inside generated code.
    """
    ok = recs.where(~F.col("open_quote") & (F.size("fields") == len(S.RAW_COLUMNS)))
    vals = ok.select("file_name", "record_no", *keep,
                     F.transform("fields", _value).alias("_vals"))
    cols = [_typed(F.col("_vals")[i], t).alias(n) for i, (n, t) in enumerate(S.RAW_COLUMNS)]
    return vals.select("file_name", "record_no", *keep, *cols)


def quarantine(recs: DataFrame) -> DataFrame:
    """Malformed records: (file_name, record_no, n_fields, reason, raw)."""
    bad = recs.where(F.col("open_quote") | (F.size("fields") != len(S.RAW_COLUMNS)))
    return bad.select(
        "file_name", "record_no",
        F.when(F.col("open_quote"), F.lit(None)).otherwise(F.size("fields")).cast("int").alias("n_fields"),
        F.when(F.col("open_quote"), F.lit("open_quote")).otherwise(F.lit("field_count")).alias("reason"),
        "raw")


def late_records(recs_with_listing: DataFrame) -> DataFrame:
    """(received_month, lag_months, n): records by delivery month and months of delay."""
    t = listing_moment(F.col("MesListing"))
    r = F.col("received_at")
    lag = (F.year(r) * 12 + F.month(r)) - (F.year(t) * 12 + F.month(t))
    return recs_with_listing.groupBy(F.date_format(r, "yyyy-MM").alias("received_month"),
                                     lag.cast("int").alias("lag_months")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def redelivered_files(drops: DataFrame) -> DataFrame:
    """File names delivered more than once, with first and last arrival and content equality."""
    g = drops.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        (F.min("content") == F.max("content")).alias("same_content"))
    return g.where(F.col("n_deliveries") > 1)
