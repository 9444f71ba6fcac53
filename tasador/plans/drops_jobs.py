"""Jobs over the CSV export deliveries (``rental_drops``): batch ingest and stream.

Batch jobs read the whole delivery table; the stream jobs run the incremental
ingest of ``tasador.streaming.drops_stream`` to completion over the same table
and return its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.plans.listings import DROPS, preprocess_model
from tasador.session import read_table, table_path, work_path
from tasador.sources import drops as D
from tasador.streaming.drops_stream import DropsStream, drops_source, run_to_end


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return D.records(D.first_deliveries(read_table(spark, folder, DROPS)))


def drops_to_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listing records of every first delivery, keyed by (file_name, record_no)."""
    return D.parse_listings(_records(spark, folder))


def drops_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records of the first deliveries, with position and reason."""
    return D.quarantine(_records(spark, folder))


def drops_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records per delivery month and months of delay after their listing month."""
    return D.late_records(D.parse_listings(_records(spark, folder), keep=("received_at",)))


def drops_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once, with arrival times and whether copies match."""
    return D.redelivered_files(read_table(spark, folder, DROPS))


def run_stream(spark: SparkSession, folder: str, with_features: bool = False,
               root: str | None = None) -> DropsStream:
    """Run the incremental ingest over the delivery table of ``folder``.

    An earlier ``root`` is resumed: files it has processed are not read again.
    Without one a new root is begun.
    """
    root = root or work_path(spark, "drops_stream", unique=True)
    model = preprocess_model(spark, folder) if with_features else None
    stream = DropsStream(spark, root, model=model)
    run_to_end(stream, drops_source(spark, table_path(folder, DROPS)))
    return stream


def drops_to_clean_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listings produced by the stream, each distinct record once."""
    return run_stream(spark, folder).clean_table()


def stream_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Values nulled per rule and column, summed over all streamed batches."""
    return run_stream(spark, folder).audit_table()


def stream_monthly_median_rent(spark: SparkSession, folder: str) -> DataFrame:
    """Current median rent per (year, month, zone) after the stream."""
    return run_stream(spark, folder).monthly_table()


def stream_drop_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model features of the streamed listings, with the dev preprocessing."""
    return run_stream(spark, folder, with_features=True).features_table()
