"""Incremental cleaning of CSV export files with Structured Streaming.

Two queries work one behind the other:

1. *Intake* reads deliveries.  Of each file name it takes the earliest delivery,
   unless an earlier batch had that name (``files``); it parses the files into
   records (JVM-side, see ``tasador.sources.drops``), sets malformed ones aside
   (``quarantine``) and appends the others to ``records`` with a 128-bit hash.
2. *Cleaning* reads those records.  Spark's state store keeps the hashes of all
   records seen, so one that is repeated in any file passes once, and a batch
   costs what it holds, however long the history is.  New records are cleaned
   (``clean``), the values that each repair nulls are counted (``audit``), the
   dev preprocessing is replayed (``features``), and rents are counted per month
   and zone (``rents``).  Counts add up, so a late record changes its own month
   without another look at earlier rows.

Outputs are Parquet tables partitioned by ``batch_id`` and written with dynamic
partition overwrite: a batch replayed after a failure rewrites its own
partitions.  Intake only appends to ``records``; what a replay appends again is
known by its hash.  So stops and restarts neither lose nor repeat anything.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tasador import schema as S
from tasador.operators import cleaning as C
from tasador.operators import features as FE
from tasador.operators import quantiles as Q
from tasador.session import path_exists
from tasador.sources import drops as D

MONTH = ["year", "mes_listing", "zone"]
_RECORDS = T.StructType([*S.RAW_SCHEMA.fields, T.StructField("hash_a", T.LongType()), T.StructField("hash_b", T.LongType())])
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def record_hash(seed: int) -> Column:
    """A hash of all raw columns that tells a missing value from its neighbours', and takes -0.0 as 0.0."""
    values = [F.col(n) + F.lit(0.0) if t == "double" else F.col(n) for n, t in S.RAW_COLUMNS]
    return F.xxhash64(F.lit(seed), F.array(*(F.col(n).isNull() for n in S.RAW_NAMES)), *values)


class DropsStream:
    """State and outputs of one incremental ingest, all under ``root``."""

    def __init__(self, spark: SparkSession, root: str,
                 model: FE.PreprocessModel | None = None,
                 cfg: C.CleaningConfig = C.FINAL_CONFIG):
        self.spark = spark
        self.root = root.rstrip("/")
        self.model = model
        self.cfg = cfg

    # ------------------------------------------------------------ paths and state

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, before: int | None = None) -> DataFrame | None:
        """A state or output table, optionally only the batches before ``before``."""
        if path_exists(self.spark, self.path(table)) is False:
            return None
        try:
            df = self.spark.read.parquet(self.path(table))
        except AnalysisException:
            return None
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path(table)))

    def _write_and_read(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Write this batch's rows of ``table`` and read them back (empty if there are none)."""
        self._write(df, table, batch_id)
        back = self.read(table)
        if back is None:
            return df.limit(0)
        return back.where(F.col("batch_id") == batch_id).drop("batch_id").select(*df.columns)

    # ------------------------------------------------------------ the two queries

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Parses the files of a batch whose names are new, in the order in which they were received."""
        order = F.struct("received_at", "drop_id")
        first = batch.groupBy("file_name").agg(F.min(order).alias("first")).select("file_name", "first.*")
        seen = self.read("files", before=batch_id)
        if seen is not None:
            first = first.join(seen.select("file_name"), "file_name", "left_anti")
        chosen = self._write_and_read(first, "files", batch_id)
        new = batch.join(chosen.select("drop_id"), "drop_id", "left_semi").sort("received_at", "drop_id").persist()
        records = D.records(new)
        self._write(D.quarantine(records), "quarantine", batch_id)
        (D.parse_listings(records).select(*S.RAW_NAMES, record_hash(1).alias("hash_a"), record_hash(2).alias("hash_b"))
         .write.mode("append").parquet(self.path("records")))
        new.unpersist()

    def clean_new(self, batch: DataFrame, batch_id: int) -> None:
        """Cleans records that no earlier batch had and adds them to every output."""
        parsed = C.parse_phase(batch.select(*S.RAW_NAMES), self.cfg).persist()
        repairs = C.audit_expressions(parsed, self.cfg)
        clean = self._write_and_read(C.repair(parsed, self.cfg), "clean", batch_id)
        counts = parsed.agg(*[e.alias(f"a{i}") for i, (_, _, e) in enumerate(repairs)])
        self._write(counts.select(F.inline(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column"), F.col(f"a{i}").cast("bigint").alias("n_nulled"))
            for i, (rule, col, _) in enumerate(repairs)]))), "audit", batch_id)
        parsed.unpersist()
        if self.model is not None:
            self._write(C.any_flag(FE.transform(clean, self.model, FE.FEATURE_CONFIG), S.LUXURY_COLS, "LuxuryAmenities"),
                        "features", batch_id)
        dated = clean.where("year is not null and mes_listing is not null").withColumn("zone", F.col(S.ZONE).cast("string"))
        self._write(dated.groupBy(*MONTH, F.col(S.TARGET).alias("rent")).agg(F.count("*").alias("n")), "rents", batch_id)

    def start_intake(self, source: DataFrame, checkpoint: str | None = None, available_now: bool = True):
        """Starts the query that takes in deliveries from the streaming DataFrame ``source``."""
        return self._start(source, self.take_in, f"{checkpoint or self.path('_checkpoint')}/intake", available_now)

    def start_cleaning(self, checkpoint: str | None = None, available_now: bool = True, files_per_batch: int = 1000):
        """Starts the query that cleans the records taken in."""
        if not path_exists(self.spark, self.path("records")):
            self.spark.createDataFrame([], _RECORDS).write.mode("append").parquet(self.path("records"))
        if not self.spark.conf.get(_STATE_STORE, None) or "HDFSBacked" in self.spark.conf.get(_STATE_STORE):
            # Hashes of a long history belong on disk, not in the executors' memory.
            self.spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        records = self.spark.readStream.schema(_RECORDS).option("maxFilesPerTrigger", files_per_batch).parquet(self.path("records"))
        return self._start(records.dropDuplicates(["hash_a", "hash_b"]), self.clean_new,
                           f"{checkpoint or self.path('_checkpoint')}/cleaning", available_now)

    def _start(self, source: DataFrame, process, checkpoint: str, available_now: bool):
        writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    # ------------------------------------------------------------ current results

    def clean_table(self) -> DataFrame:
        df = self.read("clean")
        return df.drop("batch_id") if df is not None else \
            self.spark.createDataFrame([], S.CLEAN_SCHEMA)

    def features_table(self) -> DataFrame:
        df = self.read("features")
        if df is not None:
            return df.drop("batch_id")
        empty = self.clean_table().limit(0)
        return empty.withColumn("LuxuryAmenities", F.lit(None).cast("boolean"))

    def audit_table(self) -> DataFrame:
        df = self.read("audit")
        if df is None:
            return self.spark.createDataFrame([], "rule string, column string, n_nulled bigint")
        return df.groupBy("rule", "column").agg(F.sum("n_nulled").cast("bigint").alias("n_nulled"))

    def monthly_table(self, since: int | None = None) -> DataFrame:
        """Median rent per (year, month, zone) as of now; with ``since``, only where that batch or a later one changed it."""
        counts = self.read("rents")
        if counts is None:
            return self.spark.createDataFrame([], "year int, mes_listing int, zone string, n bigint, median_price double")
        if since is not None:
            changed = counts.where(F.col("batch_id") >= since).select(*MONTH).distinct()
            counts = Q.join_on_keys(counts, changed, MONTH, how="left_semi")
        total = counts.groupBy(*MONTH).agg(F.sum("n").alias("n"))
        median = Q.exact_quantiles(counts, MONTH, "rent", [0.5], count="n").select(*MONTH, F.col("q0").alias("median_price"))
        return Q.join_on_keys(total, median, MONTH, how="left").select(*MONTH, "n", "median_price")


def drops_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the deliveries of a Parquet table: one file, or a folder in which files land; oldest first."""
    path = path.rstrip("/")
    reader = spark.readStream.schema(D.DROPS_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a file; Spark takes a plain path of a stream for a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_to_end(stream: DropsStream, source: DataFrame, checkpoint: str | None = None, timeout_s: float | None = None) -> None:
    """Process everything available now and wait until all of it is done.

    With ``timeout_s`` the queries are stopped at that limit and TimeoutError
    raised; they go on where they stopped when they are started again.
    """
    end = None if timeout_s is None else time.monotonic() + timeout_s
    for start in (lambda: stream.start_intake(source, checkpoint), lambda: stream.start_cleaning(checkpoint)):
        query = start()
        if end is None:
            query.awaitTermination()
        elif not query.awaitTermination(max(end - time.monotonic(), 0.001)):
            query.stop()
            raise TimeoutError(f"the stream was not done after {timeout_s} s")
