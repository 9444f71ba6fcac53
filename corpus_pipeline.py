"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept.  Its result is written as
Parquet to the shared folder and read again, so a lost executor costs at most
the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm import contamination, jobs, quality, secrets, simhash
from tasador.session import read_table, work_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality.ledger(docs).where(quality.keeps("standard")).drop("ledger")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return simhash.keep_first(docs).select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark."""
    found = contamination.find_matches(docs, read_table(spark, folder, "benchmark"))
    return found.where(~contamination.is_contaminated()).drop("found")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces passwords and keys in the texts by a mark; no document goes."""
    masked = secrets.redact(docs, jobs.secret_forest(docs), path_col="source")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Gives every piece of the remaining documents a place in a training sequence."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("secret scans", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    root = work_path(spark, "corpus", unique=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
