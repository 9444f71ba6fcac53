"""The corpus operators applied to a folder of Parquet tables.

Every job takes ``(spark, folder)`` and returns a DataFrame.  Tokenizer files
are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm import (
    chat,
    contamination,
    middle,
    mixture,
    packing,
    prefix_trie,
    quality,
    repeats,
    secrets,
    simhash,
    toxicity,
    warc,
    wavelet,
)
from tasador.session import read_table, reliable_checkpoint, work_path

#: Longest training sequence, in token ids.
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Stores all documents as token ids in wavelet matrices and reads back where each one lies."""
    path = work_path(spark, "token-shards", unique=True)
    wavelet.write_shards(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return wavelet.read_documents(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into as few training sequences as it can."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=SEQUENCE_TOKENS)


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measures every document once and judges it by the base rules and by the standard policy."""
    rows = quality.ledger(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id", *(F.col(f"ledger.{x}") for x in quality.MEASURES[:5]), (~quality.keeps("base")).alias("base_failed"),
        quality.keeps("standard").alias("kept"), F.col("ledger.failed").alias("failed_rules"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Gives every document its SimHash and the first document of its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Finds verbatim benchmark passages of ten words or more in every document."""
    found = contamination.find_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = contamination.items_found()
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), contamination.hit_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"), F.col("found.matches").alias("matches"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scans every document for secrets with a forest trained on findings that their format labels."""
    docs = read_table(spark, folder, "documents")
    return secrets.scan(docs, secret_forest(docs), path_col="source")


def secret_forest(docs: DataFrame) -> secrets.Forest:
    found = secrets.first_findings(docs, path_col="source")
    return secrets.train(found.withColumn("label", secrets.label_by_format()))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Removes from every document the passages of 50 words or more that an earlier document has."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for toxicity; a fifth of the labels, by a hash of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scores = toxicity.score(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all web pages to WARC archives, stores equal payloads once, and reads the archives back."""
    pages = read_table(spark, folder, "pages")
    path = work_path(spark, "archive", unique=True)
    warc.write_archive(pages, path)
    kind = pages.schema["page_id"].dataType
    page = lambda x: F.nullif(F.regexp_replace(x, "^urn:page:", ""), F.lit("")).cast(kind)
    return warc.read_archive(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "url")


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Repairs the order of roles in all conversations and renders them as training text."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with set weights per source takes, repeats counted."""
    docs = read_table(spark, folder, "documents")
    sizes = reliable_checkpoint(docs.select(F.col("doc_id").alias("id"), "source", mixture.count_words(F.col("text")).alias("size")))
    return mixture.with_copies(sizes, mixture.plan_mix(sizes), id_col="id").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Reorders half of all documents for fill-in-the-middle training, with checksums of the output and of the text restored from it."""
    found = middle.fill_in_middle(read_table(spark, folder, "documents"))
    restored = middle.restore(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of beginnings that conversations share: one row per node, with a checksum of the conversations that end there."""
    nodes, ends = prefix_trie.build(turns, conversations)
    digest = F.coalesce("digest", F.sha2(F.lit(""), 256))
    return nodes.join(prefix_trie.digest_ends(ends), "key", "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"), digest.alias("ends_sha256"))
