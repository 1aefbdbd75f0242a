"""The text jobs over a folder of tables (``documents``, ``labels``, ``pages``, ``benchmark``, ``conversations``).

Each function takes ``(spark, data_dir)`` and applies one operator, with production settings, to the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm import (
    chat,
    contamination,
    filter_audit,
    infill,
    packing,
    page_text,
    pii,
    quality,
    simhash,
    substrings,
    token_files,
    url_rules,
)
from imageframe.session import read_table, scratch_path

#: (host, path, verdict): crawl rules by language section.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """May each page's url be crawled, and by which rule?"""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality signals of each document and whether it is worth keeping."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = scratch_path(spark, "quality-signals")
    quality.with_signals(docs).drop("text").write.parquet(path)
    signals = spark.read.parquet(path)
    good = quality.fit(signals).probability()
    return signals.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.base_failed().alias("base_failed"), (~quality.base_failed() & (good >= 0.5)).alias("kept"),
        good.alias("probability"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    copies = simhash.near_copies(read_table(spark, data_dir, "documents"))
    return copies.select(F.col("id").alias("doc_id"), simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document goes, with a checksum of its token ids."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"))
    placed = packing.assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the plain forms, and the spans of all forms."""
    field = pii.train(pii.example_rows(spark))
    return pii.find_spans(read_table(spark, data_dir, "documents"), field).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copy, exact or edited, of a benchmark item."""
    leaks = contamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation turn with the role it should have and its piece of the rendered chat."""
    return chat.repair_roles(read_table(spark, data_dir, "conversations")).withColumnRenamed("conversation", "conv_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the words that stay."""
    kept = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = page_text.extract_text(read_table(spark, data_dir, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five simple filters remove from each source, for every order of the filters."""
    return filter_audit.audit_chains(filter_audit.failure_counts(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fill-in-middle form, with digests of the output and of the text restored from it."""
    texts = infill.move_middles(read_table(spark, data_dir, "documents"))
    return texts.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restored("output", "form"), 256).alias("restored_sha256"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the written token files, with a checksum of what they hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path)
    return token_files.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", token_files.checksum("tokens").alias("ids_crc32"))
