"""Image files as a table: listing ingest folders, importing them into collections, numbering.

A file table has the columns of Spark's ``binaryFile`` source: ``path``, ``modification_time``,
``length``, ``content``. ``read_files`` builds one from folders; the jobs below take any such
table, so a listing made once (or kept as Parquet) is not listed again.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.functions import codec
from imageframe.operators.ordinals import number_rows, number_within
from imageframe.session import read_table, scratch_path
from imageframe.sources.images import base_name, folder_of

log = logging.getLogger(__name__)

# File-name suffixes (lower case) of the importable formats.
IMPORT_SUFFIXES = {".jpg": "JPEG", ".jpeg": "JPEG", ".png": "PNG"}


def read_files(spark: SparkSession, paths: str | list[str], recursive: bool = False) -> DataFrame:
    """(path, modification_time, length, content) of every file in the given folders.

    Each folder is listed without descending unless ``recursive`` is set.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    return reader.load(paths if isinstance(paths, list) else [paths])


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def suffix_format(name) -> Column:
    """'JPEG' or 'PNG' from a name's lower-cased suffix; null for any other name."""
    n = F.lower(F.col(name) if isinstance(name, str) else name)
    expr = F.lit(None).cast("string")
    for suffix, fmt in IMPORT_SUFFIXES.items():
        expr = F.when(n.endswith(suffix), F.lit(fmt)).otherwise(expr)
    return expr


def list_images(files: DataFrame) -> DataFrame:
    """Files whose name ends in .jpg, .jpeg or .png in any letter case; bytes are not inspected."""
    named = files.select(
        "path", folder_of("path").alias("folder"), base_name("path").alias("name"), "length", "content"
    )
    return named.filter(suffix_format("name").isNotNull())


def scan_image_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """JPEG and PNG files of the ingest folders with folder and name split off the path."""
    return list_images(image_files(spark, data_dir))


def assign_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file numbered from 0 in code-point order of its path."""
    return number_rows(image_files(spark, data_dir).select("path"), ["path"], "ordinal")


def importable(files: DataFrame) -> DataFrame:
    """Image-named files with their header probed: (folder, path, format, width, height, content, kept).

    A file is kept when its bytes carry a readable header of the format its suffix names.
    """
    listed = list_images(files).select("folder", "path", "name", "content", suffix_format("name").alias("format"))
    probed = listed.select("*", codec.probe("content").alias("header"))
    kept = F.coalesce(F.col("header.format") == F.col("format"), F.lit(False))
    return probed.select(
        "folder", "path", "format", F.col("header.width").alias("width"), F.col("header.height").alias("height"),
        "content", kept.alias("kept"),
    )


def import_files(files: DataFrame) -> DataFrame:
    """Import image files into one collection per folder, numbered in path order.

    Returns (collection, ordinal, source, format, width, height, meta_json, content, kept) for
    every image-named file; rows with ``kept`` false were skipped for a missing header.
    """
    spark = files.sparkSession
    staged_path = scratch_path(spark, "import-probe")
    importable(files).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    numbered = number_within(staged.filter("kept").select("folder", "path"), ["folder"], ["path"], "ordinal")
    return staged.join(numbered, ["folder", "path"], "left").select(
        F.col("folder").alias("collection"),
        "ordinal",
        F.col("path").alias("source"),
        "format",
        "width",
        "height",
        F.to_json(F.create_map(F.lit("source"), F.col("path"))).alias("meta_json"),
        "content",
        "kept",
    )


def import_image_dir(
    spark: SparkSession, data_dir: str, out_path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Import the JPEG and PNG files of every folder into per-folder stored collections.

    The collections are written as one Parquet table partitioned by collection (an existing
    table is an error unless ``overwrite``); skipped files are counted in the log.
    """
    imported = import_files(image_files(spark, data_dir))
    target = out_path or scratch_path(spark, "imported")
    stored = imported.filter("kept").select(
        "collection", "ordinal", "source", "format", "width", "height", "meta_json", "content"
    )
    stored.write.mode("overwrite" if overwrite else "errorifexists").partitionBy("collection").parquet(target)
    skipped = imported.filter(~F.col("kept")).count()
    log.info("import_image_dir: skipped %d files without a readable header", skipped)
    result = spark.read.schema(stored.schema).parquet(target)  # else a folder named 007 comes back as a number
    return result.select("collection", "ordinal", "source", "format", "width", "height", "content")


# Reference SQL (DuckDB) over the tables registered as views under their names.
SCAN_IMAGE_DIR_SQL = r"""
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS name,
       length, content
FROM image_files
WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.jpg'
   OR lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.jpeg'
   OR lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.png'
"""

ASSIGN_ORDINALS_SQL = """
SELECT path, row_number() OVER (ORDER BY path) - 1 AS ordinal FROM image_files
"""
