"""Contact sheets: pictures with thumbnails of a stored collection, to look through it at a glance."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.functions import codec
from imageframe.functions import pixels as px
from imageframe.operators.ordinals import number_within
from imageframe.session import is_complete, read_table, scratch_path
from imageframe.sources.filesink import write_files
from imageframe.sources.images import decoded, matches_stored_size

log = logging.getLogger(__name__)

#: Pixels along each side of a cell, and cells along each side of a sheet.
CELL = 64
CELLS = 10


def thumbnails(stored: DataFrame, side: int = CELL) -> DataFrame:
    """(collection, ordinal, image_id, wide, high, thumbnail) of stored images, none larger than ``side``.

    Smaller images keep their size. The thumbnail is null if the content does not decode completely to the
    stored width and height.
    """
    longer = F.greatest("width", "height")
    fitted = lambda length: F.when(longer <= side, F.col(length)).otherwise(F.greatest(F.lit(1), F.floor(F.lit(side) * F.col(length) / longer))).cast("int")
    pictures = decoded(stored.select("collection", "ordinal", "image_id", "width", "height", "content"), "content", "dec_")
    pictures = pictures.select("*", fitted("width").alias("wide"), fitted("height").alias("high"))
    raster = F.when(F.coalesce(matches_stored_size("dec_"), F.lit(False)), F.col("dec_pixels"))
    return pictures.select("collection", "ordinal", "image_id", "wide", "high",
                           px.shrink(raster, F.col("width"), F.col("wide"), F.col("high")).alias("thumbnail"))


def _laid_out(images: pa.Table) -> pa.Table:
    """One sheet's thumbnails in their cells, on black."""
    images = images.sort_by("cell")
    sheet = np.zeros((CELLS * CELL, CELLS * CELL, 3), np.uint8)
    for cell, wide, high, thumbnail in zip(*(images[name].to_pylist() for name in ("cell", "wide", "high", "thumbnail"))):
        top, left = CELL * (cell // CELLS), CELL * (cell % CELLS)
        sheet[top : top + high, left : left + wide] = np.frombuffer(thumbnail, np.uint8).reshape(high, wide, 3)
    return pa.table({
        "collection": images["collection"][:1], "sheet": images["sheet"][:1],
        "image_ids": pa.array([images["image_id"].to_pylist()], pa.list_(pa.string())), "pixels": pa.array([sheet.tobytes()], pa.binary())})


def make_sheets(stored: DataFrame) -> DataFrame:
    """(collection, sheet, image_ids, content): PNG files with up to a hundred thumbnails each.

    The images of a collection fill its sheets by ordinal, then id, from left to right and then down. A
    sheet is laid out in one task from its thumbnails alone, so a large collection is spread over many tasks.
    """
    spark = stored.sparkSession
    path = scratch_path(spark, "thumbnails")
    thumbnails(stored).write.parquet(path)
    images = spark.read.parquet(path)
    log.info("make_sheets: %d images do not decode to their stored size", images.filter(F.col("thumbnail").isNull()).count())
    images = images.filter(F.col("thumbnail").isNotNull())
    places = number_within(images.select("collection", "ordinal", "image_id"), ["collection"], ["ordinal", "image_id"], "position")
    per_sheet = CELLS * CELLS
    placed = images.join(places, ["collection", "ordinal", "image_id"]).select(
        "collection", F.floor(F.col("position") / per_sheet).cast("int").alias("sheet"), (F.col("position") % per_sheet).cast("int").alias("cell"),
        "image_id", "wide", "high", "thumbnail")
    sheets = placed.groupBy("collection", "sheet").applyInArrow(_laid_out, "collection string, sheet int, image_ids array<string>, pixels binary")
    side = F.lit(CELLS * CELL)
    return sheets.select("collection", "sheet", "image_ids", codec.encode_png(F.col("pixels"), side, side).alias("content"))


def contact_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Contact sheets of every stored collection, also written as PNG files to ``out_dir``.

    The folder must not exist unless ``overwrite`` is set, which moves the old one aside. Files are named
    after the collection, URL-encoded, and the sheet's number.
    """
    target = out_dir or scratch_path(spark, "contact-sheets")
    if not overwrite and is_complete(spark, target) is not None:
        raise FileExistsError(f"export folder exists: {target}")
    path = scratch_path(spark, "sheets")
    make_sheets(read_table(spark, data_dir, "stored_images")).write.parquet(path)
    sheets = spark.read.parquet(path)
    name = F.format_string("%s-%06d.png", F.url_encode("collection"), F.col("sheet"))
    write_files(sheets.select(name.alias("file_name"), "content"), target, overwrite)
    return sheets
