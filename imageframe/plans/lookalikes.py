"""Pictures that look alike: across the users of a photo site, and near copies in an archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.functions import codec
from imageframe.functions import pixels as px
from imageframe.operators.neighbours import linked_groups, nearest_of_others
from imageframe.plans.downloads import photo_lines
from imageframe.session import read_table, scratch_path
from imageframe.sources import web
from imageframe.sources.images import decoded

log = logging.getLogger(__name__)

#: Cells along each side of the grid whose mean greys tell near copies.
GRID = 8


def store_photos(photos: DataFrame, responses: DataFrame, root: str, bins: int = 16) -> DataFrame:
    """Store the pictures of ``photos`` (photo_id, user, source) below ``root`` and describe them.

    ``root`` gets the collection ``images``, with each source once, and the table ``index`` of (photo_id,
    user, source, descriptor), which is returned. A picture is stored if the latest response for its source
    names an accepted type and its body decodes completely as that format.
    """
    spark = photos.sparkSession
    sources = photos.filter(web.is_fetchable("source")).select(F.col("source").alias("url")).distinct()
    latest = web.latest_responses(responses.join(sources, "url", "left_semi"))
    named = latest.select(F.col("url").alias("source"), web.named_format("content_type").alias("named"), F.col("body").alias("content"))
    pictures = decoded(named.filter(F.col("named").isNotNull() & F.col("content").isNotNull()))
    pictures.filter(F.col("error").isNull() & (F.col("format") == F.col("named"))).select(
        "source", "format", "width", "height", px.gray_histogram(F.col("pixels"), F.col("gray"), bins).alias("descriptor"), "content",
    ).write.parquet(f"{root}/images")
    photos.join(spark.read.parquet(f"{root}/images").select("source", "descriptor"), "source").select(
        "photo_id", "user", "source", "descriptor").write.parquet(f"{root}/index")
    return spark.read.parquet(f"{root}/index")


def photo_lookalikes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """For every photo of the manifests the most similar photo of another user.

    Lines that list the same photo, user and source are one photo. Returns (photo_id, user, source,
    neighbour_id, neighbour_user, neighbour_source, distance) with the L1 distance of 16-bin grey histograms,
    rounded to 9 decimals. Ties go to the smaller id, then source, then user.
    """
    field = lambda position: F.col(web.FIELD_NAMES[position])
    photos = photo_lines(read_table(spark, data_dir, "manifest_lines")).select(
        field(web.PHOTO_ID_FIELD).alias("photo_id"), field(web.USER_FIELD).alias("user"), "source").distinct()
    index = store_photos(photos, read_table(spark, data_dir, "url_responses"), root or scratch_path(spark, "photos"))
    found = nearest_of_others(index, "user", ["photo_id", "source", "user"], decimals=9)
    return found.select(
        "photo_id", "user", "source", F.col("neighbour.photo_id").alias("neighbour_id"), F.col("neighbour.user").alias("neighbour_user"),
        F.col("neighbour.source").alias("neighbour_source"), F.round("distance", 9).alias("distance"))


def near_copies(files: DataFrame, root: str, threshold: float = 5.0) -> DataFrame:
    """Group the pictures of ``files`` (path, content) with their near copies and keep the largest of each group.

    Two pictures are near copies if the mean greys of their 8 x 8 cells differ by at most ``threshold``
    levels on average; groups also join what is linked through others. The group keeps the picture with the
    most pixels, or of these the one with the smallest path.

    ``root`` gets the collection ``kept`` and the table ``removed`` of (path, kept_path). Returns (path,
    kept_path, group_size) of every picture that decodes.
    """
    spark = files.sparkSession
    pictures = decoded(files.select("path", "content"))
    pictures.select(
        "path", (F.col("width").cast("long") * F.col("height")).alias("size"),
        F.when(F.col("error").isNull(), px.grid_means(F.col("pixels"), F.col("gray"), F.col("width"), GRID)).alias("signature"),
    ).write.parquet(f"{root}/signatures")
    signatures = spark.read.parquet(f"{root}/signatures")
    unusable = signatures.filter(F.col("signature").isNull()).select("path")
    log.info("near_copies: %d files are not usable images", unusable.count())
    signatures = signatures.filter(F.col("signature").isNotNull())

    # Averages count as equal to the threshold up to the ninth decimal.
    groups = linked_groups(signatures, GRID * GRID * (threshold + 5e-10), "path", "signature").withColumnRenamed("id", "path")
    groups = groups.join(signatures.select("path", "size"), "path")
    best = groups.groupBy("group").agg(F.min(F.struct(-F.col("size"), "path")).alias("best"), F.count("*").alias("group_size"))
    groups.join(best, "group").select("path", F.col("best.path").alias("kept_path"), "group_size").write.parquet(f"{root}/groups")
    groups = spark.read.parquet(f"{root}/groups")

    removed = groups.filter("path <> kept_path").select("path", "kept_path")
    removed.write.parquet(f"{root}/removed")
    # What goes is the short list: Spark sends it to the files if it is small and moves bytes only if not.
    kept = files.join(removed.select("path").union(unusable), "path", "left_anti").withColumn("header", codec.probe("content"))
    kept.select(F.col("path").alias("source"), "header.format", "header.width", "header.height", "content").write.parquet(f"{root}/kept")
    return groups


def remove_near_copies(spark: SparkSession, data_dir: str, root: str | None = None, threshold: float = 5.0) -> DataFrame:
    """(path, kept_path, group_size) of every usable image file, with the kept and removed ones stored."""
    return near_copies(read_table(spark, data_dir, "image_files"), root or scratch_path(spark, "near-copies"), threshold)
