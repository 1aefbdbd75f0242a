"""Table-wide jobs over image files: decode, convert, transform, re-encode, compare and audit.

Every job reads ``image_files`` (path, content, ...), decodes once per row in the executors' JVMs
and hands the raster bytes to Arrow kernels for the pixel arithmetic. Rows that do not decode are
kept with a reason where the output lists every file, and dropped where it lists usable files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.functions import codec
from imageframe.functions import pixels as px
from imageframe.session import read_table
from imageframe.sources.images import base_name, decoded, usable

# Peak value of 8-bit samples, for PSNR.
PEAK = 255.0


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files").select("path", "content")


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(_files(spark, data_dir))


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file as an 8-bit RGB raster, or null sizes and pixels with the reason it failed."""
    d = decoded(_files(spark, data_dir))
    ok = F.col("error").isNull()
    return d.select(
        "path",
        "width",
        "height",
        F.when(ok, F.lit(3)).alias("bands"),
        F.when(ok, px.samples(F.col("pixels"))).alias("pixels"),
        "error",
    )


def decode_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file with the channels it stores, so that grey stays grey and transparency is kept."""
    d = _files(spark, data_dir).select("path", F.inline(F.array(codec.decode_stored("content"))))
    bands = F.expr("length(pixels) div width div height").cast("int")
    return d.select("path", "width", "height", bands.alias("bands"), px.samples(F.col("pixels")).alias("pixels"), "error")


def decode_gray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file as an 8-bit grey raster (stored grey, or round-half-up BT.601 of RGB)."""
    d = decoded(_files(spark, data_dir))
    ok = F.col("error").isNull()
    return d.select(
        "path",
        "width",
        "height",
        F.when(ok, px.samples(px.gray_bytes(F.col("pixels"), F.col("gray")))).alias("pixels"),
        "error",
    )


def convert_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte samples to floats ``v/255`` and back with ``trunc(255 f)`` clamped, for usable files."""
    u = _usable(spark, data_dir).select("path", px.floats(F.col("pixels")).alias("as_float"))
    return u.select("path", "as_float", px.float_to_byte(F.col("as_float")).alias("as_byte"))


def srgb_to_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-light float per sample of every usable file."""
    u = _usable(spark, data_dir)
    return u.select("path", "width", "height", px.srgb_to_linear(F.col("pixels")).alias("pixels"))


def linear_to_srgb(linear: DataFrame) -> DataFrame:
    """Linear-light float rasters (path, width, height, pixels) back to 8-bit sRGB samples."""
    return linear.select("path", "width", "height", px.linear_to_srgb(F.col("pixels")).alias("pixels"))


def offset_images(spark: SparkSession, data_dir: str, c: float = 0.1) -> DataFrame:
    """Float samples ``v/255 + c``, unclamped."""
    return _usable(spark, data_dir).select("path", px.floats(F.col("pixels"), 1.0, c).alias("pixels"))


def scale_images(spark: SparkSession, data_dir: str, c: float = 0.5) -> DataFrame:
    """Float samples ``(v/255) * c``, unclamped."""
    return _usable(spark, data_dir).select("path", px.floats(F.col("pixels"), c, 0.0).alias("pixels"))


def to_luminance(spark: SparkSession, data_dir: str, weights=px.LUMINANCE_WEIGHTS) -> DataFrame:
    """One luminance float per pixel on the 0..255 scale; grey sources pass through unchanged."""
    u = _usable(spark, data_dir)
    return u.select(
        "path", "width", "height", px.luminance(F.col("pixels"), F.col("gray"), weights).alias("pixels")
    )


def crop_images(spark: SparkSession, data_dir: str, x: int = 8, y: int = 8, w: int = 32, h: int = 32) -> DataFrame:
    """The same rectangle of every usable file, losslessly; an error where it does not fit."""
    u = _usable(spark, data_dir)
    fits = (F.lit(x) >= 0) & (F.lit(y) >= 0) & (F.lit(x + w) <= F.col("width")) & (F.lit(y + h) <= F.col("height"))
    fits = fits & F.lit(w > 0 and h > 0)
    return u.select(
        "path",
        F.when(fits, F.lit(w)).alias("width"),
        F.when(fits, F.lit(h)).alias("height"),
        F.when(fits, px.samples(px.crop(F.col("pixels"), F.col("width"), x, y, w, h))).alias("pixels"),
        F.when(~fits, F.format_string("crop %d,%d %dx%d lies outside the %dx%d image", F.lit(x), F.lit(y), F.lit(w), F.lit(h), F.col("width"), F.col("height"))).alias("error"),
    )


def preview_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """'ByteImage: w x h x 3 [...]' with the first ten pixels of every usable file."""
    u = _usable(spark, data_dir)
    return u.select("path", px.preview(F.col("pixels"), F.col("width"), F.col("height")).alias("preview"))


def fingerprint_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-1 of each file's bytes, and of its decoded 8-bit RGB samples when it decodes."""
    d = decoded(_files(spark, data_dir))
    return d.select(
        "path",
        F.sha1(F.col("content")).alias("sha1_bytes"),
        F.when(F.col("error").isNull(), F.sha1(F.col("pixels"))).alias("sha1_samples"),
    )


def probe_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format and size from the header alone (JPEG frame header, PNG IHDR, PPM text header)."""
    f = _files(spark, data_dir)
    h = f.select("path", codec.probe(F.col("content")).alias("h"))
    return h.select(
        "path",
        F.col("h.format").alias("format"),
        F.col("h.width").alias("width"),
        F.col("h.height").alias("height"),
        F.when(F.col("h.format").isNotNull(), F.lit(3)).alias("bands"),
    )


def transcode_png(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable file re-encoded losslessly as an 8-bit RGB PNG."""
    u = _usable(spark, data_dir)
    return u.select("path", codec.encode_png(F.col("pixels"), F.col("width"), F.col("height")).alias("content"))


def psnr(mse: Column) -> Column:
    """``10 log10(255^2 / MSE)``; null for identical rasters."""
    return F.when(mse > 0, F.lit(10.0) * F.log10(F.lit(PEAK * PEAK) / mse))


def jpeg_export_audit(spark: SparkSession, data_dir: str, quality: float = 0.95) -> DataFrame:
    """Re-encode every usable file as JPEG, decode the result and measure PSNR against the original."""
    u = _usable(spark, data_dir)
    enc = u.select(
        "path", "pixels", codec.encode_jpeg(F.col("pixels"), F.col("width"), F.col("height"), quality).alias("jpeg")
    )
    again = decoded(enc, "jpeg", "re_")
    mse = px.pair_mse(F.col("pixels"), F.col("re_pixels"))
    scored = again.select("path", mse.alias("mse"))
    return scored.select(
        "path",
        psnr(F.col("mse")).alias("psnr"),
        (F.col("mse").isNotNull() & ((F.col("mse") == 0) | (psnr(F.col("mse")) >= 30))).alias("passed"),
    )


def _same_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(left, right) usable files with equal base names and left path < right path.

    Pairs are found by path alone. Only encoded bytes join them; each pair is decoded after the joins.
    """
    files = _files(spark, data_dir)
    names = files.select("path", base_name("path").alias("name")).distinct()
    pairs = names.withColumnRenamed("path", "l_path").join(names.withColumnRenamed("path", "r_path"), "name")
    pairs = pairs.filter(F.col("l_path") < F.col("r_path")).drop("name")
    for side in ("l_", "r_"):
        pairs = pairs.join(files.select(F.col("path").alias(f"{side}path"), F.col("content").alias(f"{side}content")), f"{side}path")
    for side in ("l_", "r_"):
        pairs = usable(pairs, f"{side}content", side)
    return pairs.withColumn(
        "same_size", (F.col("l_width") == F.col("r_width")) & (F.col("l_height") == F.col("r_height"))
    )


def _size_error() -> Column:
    return F.when(
        ~F.col("same_size"),
        F.format_string(
            "size %dx%d differs from %dx%d", F.col("l_width"), F.col("l_height"), F.col("r_width"), F.col("r_height")
        ),
    )


def add_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-wise float sum of same-named file pairs; an error where sizes differ."""
    p = _same_name_pairs(spark, data_dir)
    return p.select(
        F.col("l_path").alias("left_path"),
        F.col("r_path").alias("right_path"),
        F.when(F.col("same_size"), px.pair_sum(F.col("l_pixels"), F.col("r_pixels"))).alias("pixels"),
        _size_error().alias("error"),
    )


def multiply_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-wise float product of same-named file pairs; an error where sizes differ."""
    p = _same_name_pairs(spark, data_dir)
    return p.select(
        F.col("l_path").alias("left_path"),
        F.col("r_path").alias("right_path"),
        F.when(F.col("same_size"), px.pair_product(F.col("l_pixels"), F.col("r_pixels"))).alias("pixels"),
        _size_error().alias("error"),
    )


def compare_images(spark: SparkSession, data_dir: str, tolerance: int = 0) -> DataFrame:
    """True where same-named files have one size and no sample differs by more than the tolerance."""
    p = _same_name_pairs(spark, data_dir)
    diff = F.when(F.col("same_size"), px.pair_max_difference(F.col("l_pixels"), F.col("r_pixels")))
    return p.select(
        F.col("l_path").alias("left_path"),
        F.col("r_path").alias("right_path"),
        F.coalesce(diff <= F.lit(tolerance), F.lit(False)).alias("equal"),
    )


def image_psnr(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """PSNR of same-named file pairs; identical pairs pass with a null PSNR."""
    p = _same_name_pairs(spark, data_dir)
    mse = F.when(F.col("same_size"), px.pair_mse(F.col("l_pixels"), F.col("r_pixels")))
    scored = p.select(F.col("l_path").alias("left_path"), F.col("r_path").alias("right_path"), mse.alias("mse"))
    return scored.select(
        "left_path",
        "right_path",
        psnr(F.col("mse")).alias("psnr"),
        F.coalesce((F.col("mse") == 0) | (psnr(F.col("mse")) >= threshold), F.lit(False)).alias("passed"),
    )


def extract_exif(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, tag, value) for every EXIF tag of every JPEG file."""
    f = _files(spark, data_dir)
    tags = f.select("path", codec.exif_tags(F.col("content")).alias("exif"))
    return tags.select("path", F.explode("exif").alias("tag", "value"))


def duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more files with identical bytes: sha1, copies, sorted paths.

    Files are grouped by (SHA-1, length) with map-side partial aggregation; only the digest,
    length and path cross the shuffle, never the bytes.
    """
    f = read_table(spark, data_dir, "image_files").select(
        "path", F.sha1(F.col("content")).alias("sha1"), F.length("content").alias("n")
    )
    g = f.groupBy("sha1", "n").agg(F.count("*").alias("copies"), F.array_sort(F.collect_list("path")).alias("paths"))
    return g.filter(F.col("copies") >= 2).select("sha1", F.col("copies").cast("bigint"), "paths")


def approx_distinct_images(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct byte contents (1% relative error)."""
    f = read_table(spark, data_dir, "image_files").select(F.sha1(F.col("content")).alias("h"))
    return f.agg(F.approx_count_distinct("h", rsd).cast("double").alias("estimate"))


DUPLICATE_IMAGES_SQL = """
SELECT sha1(content) AS sha1, count(*) AS copies, list_sort(list(path)) AS paths
FROM image_files GROUP BY content HAVING count(*) >= 2
"""
