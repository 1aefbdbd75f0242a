"""Jobs over stored collections: catalog, counts, lookups, reports, culling, metadata and export.

A stored collection is a table of (image_id, collection, ordinal, source, format, color_space,
width, height, bands, meta_json, exif, content, stored_at). Header and metadata columns are read
without touching ``content`` wherever a job does not need pixels; where it does, filters run
before the decoder so that culled rows are never decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imageframe.functions import codec
from imageframe.operators.ordinals import number_rows
from imageframe.session import is_complete, read_table, scratch_path
from imageframe.sources.filesink import write_files
from imageframe.sources.images import decoded, matches_stored_size

META_TYPE = T.MapType(T.StringType(), T.StringType())
# Numeric format codes of the stored header.
FORMAT_CODES = {"UNDEFINED": 0, "JPEG": 1, "PNG": 2, "PPM": 3}
# File-name suffix of each export format.
EXPORT_SUFFIXES = {"jpeg": ".jpg", "png": ".png", "ppm": ".ppm"}
# Report line of an image whose bytes do not decode to its stored size.
DECODE_FAILURE_LINE = "Failed to decode image data."
# Widest image kept by the default cull.
CULL_MAX_WIDTH = 3200


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_images")


def parse_meta(meta_json) -> Column:
    """meta_json as map<string,string>; null for null or invalid JSON and for non-objects.

    The last value of a repeated key counts.
    """
    j = F.col(meta_json) if isinstance(meta_json, str) else meta_json
    body = F.btrim(j, F.lit(" \t\r\n"))
    is_object = body.startswith("{") & body.endswith("}")
    # Read as the first of two entries of a list. The second is known from the text alone, so text after the
    # object cannot end the list early.
    last = F.xxhash64(body).cast("string")
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":"'), last, F.lit('"}]')), T.ArrayType(META_TYPE),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(listed) == 2) & (F.get(listed, F.lit(1))["end"] == last)
    entries = F.map_entries(F.get(listed, F.lit(0)))
    kept = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    return F.when(is_object & whole, F.map_from_entries(kept))


def format_code(fmt) -> Column:
    f = F.col(fmt) if isinstance(fmt, str) else fmt
    expr = F.lit(FORMAT_CODES["UNDEFINED"])
    for name, code in FORMAT_CODES.items():
        expr = F.when(f == name, F.lit(code)).otherwise(expr) if name != "UNDEFINED" else expr
    return expr.cast("int")


def collection_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, stored size, format code and metadata of every image; ``content`` is never read."""
    s = _stored(spark, data_dir)
    return s.select(
        "image_id",
        "collection",
        "ordinal",
        "width",
        "height",
        format_code("format").alias("format_code"),
        parse_meta("meta_json").alias("meta"),
        "exif",
    )


def _with_decodable(stored: DataFrame) -> DataFrame:
    d = decoded(stored, "content", "dec_")
    return d.withColumn("decodable", F.coalesce(matches_stored_size("dec_"), F.lit(False)))


def count_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and decodable records per collection."""
    s = _stored(spark, data_dir).select("collection", "content", "width", "height")
    d = _with_decodable(s)
    return d.groupBy("collection").agg(
        F.count("*").cast("bigint").alias("records"),
        F.count(F.when(F.col("decodable"), 1)).cast("bigint").alias("decodable"),
    )


def images_at(spark: SparkSession, data_dir: str, positions=(0, 7, 1000000000)) -> DataFrame:
    """Stored images at the given 0-based positions of each collection; negatives are an error."""
    bad = [p for p in positions if p < 0]
    if bad:
        raise ValueError(f"positions must not be negative: {bad}")
    s = _stored(spark, data_dir)
    return s.filter(F.col("ordinal").isin([int(p) for p in positions])).select(
        "image_id", "collection", "ordinal", "format", "width", "height"
    )


def split_corrupt(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status 'good' or 'rejected' per stored image; writes the good and rejected rows as two tables.

    Decoding runs once: the status is stored beside the rows in a staging table, and both output
    tables are filtered from it.
    """
    s = _stored(spark, data_dir)
    root = out_dir or scratch_path(spark, "split-corrupt")
    staged = _with_decodable(s).select(*s.columns, "decodable", F.col("dec_error").alias("reason"))
    staged.write.parquet(f"{root}/staged")
    staged = spark.read.parquet(f"{root}/staged")
    staged.filter("decodable").drop("decodable", "reason").write.parquet(f"{root}/good")
    staged.filter(~F.col("decodable")).drop("decodable").write.parquet(f"{root}/rejected")
    return staged.select(
        "image_id", F.when(F.col("decodable"), F.lit("good")).otherwise(F.lit("rejected")).alias("status")
    )


def _meta_value(key: str) -> Column:
    return F.element_at(parse_meta("meta_json"), F.lit(key))


def _null_text(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def report_lines(stored: DataFrame) -> DataFrame:
    """(image_id, line): '{w}x{h}<TAB>({source})<TAB>  {model}', or the decode-failure line."""
    d = _with_decodable(stored.select("image_id", "width", "height", "meta_json", "exif", "content"))
    model = F.when(F.col("exif").isNotNull(), F.col("exif").getItem("Model"))
    line = F.concat(
        F.col("width").cast("string"),
        F.lit("x"),
        F.col("height").cast("string"),
        F.lit("\t("),
        _null_text(_meta_value("source")),
        F.lit(")\t  "),
        _null_text(model),
    )
    return d.select("image_id", F.when(F.col("decodable"), line).otherwise(F.lit(DECODE_FAILURE_LINE)).alias("line"))


def write_report(lines: DataFrame, path: str) -> None:
    """Write '1<TAB>line' per image as a text file set."""
    lines.select(F.concat(F.lit("1\t"), F.col("line")).alias("value")).write.text(path)


def _stage_and_write(spark: SparkSession, lines: DataFrame, label: str, out_path: str | None) -> DataFrame:
    """Stage the lines once (one decode pass), write the text report from them and return them."""
    staged = scratch_path(spark, f"{label}-lines")
    lines.write.parquet(staged)
    lines = spark.read.parquet(staged)
    write_report(lines, out_path or scratch_path(spark, label))
    return lines


def dump_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One report line per stored image, also written as a text file of '1<TAB>line'."""
    return _stage_and_write(spark, report_lines(_stored(spark, data_dir)), "dump-report", out_path)


def cull(images: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true; a null predicate keeps the row."""
    return images.filter(~F.coalesce(predicate, F.lit(False)))


def cull_and_dump(
    spark: SparkSession, data_dir: str, source: str | None = None, max_width: int = CULL_MAX_WIDTH,
    out_path: str | None = None,
) -> DataFrame:
    """Drop images wider than ``max_width`` or whose metadata source equals ``source``, then report.

    The default source is that of the smallest image_id with a non-null source column. The cull
    is a plain filter below the decoder, so dropped rows are never decoded.
    """
    s = _stored(spark, data_dir)
    if source is None:
        first = s.filter(F.col("source").isNotNull()).orderBy("image_id").select("source").limit(1).first()
        source = first["source"] if first else None
    drop = (F.col("width") > F.lit(max_width)) | (_meta_value("source") == F.lit(source))
    return _stage_and_write(spark, report_lines(cull(s, drop)), "cull-report", out_path)


def lookup_metadata(spark: SparkSession, data_dir: str, keys=("source", "owner")) -> DataFrame:
    """Selected metadata keys and the EXIF camera model of every stored image."""
    s = _stored(spark, data_dir)
    meta = parse_meta("meta_json")
    cols = [F.element_at(meta, F.lit(k)).alias(k) for k in keys]
    model = F.when(F.col("exif").isNotNull(), F.col("exif").getItem("Model")).alias("model")
    return s.select("image_id", *cols, model)


def tag_images(
    spark: SparkSession, data_dir: str, entries: dict | None = None, replace: bool = False
) -> DataFrame:
    """Set every key of ``entries`` on each image's metadata, or replace the metadata outright."""
    entries = entries if entries is not None else {"reviewed": "yes", "owner": "archive"}
    s = _stored(spark, data_dir)
    new = F.create_map(*[x for k, v in entries.items() for x in (F.lit(k), F.lit(v))]) if entries else F.create_map().cast(META_TYPE)
    if replace:
        return s.select("image_id", new.alias("meta"))
    old = F.coalesce(parse_meta("meta_json"), F.create_map().cast(META_TYPE))
    keys = list(entries)
    kept = F.map_filter(old, lambda k, v: ~k.isin(keys)) if keys else old
    return s.select("image_id", F.map_concat(kept, new).alias("meta"))


def sorted_json(meta: Column) -> Column:
    """A map as a compact JSON object with keys in ascending code-point order."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(meta))))


def metadata_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """meta_json parsed into a map, and the map written back as canonical JSON."""
    s = _stored(spark, data_dir).select("image_id", parse_meta("meta_json").alias("meta"))
    return s.select("image_id", "meta", F.when(F.col("meta").isNotNull(), sorted_json(F.col("meta"))).alias("json"))


def write_image_table(
    spark: SparkSession, data_dir: str, path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Store the collection as a Parquet table and read it back; an existing target is an error."""
    target = path or scratch_path(spark, "image-table")
    _stored(spark, data_dir).write.mode("overwrite" if overwrite else "errorifexists").parquet(target)
    return spark.read.parquet(target)


def append_collections(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """All collections appended in name order, keeping duplicates and renumbering from 0.

    The merged collection is written as one table with the new ordinals.
    """
    s = _stored(spark, data_dir)
    numbered = number_rows(s.select("collection", "ordinal", "image_id"), ["collection", "ordinal", "image_id"], "new_ordinal")
    merged = s.join(numbered.select("image_id", "new_ordinal"), "image_id")
    path = out_path or scratch_path(spark, "appended")
    merged.withColumn("ordinal", F.col("new_ordinal")).drop("new_ordinal").write.parquet(path)
    return numbered.select("image_id", "collection", "new_ordinal")


def _encoded(format: str, quality: float) -> Column:
    """The file bytes of a decoded raster in the given format."""
    raster = F.col("dec_pixels"), F.col("dec_width"), F.col("dec_height")
    if format == "jpeg":
        return codec.encode_jpeg(*raster, quality)
    if format == "png":
        return codec.encode_png(*raster)
    return F.concat(F.encode(F.format_string("P6\r%d %d\r255\r", *raster[1:]), "UTF-8"), raster[0])


def export_files(stored: DataFrame, format: str, quality: float = 0.95) -> DataFrame:
    """(image_id, file_name, content) of decodable images with a metadata source.

    The file is named after the source's base name (text after the last '/' or '\\', without
    the part from its last '.'); names shared by several exported images get the first eight hex
    digits of SHA-1(image_id) appended. Images are encoded and stored first; names are settled without them.
    """
    spark = stored.sparkSession
    d = _with_decodable(stored.select("image_id", "width", "height", "meta_json", "content"))
    src = _meta_value("source")
    tail = F.regexp_extract(src, r"([^/\\]*)$", 1)
    base = F.when(F.instr(tail, ".") > 0, F.regexp_extract(tail, r"^(.*)\.[^.]*$", 1)).otherwise(tail)
    path = scratch_path(spark, "export")
    d.filter(F.col("decodable") & (F.length(base) > 0)).select(
        "image_id", base.alias("base"), _encoded(format, quality).alias("content"),
    ).write.parquet(path)
    staged = spark.read.parquet(path)
    # Only base names that several images share need a look-up. They are stored first, so that Spark knows
    # their size and sends them to the images if they are few, instead of moving the images.
    names = scratch_path(spark, "shared-names")
    staged.groupBy("base").count().filter("count > 1").select("base", F.lit(True).alias("shared")).write.parquet(names)
    digits = F.substring(F.sha1(F.encode("image_id", "UTF-8")), 1, 8)
    stem = F.when(F.col("shared"), F.concat("base", F.lit("-"), digits)).otherwise(F.col("base"))
    return staged.join(spark.read.parquet(names), "base", "left").select(
        "image_id", F.concat(stem, F.lit(EXPORT_SUFFIXES[format])).alias("file_name"), "content")


def export_images(
    spark: SparkSession, data_dir: str, format: str = "ppm", out_dir: str | None = None, overwrite: bool = False,
    quality: float = 0.95,
) -> DataFrame:
    """Write every decodable stored image with a source as a 'jpeg', 'png' or 'ppm' file under ``out_dir``.

    The folder must not exist unless ``overwrite`` is set, which moves the old one aside. The folder appears
    when all files are written; a failed export leaves nothing.
    """
    if format not in EXPORT_SUFFIXES:
        raise ValueError(f"format must be one of {', '.join(EXPORT_SUFFIXES)}, not {format!r}")
    target = out_dir or scratch_path(spark, f"{format}-files")
    if not overwrite and is_complete(spark, target) is not None:
        raise FileExistsError(f"export folder exists: {target}")
    files = export_files(_stored(spark, data_dir), format, quality)
    write_files(files, target, overwrite)
    return files


def export_jpeg(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False, quality: float = 0.95
) -> DataFrame:
    """Write every decodable stored image with a source as '<base>.jpg' under ``out_dir``."""
    return export_images(spark, data_dir, "jpeg", out_dir, overwrite, quality).select("image_id", "file_name")


# Reference SQL (DuckDB) over the tables registered as views under their names.
IMAGES_AT_SQL = """
SELECT image_id, collection, ordinal, format, width, height FROM stored_images
WHERE ordinal IN (0, 7, 1000000000)
"""

APPEND_COLLECTIONS_SQL = """
SELECT image_id, collection, row_number() OVER (ORDER BY collection, ordinal, image_id) - 1 AS new_ordinal
FROM stored_images
"""
