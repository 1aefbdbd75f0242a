"""Continuous versions of the ingest, index and download jobs (Structured Streaming).

Input tables arrive as files in a landing folder and are read with ``readStream`` under a fixed
schema. Progress lives in a checkpoint folder below the shared ``spark.checkpoint.dir``, so a
stopped query restarts from its last committed batch:

- descriptor index, fetch outcomes and manifest downloads are stateless per row and go to
  Spark's file sink, which commits each batch exactly once;
- the folder import numbers images per collection across batches, so it runs ``foreachBatch``:
  each batch writes its rows and the running per-collection counts under its own batch id, with
  overwrite. A replayed batch rewrites the same folders from the same input, and a batch's
  offsets come from the counts of the batch before it (one row per collection), never from a
  scan of everything imported so far.

Response logs are static tables: they are judged once (latest response per URL, header probe)
and written before the stream starts, and every batch joins against that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from imageframe.functions import codec
from imageframe.operators.ordinals import number_within
from imageframe.plans import downloads
from imageframe.plans.search import describe_images
from imageframe.session import scratch_path
from imageframe.sources import files as file_source
from imageframe.sources import web

BATCH_COLUMN = "_batch"


def read_landing(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(df: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target)


def descriptor_index_stream(files: DataFrame, target: str, checkpoint: str, bins: int = 16,
                            available_now: bool = False) -> StreamingQuery:
    """Append (path, descriptor) of every usable arriving file to the index at ``target``."""
    described = describe_images(files.select("path", "content"), bins)
    usable = described.filter(F.col("error").isNull()).select(F.col("image_id").alias("path"), "descriptor")
    return _start(usable, target, checkpoint, available_now)


def judged_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write the latest judged response per URL once and return it read back."""
    spark = responses.sparkSession
    latest = web.judged(web.latest_responses(responses))
    latest.write.parquet(path)
    return spark.read.parquet(path)


def _outcomes_against(listed: DataFrame, judged: DataFrame, url_col: str) -> DataFrame:
    """As ``web.outcomes`` for a stream of listed lines against pre-judged responses."""
    right = judged.select(F.col("url").alias("_url"), "format", "width", "height", "verdict", F.col("body").alias("_body"))
    joined = listed.join(right, F.col(url_col) == F.col("_url"), "left")
    outcome = (
        F.when(~web.is_fetchable(url_col), F.lit("bad_scheme"))
        .when(F.col("_url").isNull(), F.lit("not_fetched"))
        .otherwise(F.col("verdict"))
    )
    stored = outcome == F.lit("stored")
    return joined.select(
        *listed.columns, outcome.alias("outcome"),
        *[F.when(stored, F.col(c)).alias(c) for c in ("format", "width", "height")],
        F.when(stored, F.col("_body")).alias("content"),
    )


def fetch_outcomes_stream(lines: DataFrame, responses: DataFrame, target: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Append (file, line_no, url, outcome) of every valid arriving URL-list line."""
    judged = judged_responses(responses, scratch_path(responses.sparkSession, "judged-responses"))
    listed = downloads.valid_url_lines(lines)
    out = _outcomes_against(listed, judged, "url").select("file", "line_no", "url", "outcome")
    return _start(out, target, checkpoint, available_now)


def download_manifest_stream(lines: DataFrame, responses: DataFrame, target: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Append the accepted photos of arriving manifest lines to the stored collection at ``target``."""
    judged = judged_responses(responses, scratch_path(responses.sparkSession, "judged-responses"))
    photos = downloads.photo_lines(lines).select(
        "file", "line_no", F.col(web.FIELD_NAMES[web.PHOTO_ID_FIELD]).alias("photo_id"), "source",
        downloads.manifest_meta().alias("meta"),
    )
    got = _outcomes_against(photos, judged, "source").filter(F.col("outcome") == "stored")
    out = got.select("file", "line_no", "photo_id", "source", "format", "width", "height", "meta", "content")
    return _start(out, target, checkpoint, available_now)


def _import_batch(target: str):
    counts_root = f"{target.rstrip('/')}/_counts"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        codec.register(spark)  # each batch runs in a clone of the session that started the query
        imported = file_source.importable(batch).filter("kept")
        stage = scratch_path(spark, f"import-batch-{batch_id}")
        imported.write.parquet(stage)
        imported = spark.read.parquet(stage)
        numbered = number_within(imported.select("folder", "path"), ["folder"], ["path"], "_pos")
        previous = _counts_before(spark, counts_root, batch_id)
        rows = imported.join(numbered, ["folder", "path"]).join(
            previous.withColumnRenamed("collection", "folder"), "folder", "left"
        )
        out = rows.select(
            F.col("folder").alias("collection"),
            (F.coalesce(F.col("images"), F.lit(0)) + F.col("_pos")).alias("ordinal"),
            F.col("path").alias("source"), "format", "width", "height",
            F.to_json(F.create_map(F.lit("source"), F.col("path"))).alias("meta_json"), "content",
        )
        out.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
        added = imported.groupBy(F.col("folder").alias("collection")).agg(F.count("*").alias("added"))
        running = previous.join(added, "collection", "full").select(
            "collection", (F.coalesce(F.col("images"), F.lit(0)) + F.coalesce(F.col("added"), F.lit(0))).alias("images")
        )
        running.write.mode("overwrite").parquet(f"{counts_root}/{BATCH_COLUMN}={batch_id}")

    return run


def _counts_before(spark: SparkSession, counts_root: str, batch_id: int) -> DataFrame:
    """Images per collection after the last batch before ``batch_id`` (empty before the first)."""
    empty = spark.createDataFrame([], "collection string, images bigint")
    if batch_id == 0:
        return empty
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{counts_root}/{BATCH_COLUMN}={batch_id - 1}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return _counts_before(spark, counts_root, batch_id - 1)
    return spark.read.parquet(path.toString())


def import_stream(files: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Import arriving JPEG and PNG files into per-folder collections under ``target``.

    Each batch lands in ``target/_batch=<id>``; read the collections with ``read_imported``.
    """
    writer = files.writeStream.foreachBatch(_import_batch(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_imported(spark: SparkSession, target: str) -> DataFrame:
    """The stored collections written by ``import_stream``."""
    return spark.read.option("basePath", target).parquet(f"{target.rstrip('/')}/{BATCH_COLUMN}=*").drop(BATCH_COLUMN)
