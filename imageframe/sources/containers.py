"""Key-value container files (Hadoop SequenceFiles) of named images, and legacy image bundles.

SequenceFiles hold (Text name, BytesWritable bytes) records. Spark reads and writes them only
through the RDD API, so these two functions are the one place where the library uses RDDs; the
result is a DataFrame straight away.

A legacy bundle is an index file ``X`` (big-endian int32 signature ``0x81911b18``, 16 reserved
bytes, an int32 count of bytes to skip, those bytes, then one int64 *end* offset per record)
and a data file ``X.dat`` of records: int32 header length, int32 image length, int32 format,
the header (int32 format, colour space, width, height, bands and metadata-JSON length, then the
UTF-8 JSON) and the encoded image. ``scan_bundle`` turns the index into a table of byte ranges,
spreads the ranges over tasks by range partitioning, and each task reads its records with
positioned reads, so a bundle of any size is read in parallel.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from imageframe.sources.images import base_name

BUNDLE_SIGNATURE = 0x81911B18
# Numeric codes of the bundle header: storage format and colour space.
FORMAT_NAMES = {0: "UNDEFINED", 1: "JPEG", 2: "PNG", 3: "PPM"}
COLOR_SPACE_NAMES = {0: "UNDEFINED", 1: "RGB", 2: "LUM"}

_TEXT = "org.apache.hadoop.io.Text"
_BYTES = "org.apache.hadoop.io.BytesWritable"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_sequence_images(named: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write (name, content) rows as SequenceFile records (Text key, BytesWritable value).

    An existing target is an error unless ``overwrite`` is set, in which case it is replaced.
    """
    spark = named.sparkSession
    if _path_exists(spark, path):
        if not overwrite:
            raise FileExistsError(f"container target exists: {path}")
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    records = named.select("name", "content").rdd.map(lambda r: (r[0], bytearray(r[1] or b"")))
    records.saveAsSequenceFile(path)


def read_sequence_images(spark: SparkSession, path: str) -> DataFrame:
    """(name, content) of every record in the SequenceFiles under ``path``; bytes as stored."""
    rdd = spark.sparkContext.sequenceFile(path, _TEXT, _BYTES)
    return spark.createDataFrame(rdd.map(lambda kv: (kv[0], bytes(kv[1]))), "name string, content binary")


def pack_sequence_images(
    spark: SparkSession, data_dir: str, out_path: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Pack every ingest file, whatever its suffix, as a (file name, bytes) record; read them back."""
    from imageframe.session import read_table, scratch_path

    files = read_table(spark, data_dir, "image_files")
    target = out_path or scratch_path(spark, "sequence-images")
    write_sequence_images(files.select(base_name("path").alias("name"), "content"), target, overwrite)
    return read_sequence_images(spark, target)


def index_offsets(index: bytes) -> np.ndarray:
    """End offsets listed by a bundle index; raises ValueError on a bad signature."""
    if len(index) < 24:
        raise ValueError("bundle index is shorter than its header")
    (sig,) = struct.unpack_from(">I", index, 0)
    if sig != BUNDLE_SIGNATURE:
        raise ValueError("bundle index signature mismatch")
    (skip,) = struct.unpack_from(">i", index, 20)
    start = 24 + max(skip, 0)
    body = index[start : start + (len(index) - start) // 8 * 8]
    return np.frombuffer(body, dtype=">i8").astype(np.int64)


@arrow_udf(T.ArrayType(T.LongType()))
def _offsets(content: pa.Array) -> pa.Array:
    return pa.array([index_offsets(b).tolist() for b in content.to_pylist()], pa.list_(pa.int64()))


def bundle_ranges(spark: SparkSession, index_paths: list[str]) -> DataFrame:
    """(index_path, data_path, ordinal, start, end): one byte range of ``X.dat`` per record."""
    idx = spark.read.format("binaryFile").load(index_paths).select("path", _offsets("content").alias("ends"))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    ranges = idx.select("path", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))))
    return ranges.select(
        F.col("path").alias("index_path"),
        F.concat(F.col("path"), F.lit(".dat")).alias("data_path"),
        F.col("pos").cast("long").alias("ordinal"),
        F.col("col.start").alias("start"),
        F.col("col.end").alias("end"),
    )


BUNDLE_SCHEMA = (
    "index_path string, ordinal long, format string, color_space string, width int, height int, "
    "bands int, meta_json string, content binary, error string"
)


def _read_records(batches):
    from pyarrow import fs as pafs

    opened: dict[str, object] = {}
    try:
        for batch in batches:
            cols = batch.to_pydict()
            out = {k: [] for k in ("index_path", "ordinal", "format", "color_space", "width", "height",
                                  "bands", "meta_json", "content", "error")}
            for ip, dp, ordinal, start, end in zip(cols["index_path"], cols["data_path"], cols["ordinal"],
                                                   cols["start"], cols["end"]):
                if dp not in opened:
                    filesystem, p = pafs.FileSystem.from_uri(dp)
                    opened[dp] = filesystem.open_input_file(p)
                raw = opened[dp].read_at(end - start, start) if end > start else b""
                rec = _parse_record(bytes(raw))
                out["index_path"].append(ip)
                out["ordinal"].append(ordinal)
                for k in ("format", "color_space", "width", "height", "bands", "meta_json", "content", "error"):
                    out[k].append(rec.get(k))
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
    finally:
        for f in opened.values():
            f.close()


_ARROW_SCHEMA = pa.schema(
    [("index_path", pa.string()), ("ordinal", pa.int64()), ("format", pa.string()), ("color_space", pa.string()),
     ("width", pa.int32()), ("height", pa.int32()), ("bands", pa.int32()), ("meta_json", pa.string()),
     ("content", pa.binary()), ("error", pa.string())]
)


def _parse_record(raw: bytes) -> dict:
    """Header fields, metadata JSON and image bytes of one bundle record; ``error`` if it is cut."""
    if len(raw) < 12:
        return {"error": "record shorter than its lengths"}
    header_len, image_len, _ = struct.unpack_from(">iii", raw, 0)
    if header_len < 24 or image_len < 0 or 12 + header_len + image_len > len(raw):
        return {"error": "record lengths exceed its byte range"}
    fmt, cs, w, h, bands, meta_len = struct.unpack_from(">iiiiii", raw, 12)
    meta = raw[36 : 36 + meta_len].decode("utf-8", errors="replace") if meta_len > 0 else None
    return {
        "format": FORMAT_NAMES.get(fmt, "UNDEFINED"),
        "color_space": COLOR_SPACE_NAMES.get(cs, "UNDEFINED"),
        "width": w,
        "height": h,
        "bands": bands,
        "meta_json": meta,
        "content": raw[12 + header_len : 12 + header_len + image_len],
        "error": None,
    }


def scan_bundle(spark: SparkSession, index_paths: list[str], partitions: int | None = None) -> DataFrame:
    """Stored-collection rows of legacy bundles, read in parallel.

    collection = the index file's base name, ordinal = record position, image_id =
    ``collection#ordinal``, source = the metadata's 'source'. Records that are cut short keep
    an ``error`` and null bytes instead of stopping the scan.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranges = bundle_ranges(spark, index_paths).repartitionByRange(n, "data_path", "start")
    recs = ranges.mapInArrow(_read_records, BUNDLE_SCHEMA)
    collection = F.regexp_extract(base_name("index_path"), r"^(.*?)(\.hib)?$", 1)
    meta = F.from_json("meta_json", "map<string,string>")
    return recs.select(
        F.concat(collection, F.lit("#"), F.col("ordinal").cast("string")).alias("image_id"),
        collection.alias("collection"),
        "ordinal",
        F.element_at(meta, F.lit("source")).alias("source"),
        "format",
        "color_space",
        "width",
        "height",
        "bands",
        "meta_json",
        F.lit(None).cast("map<string,string>").alias("exif"),
        "content",
        "error",
    )
