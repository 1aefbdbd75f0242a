"""Codec columns: decode, probe, encode and EXIF, backed by the JDK's ImageIO.

The adapter classes under ``imageframe/jvm/src`` are compiled once per application into a jar and added to the
session with ``ADD JAR``; Spark ships the jar to every executor, so decoding runs inside the
executors' JVMs with no Python round trip. A prebuilt jar can be named with the Spark setting
``spark.imageframe.codecJar`` (for example on a cluster without a JDK compiler on the driver).
"""

from __future__ import annotations

import glob
import os
import subprocess
import tempfile
import threading

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SRC = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "jvm", "src")
_LOCK = threading.Lock()
#: Most bytes of an Arrow batch in a session that decodes images. One larger image is a batch of its own.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ADDED: dict[str, str] = {}

DECODED_TYPE = T.StructType(
    [
        T.StructField("format", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("gray", T.BooleanType()),
        T.StructField("pixels", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)
HEADER_TYPE = T.StructType(
    [
        T.StructField("format", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ]
)

_FUNCTIONS = {
    "imageframe_decode": ("imageframe.codec.Decode", DECODED_TYPE),
    "imageframe_decode_stored": ("imageframe.codec.DecodeStored", DECODED_TYPE),
    "imageframe_probe": ("imageframe.codec.Probe", HEADER_TYPE),
    "imageframe_encode_jpeg": ("imageframe.codec.EncodeJpeg", T.BinaryType()),
    "imageframe_encode_png": ("imageframe.codec.EncodePng", T.BinaryType()),
    "imageframe_exif": ("imageframe.codec.ExifTags", T.MapType(T.StringType(), T.StringType())),
}


def _sources() -> list[str]:
    return sorted(glob.glob(os.path.join(_SRC, "imageframe", "codec", "*.java")))


def spark_jar_folder(spark: SparkSession) -> str:
    """The folder of Spark's own jars, as the running JVM reports it.

    PySpark may be imported from a zip or from another folder than the JVM's, so its own path does
    not tell.
    """
    udf = spark._jvm.java.lang.Class.forName("org.apache.spark.sql.api.java.UDF1")
    return os.path.dirname(udf.getProtectionDomain().getCodeSource().getLocation().toURI().getPath())


def build_jar(jar_folder: str) -> str:
    """Compile the adapter classes against the jars in ``jar_folder``; returns the new jar's path.

    The jar is built in a temporary folder of the driver. ``ADD JAR`` then serves it to executors.
    """
    work = tempfile.mkdtemp(prefix="imageframe-codec-")
    classes = os.path.join(work, "classes")
    built = subprocess.run(
        ["javac", "-nowarn", "-d", classes, "-cp", os.path.join(jar_folder, "*"), *_sources()],
        capture_output=True, text=True,
    )
    if built.returncode:
        raise RuntimeError(f"the codec classes do not compile: {built.stderr[-2000:]}")
    jar = os.path.join(work, "imageframe-codec.jar")
    subprocess.run(["jar", "cf", jar, "-C", classes, "."], check=True, capture_output=True)
    return jar


def register(spark: SparkSession) -> None:
    """Add the codec jar to the session and register its functions, once per session."""
    with _LOCK:
        if spark.catalog.functionExists("imageframe_decode"):
            return
        app = spark.sparkContext.applicationId
        if app not in _ADDED:
            jar = spark.conf.get("spark.imageframe.codecJar", None) or build_jar(spark_jar_folder(spark))
            _ADDED[app] = jar
        spark.sql(f"ADD JAR '{_ADDED[app]}'")
        for name, (cls, rtype) in _FUNCTIONS.items():
            spark.udf.registerJavaFunction(name, cls, rtype)


def limit_batches(spark: SparkSession) -> None:
    """Keep batches of decoded images small, unless the session has a limit of its own."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def _call(name: str, *cols: Column) -> Column:
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("imageframe codec functions need an active SparkSession")
    register(spark)
    limit_batches(spark)
    return F.call_function(name, *cols)


def decode(content: Column | str) -> Column:
    """Decoded image struct: format, width, height, gray, pixels (8-bit RGB interleaved), error.

    Usable images have a null error; other rows keep a reason and null sizes and pixels.
    """
    return _call("imageframe_decode", F.col(content) if isinstance(content, str) else content)


def decode_stored(content: Column | str) -> Column:
    """As ``decode``, with the channels the image stores: grey, grey and alpha, RGB, or RGB and alpha."""
    return _call("imageframe_decode_stored", F.col(content) if isinstance(content, str) else content)


def probe(content: Column | str) -> Column:
    """Header struct (format, width, height) read without decoding pixels; null if unreadable."""
    return _call("imageframe_probe", F.col(content) if isinstance(content, str) else content)


def encode_jpeg(pixels: Column, width: Column, height: Column, quality: float = 0.95) -> Column:
    """JPEG bytes of an 8-bit RGB raster at the given quality (full-resolution chroma)."""
    return _call("imageframe_encode_jpeg", pixels, width, height, F.lit(float(quality)))


def encode_png(pixels: Column, width: Column, height: Column) -> Column:
    """Lossless 8-bit RGB PNG bytes of a raster."""
    return _call("imageframe_encode_png", pixels, width, height)


def exif_tags(content: Column | str) -> Column:
    """Map of EXIF tag name to raw value for JPEG bytes; null without an EXIF block."""
    return _call("imageframe_exif", F.col(content) if isinstance(content, str) else content)
