"""The codec jar compiles wherever PySpark itself is imported from."""

import glob
import os
import subprocess
import sys

import pyspark

from imageframe.functions import codec

DECODE_ONE = """
import sys, tempfile
from pyspark.sql import SparkSession
import pyspark
assert "pyspark.zip" in pyspark.__file__
from pyspark.sql import functions as F
from imageframe.functions import codec
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
ppm = bytearray(b"P6 1 1 255 " + bytes([1, 2, 3]))
row = spark.createDataFrame([(ppm,)], "content binary").select(codec.decode("content").alias("d")).first()
assert row.d.error is None and bytes(row.d.pixels) == bytes([1, 2, 3]), row
print("decoded")
"""


def test_jar_folder_holds_spark_sql(spark):
    assert glob.glob(os.path.join(codec.spark_jar_folder(spark), "spark-sql_*.jar"))


def test_decodes_when_pyspark_comes_from_its_zip():
    home = os.path.dirname(pyspark.__file__)
    lib = os.path.join(home, "python", "lib")
    zips = glob.glob(os.path.join(lib, "pyspark.zip")) + glob.glob(os.path.join(lib, "py4j-*.zip"))
    repo = os.path.dirname(os.path.dirname(os.path.abspath(codec.__file__)))
    env = dict(os.environ, SPARK_HOME=home, PYTHONPATH=os.pathsep.join([*zips, os.path.dirname(repo)]))
    run = subprocess.run([sys.executable, "-c", DECODE_ONE], env=env, capture_output=True, text=True, timeout=180)
    assert "decoded" in run.stdout, run.stderr[-2000:]
