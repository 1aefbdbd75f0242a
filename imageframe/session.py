"""Session helpers: reading tables, scratch and checkpoint locations."""

from __future__ import annotations

import hashlib
import io
import os
import re
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it, so that every executor and
    a restarted driver see the same files. A local session without the setting gets a folder under its
    warehouse directory; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_imageframe_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the checkpoint root for one job's intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str):
    """Hadoop's path object and file system for ``path``; without a scheme it is in the default one."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme under which driver and executors all reach it."""
    where, files = _located(spark, path)
    uri = files.makeQualified(where).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def is_complete(spark: SparkSession, path: str) -> bool | None:
    """Was the table at ``path`` written to its end? None if nothing lies there."""
    where, files = _located(spark, path)
    return files.exists(_located(spark, f"{path.rstrip('/')}/_SUCCESS")[0]) if files.exists(where) else None


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it does not exist."""
    where, files = _located(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(where)) if files.exists(where) else []


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session, once per application.

    The package's modules are zipped into the shared checkpoint folder and added with
    ``addPyFile``; executors fetch the zip from there. Set ``spark.imageframe.shipPackage`` to
    ``false`` when the package is installed on every executor.
    """
    if spark.conf.get("spark.imageframe.shipPackage", "true").lower() == "false":
        return
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED:
            return
        package = os.path.dirname(os.path.abspath(__file__))
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, names in os.walk(package):
                for name in sorted(names):
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package)))
        data = buf.getvalue()
        target = f"{checkpoint_root(spark).rstrip('/')}/_pyfiles/imageframe-{hashlib.sha1(data).hexdigest()[:12]}.zip"
        from pyarrow import fs as pafs

        uri = target if "://" in target else "file://" + os.path.abspath(target)
        filesystem, path = pafs.FileSystem.from_uri(uri)
        filesystem.create_dir(os.path.dirname(path), recursive=True)
        if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
            with filesystem.open_output_stream(path) as out:
                out.write(data)
        sc.addPyFile(uri if "://" in target else os.path.abspath(target))
        _SHIPPED.add(sc.applicationId)
