"""A Spark data source that writes each row as a file of its own, all of them or none.

``df.write.format("named_files").save(folder)`` takes the columns ``file_name`` and ``content``. Tasks write
into a staging folder beside the target, each file under a passing name first, so a task that is lost or
runs twice leaves no partial and no second file. When all tasks are done, the finished files' folder
becomes the target in one rename; if the job fails, it is deleted and the target stays as it was.

Mode ``append`` (the default) refuses a target that exists. ``overwrite`` moves the old folder aside, to
``<target>.replaced-<number>``, so that none of its files mix with the new ones; nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from imageframe.session import full_uri, ship_package

FORMAT = "named_files"


@dataclass
class WrittenFiles(WriterCommitMessage):
    count: int


class NamedFilesWriter(DataSourceArrowWriter):
    def __init__(self, target: str, overwrite: bool):
        self.run = uuid.uuid4().hex[:12]
        self.target, self.overwrite = target.rstrip("/"), overwrite
        self.staging = f"{self.target}.staging-{self.run}"
        if not overwrite and self._exists():
            raise FileExistsError(f"export folder exists: {self.target}")

    def _located(self, uri: str):
        from pyarrow import fs

        return fs.FileSystem.from_uri(uri)

    def _exists(self) -> bool:
        from pyarrow import fs

        files, path = self._located(self.target)
        return files.get_file_info(path).type != fs.FileType.NotFound

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        files, root = self._located(self.staging)
        for part in ("passing", "done"):
            files.create_dir(f"{root}/{part}", recursive=True)
        count = 0
        for batch in iterator:
            for name, content in zip(batch.column("file_name"), batch.column("content")):
                if "/" in name.as_py() or name.as_py() in ("", ".", ".."):
                    raise ValueError(f"not a file name: {name.as_py()!r}")
                passing = f"{root}/passing/{uuid.uuid4().hex}"
                with files.open_output_stream(passing) as out:
                    out.write(content.as_buffer() if content.is_valid else b"")
                files.move(passing, f"{root}/done/{name.as_py()}")
                count += 1
        return WrittenFiles(count)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files, staging = self._located(self.staging)
        files.create_dir(f"{staging}/done", recursive=True)  # a table without rows gives an empty folder
        _, target = self._located(self.target)
        if self._exists():
            if not self.overwrite:
                raise FileExistsError(f"export folder exists: {self.target}")
            files.move(target, f"{target}.replaced-{self.run}")
        files.move(f"{staging}/done", target)
        files.delete_dir(staging)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        from pyarrow import fs

        files, staging = self._located(self.staging)
        if files.get_file_info(staging).type != fs.FileType.NotFound:
            files.delete_dir(staging)


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "file_name string, content binary"

    def writer(self, schema: StructType, overwrite: bool) -> NamedFilesWriter:
        return NamedFilesWriter(self.options["path"], overwrite)


def write_files(rows: DataFrame, folder: str, overwrite: bool = False) -> None:
    """Write each row's ``content`` under its ``file_name`` in ``folder``; names must be unique."""
    spark = rows.sparkSession
    ship_package(spark)
    spark.dataSource.register(NamedFiles)
    rows.select("file_name", "content").write.format(FORMAT).mode("overwrite" if overwrite else "append").save(full_uri(spark, folder))
