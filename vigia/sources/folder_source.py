"""Folders of small text files as a partitioned Spark data source.

``spark.read.format("text_folder").option("suffix", ".txt").load(folder)`` gives one row per file,
empty files included, which Spark's own readers skip. Each task lists the folder for itself and
reads the files that fall to it by the hash of their names, so that no list of names passes
through the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "text_folder"


class _Share(InputPartition):
    """The files whose name's hash leaves ``number`` when divided by ``of``."""

    def __init__(self, number: int, of: int) -> None:
        super().__init__((number, of))

    def holds(self, name: str) -> bool:
        number, of = self.value
        return zlib.crc32(name.encode()) % of == number


class _FolderReader(DataSourceReader):
    def __init__(self, folder: str, suffix: str, shares: int) -> None:
        self.folder, self.suffix, self.shares = folder, suffix, shares

    def partitions(self) -> list[InputPartition]:
        return [_Share(i, self.shares) for i in range(self.shares)]

    def _wanted(self, file: FileInfo) -> bool:
        name = file.base_name
        return file.type == FileType.File and name.endswith(self.suffix) and not name.startswith((".", "_"))

    def read(self, partition: _Share) -> Iterator[tuple]:
        filesystem, folder = FileSystem.from_uri(self.folder)
        for file in filesystem.get_file_info(FileSelector(folder)):
            if self._wanted(file) and partition.holds(file.base_name):
                with filesystem.open_input_stream(file.path, compression=None) as stream:
                    yield file.base_name, file.mtime, stream.read().decode("utf-8", "replace")


class TextFolder(DataSource):
    """Files directly in a folder as (path, modified_at, body); path is the file's name.

    Options: ``path``, a folder on any storage that pyarrow opens by URI; ``suffix``, the end of the
    names to read; ``shares``, the number of tasks (8 by default). Names that begin with a dot or
    an underscore are skipped, as Spark does. Bytes that are not UTF-8 are replaced.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "path string, modified_at timestamp, body string"

    def reader(self, schema: object) -> DataSourceReader:
        return _FolderReader(self.options["path"], self.options.get("suffix", ""), int(self.options.get("shares", 8)))


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    spark.dataSource.register(TextFolder)
