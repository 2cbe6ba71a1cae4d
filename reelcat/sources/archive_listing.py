"""The media archive listing, read from the temp and output folders themselves.

Jobs take the archive as a table ``archive_files(location, file_name,
size_bytes, modified_at)``.  Where no inventory table is kept, the data source
here builds it from the folders.  Each folder is listed by a task of its own,
so the driver never holds the names, and only names, sizes and times are read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from reelcat.sources.pages import ship_package

LOCATIONS = ("tmp", "output")
#: Files handed over at a time.
BATCH = 10_000
LISTING = pa.schema([("location", pa.string()), ("file_name", pa.string()), ("size_bytes", pa.int64()),
                     ("modified_at", pa.timestamp("us", tz="UTC"))])


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or an address, and its path there."""
    return fs.FileSystem.from_uri(folder) if ":" in folder.split("/")[0] else (fs.LocalFileSystem(), folder)


def folder_exists(folder: str) -> bool:
    files, path = _open(folder)
    return files.get_file_info(path).type == fs.FileType.Directory


def _files_in(folder: str) -> Iterator[tuple[str, int, datetime]]:
    """Name, size and time of change of each file in a folder.

    A folder of the local file system is read entry by entry, so its listing is never held whole.
    """
    files, path = _open(folder)
    if not isinstance(files, fs.LocalFileSystem):
        for info in files.get_file_info(fs.FileSelector(path)):
            if info.type == fs.FileType.File:
                yield info.base_name, info.size, info.mtime
        return
    with os.scandir(path) as entries:
        for entry in entries:
            try:
                if entry.is_file():
                    found = entry.stat()
                    yield entry.name, found.st_size, datetime.fromtimestamp(found.st_mtime, timezone.utc)
            except FileNotFoundError:
                pass  # moved or removed since the folder was opened


class ArchiveFolders(DataSource):
    """``spark.read.format("archive_folders")`` with options ``tmp`` and ``output``, of which one may be missing."""

    @classmethod
    def name(cls) -> str:
        return "archive_folders"

    def schema(self) -> str:
        return "location string, file_name string, size_bytes bigint, modified_at timestamp"

    def reader(self, schema) -> DataSourceReader:
        return FolderReader({location: self.options[location] for location in LOCATIONS if location in self.options})


class FolderReader(DataSourceReader):
    def __init__(self, folders: dict[str, str]) -> None:
        self.folders = folders

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(folder) for folder in self.folders.items()]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        location, folder = partition.value
        for some in batched(_files_in(folder), BATCH):
            names, sizes, times = zip(*some)
            yield pa.record_batch([[location] * len(some), names, sizes, times], schema=LISTING)


def list_archive(spark: SparkSession, tmp_dir: str, output_dir: str) -> DataFrame:
    """``archive_files`` rows of the temp and output folders (one folder when they are the same)."""
    ship_package(spark)
    spark.dataSource.register(ArchiveFolders)
    reader = spark.read.format(ArchiveFolders.name()).option("tmp", tmp_dir)
    return (reader if output_dir == tmp_dir else reader.option("output", output_dir)).load()
