"""Listing a folder's files where they lie, without reading any of them.

Every file gets a row, whatever its name, size or age: empty files and names
that begin with ``_`` or ``.`` too.  The bytes stay in place; the operators
open each file by its path in the task that parses it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quire.session import ship_package
from quire.sources.storage import Mounts, strip_file_scheme

#: Folders are parted until there are so many, and dealt over as many tasks.
LISTING_TASKS = 64
_BATCH = 10_000
_TYPES = pa.schema([("path", pa.string()), ("modificationTime", pa.timestamp("us", "UTC")),
                    ("length", pa.int64())])


@dataclass
class Folders(InputPartition):
    """Folders to list: some by themselves, others with those inside them."""

    flat: list[str]
    deep: list[str]


class FolderReader(DataSourceReader):
    def __init__(self, root: str, published: str):
        self.root, self.published = root, published

    def partitions(self) -> list[Folders]:
        if not os.path.isdir(self.root):
            raise FileNotFoundError(f"source folder {self.published} does not exist")
        parted, open_folders = [], [self.root]
        while open_folders and len(parted) + len(open_folders) < LISTING_TASKS:
            inner = [e.path for f in open_folders for e in os.scandir(f) if e.is_dir(follow_symlinks=False)]
            parted += open_folders
            open_folders = inner
        tasks = min(LISTING_TASKS, len(parted) + len(open_folders))
        return [Folders(parted[k::tasks], open_folders[tasks - 1 - k::tasks]) for k in range(tasks)]

    def read(self, partition: Folders) -> Iterator[pa.RecordBatch]:
        rows, waiting = [], [(f, False) for f in partition.flat] + [(f, True) for f in partition.deep]
        while waiting:
            folder, deep = waiting.pop()
            with os.scandir(folder) as entries:
                for entry in entries:
                    if entry.is_dir(follow_symlinks=False):
                        if deep:
                            waiting.append((entry.path, True))
                        continue
                    try:
                        facts = entry.stat()
                    except FileNotFoundError:
                        continue  # gone since it was listed
                    # a name that isn't UTF-8 can't be a path in a table; it shows what can be read of it
                    name = os.fsencode(entry.path[len(self.root):]).decode(errors="replace")
                    rows.append((self.published + name, facts.st_mtime_ns // 1000, facts.st_size))
                    if len(rows) == _BATCH:
                        yield _batch(rows)
                        rows = []
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _TYPES)], schema=_TYPES)


class FolderSource(DataSource):
    """``root`` is the folder as tasks reach it, ``published`` what its paths begin with."""

    @classmethod
    def name(cls) -> str:
        return "quire_folder"

    def schema(self) -> str:
        return "path string, modificationTime timestamp, length long"

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["root"], self.options["published"])


def list_files(spark: SparkSession, source: str, mounts: Mounts | None = None) -> DataFrame:
    """One row per file under ``source``, subfolders included: ``path``,
    ``modificationTime`` (in microseconds) and ``length``.

    ``source`` is a folder that all executors reach through their file system,
    or a published root that ``mounts`` maps to one.  Links count as the files
    they lead to.  A missing folder is an error, an empty one gives no rows.
    """
    ship_package(spark)
    published, physical = (mounts or Mounts()).published_root(source)
    published = re.sub("^(file:)?/+", "file:/", published)
    spark.dataSource.register(FolderSource)
    return (spark.read.format(FolderSource.name()).option("published", published)
            .option("root", strip_file_scheme(physical).replace("///", "/", 1) or "/").load())


def local_path(path: str, mounts: Mounts | None = None):
    """Column ``path`` as tasks open it."""
    found = F.col(path)
    for root in sorted((mounts or Mounts()).roots, key=len):  # the longest match is applied outermost
        public = root.rstrip("/")
        found = F.when(F.col(path).startswith(public + "/"), F.concat(
            F.lit((mounts.roots[root]).rstrip("/")), F.substring(F.col(path), len(public) + 1, 1 << 30))
        ).otherwise(found)
    return F.regexp_replace(found, "^file:(//(?=/))?", "")
