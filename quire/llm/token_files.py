"""Token ids on disk: blocks of ids split into planes and compressed.

A file holds the ids of many documents one after the other.  They are cut
into blocks of a fixed number of ids; each block is transposed, so that all
lowest bytes (or bits) come first, then all second ones, and so on, and every
such plane is compressed by itself with zstandard.  The upper planes of token
ids are almost constant and nearly vanish.  An index of the blocks and of the
documents stands at the end, so any span of ids is read without the rest.

Layout: ``QTOK1``, the planes, the index as an Arrow stream, its length as 8
bytes, ``QTOK1``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.tokenizing import worker_encoder
from quire.session import ship_package

MAGIC = b"QTOK1"
BLOCK_IDS = 65_536
#: Ids read from a file at a time.
READ_IDS = 1 << 20


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location that Spark names, and the path there."""
    if uri.startswith("file:"):
        uri = uri.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(uri)


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """The planes of one block, the lowest first; ``plane_bits`` is 8 or 1."""
    table = ids.astype("<u4").view(np.uint8).reshape(len(ids), 4)
    if plane_bits == 1:
        table = np.unpackbits(table, axis=1, bitorder="little")
        return [p.tobytes() for p in np.packbits(table.T, axis=1)]
    return [p.tobytes() for p in table.T]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    table = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
    if plane_bits == 1:
        table = np.unpackbits(table, axis=1, count=n_ids)
        return np.packbits(np.ascontiguousarray(table.T), axis=1, bitorder="little").view("<u4").ravel()
    return np.ascontiguousarray(table.T).view("<u4").ravel()


class TokenFileWriter:
    """Writes documents' ids to an open stream, block by block."""

    def __init__(self, stream, id_type: pa.DataType, plane_bits: int = 8):
        self.stream, self.id_type, self.plane_bits = stream, id_type, plane_bits
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.waiting = bytearray()
        self.blocks: list[dict] = []
        self.doc_ids: list = []
        self.lengths: list[int] = []
        self.at = stream.write(MAGIC)

    def add(self, doc_id, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting += ids
        whole = len(self.waiting) // (4 * BLOCK_IDS) * (4 * BLOCK_IDS)
        for at in range(0, whole, 4 * BLOCK_IDS):
            self._block(bytes(self.waiting[at:at + 4 * BLOCK_IDS]))
        del self.waiting[:whole]

    def _block(self, raw: bytes) -> None:
        planes = [self.compress(p) for p in to_planes(np.frombuffer(raw, "<u4"), self.plane_bits)]
        self.blocks.append({"at": self.at, "ids": len(raw) // 4, "planes": [len(p) for p in planes]})
        self.at += self.stream.write(b"".join(planes))

    def close(self) -> int:
        """Write the last block and the index; the number of ids in the file."""
        if self.waiting:
            self._block(bytes(self.waiting))
        index = pa.table({
            "blocks": pa.array([self.blocks], pa.list_(pa.struct(
                {"at": pa.int64(), "ids": pa.int64(), "planes": pa.list_(pa.int64())}))),
            "doc_ids": pa.array([self.doc_ids], pa.list_(self.id_type)),
            "lengths": pa.array([self.lengths], pa.list_(pa.int64())),
            "plane_bits": [self.plane_bits]})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as out:
            out.write_table(index)
        raw = self.compress(sink.getvalue().to_pybytes())
        self.stream.write(raw + len(raw).to_bytes(8, "little") + MAGIC)
        return sum(self.lengths)


class TokenFile:
    """Reads spans of ids from an open, seekable token file."""

    def __init__(self, source):
        self.source = source
        source.seek(source.size() - 8 - len(MAGIC))
        tail = source.read()
        if tail[8:] != MAGIC:
            raise ValueError("not a complete token file")
        size = int.from_bytes(tail[:8], "little")
        source.seek(source.size() - 8 - len(MAGIC) - size)
        self.decompress = zstandard.ZstdDecompressor().decompress
        index = pa.ipc.open_stream(self.decompress(source.read(size))).read_all()
        self.blocks = index["blocks"][0].as_py()
        self.doc_ids = index["doc_ids"][0].values
        self.lengths = index["lengths"][0].values.to_numpy()
        self.plane_bits = index["plane_bits"][0].as_py()

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` on, reading only their blocks."""
        first = start // BLOCK_IDS
        found = []
        for block in self.blocks[first:-(-(start + count) // BLOCK_IDS)]:
            self.source.seek(block["at"])
            raw = self.source.read(sum(block["planes"]))
            planes, at = [], 0
            for size in block["planes"]:
                planes.append(self.decompress(raw[at:at + size]))
                at += size
            found.append(from_planes(planes, block["ids"], self.plane_bits))
        ids = np.concatenate(found) if found else np.empty(0, "<u4")
        return ids[start - first * BLOCK_IDS:][:count]


def write_token_files(docs: DataFrame, path: str, definition: str, *, end_id: int = 1,
                      plane_bits: int = 8, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every document and write the ids to files under ``path`` in
    ascending order of the id column, each document ended by ``end_id``.

    ``path`` is a new folder that all executors reach.  Files are written
    under names of their own, and the table ``path/files`` lists those that
    count, so a task that is run again or lost halfway leaves nothing that a
    reader sees.  A null text counts as empty, null ids come first, rows with
    the same id follow each other in input order, and an empty table gives an
    empty list of files.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()
    # the position parts the rows of an id that is repeated very often
    rows = (docs.select(F.col(id_column).alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("position"))
            .repartitionByRange("id", "position")
            .sortWithinPartitions("id", "position"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, writer = f"{part:06d}-{uuid.uuid4().hex}.tokens", None
        system, folder = file_system(path)
        encoder = worker_encoder(shared.value)
        for batch in batches:
            if writer is None:
                system.create_dir(folder, recursive=True)
                stream = system.open_output_stream(f"{folder}/{name}")
                writer = TokenFileWriter(stream, batch["id"].type, plane_bits)
            for doc_id, ids in zip(batch["id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                writer.add(doc_id, ids + end)
        if writer is not None:
            total = writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "file": [name],
                                              "ids": pa.array([total], pa.int64())})

    rows.mapInArrow(write, "part long, file string, ids long").write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str, id_type: T.DataType | None = None, *,
                     id_column: str = "doc_id") -> DataFrame:
    """One row per document of the files under ``path``: its id, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids``, end id included."""
    ship_package(spark)
    files = spark.read.parquet(f"{path}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = (files.withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0)))
              .repartition(max(1, files.count())))  # one row per file: a small table
    schema = T.StructType([
        T.StructField(id_column, id_type or T.LongType()), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = file_system(path)
        for row in (r for b in batches for r in b.to_pylist()):
            with system.open_input_file(f"{folder}/{row['file']}") as source:
                tokens = TokenFile(source)
                stops = np.cumsum(tokens.lengths)
                starts = stops - tokens.lengths
                first = 0
                while first < len(stops):
                    last = max(first + 1, int(np.searchsorted(stops, starts[first] + READ_IDS, "right")))
                    raw = tokens.read(int(starts[first]), int(stops[last - 1] - starts[first])).tobytes()
                    at = (starts[first:last] - starts[first]) * 4
                    to = (stops[first:last] - starts[first]) * 4
                    yield pa.RecordBatch.from_arrays([
                        tokens.doc_ids[first:last], pa.array(starts[first:last] + row["before"]),
                        pa.array(tokens.lengths[first:last]),
                        pa.array([raw[a:b] for a, b in zip(at.tolist(), to.tolist())], pa.binary())],
                        names=schema.names)
                    first = last

    return listed.mapInArrow(read, schema)
