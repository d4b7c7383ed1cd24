"""The ingest: new files become rows of the result table, each path once.

Files arrive as rows of a stored listing, a folder of Parquet files that grows.
:func:`store_listing` writes it in parts of bounded size, from any table of
files or from a landing folder, whose files then stay where they are.  The
stream reads only paths.  Its state holds one entry per path taken, so a batch
costs the same however many came before it; the files behind the new paths are
read or opened after that.  Every micro-batch is a partition of the result
table, and one that is repeated after a failure takes its own place.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quire.operators.joins import join_in_place
from quire.operators.profile import check_mode, check_trim_arguments, process_by_mode
from quire.schemas import LISTING_SCHEMA
from quire.session import materialize, scratch_path, ship_package
from quire.sinks.inventory import create_table, read_table, replace_older, write_batch
from quire.sources.files import number_rows
from quire.sources.folder import list_files
from quire.sources.storage import Mounts

STORED_LISTING = T.StructType([*LISTING_SCHEMA.fields, T.StructField("row", T.LongType())])
#: Files of one part of a stored listing, and its bytes besides its first file.
PART_FILES = 1000
PART_BYTES = 1 << 30
#: Tasks that write parts.  Up to so many, a shuffle passes each row on at once;
#: beyond, every task that reads files gathers their bytes in memory first.
WRITING_TASKS = 200
#: Partitions of a stream's state for each core.  Every micro-batch loads and
#: stores all of them, however few paths it brings.
STATE_PARTITIONS = 4
#: The row of a path that counts as taken without having been read.
TAKEN = -1


class SettingsMismatch(ValueError):
    """The checkpoint was started with another mode or page limit."""


def _fs(spark: SparkSession, uri: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _read_text(spark: SparkSession, uri: str) -> str | None:
    fs, path = _fs(spark, uri)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, uri: str, text: str) -> None:
    fs, path = _fs(spark, uri)
    out = fs.create(path, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def store_listing(files: DataFrame, listing: str, *, part_files: int = PART_FILES,
                  part_bytes: int = PART_BYTES) -> None:
    """Append ``files`` (a listing with ``row``, their order of arrival, no number
    twice) to a stored listing, in parts of at most ``part_files`` rows.

    Besides its first file, a part holds ``part_bytes`` at most.  Parts appear
    whole and in order, by their time of modification.  Where to cut is settled
    on row numbers and lengths; the bytes are shuffled once, to at most
    ``WRITING_TASKS`` tasks.  Only a task that gets several parts sorts them.
    """
    spark = files.sparkSession
    if "content" not in files.columns:
        files = files.withColumn("content", F.lit(None).cast("binary"))
    files = files.select(*STORED_LISTING.names).withColumn("block", F.floor(F.col("row") / part_files))
    size = F.sum(F.coalesce("length", F.lit(0))).over(Window.partitionBy("block").orderBy("row"))
    # one entry per part; only blocks of more than part_bytes are cut
    starts = sorted(files.select("block", "row", "length").withColumn("cut", F.floor(size / part_bytes))
                    .groupBy("block", "cut").agg(F.min("row").alias("start")).select("start", "block").collect())
    if not starts:
        fs, path = _fs(spark, listing)
        fs.mkdirs(path)
        return
    blocks: dict[int, list[tuple[int, int]]] = {}
    for number, (start, block) in enumerate(starts):
        blocks.setdefault(block, []).append((start, number))
    known = spark.createDataFrame(list(blocks.items()), "block long, parts array<struct<start: long, number: int>>")
    part = F.array_max(F.filter("parts", lambda p: p["start"] <= F.col("row")))["number"]
    staged, tasks = scratch_path(spark, "arriving"), min(len(starts), WRITING_TASKS)
    task = F.floor(F.col("part") * tasks / len(starts)).cast("int")
    rows = files.join(F.broadcast(known), "block").withColumn("part", part).repartitionById(tasks, task)
    if tasks == len(starts):
        rows.select(*STORED_LISTING.names).write.parquet(staged)
    else:
        rows.select(*STORED_LISTING.names, "part").write.partitionBy("part").parquet(staged)
    _add_parts(spark, _fs(spark, staged)[1], listing)


def _add_parts(spark: SparkSession, folder, listing: str) -> None:
    """Move the Parquet files in ``folder`` to a stored listing, in the order of their
    parts or, without such, of the tasks that wrote them."""
    fs, path = _fs(spark, listing)
    fs.mkdirs(path)
    now, name = spark.sparkContext._jvm.java.lang.System.currentTimeMillis(), uuid.uuid4().hex
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        path = files.next().getPath()
        if path.getName().endswith(".parquet"):
            place = re.findall(r"part[=-](\d+)", f"{path.getParent().getName()}/{path.getName()}")
            found.append(([int(n) for n in place], path.getName(), path))
    for k, (*_, path) in enumerate(sorted(found, key=lambda f: f[:2])):
        fs.setTimes(path, now + k, -1)
        fs.rename(path, _fs(spark, f"{listing}/{now}-{name}-{k:09d}.parquet")[1])


def stream_listing(spark: SparkSession, listing: str, parts_per_trigger: int | None = None) -> DataFrame:
    """The rows of a stored listing as a stream, in the order its parts arrived."""
    reader = spark.readStream.schema(STORED_LISTING).option("maxFileAge", "36500d")
    if parts_per_trigger:
        reader = reader.option("maxFilesPerTrigger", parts_per_trigger)
    return reader.parquet(listing)


def new_paths(spark: SparkSession, listing: str, parts_per_trigger: int | None = None) -> DataFrame:
    """A stream of what is new in a stored listing: every ``path`` once, however
    often it is listed, and in rows of their own every ``part``, a file of the
    listing.  :func:`first_rows` tells where the paths of a micro-batch stand."""
    fs, path = _fs(spark, listing)
    fs.mkdirs(path)
    part = F.when(F.col("_metadata.row_index") == 0, F.col("_metadata.file_path"))
    none = F.lit(None).cast("string")
    rows = stream_listing(spark, listing, parts_per_trigger).select("path", part.alias("part"))
    return rows.select(F.inline(F.filter(F.array(
        F.struct("path", none.alias("part")), F.struct(none.alias("path"), "part")),
        lambda r: r["path"].isNotNull() | r["part"].isNotNull()))).dropDuplicates(["path", "part"])


def start_stream(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream of ``spark`` over :func:`new_paths` with STATE_PARTITIONS for
    each core, or fewer if the session has fewer shuffle partitions.  A checkpoint
    keeps the number it was started with."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), STATE_PARTITIONS * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()  # the stream has a copy of the settings from here on
    finally:
        spark.conf.set(name, before)


def first_rows(spark: SparkSession, new: DataFrame) -> DataFrame:
    """The first row of each path in a micro-batch of :func:`new_paths`: ``path``,
    ``row`` and ``part``.  A new path stands in no earlier micro-batch, so the parts
    of this one hold all of its rows.  ``spark`` is the session to go on with; a
    stream's own never joins small shuffle partitions."""
    stored = scratch_path(spark, "new-paths")
    new.write.parquet(stored)
    new = spark.read.schema("path string, part string").parquet(stored)
    parts = [unquote(r.part) for r in new.where("part IS NOT NULL").select("part").collect()]  # parts_per_trigger at most
    rows = spark.read.schema(STORED_LISTING).parquet(*parts).select(
        "path", F.struct("row", F.col("_metadata.file_path").alias("part")).alias("first"))
    return (rows.join(new.where("path IS NOT NULL").select("path"), "path", "left_semi")
            .groupBy("path").agg(F.min("first").alias("first")).select("path", "first.*").where(F.col("row") != TAKEN))


@dataclass(frozen=True)
class Ingest:
    """An ingest into a named table at an explicit location.

    ``listing`` is a stored listing.  With ``in_place``, its files are opened by
    path, where ``mounts`` says; otherwise it holds their bytes.
    """

    listing: str
    table: str
    table_path: str
    checkpoint: str
    mode: str = "profile"
    source: str | None = None
    dest: str | None = None
    subfolder: str | None = None
    max_pages: int = 10
    mounts: Mounts = field(default_factory=Mounts)
    parts_per_trigger: int = 1
    in_place: bool = False

    def _name(self, spark: SparkSession) -> str:
        """Check the settings against the checkpoint's; what its partitions begin with."""
        if not self.table.strip():
            raise ValueError("missing table name")
        check_mode(self.mode)
        settings = {"mode": self.mode}
        if self.mode != "profile":
            check_trim_arguments(self.source, self.dest, self.max_pages, self.subfolder)
            settings["max_pages"] = self.max_pages
        stored = _read_text(spark, f"{self.checkpoint}/settings.json")
        if stored is None:
            stored = json.dumps({"name": f"ingest-{uuid.uuid4().hex}", "settings": settings})
            _write_text(spark, f"{self.checkpoint}/settings.json", stored)
        if json.loads(stored)["settings"] != settings:
            raise SettingsMismatch(f"checkpoint {self.checkpoint} was started with {stored}")
        return json.loads(stored)["name"]

    def count_as_taken(self, paths: DataFrame) -> None:
        """Have the ingest pass over the paths in column ``path``."""
        spark = paths.sparkSession
        staged = scratch_path(spark, "taken")
        (paths.select("path").distinct().select(
            "path", F.lit(None).cast("timestamp").alias("modificationTime"), F.lit(0).cast("long").alias("length"),
            F.lit(None).cast("binary").alias("content"), F.lit(TAKEN).cast("long").alias("row"))
         .write.parquet(staged))
        _add_parts(spark, _fs(spark, staged)[1], self.listing)

    def find_new_files(self, spark: SparkSession) -> None:
        """Add the files of the landing folder ``source`` that the listing doesn't
        hold to it; for an ingest ``in_place``."""
        files, last = list_files(spark, self.source, self.mounts), 0
        fs, path = _fs(spark, self.listing)
        if fs.exists(path) and len(fs.listStatus(path)):
            known = spark.read.schema(STORED_LISTING).parquet(self.listing)
            last = (known.agg(F.max("row")).first()[0] or 0) + 1
            files = files.join(known.select("path"), "path", "left_anti")
        files = materialize(files, "new-files")
        if not files.isEmpty():
            store_listing(number_rows(files, last), self.listing)

    def start(self, spark: SparkSession, processing_time: str | None = None) -> StreamingQuery:
        """Start the ingest and return the running query.  It ends once every
        row present is taken, or keeps running if ``processing_time`` is given."""
        name = self._name(spark)
        ship_package(spark)
        create_table(spark, self.table, self.table_path)

        def take(new: DataFrame, number: int) -> None:
            self.take(first_rows(spark, new), f"{name}-{number}")

        new = new_paths(spark, self.listing, self.parts_per_trigger)
        writer = new.writeStream.foreachBatch(take).option("checkpointLocation", f"{self.checkpoint}/stream")
        if processing_time:
            return start_stream(spark, writer.trigger(processingTime=processing_time))
        return start_stream(spark, writer.trigger(availableNow=True))

    def take(self, new: DataFrame, batch: str) -> None:
        """Process the files behind new rows (``path``, ``row``, ``part``) and make
        their results the partition ``batch``."""
        spark = new.sparkSession
        new = materialize(new, "new-paths")
        parts = [unquote(r.part) for r in new.select("part").distinct().collect()]  # parts_per_trigger at most
        if not parts:
            return
        files = join_in_place(spark.read.schema(STORED_LISTING).parquet(*parts), new.select("path", "row"),
                              ["path", "row"])
        columns = [c for c in LISTING_SCHEMA.names if not (self.in_place and c == "content")]
        write_batch(spark, process_by_mode(files.select(*columns), self.mode, self.source, self.dest, self.max_pages,
                                           self.subfolder, self.mounts), self.table, batch)

    def run(self, spark: SparkSession) -> None:
        self.start(spark).awaitTermination()

    def merge(self, spark: SparkSession) -> None:
        """Let the rows that this ingest has written take the place of all others with their ids."""
        replace_older(spark, self.table, self._name(spark))

    def result(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.table)
