"""A queue of submitted jobs over one landing zone.

Teams submit settings: which folder to profile or trim, into which result
table, with which page limit and destination.  All accepted jobs run as one
stream over the stored listing, so a file is read for all of them together,
however many want it:

1. every new path is routed to the jobs whose source folder holds it;
2. each file is profiled once, and trimmed once per number of pages kept;
3. after the stream, copies are committed and every job's rows appear in its
   result table.

A table name and a version make a checkpoint, which takes a path once.  Its
first job in order of submission takes the path.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.operators.joins import checked_broadcast, join_in_place
from quire.operators.pdf_udfs import trim_pages
from quire.operators.profile import profile
from quire.operators.settings import accepted_jobs
from quire.schemas import LISTING_SCHEMA, RESULT_COLUMNS, RESULT_SCHEMA
from quire.session import materialize, scratch_path, ship_package
from quire.sinks.copies import commit_copies, stage_copies
from quire.sinks.inventory import BATCH, create_table, point_batch
from quire.sources.folder import local_path
from quire.sources.storage import Mounts
from quire.streaming.ingest import STORED_LISTING, _fs, _write_text, first_rows, new_paths, start_stream

#: What the stream stores for each file and job, under a folder per run, queue and batch.
OUTCOME = T.StructType([
    T.StructField("setting_id", T.LongType()), T.StructField("result_table", T.StringType()),
    *RESULT_SCHEMA.fields,
    T.StructField("copy_id", T.StringType()), T.StructField("copy_sha256", T.StringType()),
    T.StructField("run", T.IntegerType()), T.StructField("queue", T.StringType()),
    T.StructField("batch", T.LongType())])
PLACE = ["run", "queue", "batch"]


def parent_folders(path: str = "path") -> Column:
    """All folders that a path lies in, from the topmost down, without a final '/'."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/")))


def route_files(files: DataFrame, jobs: DataFrame) -> DataFrame:
    """``files`` (with ``path``), once for each result table that a job fills from
    a folder above them.  Of several such jobs of one table, the first submitted
    takes the file."""
    folders = files.select("*", F.explode(parent_folders()).alias("source"))
    job = F.struct("setting_id", "max_pages", F.concat(
        "dest", F.substr("path", F.length("source") + 1)).alias("target"))
    return (folders.join(checked_broadcast(jobs), "source")
            .groupBy(*files.columns, "result_table").agg(F.min_by(job, "setting_id").alias("job"))
            .select(*files.columns, "result_table", "job.*"))


@dataclass(frozen=True)
class JobQueue:
    """Runs submitted jobs over the stored listing ``listing``.

    ``root`` is a shared folder for the result tables and what the queue
    remembers; ``prefix`` begins the tables' names in the catalog.  With
    ``in_place``, files are opened by path, where ``mounts`` says; otherwise
    the listing holds their bytes.
    """

    listing: str
    root: str
    prefix: str
    mounts: Mounts = field(default_factory=Mounts)
    parts_per_trigger: int = 1
    in_place: bool = False

    def jobs(self, settings: DataFrame) -> DataFrame:
        """The accepted jobs with ``result_table``, each one's table in the catalog."""
        key = F.concat_ws("|", F.coalesce(F.col("version").cast("string"), F.lit("none")), "table_name")
        readable = F.regexp_replace(F.lower("table_name"), "[^a-z0-9]+", "_")
        return accepted_jobs(settings).withColumn("result_table", F.concat_ws(
            "_", F.lit(self.prefix), F.left(readable, F.lit(60)), F.left(F.md5(key), F.lit(12))))

    def run(self, spark: SparkSession, settings: DataFrame) -> None:
        """Check all of ``settings``, then run the accepted jobs over every file
        that their tables haven't taken yet.

        ``settings`` holds all submissions so far.  Jobs added since the last run
        also take the files that landed before.  A run that was interrupted is
        completed by the next one.  Where jobs of one run share a target, the copy
        of the last submitted one remains; a later run replaces it.
        """
        ship_package(spark)
        jobs = self.jobs(settings)
        # a table's first job for a folder takes everything in it
        jobs = materialize(jobs.groupBy("result_table", "source").agg(
            F.min_by(F.struct("setting_id", "dest", "max_pages"), "setting_id").alias("job"))
            .select("result_table", "source", "job.*"), "accepted-jobs")
        mark = jobs.agg(F.bit_xor(F.xxhash64(*jobs.columns))).first()[0]
        if mark is None:
            return
        queue, run = f"q{mark & (1 << 64) - 1:016x}", self._open_run(spark)
        earlier = self._outcomes(spark).where(F.col("queue") != queue).select("result_table", "path")
        earlier = None if earlier.isEmpty() else materialize(earlier, "taken-before")

        def take(new: DataFrame, number: int) -> None:
            self.take(first_rows(spark, new), jobs, earlier, f"{self.root}/outcomes/run={run}/queue={queue}/batch={number}")

        start_stream(spark, new_paths(spark, self.listing, self.parts_per_trigger).writeStream.foreachBatch(take)
                     .option("checkpointLocation", f"{self.root}/streams/{queue}").trigger(availableNow=True)
                     ).awaitTermination()
        self.publish(spark, run)

    def _outcomes(self, spark: SparkSession) -> DataFrame:
        fs, path = _fs(spark, f"{self.root}/outcomes")
        fs.mkdirs(path)
        return spark.read.schema(OUTCOME).parquet(f"{self.root}/outcomes")

    def _open_run(self, spark: SparkSession) -> int:
        """The number of the run to go on with: the first that isn't published."""
        fs, path = _fs(spark, f"{self.root}/published")
        fs.mkdirs(path)
        return max((int(s.getPath().getName()) for s in fs.listStatus(path)), default=0) + 1

    def take(self, new: DataFrame, jobs: DataFrame, earlier: DataFrame | None, folder: str) -> None:
        """Process new paths for all jobs, stage their copies and store the outcomes
        in ``folder``.  A batch that is repeated after it was stored does nothing."""
        spark = new.sparkSession
        fs, done = _fs(spark, folder)
        if fs.exists(done):
            return
        routed = route_files(new, jobs)
        if earlier is not None:
            routed = routed.join(earlier, ["result_table", "path"], "left_anti")
        routed = materialize(routed, "routed-files")
        parts = [unquote(r.part) for r in routed.select("part").distinct().collect()]  # parts_per_trigger at most
        if not parts:
            return
        listed = spark.read.schema(STORED_LISTING).parquet(*parts)
        if self.in_place:
            listed = listed.drop("content")
        wanted = materialize(routed.select("path", "row").distinct(), "wanted-files")
        files = join_in_place(listed, wanted, ["path", "row"])
        facts = profile(files, keep=("row",), mounts=self.mounts).drop("trimmed", "trimmed_path", "pages_after_trim")
        rows = materialize(routed.drop("part").join(facts, ["path", "row"]), "profiled-files")
        copies = materialize(self._stage(listed, rows), "staged-copies")
        ok = F.coalesce("written", F.lit(False))
        staged = scratch_path(spark, "outcomes")
        (rows.join(copies, ["path", "row", "setting_id"], "left")
         .withColumns({"trimmed": ok, "trimmed_path": F.when(ok, F.col("target")),
                       "pages_after_trim": F.when(ok, F.col("copy_pages")),
                       "error": F.coalesce("error", "write_error")})
         .select(*[c for c in OUTCOME.names if c not in PLACE]).write.parquet(staged))
        fs.mkdirs(done.getParent())
        if not fs.rename(_fs(spark, staged)[1], done):
            raise OSError(f"the outcomes could not be moved to {folder}")

    def _stage(self, listed: DataFrame, rows: DataFrame) -> DataFrame:
        """Stage the copies that ``rows`` ask for.  Jobs that keep the same pages of a
        file, as all do whose limit it doesn't reach, share one parse."""
        pages = F.greatest(F.lit(1), F.least("max_pages", "total_pages"))
        wanted = materialize(
            rows.where("max_pages IS NOT NULL AND total_pages IS NOT NULL").groupBy("path", "row", pages.alias("pages"))
            .agg(F.collect_list(F.struct("setting_id", "target", F.md5(F.concat_ws("|", "setting_id", "id")).alias("id")))
                 .alias("jobs")), "wanted-copies")  # one entry per result table at most
        content = local_path("path", self.mounts) if self.in_place else F.col("content")
        copies = (join_in_place(listed.select(*[c for c in LISTING_SCHEMA.names if c in listed.columns], "row"),
                                wanted, ["path", "row"], "inner")
                  .withColumn("trim", trim_pages(content, F.col("pages")))
                  .select("path", "row", "trim", F.explode("jobs").alias("job"))
                  .select("path", "row", "job.*", F.col("trim.copy").alias("copy"),
                          F.col("trim.copy_pages").alias("copy_pages"), F.col("trim.error").alias("copy_error")))
        return stage_copies(copies, self.mounts).select(
            "path", "row", "setting_id", F.col("id").alias("copy_id"), "copy_pages", "copy_sha256", "written",
            "write_error")

    def publish(self, spark: SparkSession, run: int) -> None:
        """Commit the copies of a run and make its rows appear in the result tables.
        Done again, it gives the same tables and copies."""
        outcomes = self._outcomes(spark).where(F.col("run") == run)
        if outcomes.isEmpty():
            return
        commit_copies(outcomes.where("trimmed").select(
            F.col("trimmed_path").alias("target"), F.col("copy_id").alias("id"), "setting_id", "copy_sha256",
            F.lit(True).alias("written")), self.mounts, order=("setting_id", "id"))
        folder = f"{self.root}/rows/{run}-{uuid.uuid4().hex}"
        (outcomes.select(*RESULT_COLUMNS, "setting_id").hint("rebalance", "setting_id")
         .write.partitionBy("setting_id").parquet(folder))
        for job in outcomes.select("result_table", "setting_id").distinct().collect():  # jobs, not files
            create_table(spark, job.result_table, f"{self.root}/tables/{job.result_table}")
            point_batch(spark, job.result_table, f"run-{run}-{job.setting_id}", f"{folder}/setting_id={job.setting_id}")
        _write_text(spark, f"{self.root}/published/{run}", "")

    def result(self, spark: SparkSession, settings: DataFrame) -> DataFrame:
        """All result tables in one: ``table_name``, ``version``, ``setting_id`` (the
        job that took the file) and the nine result columns."""
        def rows(t) -> DataFrame:
            spark.catalog.refreshTable(t.result_table)
            return spark.table(t.result_table).select(
                F.lit(t.table_name).alias("table_name"), F.lit(t.version).cast("int").alias("version"),
                F.substring_index(BATCH, "-", -1).cast("long").alias("setting_id"), *RESULT_COLUMNS)

        tables = self.jobs(settings).select("result_table", "table_name", "version").distinct().collect()
        found = [rows(t) for t in tables if spark.catalog.tableExists(t.result_table)]
        empty = spark.createDataFrame([], T.StructType([
            T.StructField("table_name", T.StringType()), T.StructField("version", T.IntegerType()),
            T.StructField("setting_id", T.LongType()), *RESULT_SCHEMA.fields]))
        return reduce(DataFrame.unionByName, found) if found else empty
