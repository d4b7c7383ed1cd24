"""The ingest into a result table: first rows win, batches count once."""

import os
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quire.operators.profile import profile
from quire.sinks.inventory import append_rows
from quire.sources.storage import Mounts
from quire.streaming.ingest import STORED_LISTING, Ingest, SettingsMismatch, new_paths, store_listing
from tests.pdfs import flat


def rows(spark, numbers):
    files = [(f"file:/in/{'_.'[n % 7 % 2]}{n % 7}.pdf", datetime(2025, 1, 1, 0, 0, 0, n), n) for n in numbers]
    files = [(p, t, len(c), c, n) for p, t, n in files for c in [flat(n % 3 + 1) if n % 5 else b""]]
    return spark.createDataFrame(files, STORED_LISTING)


@pytest.fixture()
def job(workdir):
    name = "t_" + os.path.basename(workdir).replace("-", "_")
    return Ingest(f"{workdir}/listing", name, f"{workdir}/table", f"{workdir}/checkpoint")


def taken(df):
    return sorted((r.path, r.modificationTime.microsecond, r.size_bytes, r.total_pages) for r in df.collect())


def test_each_path_once_from_its_first_row(spark, job):
    store_listing(rows(spark, range(4)), job.listing, part_files=3)
    job.run(spark)
    store_listing(rows(spark, range(4, 20)), job.listing, part_files=3)
    job.run(spark.newSession())
    job.run(spark)
    assert taken(job.result(spark)) == taken(profile(rows(spark, range(7))))


def test_first_row_wins_among_the_parts_of_a_micro_batch(spark, job):
    job = replace(job, parts_per_trigger=4)
    store_listing(rows(spark, range(40)).repartition(5), job.listing, part_files=3)
    job.run(spark)
    assert taken(job.result(spark)) == taken(profile(rows(spark, range(7))))


def test_new_paths_are_found_without_python(spark, job):
    """Calling Python for every path takes milliseconds for each."""
    plan = new_paths(spark, job.listing)._jdf.queryExecution().toString()
    assert "Deduplicate" in plan and "Pandas" not in plan


def test_few_state_partitions_for_each_core(spark, job):
    """A micro-batch loads and stores each of them, even for a single path."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    store_listing(rows(spark, range(3)), job.listing)
    query = job.start(session)
    query.awaitTermination()
    used = {s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"]}
    assert used == {4 * spark.sparkContext.defaultParallelism}
    assert session.conf.get("spark.sql.shuffle.partitions") == "200"


def test_parts_are_bounded_and_in_order(spark, job, workdir):
    store_listing(rows(spark, range(50)).repartition(7), job.listing, part_files=8, part_bytes=6000)
    parts = spark.read.parquet(job.listing).groupBy(
        F.col("_metadata.file_modification_time").alias("t"), F.col("_metadata.file_name")).agg(
        F.count("*").alias("n"), F.sum("length").alias("bytes"), F.min("row").alias("first")).orderBy("t").collect()
    assert sum(p.n for p in parts) == 50 and max(p.n for p in parts) <= 8
    assert max(p.bytes for p in parts) <= 6000 + len(flat(3))
    assert [p["first"] for p in parts] == sorted(p["first"] for p in parts)
    query = job.start(spark)
    query.awaitTermination()
    assert max(p["numInputRows"] for p in query.recentProgress) <= 8


def test_parts_are_written_by_tasks_of_their_own(spark, job):
    """A task that writes many parts has to sort their bytes first."""
    spark.sparkContext.setJobGroup("parts", "storing a listing")
    store_listing(rows(spark, range(50)), job.listing, part_files=3)
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("parts") for s in tracker.getJobInfo(j).stageIds]
    assert tracker.getStageInfo(max(stages)).numTasks == 17


def test_many_parts_share_a_bounded_number_of_tasks(spark, job):
    """With more than 200 tasks to write to, those that read files would gather their bytes in memory."""
    spark.sparkContext.setJobGroup("many parts", "storing a listing")
    store_listing(rows(spark, range(450)).repartition(3), job.listing, part_files=2)
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("many parts") for s in tracker.getJobInfo(j).stageIds]
    assert tracker.getStageInfo(max(stages)).numTasks == 200
    parts = spark.read.schema(STORED_LISTING).parquet(job.listing).groupBy(F.col("_metadata.file_name")).agg(
        F.sort_array(F.collect_list("row")).alias("rows")).orderBy("file_name").collect()
    assert [p.rows for p in parts] == [[n, n + 1] for n in range(0, 450, 2)]


def test_empty_listing(spark, job):
    store_listing(rows(spark, range(5)).where("row > 5"), job.listing)
    job.run(spark)
    assert job.result(spark).isEmpty()


def test_repeated_batch_takes_its_own_place(spark, job):
    store_listing(rows(spark, range(7)), job.listing)
    job.run(spark)
    new = spark.read.parquet(job.listing).select("path", "row", F.col("_metadata.file_path").alias("part"))
    job.take(new, f"{job._name(spark)}-0")
    assert taken(job.result(spark)) == taken(profile(rows(spark, range(7))))


def test_paths_that_count_as_taken(spark, job):
    job.count_as_taken(rows(spark, [1, 1, 2]))
    store_listing(rows(spark, range(7)), job.listing)
    job.run(spark)
    assert taken(job.result(spark)) == taken(profile(rows(spark, [0, 3, 4, 5, 6])))


def test_merge_into_a_table_with_rows(spark, job):
    other = profile(rows(spark, [1, 1, 2])).withColumn("error", F.lit("earlier"))
    gone = other.withColumn("id", F.concat(F.lit("x"), "id"))
    append_rows(spark, other.unionByName(gone), job.table, job.table_path)
    append_rows(spark, gone, job.table, job.table_path)
    append_rows(spark, other, job.table, job.table_path)
    for numbers in (range(2), range(2, 7), []):
        if numbers:
            store_listing(rows(spark, numbers), job.listing)
        job.run(spark)
        job.merge(spark)
    job.merge(spark)
    want = taken(profile(rows(spark, range(7))).unionByName(gone).unionByName(gone))
    assert sorted(map(repr, taken(job.result(spark)))) == sorted(map(repr, want))
    assert job.result(spark).where("error = 'earlier'").count() == 6


def test_changed_mode_is_refused(spark, job):
    store_listing(rows(spark, range(2)), job.listing)
    job.run(spark)
    changed = Ingest(job.listing, job.table, job.table_path, job.checkpoint, "profile_and_trim", "file:/in", "file:/out")
    with pytest.raises(SettingsMismatch):
        changed.start(spark)


def test_folder_files_in_place(spark, workdir):
    landing, dest = f"{workdir}/in", f"{workdir}/out"
    name = "t_" + os.path.basename(workdir).replace("-", "_")
    job = Ingest(f"{workdir}/listing", name, f"{workdir}/table", f"{workdir}/checkpoint", "profile_and_trim",
                 "file:/in", "file:/out", max_pages=2, in_place=True,
                 mounts=Mounts({"file:/in": landing, "file:/out": dest}))
    # made-up files with awkward names
    files = {"a b.pdf": flat(3), "_x[1].pdf": flat(1), ".é.PDF": flat(2), "deep/er/z.pdf": b"", "100% #.txt": b"x"}

    def put(names):
        for n in names:
            os.makedirs(os.path.dirname(f"{landing}/{n}"), exist_ok=True)
            with open(f"{landing}/{n}", "wb") as out:
                out.write(files[n])

    put(["a b.pdf", "_x[1].pdf"])
    job.find_new_files(spark)
    job.run(spark)
    put(files)
    os.utime(f"{landing}/.é.PDF", (1e9, 1e9))  # dated long before the others
    for _ in range(2):
        job.find_new_files(spark)
        job.run(spark)
    found = {r.path.removeprefix("file:/in/"): (r.size_bytes, r.total_pages, r.pages_after_trim)
             for r in job.result(spark).collect()}
    assert found == {"a b.pdf": (len(flat(3)), 3, 2), "_x[1].pdf": (len(flat(1)), 1, 1),
                     ".é.PDF": (len(flat(2)), 2, 2), "deep/er/z.pdf": (0, None, None), "100% #.txt": (None,) * 3}
    assert job.result(spark).count() == len(files) and os.path.exists(f"{dest}/a b.pdf")


def test_files_of_many_folders_share_a_part(spark, job, workdir):
    for k in range(150):
        os.makedirs(f"{workdir}/in/{k}")
        open(f"{workdir}/in/{k}/{k}.pdf", "wb").close()
    replace(job, source=f"{workdir}/in", in_place=True).find_new_files(spark)
    rows = spark.read.parquet(job.listing).select("row", F.col("_metadata.file_path").alias("part")).collect()
    assert sorted(r.row for r in rows) == list(range(150)) and len({r.part for r in rows}) == 1
