"""Folder scans, published roots, listing order."""

import os

import pytest
from pyspark.sql import functions as F

from quire.sources import folder
from quire.sources.files import file_listing, number_rows, with_listing_order
from quire.sources.folder import list_files
from quire.sources.storage import Mounts, strip_file_scheme


def test_mounts_map_published_roots():
    m = Mounts({"file:/mnt/trimmed": "/scratch/t", "s3a://b/land/": "/fuse/land"})
    assert m.local_path("file:/mnt/trimmed/a/b.pdf") == "/scratch/t/a/b.pdf"
    assert m.local_path("file:/mnt/trimmedX/a.pdf") == "/mnt/trimmedX/a.pdf"
    assert m.physical_uri("s3a://b/land/x.pdf") == "/fuse/land/x.pdf"
    assert strip_file_scheme("file:/a") == "/a" and strip_file_scheme("FILE:/a") == "FILE:/a"


def test_every_file_is_listed(spark, workdir):
    # made-up files with awkward names
    names = ["a b.pdf", "100% done.pdf", "#1.PDF", "café.pdf", "x[1].pdf", "deep/er/z.txt", "_a", ".b", "deep/.c/_d"]
    for n in names:
        p = os.path.join(workdir, n)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as fh:
            fh.write(b"made up " + n.encode() if n != "_a" else b"")
        os.utime(p, ns=(1_700_000_000_123_456_000,) * 2)
    df = list_files(spark, "file:/mnt/landing", Mounts({"file:/mnt/landing": workdir}))
    rows = df.select("path", "length", F.unix_micros("modificationTime").alias("t")).collect()
    assert sorted(r.path for r in rows) == sorted("file:/mnt/landing/" + n for n in names)
    assert {r.t for r in rows} == {1_700_000_000_123_456} and min(r.length for r in rows) == 0
    assert file_listing(df).columns == ["modificationTime", "path", "length"]


def test_folders_are_parted_for_listing(workdir):
    for n in range(40):
        os.makedirs(f"{workdir}/{n % 3}/{n}/deep")
        with open(f"{workdir}/{n % 3}/{n}/deep/x", "wb"):
            pass
    reader = folder.FolderReader(workdir, "file:/in")
    for tasks in (1, 10, 1000):
        folder.LISTING_TASKS = tasks
        paths = [p for part in reader.partitions() for b in reader.read(part) for p in b["path"].to_pylist()]
        assert sorted(paths) == sorted(f"file:/in/{n % 3}/{n}/deep/x" for n in range(40))
    folder.LISTING_TASKS = 200
    with pytest.raises(FileNotFoundError):
        folder.FolderReader(f"{workdir}/none", "file:/in").partitions()


def test_listing_order_follows_stored_rows(spark, data_dir):
    files = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pdf_files.parquet"))
    ordered = with_listing_order(files).select("path", F.col("_row.index").alias("i")).collect()
    assert [r.path for r in sorted(ordered, key=lambda r: r.i)] == [r.path for r in files.collect()]


def test_rows_are_numbered_over_all_files(spark, workdir):
    for part in range(3):
        (spark.range(part * 10, part * 10 + 10).coalesce(1).write.mode("append").parquet(f"{workdir}/t/part={part}"))
    numbered = number_rows(spark.read.parquet(f"{workdir}/t"), 5)
    assert sorted((r.id + 5, r.row) for r in numbered.collect()) == [(n, n) for n in range(5, 35)]


def test_many_folders_are_listed_by_few_tasks(spark, workdir):
    names = {f"{k // 30}/{k}/{k}.pdf" for k in range(300)}
    for name in names:
        os.makedirs(f"{workdir}/in/{os.path.dirname(name)}")
        open(f"{workdir}/in/{name}", "wb").close()
    files = folder.list_files(spark, f"{workdir}/in")
    assert files.rdd.getNumPartitions() <= folder.LISTING_TASKS
    assert sorted(r.path.partition("/in/")[2] for r in files.collect()) == sorted(names)
