"""Many submitted jobs over one stream, against a plain evaluation of the rules."""

import os
from datetime import datetime

import pytest

from quire.operators._pdf import count_pages
from quire.sources.storage import Mounts
from quire.streaming.ingest import STORED_LISTING, store_listing
from quire.streaming.queue import JobQueue
from tests.pdfs import flat

# made-up files; some paths come twice, the second time with other pages
FILES = [("file:/in/a/x.pdf", 5), ("file:/in/a/sub/x.pdf", 3), ("file:/in/b/x.pdf", 2), ("file:/in/a/x.pdf", 1),
         ("file:/in/ab/y.pdf", 4), ("file:/in/a/n.txt", 1), ("file:/in/b/broken.pdf", None), ("nofolder.pdf", 1)]
SETTINGS = "setting_id long, table_name string, version int, source string, dest string, subfolder string, " \
           "mode string, trim_to_pages string"
TRIM = "profile_and_trim"
JOBS = [(1, "one", 1, "file:/in/a/sub", "file:/out", None, TRIM, "2"),
        (2, " one ", 1, "file:/in/a//", "file:/out/", "", TRIM, " +2 "),
        (3, "one", 1, "file:/in", "file:/out", None, TRIM, "3"),          # refused: another page limit
        (4, "one", None, "file:/in", None, None, "profile", "10"),
        (5, "two", 1, "file:/in/b", "file:/out", None, TRIM, "99999999999999999999"),
        (6, "two", 2, "file:/in/a", "file:/in/a/copies", None, TRIM, "1"),  # invalid: inside the source
        (7, None, 2, "file:/in/a", None, None, "profile", "1"),
        (8, "One", 1, "file:/in/b", "file:/out", "deep/er/", TRIM, "1")]


def listing(spark, files=FILES, first=0):
    rows = [(p, datetime(2025, 1, 1, 0, 0, n), len(c), c, first + n)
            for n, (p, pages) in enumerate(files) for c in [flat(pages) if pages else b"%PDF-1.4 cut"]]
    return spark.createDataFrame(rows, STORED_LISTING)


@pytest.fixture()
def queue(workdir):
    return JobQueue(f"{workdir}/listing", f"{workdir}/queue", "t_" + os.path.basename(workdir).replace("-", "_"),
                    Mounts({"file:/out": f"{workdir}/out"}))


def rows(queue, spark, jobs):
    result = queue.result(spark, spark.createDataFrame(jobs, SETTINGS))
    return sorted(((r.table_name, r.version, r.setting_id, r.path, r.total_pages, r.trimmed_path, r.pages_after_trim)
                   for r in result.collect()), key=repr)


def expected(ids, files=FILES):
    """Each table's first job above a path takes the path's first file."""
    out, taken = [], set()
    for i, table, version, source, dest, sub, mode, limit in JOBS:
        if i not in ids:
            continue
        source, seen = source.rstrip("/") + "/", set()
        for path, pages in files:
            key = (table.strip(), version, path)
            if not path.startswith(source) or path in seen or key in taken:
                continue
            seen.add(path)
            taken.add(key)
            pages = pages if path.endswith(".pdf") else None
            copied = mode == TRIM and pages is not None
            folder = "/".join(x.strip("/") for x in (dest or "", sub or "") if x)
            out.append((*key[:2], i, path, pages, f"{folder}/{path[len(source):]}" if copied else None,
                        min(int(limit), pages) if copied else None))
    return sorted(out, key=repr)


def pages_at(workdir, name):
    with open(f"{workdir}/out/{name}", "rb") as file:
        return count_pages(file.read())


def test_each_table_takes_a_path_once(spark, queue, workdir):
    store_listing(listing(spark), queue.listing, part_files=3)
    queue.run(spark, spark.createDataFrame(JOBS, SETTINGS))
    assert rows(queue, spark, JOBS) == expected({1, 2, 4, 5, 8})
    # jobs 1, 2 and 5 all write x.pdf, in different batches; the last one's copy has 2 pages of 2
    assert pages_at(workdir, "x.pdf") == 2 and pages_at(workdir, "deep/er/x.pdf") == 1
    assert not [f for _, _, names in os.walk(f"{workdir}/out") for f in names if f.startswith(".")]


def test_jobs_and_files_that_come_later(spark, queue):
    store_listing(listing(spark, FILES[:4]), queue.listing)
    queue.run(spark, spark.createDataFrame(JOBS[:1], SETTINGS))
    assert rows(queue, spark, JOBS) == expected({1}, FILES[:4])
    store_listing(listing(spark, FILES[4:], first=4), queue.listing)
    for _ in range(2):
        queue.run(spark, spark.createDataFrame(JOBS, SETTINGS))
        assert rows(queue, spark, JOBS) == expected({1, 2, 4, 5, 8})


def test_interrupted_run_is_completed(spark, queue, monkeypatch):
    store_listing(listing(spark, FILES[:4]), queue.listing)
    jobs = spark.createDataFrame(JOBS, SETTINGS)
    with monkeypatch.context() as m:
        m.setattr("quire.streaming.queue._write_text", lambda *_: 1 / 0)  # stops after the tables are filled
        with pytest.raises(ZeroDivisionError):
            queue.run(spark, jobs)
    store_listing(listing(spark, FILES[4:], first=4), queue.listing)
    queue.run(spark, jobs)
    assert rows(queue, spark, JOBS) == expected({1, 2, 4, 5, 8})


def test_nothing_accepted_and_nothing_listed(spark, queue):
    for jobs in (JOBS[6:7], JOBS[:1]):
        queue.run(spark, spark.createDataFrame(jobs, SETTINGS))
        assert rows(queue, spark, jobs) == []
