"""profile / profile_and_trim on small made-up listings and on the tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quire.operators import _pdf
from quire.operators import profile as prof
from quire.schemas import LISTING_SCHEMA, RESULT_COLUMNS
from quire.sources.storage import Mounts
from tests import pdfs

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def listing(spark, rows):
    full = [(p, T0 + dt.timedelta(seconds=i) if t is None else t, len(c), c)
            for i, (p, c, t) in enumerate(rows)]
    return spark.createDataFrame(full, LISTING_SCHEMA)


def odd_rows():
    # file names and bytes are made up for the test
    return [
        ("file:/land/a/one.pdf", pdfs.flat(1), None),
        ("file:/land/a/eleven.PDF", pdfs.nested(11), None),
        ("file:/land/b/x.txt", pdfs.flat(2), None),
        ("file:/land/b/x.pdf.bak", pdfs.flat(2), None),
        ("file:/land/b/empty.pdf", b"", None),
        ("file:/land/b/html.pdf", b"<!DOCTYPE html><html>expired</html>", None),
        ("file:/land/b/cut.pdf", pdfs.flat(3)[:60], None),
        ("file:/land/b/loop.pdf", pdfs.cyclic(), None),
        ("file:/land/b/locked.pdf", pdfs.encrypted(2), None),
        ("file:/land/c/dup.pdf", pdfs.flat(4), None),
        ("file:/land/c/dup.pdf", pdfs.flat(4), None),
    ]


def test_profile_outcomes(spark):
    out = prof.profile(listing(spark, odd_rows()))
    assert out.columns == RESULT_COLUMNS
    rows = out.collect()
    assert len(rows) == 11
    by = {}
    for r in rows:
        by.setdefault(r.path, []).append(r)
    assert by["file:/land/a/one.pdf"][0].total_pages == 1
    assert by["file:/land/a/eleven.PDF"][0].total_pages == 11
    for p in ("file:/land/b/x.txt", "file:/land/b/x.pdf.bak"):
        r = by[p][0]
        assert (r.size_bytes, r.total_pages, r.error) == (None, None, "Path is not a PDF file.")
    for p in ("empty", "html", "cut", "loop", "locked"):
        r = by[f"file:/land/b/{p}.pdf"][0]
        assert r.size_bytes is not None and r.total_pages is None
        assert r.error.split(":")[0] == "Unreadable PDF", p
    assert by["file:/land/b/empty.pdf"][0].size_bytes == 0
    assert len(by["file:/land/c/dup.pdf"]) == 2
    assert all(r.trimmed is False and r.trimmed_path is None for r in rows)


def test_profile_matches_direct_parse_on_tables(spark, data_dir):
    files = spark.read.parquet(os.path.join(data_dir, "sf0.001", "pdf_files.parquet"))
    got = {(r.path, r.modificationTime): r for r in prof.profile(files).collect()}
    for r in files.collect():
        row = got[(r.path, r.modificationTime)]
        if not r.path.lower().endswith(".pdf"):
            assert row.error == "Path is not a PDF file."
            continue
        try:
            n = _pdf.count_pages(bytes(r.content))
        except _pdf.PdfError:
            n = None
        assert row.total_pages == n
        assert row.size_bytes == r.length


def test_parse_udf_runs_once(spark):
    out = prof.profile(listing(spark, odd_rows()))
    plan = out.where(F.col("total_pages") > 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_size_limit_never_parses_large_files(spark):
    rows = [("file:/l/small.pdf", pdfs.flat(2), None), ("file:/l/big.pdf", pdfs.flat(400), None),
            ("file:/l/big.txt", pdfs.flat(400), None)]
    out = {r.path: r for r in prof.profile(listing(spark, rows), size_limit=5000).collect()}
    assert out["file:/l/small.pdf"].total_pages == 2
    big = out["file:/l/big.pdf"]
    assert big.total_pages is None and big.size_bytes > 5000
    assert big.error and not big.error.startswith("Unreadable PDF")
    assert out["file:/l/big.txt"].error == "Path is not a PDF file."


def test_unknown_mode_raises_before_reading(spark):
    df = listing(spark, odd_rows())
    for mode in ("Profile", "profile_and_trim ", None, "trim"):
        with pytest.raises(ValueError):
            prof.process_by_mode(df, mode, "file:/land", "file:/out")


def test_trim_arguments_checked(spark):
    df = listing(spark, odd_rows())
    for kw in ({"max_pages": 0}, {"max_pages": -3}, {"dest_root": "file:/land/out"},
               {"dest_root": ""}, {"subfolder": "../up"}, {"subfolder": "/abs"}):
        args = {"source_root": "file:/land", "dest_root": "file:/out", "max_pages": 10, **kw}
        with pytest.raises(ValueError):
            prof.profile_and_trim(df, **args)


def test_profile_and_trim_writes_copies(spark, workdir):
    dest = os.path.join(workdir, "out")
    # a regular file where the folder 'blocked' must go; made up for the test
    os.makedirs(dest)
    open(os.path.join(dest, "blocked"), "wb").write(b"not a folder")
    os.makedirs(os.path.join(dest, "a"))
    open(os.path.join(dest, "a", "one.pdf"), "wb").write(b"old copy")
    rows = odd_rows() + [("file:/land/blocked/deep/z.pdf", pdfs.flat(3), None)]
    mounts = Mounts({"file:/out": dest})
    out = prof.profile_and_trim(listing(spark, rows), "file:/land", "file:/out", 10, mounts=mounts)
    res = {r.path: r for r in out.collect()}
    ok = res["file:/land/a/eleven.PDF"]
    assert (ok.trimmed, ok.trimmed_path, ok.pages_after_trim, ok.total_pages) == \
        (True, "file:/out/a/eleven.PDF", 10, 11)
    with open(os.path.join(dest, "a", "eleven.PDF"), "rb") as fh:
        assert _pdf.count_pages(fh.read()) == 10
    with open(os.path.join(dest, "a", "one.pdf"), "rb") as fh:
        assert _pdf.count_pages(fh.read()) == 1  # replaced
    blocked = res["file:/land/blocked/deep/z.pdf"]
    assert blocked.trimmed is False and blocked.trimmed_path is None
    assert blocked.total_pages == 3 and blocked.error
    bad = res["file:/land/b/html.pdf"]
    assert bad.trimmed is False and bad.trimmed_path is None and bad.pages_after_trim is None
    leftovers = [f for _, _, fs in os.walk(dest) for f in fs if f.startswith(".")]
    assert leftovers == []


def test_newest_version_wins_a_shared_target(spark, workdir):
    dest = os.path.join(workdir, "out")
    rows = [("file:/land/v.pdf", pdfs.flat(3), T0 + dt.timedelta(days=2)),
            ("file:/land/v.pdf", pdfs.flat(7), T0 + dt.timedelta(days=9)),
            ("file:/land/v.pdf", pdfs.flat(5), T0 + dt.timedelta(days=4))]
    df = listing(spark, rows).repartition(3)
    out = prof.profile_and_trim(df, "file:/land", "file:/out", 10, mounts=Mounts({"file:/out": dest}))
    assert all(r.trimmed for r in out.collect())
    with open(os.path.join(dest, "v.pdf"), "rb") as fh:
        assert _pdf.count_pages(fh.read()) == 7
    assert os.listdir(dest) == ["v.pdf"]


def test_rerun_gives_identical_bytes(spark, workdir):
    dest = os.path.join(workdir, "out")
    df = listing(spark, odd_rows())
    m = Mounts({"file:/out": dest})
    prof.profile_and_trim(df, "file:/land", "file:/out", 3, mounts=m)
    first = open(os.path.join(dest, "a", "eleven.PDF"), "rb").read()
    prof.profile_and_trim(df, "file:/land", "file:/out", 3, mounts=m)
    assert open(os.path.join(dest, "a", "eleven.PDF"), "rb").read() == first


def test_capture_errors_names_failed_step(spark, workdir):
    dest = os.path.join(workdir, "out")
    os.makedirs(dest)
    open(os.path.join(dest, "c"), "wb").write(b"blocks the folder")
    out = prof.capture_errors(prof.profile_and_trim(
        listing(spark, odd_rows()), "file:/land", "file:/out", 10, mounts=Mounts({"file:/out": dest})))
    steps = {r.path: r.failed_step for r in out.collect()}
    assert steps["file:/land/a/one.pdf"] is None
    assert steps["file:/land/b/x.txt"] == "extension"
    assert steps["file:/land/b/loop.pdf"] == "parse"
    assert steps["file:/land/c/dup.pdf"] == "write"


def test_write_trimmed_files_reports_each_readable_pdf(spark, workdir):
    dest = os.path.join(workdir, "out")
    os.makedirs(dest)
    open(os.path.join(dest, "b"), "wb").write(b"a regular file blocking folder b")  # made up
    out = prof.write_trimmed_files(listing(spark, odd_rows()), "file:/land", "file:/out", 10,
                                   mounts=Mounts({"file:/out": dest}))
    rows = {(r.path, r.target): r for r in out.collect()}
    readable = {"file:/land/a/one.pdf", "file:/land/a/eleven.PDF", "file:/land/c/dup.pdf"}
    assert {p for p, _ in rows} == readable
    assert all(r.written and r.error is None for r in rows.values())
    assert len(out.collect()) == 4  # the repeated listing gives two rows


def test_check_copies_reads_back_what_was_written(spark, workdir):
    from quire.sources.folder import list_files
    dest = os.path.join(workdir, "out")
    m = Mounts({"file:/out": dest})
    res = prof.profile_and_trim(listing(spark, odd_rows()), "file:/land", "file:/out", 3, mounts=m)
    # a copy damaged after the run; the bytes are made up for the test
    with open(os.path.join(dest, "a", "one.pdf"), "wb") as fh:
        fh.write(b"damaged")
    check = {r.trimmed_path: r for r in
             prof.check_copies(res, list_files(spark, "file:/out", m), m).collect()}
    assert check["file:/out/a/eleven.PDF"].ok and check["file:/out/a/eleven.PDF"].copy_pages == 3
    assert not check["file:/out/a/one.pdf"].ok and check["file:/out/a/one.pdf"].copy_pages is None


def test_encrypted_files_with_empty_password_open_on_request(spark):
    rows = [("file:/l/locked.pdf", pdfs.encrypted(6), None)]
    plain = prof.profile(listing(spark, rows)).collect()[0]
    opened = prof.profile(listing(spark, rows), open_empty_password=True).collect()[0]
    assert plain.total_pages is None and plain.error.startswith("Unreadable PDF")
    assert opened.total_pages == 6 and opened.error is None


def test_missing_bytes_are_an_error_not_a_silent_row(spark):
    df = spark.createDataFrame([("file:/l/x.pdf", T0, 10, None)], LISTING_SCHEMA)
    r = prof.profile(df).collect()[0]
    assert r.total_pages is None and r.error.startswith("Unreadable PDF")


def test_damaged_object_of_a_kept_page_fails_the_copy_not_the_count(spark, workdir):
    data = pdfs.flat(3)
    # damage page 1's content stream dictionary (made up for the test)
    at = data.index(b"11 0 obj")
    broken = data[:at] + b"11 0 obj\n<< /Length" + b" ]]" + data[at + len(b"11 0 obj\n<< /Length"):]
    rows = [("file:/land/x/broken.pdf", broken, None)]
    out = prof.profile_and_trim(listing(spark, rows), "file:/land", "file:/out", 10,
                                mounts=Mounts({"file:/out": os.path.join(workdir, "o")})).collect()[0]
    base = prof.profile(listing(spark, rows)).collect()[0]
    assert out.total_pages == base.total_pages == 3
    assert out.trimmed is False and out.error.startswith("Copy failed")


def test_copy_failures_are_reported_as_write_status(spark, workdir):
    data = pdfs.flat(3)
    at = data.index(b"11 0 obj")
    # made-up damage to the first page's content stream dictionary
    broken = data[:at] + b"11 0 obj\n<< /Length ]]" + data[at + len(b"11 0 obj\n<< /Length"):]
    rows = [("file:/land/x/broken.pdf", broken, None), ("file:/land/x/ok.pdf", pdfs.flat(2), None)]
    status = {r.path: r for r in prof.write_trimmed_files(
        listing(spark, rows), "file:/land", "file:/out", 10,
        mounts=Mounts({"file:/out": os.path.join(workdir, "o")})).collect()}
    assert status["file:/land/x/ok.pdf"].written is True
    assert status["file:/land/x/broken.pdf"].written is False
    assert status["file:/land/x/broken.pdf"].error.startswith("Copy failed")
