"""Reports over profile rows, compared with plain-Python evaluations."""

import collections
import datetime as dt
import math
import os

from pyspark.sql import functions as F

from quire.plans import reports
from quire.plans import queries as q


def rows(spark, data_dir):
    return q.profile_landed_files(spark, os.path.join(data_dir, "sf0.01"))


def one_per_id(prof):
    seen = {}
    for r in prof:
        seen.setdefault(r.id, r)
    return list(seen.values())


def test_histogram_trim_plan_quantiles(spark, data_dir):
    prof = rows(spark, data_dir).cache()
    local = [r for r in one_per_id(prof.collect()) if r.total_pages is not None]
    hist = {r.bucket_low: r for r in reports.page_count_histogram(prof).collect()}
    assert sorted(hist) == [lo for lo, _ in reports.PAGE_BUCKETS]
    assert sum(r.files for r in hist.values()) == len(local)
    for lo, hi in reports.PAGE_BUCKETS:
        want = sum(1 for r in local if r.total_pages >= lo and (hi is None or r.total_pages <= hi))
        assert hist[lo].files == want and hist[lo].bucket_high == hi
    plan = {r.max_pages: r for r in reports.trim_plan(prof).collect()}
    total = sum(r.total_pages for r in local)
    for n in reports.TRIM_PLAN_LIMITS:
        p = plan[n]
        assert p.files == len(local)
        assert p.files_over == sum(1 for r in local if r.total_pages > n)
        assert p.pages_kept == sum(min(n, r.total_pages) for r in local)
        assert p.pages_kept + p.pages_removed == total
    values = sorted(r.total_pages for r in local)
    for r in reports.approx_page_quantiles(prof).collect():
        k = math.ceil(r.quantile * len(values))
        slack = max(1, 0.01 * len(values))
        positions = [i + 1 for i, v in enumerate(values) if v == r.total_pages]
        assert any(abs(p - k) <= slack for p in positions)
    prof.unpersist()


def test_largest_and_summaries(spark, data_dir):
    prof = rows(spark, data_dir)
    local = one_per_id(prof.collect())
    readable = sorted((r for r in local if r.total_pages is not None),
                      key=lambda r: (-r.total_pages, r.path.encode("utf-8"), r.modificationTime))
    top = reports.largest_documents(prof).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert [r.id for r in top] == [r.id for r in readable[:10]]
    folders = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in local:
        f = folders[r.path.rsplit("/", 1)[0]]
        f[0] += 1
        f[1] += r.size_bytes or 0
        f[2] += r.total_pages or 0
        f[3] += r.error is not None
    got = {r.folder: [r.files, r.bytes, r.pages, r.errors]
           for r in reports.folder_summary(prof).collect()}
    assert got == dict(folders)


def test_copy_coverage_judges_each_version(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    copies = {r.path: r.modificationTime for r in q.table(spark, d, "dest_entries").where("NOT is_dir").collect()}
    want = collections.defaultdict(lambda: [0, 0])
    for r in {r.id: r for r in q.profile_landed_files(spark, d).where("total_pages IS NOT NULL").collect()}.values():
        copied = copies.get(r.path.replace("file:/mnt/landing", "file:/mnt/trimmed", 1))
        want[r.path.rpartition("/")[0]][0] += 1
        want[r.path.rpartition("/")[0]][1] += copied is not None and copied > r.modificationTime
    got = {r.folder: [r.versions, r.covered] for r in q.copy_coverage(spark, d).where(
        "coverage = covered / versions").collect()}
    assert got == dict(want) and any(covered for _, covered in got.values())


def test_daily_summary_uses_utc_days(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = {r.day: (r.files, r.bytes, r.pages, r.errors)
           for r in q.daily_landing_summary(spark, d).collect()}
    rows = one_per_id(reports.one_per_id(
        q.profile_landed_files(spark, d).join(
            q.table(spark, d, "pdf_files").select(
                "path", "modificationTime", F.unix_micros("modificationTime").alias("us"),
                "length"), ["path", "modificationTime"])).collect())
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        day = dt.datetime.fromtimestamp(r.us / 1e6, dt.timezone.utc).date()
        w = want[day]
        w[0] += 1
        w[1] += r.length
        w[2] += r.total_pages or 0
        w[3] += r.error is not None
    assert got == {k: tuple(v) for k, v in want.items()}


def test_error_summary_classes(spark):
    inv = spark.createDataFrame(
        [("a", "Unreadable PDF: bad xref"), ("a", "Unreadable PDF: bad xref"), ("b", "  PDF not found: /x "),
         ("c", "no colon here "), ("d", None), ("e", "")],
        "id string, error string")
    got = {r.error_class: (r.n_rows, r.n_ids) for r in reports.error_summary(inv).collect()}
    assert got == {"Unreadable PDF": (2, 1), "PDF not found": (1, 1), "no colon here": (1, 1),
                   "": (1, 1)}


def test_trim_savings_against_direct_trims(spark, data_dir):
    from quire.operators import _pdf
    d = os.path.join(data_dir, "sf0.001")
    got = {r.folder: r for r in q.trim_savings(spark, d).collect()}
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    seen = set()
    for r in q.table(spark, d, "pdf_files").collect():
        if not r.path.lower().endswith(".pdf") or (r.path, r.modificationTime) in seen:
            continue
        seen.add((r.path, r.modificationTime))
        try:
            total, copy, k = _pdf.trim(bytes(r.content), q.PAGE_LIMIT)
        except _pdf.PdfError:
            continue
        w = want[r.path.rsplit("/", 1)[0]]
        for i, v in enumerate((1, total, k, r.length, len(copy))):
            w[i] += v
    assert {f: [g.files, g.pages, g.pages_kept, g.bytes, g.copy_bytes]
            for f, g in got.items()} == dict(want)


def test_quantile_rank_error_on_a_skewed_distribution(spark):
    # page counts made up for the test: a heavy head of 1-page files and a long tail
    df = spark.range(200_000).select(
        F.concat(F.lit("id"), F.col("id").cast("string")).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit(1))
        .otherwise((F.col("id") * 7919 % 1200 + 1)).cast("int").alias("total_pages"))
    values = sorted(r.total_pages for r in df.collect())
    n = len(values)
    for r in reports.approx_page_quantiles(df).collect():
        k = math.ceil(r.quantile * n)
        lo = values.index(r.total_pages) + 1
        hi = n - values[::-1].index(r.total_pages)
        assert lo - max(1, 0.01 * n) <= k <= hi + max(1, 0.01 * n)
