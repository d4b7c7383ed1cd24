"""Profiling files named in a table of paths, checked against a brute-force
Python evaluation of the same rules."""

import datetime as dt

from pyspark.sql import functions as F

from quire.operators import _pdf
from quire.operators.joins import skew_safe_lookup
from quire.schemas import LISTING_SCHEMA
from quire.sources.path_table import file_matches, profile_path_table
from tests import pdfs

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def files_df(spark):
    # all paths and bytes are made up for the test
    rows = [
        ("file:/l/a.pdf", T0, pdfs.flat(2)),
        ("file:/l/a.pdf", T0 + dt.timedelta(hours=1), pdfs.flat(5)),   # newer version
        ("file:/l/b.PDF", T0, pdfs.nested(4)),
        ("file:/l/bad.pdf", T0, b"<html>made up</html>"),
        ("file:/l/c.txt", T0, pdfs.flat(1)),
        ("file:/l/hot.pdf", T0, pdfs.flat(3)),
        ("file:/l/hot.pdf", T0, pdfs.flat(3)),                        # listed twice
    ]
    return spark.createDataFrame([(p, t, len(c), c) for p, t, c in rows], LISTING_SCHEMA), rows


def requests(spark):
    paths = (["file:/l/hot.pdf"] * 40 + ["/l/a.pdf", "file:/l/a.pdf", "FILE:/l/a.pdf",
             "file:/l/b.PDF", " file:/l/b.PDF", "file:/l/bad.pdf", "file:/l/c.txt",
             "file:/l/missing.pdf", "file:/l/missing.txt", "s3a://x/l/a.pdf", "", None,
             "file:/l/", "/l/hot.pdf"])
    return spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "request_id long, path string")


def brute(rows, path):
    """(size, pages, error, modification time) by the rules, in plain Python."""
    def norm(p):
        return p[5:] if p.startswith("file:") else p
    hits = [r for r in rows if path is not None and norm(r[0]) == norm(path)]
    mtime = max(r[1] for r in hits) if hits else None
    if path is None or not path.lower().endswith(".pdf"):
        return None, None, "Path is not a PDF file.", mtime
    if not hits:
        return None, None, "PDF not found: " + norm(path), None
    p, t, c = max(hits, key=lambda r: r[1])
    try:
        return len(c), _pdf.count_pages(c), None, mtime
    except _pdf.PdfError:
        return len(c), None, "Unreadable PDF", mtime


def test_profile_path_table_matches_brute_force(spark):
    files, rows = files_df(spark)
    req = requests(spark)
    out = profile_path_table(req, files).withColumn("_us", F.unix_micros("modificationTime"))
    got = {r.request_id: r for r in out.collect()}
    assert len(got) == req.count()
    for r in req.collect():
        size, pages, err, mtime = brute(rows, r.path)
        row = got[r.request_id]
        assert row.path == r.path
        want_us = None if mtime is None else int(mtime.timestamp()) * 1_000_000 + mtime.microsecond
        assert row._us == want_us, r.path
        assert (row.size_bytes, row.total_pages) == (size, pages), r.path
        assert (row.error or "").split(":")[0] == (err or "").split(":")[0], r.path
        if err and err.startswith("PDF not found"):
            assert row.error == err
        assert row.trimmed is False


def test_file_matches(spark):
    files, rows = files_df(spark)
    got = {r.request_id: r.found for r in file_matches(requests(spark), files).collect()}
    for r in requests(spark).collect():
        want = r.path is not None and any(
            (x[0][5:] if x[0].startswith("file:") else x[0]) ==
            (r.path[5:] if r.path.startswith("file:") else r.path) for x in rows)
        assert got[r.request_id] == want, r.path


def test_skew_safe_lookup_salts_hot_keys(spark):
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(3000)],
                                "id long, key string")
    lookup = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(0, 3000, 3)],
                                   "key string, v long")
    out = skew_safe_lookup(big, lookup, "key", hot_rows=100, salt_buckets=8, broadcast_rows=10)
    rows = out.collect()
    assert len(rows) == 3000
    assert all((r.v == 1) if r.key == "hot" else (r.v == int(r.key[1:])) for r in rows)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan


def test_skew_safe_lookup_spreads_null_keys(spark):
    big = spark.createDataFrame([(i, None if i % 3 else i % 4) for i in range(3000)], "id long, key long")
    lookup = spark.createDataFrame([(None, -1)] + [(i, i) for i in range(20)], "key long, v long")
    out = skew_safe_lookup(big, lookup, "key", hot_rows=100, salt_buckets=8, broadcast_rows=10)
    assert {(r.id, r.v) for r in out.collect()} == {(i, None if i % 3 else i % 4) for i in range(3000)}


def test_checked_broadcast_respects_row_and_byte_bounds(spark):
    from quire.operators.joins import checked_broadcast
    df = spark.range(100).selectExpr("id", "repeat('x', 10) AS s")
    small = checked_broadcast(df, max_rows=100)
    assert small is not df and "broadcast" in small._jdf.queryExecution().logical().toString().lower()
    assert checked_broadcast(df, max_rows=99) is df
    assert checked_broadcast(df, max_bytes=50 * 168) is df


def test_salted_lookup_equals_a_plain_join(spark):
    import random
    rng = random.Random(3)
    # made-up keys: one hot key with a third of the rows, some keys without a lookup row
    keys = ["hot"] * 600 + [f"k{rng.randrange(300)}" for _ in range(1200)] + [None] * 20
    big = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, key string")
    lookup = spark.createDataFrame([("hot", -1)] + [(f"k{i}", i) for i in range(0, 300, 2)],
                                   "key string, v long")
    for how in ("left", "inner"):
        salted = skew_safe_lookup(big, lookup, "key", how, hot_rows=50, salt_buckets=7,
                                  broadcast_rows=10)
        plain = big.join(lookup, "key", how)
        rows = [sorted((r.id, r.key, r.v) for r in df.collect()) for df in (salted, plain)]
        assert rows[0] == rows[1], how
