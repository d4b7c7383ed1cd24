"""Column expressions: ids, path arithmetic, extension flags."""

import datetime as dt


from quire.functions import (
    file_id,
    file_size,
    flat_trimmed_path,
    is_pdf,
    normalize_path,
    trimmed_path,
)

UTC = dt.timezone.utc


def test_file_id_vectors_in_any_session_zone(spark):
    rows = [(dt.datetime(2024, 1, 1, tzinfo=UTC), "/in/a.pdf"),
            (dt.datetime(2024, 1, 1, 0, 0, 0, 120000, tzinfo=UTC), "/in/a.pdf"),
            (None, "/in/a.pdf")]
    df = spark.createDataFrame(rows, "modificationTime timestamp, path string")
    want = ["53c7e272983ac8e32db644702d82430e", "a23b5fc0fc96b1b334692441cddbb5e7",
            "217d80adcc8bb64fbf07fcf1b57a799e"]
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r.id for r in df.select(file_id().alias("id")).collect()]
        assert got == want, zone
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_normalize_path(spark):
    paths = ["file:/a/b.pdf", "FILE:/a/b.pdf", "s3a://bucket/file:/x.pdf", "/plain/file:x.pdf",
             "file:file:/x", " file:/x", "/a%20b/é.pdf", None]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r[0] for r in df.select(normalize_path("path")).collect()]
    assert got == ["/a/b.pdf", "FILE:/a/b.pdf", "s3a://bucket/file:/x.pdf", "/plain/file:x.pdf",
                   "file:/x", " file:/x", "/a%20b/é.pdf", None]


def test_is_pdf_and_size(spark):
    cases = {"x.pdf": True, "x.PDF": True, "x.Pdf": True, " x.pdf": True, "x.pdf ": False,
             "x.pdf.bak": False, "x.txt": False, "folder/": False, "": False, None: False,
             "pdf": False, ".pdf": True}
    df = spark.createDataFrame([(k, 7) for k in cases], "path string, length bigint")
    got = {r.path: (r.flag, r.size) for r in
           df.select("path", is_pdf("path").alias("flag"), file_size().alias("size")).collect()}
    for k, v in cases.items():
        assert got[k] == (v, 7 if v else None), k


def test_trimmed_paths(spark):
    df = spark.createDataFrame([("file:/mnt/landing/a/b c.pdf",), ("file:/mnt/landing/x/b c.pdf",),
                                ("file:/elsewhere/z.pdf",)], "path string")
    rel = df.select(trimmed_path("path", "file:/mnt/landing", "file:/mnt/trimmed/", "ai ready")
                    .alias("t")).collect()
    assert [r.t for r in rel] == ["file:/mnt/trimmed/ai ready/a/b c.pdf",
                                  "file:/mnt/trimmed/ai ready/x/b c.pdf", None]
    flat = df.select(flat_trimmed_path("path", "file:/mnt/trimmed").alias("t")).collect()
    assert [r.t for r in flat] == ["file:/mnt/trimmed/b c.pdf"] * 2 + ["file:/mnt/trimmed/z.pdf"]


def test_expressions_stay_native(spark):
    df = spark.createDataFrame([("file:/a.pdf", 1, None)],
                               "path string, length bigint, modificationTime timestamp")
    out = df.select(file_id(), normalize_path("path"), is_pdf("path"), file_size())
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_path_expressions_match_python_on_random_names(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    names = st.one_of(st.none(), st.text(max_size=30), st.sampled_from(
        ["file:/a.pdf", "file:file:/x.PDF", " x.pdf", "x.pdf ", "é.Pdf", "FILE:/y.pdf", ".pdf", "pdf"]))

    @settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
    @given(st.lists(names, min_size=1, max_size=20))
    def check(paths):
        df = spark.createDataFrame([(p,) for p in paths], "path string")
        got = [(r[0], r[1]) for r in df.select(normalize_path("path"), is_pdf("path")).collect()]
        want = [(None if p is None else (p[5:] if p.startswith("file:") else p),
                 p is not None and p[-4:].lower() == ".pdf") for p in paths]
        assert got == want

    check()
