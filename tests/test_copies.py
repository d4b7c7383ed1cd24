"""Copies kept up to date and handed on, against what plain Python expects."""

import os
import re
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.operators import _pdf, joins
from quire.operators.pdf_udfs import TRIMMED_AT_ONCE, trimmed_batches
from quire.operators.profile import trimmed_rows
from quire.plans.copies import hand_off, retrim_outdated
from quire.schemas import LISTING_SCHEMA
from quire.session import materialize
from quire.sinks.copies import commit_copies, stage_copies
from quire.sources.folder import list_files
from quire.sources.path_table import profile_path_table
from quire.sources.storage import Mounts
from tests.pdfs import flat


def listing(spark, files):
    return spark.createDataFrame([(f"file:/in/{p}", datetime(2025, 1, day), len(c), c) for p, day, c in files],
                                 LISTING_SCHEMA)


def pages(path):
    with open(path, "rb") as f:
        return _pdf.count_pages(f.read())


def test_only_outdated_copies_are_written(spark, workdir):
    mounts = Mounts({"file:/out": f"{workdir}/out"})
    files = listing(spark, [("a/new.pdf", 1, flat(3)), ("a/old.pdf", 1, flat(3)), ("a/old.pdf", 5, flat(4)),
                            ("a/old.pdf", 5, flat(4)), ("b/fresh.pdf", 2, flat(5)), ("bad.pdf", 5, b"x"),
                            ("note.txt", 1, b"x")])
    os.makedirs(f"{workdir}/out/a")
    os.makedirs(f"{workdir}/out/b")
    for name, day in (("a/old.pdf", 3), ("b/fresh.pdf", 9), ("bad.pdf", 1), ("a/other", 1)):
        with open(f"{workdir}/out/{name}", "wb") as f:
            f.write(b"made up")
        os.utime(f"{workdir}/out/{name}", (datetime(2025, 1, day).timestamp(),) * 2)

    def run():
        copies = list_files(spark, "file:/out", mounts)
        return {r.path[9:]: (r.total_pages, r.pages_after_trim) for r in retrim_outdated(
            files, copies, "file:/in", "file:/out", 2, mounts).collect()}

    assert run() == {"a/new.pdf": (3, 2), "a/old.pdf": (4, 2), "bad.pdf": (None, None)}
    assert pages(f"{workdir}/out/a/new.pdf") == pages(f"{workdir}/out/a/old.pdf") == 2
    for name in ("b/fresh.pdf", "bad.pdf", "a/other"):
        with open(f"{workdir}/out/{name}", "rb") as f:
            assert f.read() == b"made up"
    assert run() == {"bad.pdf": (None, None)}


def test_each_collection_gets_a_document_once(spark, workdir):
    mounts = Mounts({"file:/out": f"{workdir}/out"})
    files = listing(spark, [("b.pdf", 1, flat(3)), ("a.pdf", 1, flat(3)), ("c.pdf", 1, flat(9)), ("c.pdf", 2, flat(1)),
                            ("bad.pdf", 1, b"x")])
    asked = [("x/..", "/in/b.pdf"), ("x/..", "file:/in/a.pdf"), ("x/..", "/in/a.pdf"), ("y", "/in/b.pdf"),
             ("y", "file:/in/c.pdf"), ("y", "file:/in/bad.pdf"), ("y", None), ("y", "/in/none.pdf"), ("", "/in/n.txt")]
    requests = spark.createDataFrame([(n, p, c) for n, (c, p) in enumerate(asked)],
                                     "request_id long, path string, collection string")
    handed, quarantine = hand_off(requests, files, "file:/out", 2, mounts)
    rows = handed.collect()
    assert {(r.collection, r.path, r.requests, r.paths, r.total_pages, r.pages_handed_on) for r in rows} == {
        ("x/..", "file:/in/a.pdf", 3, 2, 3, 2), ("y", "file:/in/b.pdf", 1, 1, 3, 2), ("y", "file:/in/c.pdf", 1, 1, 1, 1)}
    assert {r.request_id: r.error.split(":")[0] for r in quarantine.collect()} == {
        5: "Unreadable PDF", 6: "Path is not a PDF file.", 7: "PDF not found", 8: "Path is not a PDF file."}
    for r in rows:
        assert r.write_error is None and pages(mounts.local_path(r.copy_path)) == r.pages_handed_on
    assert sum(len(f) for _, _, f in os.walk(f"{workdir}/out")) == 3


def test_lost_stage_file_is_no_success(spark, workdir):
    mounts = Mounts({"file:/out": f"{workdir}/out"})
    rows = trimmed_rows(listing(spark, [("a.pdf", 1, flat(3))]), "file:/in", "file:/out", 2)
    staged = materialize(stage_copies(rows, mounts), "test-copies")
    stage = next(f for f in os.listdir(f"{workdir}/out"))
    os.link(f"{workdir}/out/{stage}", f"{workdir}/kept")
    commit_copies(staged, mounts)
    commit_copies(staged, mounts)  # repeated after it went through
    with open(f"{workdir}/old", "wb") as f:
        f.write(b"made up: an older copy")
    os.replace(f"{workdir}/old", f"{workdir}/out/a.pdf")
    with pytest.raises(Exception, match="is lost"):
        commit_copies(staged, mounts)


@pytest.mark.parametrize("bound", [2, 1000])
def test_bytes_never_move(spark, monkeypatch, bound):
    monkeypatch.setattr(joins.join_in_place, "__defaults__", ("left_semi", bound))
    monkeypatch.setattr("quire.sources.path_table.spread_small_input", lambda files: files)
    plans = []
    monkeypatch.setattr("quire.sources.path_table.materialize", lambda df, label: plans.append(df) or df)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        files = listing(spark, [(f"{n}.pdf", 1, flat(n + 1)) for n in range(9)])
        requests = files.select("path").where(~F.col("path").contains("8"))
        found = profile_path_table(requests, files)
        assert sorted(r.total_pages for r in found.collect()) == list(range(1, 9))
        for df in [*plans, found]:
            plan = df._jdf.queryExecution().explainString(
                spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
            exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
            assert exchanges and not any("content" in e for e in exchanges)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_copies_are_built_a_few_at_a_time():
    files = pa.record_batch({"id": [str(k) for k in range(50)], "content": [flat(3), b"", None, flat(1), b"x"] * 10})
    parts = list(trimmed_batches([files], 2))
    assert max(p.num_rows for p in parts) <= TRIMMED_AT_ONCE
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["id"] for r in rows] == files["id"].to_pylist()
    assert [(r["total_pages"], r["copy_pages"], r["parse_error"] is None) for r in rows[:5]] == [
        (3, 2, True), (None, None, False), (None, None, True), (1, 1, True), (None, None, False)]
