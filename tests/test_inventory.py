"""Result-table jobs against brute-force Python over the stored tables."""

import collections
import os

from quire.functions.paths import file_id
from quire.plans import queries as q
from quire.sinks.inventory import append_rows, merge_into_table, read_table


def tables(spark, data_dir, folder="odd"):
    return os.path.join(data_dir, folder)


def test_dedup_and_current_versions(spark, data_dir):
    d = tables(spark, data_dir)
    hist = q.read_inventory(spark, d)
    local = hist.collect()
    dedup = q.inventory_dedup(spark, d).collect()
    assert len(dedup) == len({r.id for r in local})
    assert all(r in local for r in dedup)
    cur = q.current_versions(spark, d).collect()
    newest = {}
    for r in local:
        if r.path not in newest or r.modificationTime > newest[r.path]:
            newest[r.path] = r.modificationTime
    assert {r.path: r.modificationTime for r in cur} == newest
    assert all(r in local for r in cur)


def test_pending_and_reconcile(spark, data_dir):
    d = tables(spark, data_dir)
    files = spark.read.parquet(os.path.join(d, "pdf_files.parquet"))
    listing = files.select("path", "modificationTime", "length").collect()
    taken = {r.path for r in q.read_inventory(spark, d).collect()}
    first = {}
    for r in listing:  # the stored order is the arrival order
        first.setdefault(r.path, r)
    want = {p: r for p, r in first.items() if p not in taken}
    got = {r.path: r for r in q.pending_files(spark, d).collect()}
    assert set(got) == set(want)
    for p, r in got.items():
        assert (r.modificationTime, r.length) == (want[p].modificationTime, want[p].length)
    ids = {r.id for r in files.select(file_id().alias("id")).collect()}
    hist_ids = {r.id for r in q.read_inventory(spark, d).collect()}
    rec = q.inventory_reconcile(spark, d).collect()
    assert {r.id for r in rec if r.side == "listing_only"} == ids - hist_ids
    assert {r.id for r in rec if r.side == "table_only"} == hist_ids - ids


def test_orphans_and_stale_copies(spark, data_dir):
    d = tables(spark, data_dir)
    dest = spark.read.parquet(os.path.join(d, "dest_entries.parquet")).collect()
    claimed = {r.trimmed_path for r in q.read_inventory(spark, d).collect() if r.trimmed_path}
    want = {r.path for r in dest if not r.is_dir and r.path.lower().endswith(".pdf")
            and r.path not in claimed}
    assert {r.path for r in q.orphan_copies(spark, d).collect()} == want
    newest = collections.defaultdict(lambda: None)
    for r in spark.read.parquet(os.path.join(d, "pdf_files.parquet")).select(
            "path", "modificationTime").collect():
        if newest[r.path] is None or r.modificationTime > newest[r.path]:
            newest[r.path] = r.modificationTime
    stale = set()
    for r in dest:
        if not r.is_dir and r.path.startswith("file:/mnt/trimmed/"):
            src = "file:/mnt/landing" + r.path[len("file:/mnt/trimmed"):]
            if newest.get(src) and newest[src] > r.modificationTime:
                stale.add(r.path)
    assert {r.copy_path for r in q.stale_trimmed_copies(spark, d).collect()} == stale


def test_append_and_merge_into_table(spark, data_dir, workdir):
    d = tables(spark, data_dir, "sf0.001")
    hist = q.read_inventory(spark, d)
    name = "inv_" + os.path.basename(workdir).replace("-", "_")
    location = os.path.join(workdir, "inventory")
    half = hist.limit(10)
    append_rows(spark, half, name, location)
    append_rows(spark, hist, name, location)
    assert read_table(spark.newSession(), name).count() == 10 + hist.count()
    fresh = q.profile_landed_files(spark, d).dropDuplicates(["id"])
    before = read_table(spark, name).collect()
    merge_into_table(spark, name, fresh)
    after = read_table(spark, name).collect()
    fresh_rows = {r.id: r for r in fresh.collect()}
    assert len(after) == len({r.id for r in before} | set(fresh_rows))
    for r in after:
        if r.id in fresh_rows:
            assert r == fresh_rows[r.id]
    merge_into_table(spark, name, fresh)
    assert read_table(spark, name).count() == len(after)
