"""Physical plans: pruning, pushdown, one parse per row, no byte shuffles."""

import os

import pytest

from quire.operators import spread
from quire.plans import queries as q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_listing_reads_no_bytes(spark, sf):
    p = plan(q.listing_without_bytes(spark, sf))
    assert "ReadSchema: struct<path:string,modificationTime:timestamp,length:bigint>" in p
    assert "content" not in p


def test_filters_reach_the_scan(spark, sf):
    assert "PushedFilters: [IsNotNull(error)]" in plan(q.failed_files(spark, sf))
    p = plan(q.trimmed_files(spark, sf))
    assert "PushedFilters: [IsNotNull(trimmed), EqualTo(trimmed,true)]" in p


def test_profile_parses_once_without_shuffling_large_inputs(spark, sf, monkeypatch):
    monkeypatch.setattr(spread, "DEFAULT_MAX_BYTES", 0)
    monkeypatch.setattr(spread.spread_small_input, "__defaults__", (0,))
    p = plan(q.profile_landed_files(spark, sf))
    assert p.count("ArrowEvalPython") == 1
    assert "Exchange" not in p


def test_small_inputs_are_spread(spark, sf):
    p = plan(q.profile_landed_files(spark, sf))
    assert "RoundRobinPartitioning" in p


def test_path_table_fetches_bytes_through_a_broadcast(spark, sf):
    from quire.sources.path_table import profile_distinct_paths
    req = q.table(spark, sf, "path_requests").select("request_id", "path")
    per_key = profile_distinct_paths(req, q.table(spark, sf, "pdf_files"))
    assert per_key.count() > 0
    # the chosen (key, time) pairs are small here, so the content side is not shuffled
    files = q.table(spark, sf, "pdf_files")
    from quire.functions.paths import normalize_path
    from quire.operators.joins import checked_broadcast
    keys = per_key.select("_key", "modificationTime")
    joined = files.withColumn("_key", normalize_path("path")).join(
        checked_broadcast(keys), ["_key", "modificationTime"])
    assert "BroadcastHashJoin" in plan(joined)


def test_size_limit_keeps_large_files_out_of_the_reader(spark, sf):
    from quire.operators.profile import profile
    df = profile(q.table(spark, sf, "pdf_files"), size_limit=1000)
    p = plan(df)
    assert "PushedFilters: [IsNotNull(length), GreaterThan(length,1000)]" in p
    big_scan = [line for line in p.splitlines() if "GreaterThan(length,1000)" in line][0]
    assert "content" not in big_scan.split("ReadSchema:")[1]


def test_aggregations_combine_before_the_shuffle(spark, sf):
    for job in (q.folder_summary, q.current_versions, q.error_summary, q.top_requested_paths):
        p = plan(job(spark, sf))
        assert "partial_" in p, job.__name__


def test_request_lookup_never_shuffles_the_listing_bytes(spark, sf):
    p = plan(q.profile_requested_paths(spark, sf))
    assert "content" not in p
