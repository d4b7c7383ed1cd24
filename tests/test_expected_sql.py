"""Jobs whose answer follows from the tables alone, compared with the SQL
that states it (run by DuckDB over the same Parquet files)."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from quire.plans import expected_sql as sql
from quire.plans import queries as q

CASES = {
    "file_size": (q.file_sizes, sql.FILE_SIZE),
    "file_id": (q.file_ids, sql.FILE_ID_SQL),
    "normalize_path": (q.local_paths, sql.NORMALIZE_PATH),
    "pdf_extension_check": (q.pdf_name_flags, sql.PDF_EXTENSION_CHECK),
    "missing_file_check": (q.requested_file_exists, sql.MISSING_FILE_CHECK),
    "trimmed_path": (q.copy_targets, sql.TRIMMED_PATH),
    "trimmed_path_flat": (q.flat_copy_targets, sql.TRIMMED_PATH_FLAT),
    "file_listing": (q.listing_without_bytes, sql.FILE_LISTING),
    "read_inventory": (q.read_inventory, sql.READ_INVENTORY),
    "failed_files": (q.failed_files, sql.FAILED_FILES),
    "trimmed_files": (q.trimmed_files, sql.TRIMMED_FILES),
    "overwritten_files": (q.overwritten_files, sql.OVERWRITTEN_FILES),
    "stale_trimmed_copies": (q.stale_trimmed_copies, sql.STALE_TRIMMED_COPIES),
    "misnamed_pdfs": (q.misnamed_pdfs, sql.MISNAMED_PDFS),
    "top_requested_paths": (q.top_requested_paths, sql.TOP_REQUESTED_PATHS),
    "requests_before_landing": (q.requests_before_landing, sql.REQUESTS_BEFORE_LANDING),
    "missing_copies": (q.missing_copies, sql.MISSING_COPIES),
    "inventory_reconcile": (q.inventory_reconcile, sql.INVENTORY_RECONCILE),
    "orphan_copies": (q.orphan_copies, sql.ORPHAN_COPIES),
    "flat_name_collisions": (q.flat_name_collisions, sql.FLAT_NAME_COLLISIONS),
    "content_duplicates": (q.content_duplicates, sql.CONTENT_DUPLICATES),
    "error_summary": (q.error_summary, sql.ERROR_SUMMARY),
    "validate_settings": (q.validate_job_settings, sql.VALIDATE_SETTINGS),
    "settings_mismatch_guard": (q.settings_mismatch_guard, sql.SETTINGS_MISMATCH_GUARD),
}
TABLES = ["pdf_files", "path_requests", "inventory_history", "dest_entries", "job_settings"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_its_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    job, statement = CASES[name]
    df = job(spark, tables)
    cols = df.columns
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    rel = con.sql(statement)
    idx = [rel.columns.index(c) for c in cols]
    want = Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())
    assert got == want, (name, list((got - want).elements())[:3], list((want - got).elements())[:3])
