"""SQL (DuckDB dialect) stating the expected result of the jobs whose answer
follows from the tables alone, without parsing any PDF.  Tests run each
statement over the same Parquet tables, registered as views under their
names, and compare it with the Spark job's rows.
"""

from __future__ import annotations

from quire.operators.settings import _DIGITS_FROM, _DIGITS_TO

IS_PDF = "coalesce(lower(right({p}, 4)) = '.pdf', false)"
UTC_TEXT = "CAST(({t} AT TIME ZONE 'UTC') AS VARCHAR)"
FILE_ID = "md5(concat_ws('|', " + UTC_TEXT.format(t="{t}") + ", {p}))"

FILE_SIZE = f"""
SELECT path, modificationTime,
       CASE WHEN {IS_PDF.format(p='path')} THEN length END AS size_bytes
FROM pdf_files
"""

FILE_ID_SQL = f"""
SELECT path, modificationTime, {FILE_ID.format(t='modificationTime', p='path')} AS id
FROM pdf_files
"""

NORMALIZE_PATH = """
SELECT request_id, path, regexp_replace(path, '^file:', '') AS local_path
FROM path_requests
"""

PDF_EXTENSION_CHECK = f"""
SELECT request_id, {IS_PDF.format(p='path')} AS is_pdf FROM path_requests
"""

MISSING_FILE_CHECK = """
SELECT r.request_id,
       coalesce(r.path IS NOT NULL AND EXISTS (
           SELECT 1 FROM pdf_files f
           WHERE regexp_replace(f.path, '^file:', '') = regexp_replace(r.path, '^file:', '')),
           false) AS found
FROM path_requests r
"""

TRIMMED_PATH = """
SELECT path,
       CASE WHEN starts_with(path, 'file:/mnt/landing/')
            THEN 'file:/mnt/trimmed/ai ready' || substr(path, length('file:/mnt/landing') + 1)
       END AS trimmed_path
FROM pdf_files
"""

TRIMMED_PATH_FLAT = """
SELECT path, 'file:/mnt/trimmed/' || regexp_extract(path, '[^/]*$') AS trimmed_path
FROM pdf_files
"""

FILE_LISTING = "SELECT modificationTime, path, length FROM pdf_files"

INVENTORY_COLUMNS = ("id, modificationTime, path, size_bytes, total_pages, trimmed, "
                     "trimmed_path, pages_after_trim, error")

READ_INVENTORY = f"SELECT {INVENTORY_COLUMNS} FROM inventory_history"
FAILED_FILES = f"SELECT {INVENTORY_COLUMNS} FROM inventory_history WHERE error IS NOT NULL"
TRIMMED_FILES = f"SELECT {INVENTORY_COLUMNS} FROM inventory_history WHERE trimmed"

OVERWRITTEN_FILES = """
SELECT path, count(DISTINCT modificationTime) AS versions,
       min(modificationTime) AS first_time, max(modificationTime) AS last_time
FROM pdf_files GROUP BY path HAVING count(DISTINCT modificationTime) >= 2
"""

STALE_TRIMMED_COPIES = """
WITH c AS (
  SELECT path AS copy_path,
         'file:/mnt/landing' || substr(path, length('file:/mnt/trimmed') + 1) AS source_path,
         modificationTime AS copy_time
  FROM dest_entries WHERE NOT is_dir AND starts_with(path, 'file:/mnt/trimmed/')
), s AS (
  SELECT path AS source_path, max(modificationTime) AS source_time FROM pdf_files GROUP BY path
)
SELECT copy_path, c.source_path, copy_time, source_time
FROM c JOIN s ON c.source_path = s.source_path WHERE source_time > copy_time
"""

MISNAMED_PDFS = f"""
SELECT path, modificationTime, length FROM pdf_files
WHERE NOT {IS_PDF.format(p='path')} AND starts_with(hex(content), '255044462D')
"""

TOP_REQUESTED_PATHS = """
WITH c AS (SELECT path, count(*) AS n_requests FROM path_requests
           WHERE path IS NOT NULL GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, path) AS INTEGER) AS rank,
       path, n_requests
FROM c ORDER BY n_requests DESC, path LIMIT 10
"""

INVENTORY_RECONCILE = f"""
WITH l AS (SELECT {FILE_ID.format(t='modificationTime', p='path')} AS id,
                  any_value(path) AS path, any_value(modificationTime) AS modificationTime
           FROM pdf_files GROUP BY 1),
     t AS (SELECT id, any_value(path) AS path, any_value(modificationTime) AS modificationTime
           FROM inventory_history GROUP BY 1)
SELECT id, path, modificationTime, 'listing_only' AS side FROM l
WHERE id NOT IN (SELECT id FROM t)
UNION ALL
SELECT id, path, modificationTime, 'table_only' AS side FROM t
WHERE id NOT IN (SELECT id FROM l)
"""

ORPHAN_COPIES = f"""
SELECT path, modificationTime, length FROM dest_entries d
WHERE NOT is_dir AND {IS_PDF.format(p='path')}
  AND NOT EXISTS (SELECT 1 FROM inventory_history h WHERE h.trimmed_path = d.path)
"""

FLAT_NAME_COLLISIONS = f"""
WITH p AS (SELECT DISTINCT path FROM pdf_files WHERE {IS_PDF.format(p='path')})
SELECT regexp_extract(path, '[^/]*$') AS base_name, count(*) AS n_paths,
       list_sort(list(path)) AS paths
FROM p GROUP BY 1 HAVING count(*) >= 2
"""

ERROR_SUMMARY = """
SELECT regexp_replace(split_part(error, ':', 1), '^[\\s\\p{Z}\\x{85}]+|[\\s\\p{Z}\\x{85}]+$', '', 'g')
         AS error_class,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM inventory_history WHERE error IS NOT NULL GROUP BY 1
"""

# White space in the Unicode sense: ASCII space characters, separators, NEL.
_WS = "[\\s\\p{Z}\\x{85}]"


def _strip(column: str) -> str:
    return "regexp_replace(" + column + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


def _settings_sql() -> str:
    digits = f"translate(trim_to_pages, '{_DIGITS_FROM}', '{_DIGITS_TO}')"
    canon = ("CASE WHEN regexp_matches(" + digits + ", '^" + _WS + "*[+-]?[0-9]+" + _WS + "*$') "
             "THEN regexp_replace(regexp_replace(" + _strip(digits) + ", '^[+]', ''), "
             "'^(-?)0+([0-9])', '\\1\\2') END")
    def blank(column: str) -> str:
        return "(" + column + " IS NULL OR regexp_matches(" + column + ", '^" + _WS + "*$'))"
    return f"""
WITH s AS (SELECT *, {canon} AS n_text FROM job_settings)
SELECT setting_id, table_name, version, mode, n_text,
  CASE
    WHEN {blank('table_name')} THEN 'missing table_name'
    WHEN {blank('source')} THEN 'missing source'
    WHEN mode IS NULL OR mode NOT IN ('profile', 'profile_and_trim') THEN 'invalid mode'
    WHEN n_text IS NULL THEN 'invalid trim_to_pages'
    WHEN starts_with(n_text, '-') OR n_text = '0' THEN 'trim_to_pages below 1'
    WHEN mode = 'profile_and_trim' AND {blank('dest')} THEN 'missing dest'
    WHEN mode = 'profile_and_trim' AND (
         rtrim(dest, '/') = rtrim(source, '/')
         OR starts_with(rtrim(dest, '/'), rtrim(source, '/') || '/')) THEN 'dest inside source'
    WHEN mode = 'profile_and_trim' AND (starts_with(subfolder, '/')
         OR list_contains(string_split(subfolder, '/'), '..')) THEN 'subfolder outside dest'
  END AS reason
FROM s
"""


VALIDATE_SETTINGS = ("SELECT setting_id, reason IS NULL AS valid, reason FROM ("
                     + _settings_sql() + ")")

SETTINGS_MISMATCH_GUARD = f"""
WITH v AS ({_settings_sql()}),
k AS (
  SELECT setting_id, {_strip('table_name')} AS tname, version,
         mode || CASE WHEN mode = 'profile_and_trim' THEN '|' || n_text ELSE '' END AS settings
  FROM v WHERE reason IS NULL
)
SELECT setting_id,
       settings = first_value(settings) OVER (
           PARTITION BY tname, version ORDER BY setting_id) AS accepted
FROM k
"""

CONTENT_DUPLICATES = """
SELECT sha256(content) AS content_sha256, count(*) AS n_rows, count(DISTINCT path) AS n_paths,
       max(length) AS length, min(path) AS first_path
FROM pdf_files GROUP BY 1 HAVING count(DISTINCT path) >= 2
"""

REQUESTS_BEFORE_LANDING = """
WITH landed AS (
    SELECT regexp_replace(path, '^file:', '') AS key, max(modificationTime) AS landed_at
    FROM pdf_files GROUP BY 1)
SELECT collection, count(*) AS requests,
       count(*) FILTER (landed_at > requested_at) AS early,
       count(*) FILTER (landed_at <= requested_at) AS landed,
       count(*) FILTER (landed_at IS NULL) AS missing
FROM path_requests LEFT JOIN landed ON key = regexp_replace(path, '^file:', '')
GROUP BY collection
"""

MISSING_COPIES = """
SELECT path, trimmed_path, max(modificationTime) AS last_time,
       path IN (SELECT path FROM pdf_files) AS source_listed
FROM inventory_history i
WHERE trimmed AND NOT EXISTS (
    SELECT 1 FROM dest_entries d
    WHERE NOT is_dir AND regexp_replace(d.path, '^file:', '') = regexp_replace(i.trimmed_path, '^file:', ''))
GROUP BY path, trimmed_path
"""
