"""Profile files, and optionally write copies cut to their first N pages.

Input is any DataFrame shaped like a binary-file listing (``path``,
``modificationTime``, ``length``, ``content``): a directory scan, a stream,
a table of bytes, the files behind a table of paths, or a listing without
``content``, whose files are opened in place.  Output is one row
per input row with the nine result columns.

Outcomes, first match wins, fields filled before a failure kept:

1. the name does not end in ``.pdf`` (any case): ``Path is not a PDF file.``;
2. (optional) the file is larger than the size limit: not parsed;
3. the bytes are not a readable PDF: size set, ``Unreadable PDF: ...``;
4. (trimming) the copy could not be written: size and pages set, the write error;
5. success.

Everything except the parse and the write is a native expression, so a
profile is one narrow stage: scan, project, Arrow UDF, project.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.paths import file_id, flat_trimmed_path, is_pdf, trimmed_path
from quire.operators.joins import checked_broadcast
from quire.operators.pdf_udfs import page_count, trim_pages
from quire.operators.spread import spread_paths, spread_small_input
from quire.schemas import (
    COPY_FAILED_PREFIX,
    MODES,
    NOT_PDF_ERROR,
    RESULT_COLUMNS,
    TOO_LARGE_PREFIX,
    UNREADABLE_PREFIX,
)
from quire.session import materialize
from quire.sinks.copies import commit_copies, stage_trimmed
from quire.sources.folder import local_path
from quire.sources.storage import Mounts


def _split_on_size(listing: DataFrame, size_limit: int) -> DataFrame:
    """The listing with the bytes of files over ``size_limit`` never read.

    Two branches of the same scan, split on ``length`` alone so the filter
    reaches the reader: files within the limit keep their bytes, larger
    files come without them (a binary-file source then never opens them).
    """
    length = F.col("length")
    small = listing.where(length.isNull() | (length <= F.lit(int(size_limit))))
    big = listing.where(length > F.lit(int(size_limit))).withColumn(
        "content", F.lit(None).cast("binary"))
    return small.unionByName(big)


def _prepared(listing: DataFrame, size_limit: int | None, keep: tuple = (),
              mounts: Mounts | None = None) -> DataFrame:
    if "content" not in listing.columns:  # the files stay in place and are opened by path
        listing = spread_paths(listing).withColumn("content", local_path("path", mounts))
    else:
        if size_limit is not None:
            listing = _split_on_size(listing, size_limit)
        listing = spread_small_input(listing)
    pdf = is_pdf(F.col("path"))
    if size_limit is None:
        too_big = F.lit(False)
    else:
        too_big = pdf & F.coalesce(F.col("length") > F.lit(int(size_limit)), F.lit(False))
    return listing.select(
        file_id("modificationTime", "path").alias("id"),
        "modificationTime", "path", "length", "content",
        pdf.alias("_is_pdf"), too_big.alias("_too_big"),
        *[F.col(c).alias(f"_keep_{c}") for c in keep])


def _parse_mask() -> Column:
    """Content handed to the parser: only PDFs within the size limit."""
    return F.when(F.col("_is_pdf") & ~F.col("_too_big"), F.col("content"))


def _early_error(size_limit: int | None) -> Column:
    return (F.when(~F.col("_is_pdf"), F.lit(NOT_PDF_ERROR))
            .when(F.col("_too_big"),
                  F.lit(f"{TOO_LARGE_PREFIX}: over the limit of {size_limit} bytes"))
            .when(F.col("content").isNull(), F.lit(f"{UNREADABLE_PREFIX}: no content")))


def profile(listing: DataFrame, size_limit: int | None = None,
            open_empty_password: bool = False, keep: tuple = (),
            mounts: Mounts | None = None) -> DataFrame:
    """Size, page count and error for every file; writes nothing.

    ``size_limit`` (bytes) keeps one huge file from exhausting a worker: a
    larger PDF gets an error row and its bytes never reach Python.
    ``open_empty_password`` also opens encrypted PDFs whose user password is
    empty instead of reporting them unreadable.  ``keep`` names listing
    columns to carry after the nine result columns.  A listing without
    ``content`` stands for files in place: each is opened in its task, where
    ``mounts`` says, and may have any size.
    """
    p = _prepared(listing, size_limit, keep, mounts)
    p = p.withColumn("_parsed", page_count(_parse_mask(), open_empty_password))
    return p.select(
        "id", "modificationTime", "path",
        F.when(F.col("_is_pdf"), F.col("length").cast("bigint")).alias("size_bytes"),
        F.col("_parsed.total_pages").alias("total_pages"),
        F.lit(False).alias("trimmed"),
        F.lit(None).cast("string").alias("trimmed_path"),
        F.lit(None).cast("int").alias("pages_after_trim"),
        F.coalesce(_early_error(size_limit), F.col("_parsed.error")).alias("error"),
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
    )


def check_trim_arguments(source_root: str | None, dest_root: str | None, max_pages,
                         subfolder: str | None = None) -> int:
    """Validate trimming arguments before any job starts; returns N."""
    if not dest_root or not str(dest_root).strip():
        raise ValueError("Destination path unspecified")
    if isinstance(max_pages, bool) or not isinstance(max_pages, int):
        raise ValueError(f"max_pages must be an integer, got {max_pages!r}")
    if max_pages < 1:
        raise ValueError(f"max_pages must be at least 1, got {max_pages}")
    if subfolder:
        if subfolder.startswith("/") or ".." in subfolder.split("/"):
            raise ValueError(f"subfolder must stay inside the destination: {subfolder!r}")
    if source_root:
        s, d = source_root.rstrip("/"), dest_root.rstrip("/")
        if d == s or d.startswith(s + "/"):
            raise ValueError("the destination must not lie inside the source folder")
    return max_pages


def _files_to_trim(listing: DataFrame, source_root: str, dest_root: str, subfolder: str | None, flat: bool,
                   size_limit: int | None, mounts: Mounts | None) -> DataFrame:
    """The result fields known before the parse, the copy's target, and the
    content of the files to parse."""
    if not flat and not source_root:
        raise ValueError("the source root is needed to place copies at their relative paths")
    target = (flat_trimmed_path("path", dest_root, subfolder) if flat
              else trimmed_path("path", source_root, dest_root, subfolder))
    return _prepared(listing, size_limit, mounts=mounts).select(
        "id", "modificationTime", "path",
        F.when(F.col("_is_pdf"), F.col("length").cast("bigint")).alias("size_bytes"),
        _early_error(size_limit).alias("early_error"), target.alias("target"), _parse_mask().alias("content"))


def trimmed_rows(listing: DataFrame, source_root: str, dest_root: str, max_pages: int = 10,
                 subfolder: str | None = None, flat: bool = False,
                 size_limit: int | None = None, mounts: Mounts | None = None) -> DataFrame:
    """Per input row: the result fields known before writing, the copy's
    target and bytes.  One parse yields both the count and the copy."""
    n = check_trim_arguments(source_root, dest_root, max_pages, subfolder)
    p = _files_to_trim(listing, source_root, dest_root, subfolder, flat, size_limit, mounts)
    p = p.withColumn("_t", trim_pages(F.col("content"), n))
    failed = F.col("_t.error").startswith(COPY_FAILED_PREFIX)
    return p.select(
        "id", "modificationTime", "path", "size_bytes", F.col("_t.total_pages").alias("total_pages"),
        F.coalesce("early_error", F.when(~failed, F.col("_t.error"))).alias("parse_error"),
        "target", F.col("_t.copy").alias("copy"), F.col("_t.copy_pages").alias("copy_pages"),
        F.when(failed, F.col("_t.error")).alias("copy_error"),
    )


def trim_status(written: DataFrame) -> DataFrame:
    """The nine result columns from rows after the write.

    ``trimmed``, ``trimmed_path`` and ``pages_after_trim`` are set only when
    the copy was actually written; ``trimmed`` is never NULL.
    """
    ok = F.coalesce(F.col("written"), F.lit(False))
    return written.select(
        "id", "modificationTime", "path", "size_bytes", "total_pages",
        ok.alias("trimmed"),
        F.when(ok, F.col("target")).alias("trimmed_path"),
        F.when(ok, F.col("copy_pages")).alias("pages_after_trim"),
        F.coalesce(F.col("parse_error"), F.col("write_error")).alias("error"),
    )


def _write_copies(listing: DataFrame, source_root: str, dest_root: str, max_pages: int, subfolder: str | None,
                  flat: bool, size_limit: int | None, mounts: Mounts | None) -> DataFrame:
    """Trim the files, write their copies and return the status rows.

    Runs eagerly: stages every copy, checkpoints the narrow status rows to
    the shared checkpoint folder (so a lost executor never repeats a parse
    or a write), then commits the newest version per target.
    """
    n = check_trim_arguments(source_root, dest_root, max_pages, subfolder)
    files = _files_to_trim(listing, source_root, dest_root, subfolder, flat, size_limit, mounts)
    staged = materialize(
        stage_trimmed(files, n, mounts)
        .withColumn("parse_error", F.coalesce("early_error", "parse_error")).drop("early_error"), "copy-status")
    commit_copies(staged, mounts)
    return staged


def profile_and_trim(listing: DataFrame, source_root: str, dest_root: str,
                     max_pages: int = 10, subfolder: str | None = None,
                     flat: bool = False, mounts: Mounts | None = None,
                     size_limit: int | None = None) -> DataFrame:
    """Profile every file and write a copy of each readable PDF cut to its
    first ``max_pages`` pages, under ``dest_root`` at the file's path
    relative to ``source_root`` (or by base name only when ``flat``).

    Existing copies are replaced, missing folders created, and where several
    versions of one path are given, the newest version's copy remains.
    Eager: the copies exist when this returns.
    """
    return trim_status(_write_copies(listing, source_root, dest_root, max_pages, subfolder, flat, size_limit, mounts))


def capture_errors(result: DataFrame) -> DataFrame:
    """Name the first failing step of each result row: ``extension``,
    ``size``, ``parse``, ``write``, ``missing``, or NULL on success."""
    err = F.col("error")
    step = (F.when(err.isNull(), F.lit(None))
            .when(err == F.lit(NOT_PDF_ERROR), F.lit("extension"))
            .when(err.startswith("PDF not found"), F.lit("missing"))
            .when(err.startswith(TOO_LARGE_PREFIX), F.lit("size"))
            .when(err.startswith("Unreadable PDF"), F.lit("parse"))
            .otherwise(F.lit("write")))
    return result.select("path", "modificationTime", "size_bytes", "total_pages",
                         step.alias("failed_step"), "error")


def check_mode(mode) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def process_by_mode(listing: DataFrame, mode: str, source_root: str | None = None,
                    dest_root: str | None = None, max_pages: int = 10,
                    subfolder: str | None = None, mounts: Mounts | None = None,
                    size_limit: int | None = None) -> DataFrame:
    """``profile`` or ``profile_and_trim`` chosen once per job by ``mode``.

    Both give the same nine columns; an unknown mode (case and spacing
    count) raises before any data is read.
    """
    check_mode(mode)
    if mode == "profile":
        return profile(listing, size_limit, mounts=mounts)
    return profile_and_trim(listing, source_root, dest_root, max_pages, subfolder,
                            mounts=mounts, size_limit=size_limit)


def flatten_profile(df: DataFrame, struct_col: str = "profile") -> DataFrame:
    """Expand a profile struct column into the nine flat result columns."""
    return df.select("id", "modificationTime", f"{struct_col}.*").select(*RESULT_COLUMNS)


def write_trimmed_files(listing: DataFrame, source_root: str, dest_root: str,
                        max_pages: int = 10, subfolder: str | None = None,
                        flat: bool = False, mounts: Mounts | None = None,
                        size_limit: int | None = None) -> DataFrame:
    """Write the copy of every readable PDF and report one status row per
    such file: ``path``, ``modificationTime``, ``target``, ``written``,
    ``error``.  Eager, like :func:`profile_and_trim`."""
    staged = _write_copies(listing, source_root, dest_root, max_pages, subfolder, flat, size_limit, mounts)
    return (staged.where(F.col("written").isNotNull())
            .select("path", "modificationTime", "target", "written",
                    F.col("write_error").alias("error")))


def check_copies(result: DataFrame, files_under_dest: DataFrame,
                 mounts: Mounts | None = None) -> DataFrame:
    """Read written copies back: per distinct ``trimmed_path`` of trimmed rows,
    the pages expected (newest version's row), the pages found in the file
    at that path (NULL if absent or unreadable) and whether they agree.

    ``files_under_dest`` is a listing of the destination, as
    :func:`quire.sources.folder.list_files` gives it.  Copies are opened in
    place, where ``mounts`` says, and no bytes move: when the claimed paths are
    few enough to broadcast, only those files are parsed; otherwise every file
    under the destination is, and the narrow counts are joined.
    """
    expected = (result.where(F.col("trimmed"))
                .groupBy("trimmed_path")
                .agg(F.max_by("pages_after_trim", F.struct("modificationTime", "id"))
                     .alias("expected_pages")))
    claimed = expected.select(F.col("trimmed_path").alias("path"))
    small = checked_broadcast(claimed)
    files = files_under_dest
    if small is not claimed:
        files = files.join(small, "path", "left_semi")
    found = (spread_paths(files)
             .select(F.col("path").alias("trimmed_path"), page_count(local_path("path", mounts)).alias("_p"))
             .select("trimmed_path", F.col("_p.total_pages").alias("copy_pages")))
    out = expected.join(found, "trimmed_path", "left")
    return out.select("trimmed_path", F.col("expected_pages").cast("int"),
                      F.col("copy_pages").cast("int"),
                      F.coalesce(F.col("copy_pages") == F.col("expected_pages"), F.lit(False))
                      .alias("ok"))
