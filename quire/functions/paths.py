"""Identifiers and path arithmetic as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_text(ts: str = "modificationTime") -> Column:
    """A timestamp column (by name) rendered in UTC as
    ``yyyy-MM-dd HH:mm:ss[.fraction]``.

    The fraction drops trailing zeros and is left out when zero.  Shifting the
    instant onto a zone-less timestamp makes the text independent of the
    session time zone.
    """
    name = "`" + ts.replace("`", "``") + "`"
    return F.expr("cast(timestampadd(MICROSECOND, unix_micros(" + name
                  + "), TIMESTAMP_NTZ'1970-01-01 00:00:00') as string)")


def file_id(mtime: str = "modificationTime", path="path") -> Column:
    """32 lower-case hex digits identifying one version of one file.

    MD5 of the modification time (UTC text), a vertical bar and the path; a
    NULL part is left out together with its separator.  The same in every
    session time zone.
    """
    return F.md5(F.concat_ws("|", utc_text(mtime), _col(path)))


def normalize_path(path="path") -> Column:
    """The path with one leading lower-case ``file:`` removed, else unchanged."""
    return F.regexp_replace(_col(path), r"^file:", "")


def is_pdf(path="path") -> Column:
    """True when the name ends in ``.pdf`` in any letter case; never NULL."""
    return F.coalesce(F.lower(F.right(_col(path), F.lit(4))) == F.lit(".pdf"), F.lit(False))


def file_size(path="path", length="length") -> Column:
    """The byte length for names ending in ``.pdf``, else NULL."""
    return F.when(is_pdf(path), _col(length).cast("bigint"))


def _strip_slashes(text: str) -> str:
    return text.rstrip("/")


def path_after_root(path, root: str) -> Column:
    """The part of ``path`` after ``root`` (starting with '/'), NULL if outside it."""
    root = _strip_slashes(root)
    p = _col(path)
    return F.when(
        p.startswith(F.lit(root + "/")),
        F.substring(p, len(root) + 1, 1 << 30),
    )


def trimmed_path(path, source_root: str, dest_root: str, subfolder: str | None = None) -> Column:
    """Where a file's trimmed copy goes: destination, optional subfolder, then
    the path relative to the source root, so equal base names in different
    folders never share a target.  NULL for a path outside the source root."""
    prefix = _strip_slashes(dest_root)
    if subfolder:
        prefix += "/" + subfolder.strip("/")
    return F.concat(F.lit(prefix), path_after_root(path, source_root))


def flat_trimmed_path(path, dest_root: str, subfolder: str | None = None) -> Column:
    """Copy path in the flat layout: destination plus the base name only."""
    prefix = _strip_slashes(dest_root)
    if subfolder:
        prefix += "/" + subfolder.strip("/")
    return F.concat(F.lit(prefix + "/"), F.substring_index(_col(path), "/", -1))
