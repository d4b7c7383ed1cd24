"""Arrow-batched UDFs that parse PDF bytes inside Spark tasks.

Only the parse runs in Python; extension checks, sizes, identifiers and
error precedence stay native.  Rows whose bytes must not be parsed arrive as
NULL content (the caller masks them) and cost nothing here.

Both UDFs return one struct so a single call yields every field, and both
are marked nondeterministic so Catalyst never duplicates the call when a
field is used twice.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.schemas import COPY_FAILED_PREFIX, NOT_FOUND_PREFIX, UNREADABLE_PREFIX
from quire.session import ship_package

PAGE_COUNT_TYPE = T.StructType([
    T.StructField("total_pages", T.IntegerType()),
    T.StructField("error", T.StringType()),
])
TRIM_TYPE = T.StructType([
    T.StructField("total_pages", T.IntegerType()),
    T.StructField("copy", T.BinaryType()),
    T.StructField("copy_pages", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

#: What :func:`trimmed_batches` adds.
TRIMMED_COLUMNS = {"total_pages": T.IntegerType(), "copy": T.BinaryType(), "copy_pages": T.IntegerType(),
                   "parse_error": T.StringType(), "copy_error": T.StringType()}
TRIMMED_AT_ONCE = 16

_COUNT_PA = pa.struct([("total_pages", pa.int32()), ("error", pa.string())])
_TRIM_PA = pa.struct([("total_pages", pa.int32()), ("copy", pa.binary()),
                      ("copy_pages", pa.int32()), ("error", pa.string())])


def _unreadable(exc: BaseException) -> str:
    detail = str(exc) or type(exc).__name__
    return f"{UNREADABLE_PREFIX}: {detail}"


def _content(value: bytes | str):
    """Bytes as they are; a path as the file that stands there, mapped into memory."""
    from quire.operators import _pdf
    if isinstance(value, bytes):
        return value
    with open(value, "rb") as file:
        return _pdf.MappedFile(file.fileno(), 0, access=mmap.ACCESS_READ) if os.fstat(file.fileno()).st_size else b""


def _python_value(value: pa.Scalar):
    """One value at a time: a list of them would hold all files of a batch once more."""
    return value.as_py()


def _count_one(value, allow_encrypted):
    from quire.operators import _pdf
    try:
        return _pdf.count_pages(_content(value), allow_encrypted), None
    except FileNotFoundError:
        return None, f"{NOT_FOUND_PREFIX}{value}"
    except RecursionError:
        return None, _unreadable(ValueError("structure nested too deeply"))
    except Exception as exc:  # any malformed input becomes an error row
        return None, _unreadable(exc)


def _count_array(content: pa.Array, allow_encrypted: bool) -> pa.Array:
    pages, errors, mask = [], [], []
    for value in map(_python_value, content):
        if value is None:
            pages.append(None)
            errors.append(None)
            mask.append(True)
            continue
        n, err = _count_one(value, allow_encrypted)
        pages.append(n)
        errors.append(err)
        mask.append(False)
    return pa.StructArray.from_arrays(
        [pa.array(pages, pa.int32()), pa.array(errors, pa.string())],
        fields=list(_COUNT_PA), mask=pa.array(mask, pa.bool_()))


def _trim_array(content: pa.Array, max_pages: pa.Array, allow_encrypted: bool) -> pa.Array:
    from quire.operators import _pdf
    totals, copies, kept, errors, mask = [], [], [], [], []
    for value, n in zip(map(_python_value, content), max_pages.to_pylist()):
        if value is None or n is None:
            for lst in (totals, copies, kept, errors):
                lst.append(None)
            mask.append(True)
            continue
        mask.append(False)
        try:
            total, copy, k = _pdf.trim(_content(value), int(n), allow_encrypted)
            totals.append(total)
            copies.append(copy)
            kept.append(k)
            errors.append(None)
        except Exception as exc:  # any malformed input becomes an error row
            # a readable page tree whose kept pages reach a damaged object:
            # the count stands, the copy fails
            pages, err = _count_one(value, allow_encrypted)
            totals.append(pages)
            copies.append(None)
            kept.append(None)
            if pages is not None:
                errors.append(f"{COPY_FAILED_PREFIX}: {exc or type(exc).__name__}")
            else:
                errors.append(err)
    return pa.StructArray.from_arrays(
        [pa.array(totals, pa.int32()), pa.array(copies, pa.binary()),
         pa.array(kept, pa.int32()), pa.array(errors, pa.string())],
        fields=list(_TRIM_PA), mask=pa.array(mask, pa.bool_()))


def _count_plain(content: pa.Array) -> pa.Array:
    return _count_array(content, False)


def _count_decrypting(content: pa.Array) -> pa.Array:
    return _count_array(content, True)


def _trim_plain(content: pa.Array, max_pages: pa.Array) -> pa.Array:
    return _trim_array(content, max_pages, False)


_UDFS: dict = {}


def trimmed_batches(batches: Iterable[pa.RecordBatch], max_pages: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with what trimming their ``content`` gave in its
    place: ``total_pages``, ``copy``, ``copy_pages``, ``parse_error`` and
    ``copy_error``.  A few rows at a time, so that few copies are held at once."""
    for batch in batches:
        for start in range(0, len(batch), TRIMMED_AT_ONCE):
            part = batch.slice(start, TRIMMED_AT_ONCE)
            found = _trim_plain(part["content"], pa.repeat(max_pages, len(part)))
            total, copy, pages, error = found.flatten()
            failed = pc.fill_null(pc.starts_with(error, COPY_FAILED_PREFIX), False)
            none = pa.scalar(None, pa.string())
            kept = part.drop_columns(["content"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, total, copy, pages, pc.if_else(failed, none, error), pc.if_else(failed, error, none)],
                names=[*kept.schema.names, *TRIMMED_COLUMNS])


def trim_files(rows: DataFrame, max_pages: int) -> DataFrame:
    """``rows`` with TRIMMED_COLUMNS in place of ``content``."""
    ship_package(rows.sparkSession)
    schema = T.StructType([f for f in rows.schema if f.name != "content"]
                          + [T.StructField(name, kind) for name, kind in TRIMMED_COLUMNS.items()])
    return rows.mapInArrow(lambda batches: trimmed_batches(batches, max_pages), schema)


def _udf(fn, return_type):
    # Built lazily on the driver: workers only import the plain functions.
    if fn.__name__ not in _UDFS:
        _UDFS[fn.__name__] = F.arrow_udf(fn, return_type).asNondeterministic()
    return _UDFS[fn.__name__]


def page_count(content: Column, open_empty_password: bool = False) -> Column:
    """struct<total_pages, error> for each PDF, given as bytes or as the local path
    of a file; NULL gives NULL."""
    ship_package()
    fn = _count_decrypting if open_empty_password else _count_plain
    return _udf(fn, PAGE_COUNT_TYPE)(content)


def trim_pages(content: Column, max_pages) -> Column:
    """struct<total_pages, copy, copy_pages, error>: one parse yields the count
    and a new PDF of the first ``max_pages`` pages."""
    ship_package()
    n = max_pages if isinstance(max_pages, Column) else F.lit(int(max_pages))
    return _udf(_trim_plain, TRIM_TYPE)(content, n)
