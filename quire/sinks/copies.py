"""Writing trimmed copies from executors, atomically and idempotently.

``binaryFile`` cannot write, so copies are written by ``mapInArrow`` tasks
through the local file system (see :mod:`quire.sources.storage`).  Every
write goes to a hidden unique temporary file that is then renamed into
place, so no reader ever sees a partial copy and a retried task simply
renames the same bytes again.

Batch jobs may hold several versions of one path.  To make the newest
version's copy the one that remains, whatever order tasks run in, the batch
writer works in two phases:

1. *stage*: each row writes its copy to ``.quire-<id>.stage`` beside the
   target (one name per file version), with no shuffle of bytes;
2. *commit*: a shuffle of narrow rows picks the newest version per target;
   its stage file is renamed onto the target and the others are removed.  The
   digest of each staged copy is recorded, so a commit that is repeated can tell
   its own work from an old copy, and a lost stage file is an error.
"""

from __future__ import annotations

import errno
import hashlib
import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.operators.joins import skew_safe_lookup
from quire.operators.pdf_udfs import TRIMMED_COLUMNS, trimmed_batches
from quire.session import ship_package
from quire.sources.storage import Mounts

WRITE_STATUS_FIELDS = [
    T.StructField("copy_sha256", T.StringType(), True),
    T.StructField("written", T.BooleanType(), True),
    T.StructField("write_error", T.StringType(), True),
]


def _stage_name(target_local: str, version_id: str) -> str:
    return os.path.join(os.path.dirname(target_local), f".quire-{version_id}.stage")


def _check_name(local: str) -> None:
    """Fail early on a name the file system cannot hold, so a staged copy is
    never left behind that could not be committed."""
    folder = os.path.dirname(local)
    os.makedirs(folder, exist_ok=True)
    try:
        limit = os.pathconf(folder, "PC_NAME_MAX")
    except (OSError, ValueError):
        return
    if len(os.fsencode(os.path.basename(local))) > limit:
        raise OSError(errno.ENAMETOOLONG, os.strerror(errno.ENAMETOOLONG))


def _write_atomic(final_local: str, data: bytes) -> None:
    folder = os.path.dirname(final_local)
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, f".tmp-{uuid.uuid4().hex}.pdf")
    try:
        with open(tmp, "wb") as fh:
            fh.write(data)
            fh.flush()
            os.fsync(fh.fileno())
        os.replace(tmp, final_local)
    except BaseException:
        try:
            os.remove(tmp)
        except OSError:
            pass
        raise


def _writer(mounts: Mounts, immediate: bool):
    def write_batches(batches):
        for batch in batches:
            cols = {name: batch.column(name) for name in batch.schema.names}
            targets = cols["target"].to_pylist()
            ids = cols["id"].to_pylist()
            copies = cols["copy"]
            copy_errors = (cols["copy_error"].to_pylist() if "copy_error" in cols
                           else [None] * len(targets))
            written, errors = [], []
            digests = [hashlib.sha256(c.as_buffer()).hexdigest() if c.is_valid else None for c in copies]
            for i, target in enumerate(targets):
                data = copies[i].as_py() if copies[i].is_valid else None
                if data is None and copy_errors[i] is not None:
                    written.append(False)  # the copy could not be built
                    errors.append(copy_errors[i])
                    continue
                if data is None or target is None:
                    written.append(None if data is None else False)
                    errors.append(None if data is None else "Write failed: no target path")
                    continue
                try:
                    local = mounts.local_path(target)
                    dest = local if immediate else _stage_name(local, ids[i])
                    if os.path.isdir(local):
                        raise IsADirectoryError(f"a folder stands at {target}")
                    _check_name(local)
                    _write_atomic(dest, data)
                    written.append(True)
                    errors.append(None)
                except OSError as exc:
                    written.append(False)
                    errors.append(f"Write failed: {exc.strerror or exc}")
            keep = [n for n in batch.schema.names if n != "copy"]
            arrays = [batch.column(n) for n in keep]
            yield pa.RecordBatch.from_arrays(
                arrays + [pa.array(digests, pa.string()), pa.array(written, pa.bool_()),
                          pa.array(errors, pa.string())],
                names=keep + [f.name for f in WRITE_STATUS_FIELDS])
    return write_batches


def stage_copies(rows: DataFrame, mounts: Mounts | None = None, immediate: bool = False) -> DataFrame:
    """Write column ``copy`` of each row to column ``target``.

    ``rows`` needs ``id``, ``target`` and ``copy``; every other column passes
    through.  The result drops ``copy`` and adds ``written`` (NULL where there
    was nothing to write), ``copy_sha256`` and ``write_error``.  Lazy: the writes happen when
    the result is computed, so callers checkpoint it once.
    """
    ship_package(rows.sparkSession)
    mounts = mounts or Mounts()
    out_schema = T.StructType(
        [f for f in rows.schema.fields if f.name != "copy"] + WRITE_STATUS_FIELDS)
    return rows.mapInArrow(_writer(mounts, immediate), out_schema)


def stage_trimmed(rows: DataFrame, max_pages: int, mounts: Mounts | None = None) -> DataFrame:
    """:func:`stage_copies` for rows with the ``content`` of a PDF, or its local
    path, instead of a ``copy``.  The task that trims a file also writes its copy,
    which goes nowhere else.  Adds ``total_pages``, ``copy_pages``,
    ``parse_error`` and ``copy_error`` too."""
    ship_package(rows.sparkSession)
    write = _writer(mounts or Mounts(), False)
    out_schema = T.StructType(
        [f for f in rows.schema.fields if f.name != "content"]
        + [T.StructField(name, kind) for name, kind in TRIMMED_COLUMNS.items() if name != "copy"]
        + WRITE_STATUS_FIELDS)
    return rows.mapInArrow(lambda batches: write(trimmed_batches(batches, max_pages)), out_schema)


def _sha256(local: str) -> str:
    with open(local, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _committer(mounts: Mounts):
    def commit(batches):
        for batch in batches:
            targets = batch.column("target").to_pylist()
            ids = batch.column("id").to_pylist()
            winners = batch.column("winner_id").to_pylist()
            digests = batch.column("copy_sha256").to_pylist()
            done = []
            for target, vid, win, digest in zip(targets, ids, winners, digests):
                local = mounts.local_path(target)
                stage = _stage_name(local, vid)
                if vid == win:
                    try:
                        os.replace(stage, local)
                    except FileNotFoundError:
                        # fine if an earlier attempt has moved it here already
                        if not os.path.isfile(local) or _sha256(local) not in digest:
                            raise FileNotFoundError(f"the staged copy of {target} is lost") from None
                else:
                    try:
                        os.remove(stage)
                    except FileNotFoundError:
                        pass
                done.append(True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(targets, pa.string()), pa.array(done, pa.bool_())],
                names=["target", "committed"])
    return commit


def commit_copies(staged: DataFrame, mounts: Mounts | None = None,
                  order: tuple = ("modificationTime", "id")) -> int:
    """Second phase of the batch writer: the newest staged version of each
    target, the last by the columns ``order``, becomes the copy; the others are
    removed.

    ``staged`` is the (checkpointed) output of :func:`stage_copies`.  Only
    narrow rows are shuffled: distinct (target, version) pairs, reduced per
    target with partial aggregation, so a target listed millions of times
    collapses map-side before the exchange; the winner is attached to each
    version with a skew-safe lookup.  Returns the number of targets.
    """
    ship_package(staged.sparkSession)
    mounts = mounts or Mounts()
    versions = (staged.where(F.col("written"))
                .select("target", "id", "copy_sha256", *[c for c in order if c != "id"])
                .distinct())
    winners = (versions.groupBy("target")
               .agg(F.max_by("id", F.struct(*order)).alias("winner_id")))
    plan = skew_safe_lookup(versions, winners, "target", "inner").select(
        "target", "id", "winner_id", "copy_sha256")
    out = plan.mapInArrow(_committer(mounts), "target string, committed boolean")
    return out.where(F.col("committed")).select("target").distinct().count()
