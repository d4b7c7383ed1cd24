"""Counts over all documents in a table of fixed size, and splits for learning."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.recent import forget

PAGE = 1 << 16


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by the hash of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def count_slots(texts: DataFrame, features: Callable[[pa.Array], Iterable[np.ndarray]],
                slots: int) -> np.ndarray:
    """How often ``features`` names each slot (0 to ``slots`` - 1) over the one
    column of ``texts``.  Tasks add up what they see; their sums are added page
    by page in two steps, so no task or the driver holds more than a few."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        total = np.zeros(-(-slots // PAGE) * PAGE, np.int64)
        for batch in batches:
            for named in features(batch[0]):
                total += np.bincount(named, minlength=len(total))
        if total.any():
            pages = total.reshape(-1, PAGE)
            yield pa.RecordBatch.from_pydict({
                "page": pa.array(range(len(pages)), pa.int32()),
                "part": pa.array([TaskContext.get().partitionId()] * len(pages), pa.int32()),
                "counts": pa.array([p.tobytes() for p in pages], pa.binary())})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in group["counts"])
        return pa.table({"page": group["page"][:1], "part": pa.array([0], pa.int32()),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "page int, part int, counts binary"
    sums = texts.mapInArrow(count, schema).groupBy("page", F.pmod("part", F.lit(128))).applyInArrow(add, schema)
    found = {r.page: r.counts for r in sums.groupBy("page").applyInArrow(add, schema).collect()}
    none = bytes(8 * PAGE)
    return np.concatenate([np.frombuffer(found.get(p, none), np.int64) for p in range(-(-slots // PAGE))])[:slots]
