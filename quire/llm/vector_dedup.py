"""Near-duplicate vectors: an exact range join by distance to pivots.

Unit vectors with a cosine of ``s`` or more lie within the angle r = acos(s) of
each other.  In each label with many vectors a few of them serve as pivots, and
every vector belongs to the cell of its nearest pivot.  By the triangle
inequality, a vector that has a neighbour in another cell is no more than 2 r
further from that cell's pivot than from its own; it is copied to the cells
where that holds.  So each cell holds all neighbours of its own members and is
joined by itself.  Cells are no smaller than a task can join at once, as more
of them would only mean more copies.

Equal vectors are joined as one that stands for all of them.  A cell too large
for one task is cut into blocks, and each pair of blocks is a task.  A task
returns a count and one link per vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import components
from quire.operators.joins import skew_safe_lookup
from quire.session import materialize, ship_package

#: Distinct vectors of a label for each of its pivots.
VECTORS_PER_PIVOT = 16_000
#: Pivots of all labels together, about; these go to every task.
MAX_PIVOTS = 256
#: Vectors that one task compares with as many others.
BLOCK_VECTORS = 16_000
# Rounding may not cost a pair: angles are compared with this much to spare.
_SLACK = 1e-6


def _unit(column) -> np.ndarray:
    rows = np.stack(column.to_numpy(zero_copy_only=False))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _tops(root: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Where the ways up from ``nodes`` end."""
    while (root[nodes] != nodes).any():
        nodes = root[nodes]
    return nodes


def _pivots(classes: DataFrame, vectors_per_pivot: int) -> dict[tuple, np.ndarray]:
    """Some vectors of each label and length that has more than ``vectors_per_pivot``."""
    sizes = classes.groupBy("space").agg(F.count(F.lit(1)).alias("size"))
    each = max(vectors_per_pivot, classes.count() // MAX_PIVOTS)
    chosen = (classes.join(F.broadcast(sizes.where(F.col("size") > each)), "space")
              .where(F.pmod(F.xxhash64("class"), "size") <= F.floor(F.col("size") / each))
              .select("space", "v").collect())
    found: dict[tuple, list] = {}
    for row in chosen:
        found.setdefault((row.space.label, row.space.size), []).append(row.v)
    return {space: np.array(v) / np.linalg.norm(v, axis=1, keepdims=True) for space, v in found.items()}


def _cells(classes: DataFrame, radius: float, vectors_per_pivot: int) -> DataFrame:
    """Every class in its own cell (``home``) and in those it may have neighbours in."""
    pivots = _pivots(classes, vectors_per_pivot)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def placed(part: pa.RecordBatch, cell: int, home: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(np.full(len(home), cell)), pa.array(home)],
                names=["space", "class", "n", "v", "cell", "home"])

        for batch in batches:
            rows: dict[tuple | None, list[int]] = {}
            for k, space in enumerate(zip(*(f.to_pylist() for f in batch["space"].flatten()))):
                rows.setdefault(space if space in pivots else None, []).append(k)
            for space, some in rows.items():
                part = batch.take(pa.array(some))
                if space is None:  # labels without pivots are one cell each
                    yield placed(part, 0, np.ones(len(some), bool))
                    continue
                angles = np.arccos(np.clip(_unit(part["v"]) @ pivots[space].T, -1, 1))
                own, reach = angles.argmin(axis=1), angles.min(axis=1) + 2 * radius + _SLACK
                for cell in range(angles.shape[1]):  # one by one: all copies at once may not fit in memory
                    near = np.flatnonzero(angles[:, cell] <= reach)
                    if len(near):
                        yield placed(part.take(pa.array(near)), cell, own[near] == cell)

    return classes.select("space", "class", "n", "v").mapInArrow(
        place, "space struct<label:string,size:int>, class long, n long, v array<double>,"
               " cell long, home boolean")


def _links(placed: DataFrame, threshold: float, block_vectors: int) -> DataFrame:
    """Per task and class: how many vectors of other classes it links with, and
    one class that it is connected to."""
    sizes = placed.groupBy("space", "cell").agg(
        F.ceil(F.count_if("home") / block_vectors).alias("own_blocks"),
        F.ceil(F.count(F.lit(1)) / block_vectors).alias("all_blocks")).where("own_blocks > 0")
    rows = placed.join(sizes, ["space", "cell"])
    own = rows.where("home").select(
        "space", "cell", "class", "n", "v", F.lit(True).alias("own"),
        F.pmod(F.xxhash64("class"), "own_blocks").alias("i"),
        F.explode(F.expr("sequence(0L, all_blocks - 1)")).alias("j"))
    other = rows.select(
        "space", "cell", "class", "n", "v", F.lit(False).alias("own"),
        F.explode(F.expr("sequence(0L, own_blocks - 1)")).alias("i"),
        F.pmod(F.xxhash64("class"), "all_blocks").alias("j"))

    def join(group: pa.Table) -> pa.Table:
        mine = group["own"].to_numpy()
        ids, n = group["class"].to_numpy(), group["n"].to_numpy()
        a, b = np.flatnonzero(mine), np.flatnonzero(~mine)
        links = np.zeros(len(ids), np.int64)
        root = np.arange(len(ids))  # of the part of the graph that this task has seen
        if len(a) and len(b):
            unit = _unit(group["v"])
            others = unit[b].T
            for at in range(0, len(a), 500):
                some = a[at:at + 500]
                close = (unit[some] @ others >= threshold) & (ids[some][:, None] != ids[b])
                links[some] = close @ n[b]
                for k in np.flatnonzero(close.any(axis=1)):
                    met = np.append(b[close[k]], some[k])
                    tops = _tops(root, met)
                    root[tops] = root[met] = tops.min()
            root = _tops(root, root)
        keep = (links > 0) | (root != np.arange(len(ids)))
        return pa.table({"class": ids[keep], "links": links[keep], "to": ids[root[keep]]})

    return own.unionByName(other).groupBy("space", "cell", "i", "j").applyInArrow(
        join, "class long, links long, to long")


def link_vectors(vectors: DataFrame, *, threshold: float = 0.93, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label",
                 vectors_per_pivot: int = VECTORS_PER_PIVOT,
                 block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Per vector its id, ``n_links`` (other vectors of its label with a cosine
    of at least ``threshold``), ``component_id`` (the smallest id that links
    lead to) and ``kept`` (whether that is the vector itself).

    Cosines are taken in double precision.  A vector that is null, zero or
    empty, or holds a null or non-finite number, and one without a label link
    with nothing; nor do vectors of different lengths.  Rows that repeat an id
    count as vectors of their own.  A vector with a null id counts as a link
    of others and gets their smallest id.  An empty table gives no rows.  Other
    columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("v"))
    largest = F.array_max(F.transform("v", lambda x: F.abs(x)))  # NaN is larger than any number
    usable = (F.col("label").isNotNull() & ~F.exists("v", lambda x: x.isNull())
              & (largest > 0) & (largest < math.inf))
    # scaled by the largest number, so that squares neither vanish nor overflow
    rows = rows.withColumn("v", F.when(usable, F.transform("v", lambda x: x / largest)))
    space = F.struct("label", F.size("v").alias("size"))
    # the label's length parts it from the numbers
    rows = rows.withColumn("key", F.when(F.col("v").isNotNull(), F.sha2(F.concat_ws(
        " ", F.length("label"), "label", F.col("v").cast("array<string>")), 256)))
    classes = materialize(
        rows.where("v IS NOT NULL").groupBy("key")
        .agg(F.first(space).alias("space"), F.first("v").alias("v"), F.min("id").alias("least"),
             F.count(F.lit(1)).alias("n"))
        .withColumn("class", F.monotonically_increasing_id()), "vector-classes")
    placed = materialize(_cells(classes, math.acos(threshold), vectors_per_pivot), "vector-cells")
    found = materialize(_links(placed, threshold, block_vectors), "vector-links")
    counts = found.groupBy("class").agg(F.sum("links").alias("links"))
    roots = components(found.select("class", "to")).withColumnRenamed("node", "class")
    facts = (classes.select("key", "class", "least", "n").join(counts, "class", "left")
             .join(roots, "class", "left").withColumn("component", F.coalesce("component", "class")))
    least = facts.groupBy("component").agg(F.min("least").alias("component_id"))
    facts = materialize(facts.join(least, "component").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"),
        "vector-facts")
    return (skew_safe_lookup(rows.select("id", "key"), facts, "key")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
