"""Linked vectors and components against brute force."""

import numpy as np
import pytest

from quire.llm.components import components
from quire.llm.vector_dedup import _cells, _pivots, link_vectors


def brute_force(rows, threshold):
    def usable(v):
        return v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)
    links = {i: set() for i in range(len(rows))}
    for i, (_, v, label) in enumerate(rows):
        for j, (_, w, other) in enumerate(rows[:i]):
            if label is not None and label == other and usable(v) and usable(w) and len(v) == len(w):
                a, b = np.array(v, float), np.array(w, float)
                a, b = a / abs(a).max(), b / abs(b).max()
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                    links[i].add(j)
                    links[j].add(i)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[rows[i][0]] = (len(links[i]), min(rows[k][0] for k in seen))
    return out


@pytest.mark.parametrize("pivots, block", [(20, 10), (5000, 4000)])
def test_links_and_components(spark, pivots, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    rows = []
    for i in range(260):  # chains, clusters, copies and loners
        v = centres[i % 12] + rng.normal(size=6) * rng.choice([0.0, 0.2, 0.5])
        rows.append((i, [float(x) for x in v * rng.choice([1, 1e-3, 1e200])], [0, 0, 0, 1, None][i % 5]))
    odd = [None, [], [0.0] * 6, [1.0, None], [1.0, float("nan")], [float("inf")] * 6, [1.0], [2.0], [1.0, 2.0]]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = link_vectors(table, vectors_per_pivot=pivots, block_vectors=block).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == brute_force(rows, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found) and len(found) == len(rows)


def test_empty_and_repeated(spark):
    schema = "vec_id long, embedding array<float>, label int, kept int"
    assert link_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = link_vectors(spark.createDataFrame([(1, [1.0], 0, 0)] * 2 + [(None, [3.0], 0, 0)], schema)).collect()
    assert [(r.n_links, r.component_id) for r in rows] == [(2, 1)] * 3


def test_labels_that_look_like_numbers(spark):
    rows = [(1, [1.0, 1.0], "x"), (2, [1.0], "x 1.0"), (3, [1.0], "x 1.0")]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert {r.vec_id: r.n_links for r in found.collect()} == {1: 0, 2: 1, 3: 1}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201)]
    links += [(500 - k, 500 - (k * 7) % 50) for k in range(1, 50)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    want = {}
    for a, b in links:
        if a is not None and a != b:
            x, y = want.get(a, a), want.get(b, b)
            want.update({a: x, b: y})
            want = {n: min(x, y) if c in (x, y) else c for n, c in want.items()}
    assert found == want
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_pivots_of_each_label_and_small_batches(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=24)], "large" if i % 4 else f"small {i % 40}") for i in range(2000)]
    rows += [(2000 + i, [x * 2 + 0.01 for x in rows[i][1]], rows[i][2]) for i in range(0, 400, 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").coalesce(1)
    classes = table.selectExpr("struct(label, size(embedding) AS size) AS space", "vec_id AS class", "1L AS n",
                               "embedding AS v")
    assert {label for label, _ in _pivots(classes, 100)} == {"large"}
    largest = classes.count()
    # vectors this far apart are near to every cell, and still leave in batches no larger than they came
    placed = _cells(classes, 0.4, 100)
    sizes = placed.groupBy("cell", "home").count().collect()
    assert sum(r["count"] for r in sizes if r.home) == largest
    small = placed.where("space.label != 'large'")
    assert small.count() == small.where("home").count()
    found = link_vectors(table, vectors_per_pivot=100, block_vectors=50).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == brute_force(rows, 0.93)
