"""The trie of conversations, against nodes counted one by one."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from quire.llm.prefix_trie import build, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def expected(rows):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns, _ in rows:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[:d - 1]].add(path[:d])
        ends[path].append(conv)

    least = lambda path: min((c for c in members[path] if c is not None), default=None)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
    return sorted(repr((least(p), len(p), least(p[:-1]) if p else None, len(m), len(children[p]), leaves[p],
                        saved[p], hashlib.sha256(",".join(map(str, sorted(
                            c for c in ends[p] if c is not None))).encode()).hexdigest()))
                  for p, m in members.items())


def check(spark, rows, **settings):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = prefix_nodes(table, **settings)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                             "saved_bytes", "ends_sha256"]
    assert sorted(repr(tuple(r)) for r in found.collect()) == expected(rows)


@pytest.mark.parametrize("shard_conversations", [1, 4, 1000])
def test_nodes(spark, shard_conversations):
    # made-up turns; many conversations begin alike, some for a long way
    rng = random.Random(shard_conversations)
    turns = [("user", "hi"), ("user", "é"), ("assistant", "hi"), (None, None), ("", ""), ("a", "bc"), ("ab", "c")]
    rows = [(i, [turns[min(6, int(rng.expovariate(1)))] for _ in range(rng.randint(0, 6))], "x")
            for i in range(0, 9000, 50)]
    rows += [(20_000 + i, [turns[0]] * 9 + [turns[i % 3]] * (i % 4), "x") for i in range(40)]
    rows += [(7, None, None), (7, [], None), (7, [turns[0]], None), (7, [turns[0]], None),
             (-3, [turns[1]], None), (None, [turns[1]], None), (None, [("nobody", "else")], None)]
    check(spark, rows, shard_conversations=shard_conversations)


def test_many_equal_conversations(spark):
    check(spark, [(i * 37, [("user", "same"), ("assistant", "yes")], "x") for i in range(3000)])


def test_only_turnless_and_none(spark):
    check(spark, [(3, [], ""), (2, None, "")])
    check(spark, [])


def test_one_very_long_conversation(spark):
    check(spark, [(1, [("user", str(i % 7)) for i in range(300)], ""), (2, [("user", "0")], "")],
          shard_conversations=1)


def test_double_array_holds_all_paths():
    rng = random.Random(3)
    paths = [[rng.choice([0, 5, 900, rng.randint(0, 999)]) for _ in range(rng.randint(0, 5))] for _ in range(2000)]
    trie, slots = build(np.array([c for p in paths for c in p]), np.array([len(p) for p in paths]))
    nodes = {tuple(p[:d]) for p in paths for d in range(len(p) + 1)}
    at = 0
    seen = {(): 0}
    for path in paths:
        node = 0
        for d, symbol in enumerate(path):
            child = trie.base[node] + symbol
            assert trie.check[child] == node and slots[at] == child
            assert seen.setdefault(tuple(path[:d + 1]), child) == child
            node, at = child, at + 1
    assert len(set(seen.values())) == len(nodes)
    assert len(trie.base) < 4 * len(nodes)
