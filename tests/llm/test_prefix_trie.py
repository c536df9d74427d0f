"""The prefix tree against one built in plain Python; all turns are made up for the test."""

import hashlib
import random
import re

import pytest

from strata.llm import prefix_trie
from strata.llm.prefix_trie import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node1 string, id string"  # with names the operator uses inside


def plain_tree(turns, ids=()):
    talks = {i: [] for i in ids}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    nodes = {}
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            nodes.setdefault(tuple(talks[conv][:d]), []).append(conv)
    rows = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        inner = {p[:-1] for p in below if p}
        saved = sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(m) for m in members if len(talks[m]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        children = sum(len(p) == len(path) + 1 for p in below)
        rows.append((min(members), len(path), parent, len(members), children, sum(p not in inner for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed, n, longest):
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", "user", None]), rng.choice(["hi  there", "a\tb c", "hi  there"])) for c in range(n) for t in range(rng.randint(0, longest))]


ODD = [(3, None, "user", "b"), (3, 1, "user", None), (3, 1, "user", None), (4, 7, "user", "b"), (5, 0, None, ""), (6, 0, "user", "x " * 9000), (2, 1, "bc", "a"), (7, 1, "b", "ca")]


@pytest.mark.parametrize("turns,ids,span", [(ODD, [1, 3], 1024), (made_up(1, 60, 11), range(62), 1), (made_up(2, 9, 60), (), 2), ([], [], 1024), ([], [4], 1024)], ids=["odd", "many", "long", "none", "no turns"])
def test_tree_matches_a_plain_one(spark, monkeypatch, turns, ids, span):
    monkeypatch.setattr(prefix_trie, "_SPAN", span)
    table = spark.createDataFrame([(*t, "x", "y") for t in [*turns, (None, 1, "user", "no id")]], SCHEMA)
    found = prefix_tree(table, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    want = plain_tree(turns, ids) if turns or ids else []
    assert sorted((tuple(r) for r in found.collect()), key=str) == want
