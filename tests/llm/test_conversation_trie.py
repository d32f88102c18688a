"""The prefix trie against a dictionary of all openings, on chat turns made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from martkit.llm import conversation_trie as trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>, node string, words long"


def made_up_conversations():
    rng = random.Random(2)
    said = [("user", f"question {i} " + "word " * i) for i in range(5)] + [("assistant", "an answer"), (None, None), ("", ""), ("user:", "1"), ("user", ":1")]
    rows = [(i, [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 5]))]) for i in range(300)]
    rows += [(1000 + i, [("user", str(i)), ("assistant", "same")]) for i in range(70)]  # many children
    rows += [(2000 + i, [("user", "long")] * (i * 40)) for i in range(4)]
    return [(i, t, "x", 1) for i, t in rows] + [(3000, None, None, None)]


def openings(rows):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, said, *_ in rows:
        key = tuple((r or "", t or "") for r, t in said or [])
        for d in range(len(key) + 1):
            members[key[:d]].append(conv_id)
            if d:
                children[key[: d - 1]].add(key[:d])
    leaves, saved = {}, {}
    for key in sorted(members, key=len, reverse=True):
        own = (len(members[key]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", key[-1][1])) if key else 0
        leaves[key] = sum(leaves[c] for c in children[key]) or 1
        saved[key] = own + sum(saved[c] for c in children[key])
    return sorted(
        (min(m), len(k), min(members[k[:-1]]) if k else -1, len(m), len(children[k]), leaves[k], saved[k]) for k, m in members.items()
    )


@pytest.mark.parametrize("run", [trie.RUN, 30])
def test_nodes_match_all_openings(spark, monkeypatch, run):
    monkeypatch.setattr(trie, "RUN", run)  # the small one cuts a task's conversations into many trees
    rows = made_up_conversations()
    nodes = trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5)).collect()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[4:]) for r in nodes) == openings(rows)
    assert len({r.node for r in nodes}) == len(nodes)


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([(None, [("user", "x")], "x", 1)], TURNS)).count() == 0


def test_ends_are_nodes_and_ids_are_hashed_in_order(spark, monkeypatch):
    monkeypatch.setattr(trie, "PIECE", 7)
    table = spark.createDataFrame([(i, [("user", "hi")] * (i % 2), "x", 1) for i in range(95)], TURNS).repartition(4)
    ends = trie.conversation_ends(table)
    depth = {r.node: r.depth for r in trie.prefix_trie(table).collect()}
    found = {depth[r.node]: r.digest for r in trie.joined_ids_digest(ends, "node", "conv_id").collect()}
    assert found == {d: hashlib.sha256(",".join(str(i) for i in range(d, 95, 2)).encode()).hexdigest() for d in (0, 1)}


def test_tree_grows_through_all_layouts():
    root = trie.Inner(b"")
    keys = [bytes([a, b]) for a in range(0, 256, 3) for b in (7, 200, 9)]
    layouts = set()
    for key in random.Random(1).sample(keys, len(keys)):
        trie.insert(root, key, key)
        layouts.add(root.layout)
    assert layouts == {16, 48, 256}
    for key in keys:
        node, at = root, 0
        while at < len(key):
            node = node.find(key[at])
            assert key.startswith(node.path, at)
            at += len(node.path)
        assert node.end == key
