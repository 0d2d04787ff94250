"""The conversation trie against one built turn by turn.  All turns are made up for these tests."""

from __future__ import annotations

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from conftest import spark
from tidecast.llm import prefix_trie


def plain_trie(conversations):
    """``conversations``: turns by id.  Nodes by (smallest id, depth), and the node each conversation ends at."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    nodes, ends = {}, {}
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        nodes[min(own), len(path)] = (min(members[path[:-1]]) if path else None, len(own), len(children),
                                      len(leaves), saved)
        for c in own:
            if len(conversations[c]) == len(path):
                ends[c] = (min(own), len(path))
    return nodes, ends


def test_trie_equals_one_built_turn_by_turn(spark):
    draw, conversations = random.Random(1), {}
    for c in range(60):
        copied = conversations[draw.randrange(c)] if c and draw.random() < 0.8 else []
        own = [(draw.choice(["user", "assistant", ""]), draw.choice(["", "Hi.", "Né", "long " * 40]))
               for _ in range(draw.choice([0, 1, 2, 5]))]
        conversations[c] = copied[:draw.randint(0, len(copied))] + own
    conversations[7] = [("user", f"Turn {i % 9}") for i in range(70)]
    conversations[8] = conversations[7][:41]
    rows = [(c, i or None, r or None, t or None, "own", 1) for c, turns in conversations.items()
            for i, (r, t) in enumerate(turns)] + [(None, 1, "user", "Lost.", "own", 1)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(turns, ids)
    got = nodes.collect()
    want_nodes, want_ends = plain_trie(conversations)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want_nodes and len(got) == len(want_nodes)
    assert {r["conv_id"]: (r["node_conv_id"], r["depth"]) for r in ends.collect()} == want_ends


def test_trie_of_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_trie.prefix_trie(turns)
    assert nodes.count() == ends.count() == 0
    ids = spark.createDataFrame([(4,), (3,), (4,)], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(turns, ids)
    assert [tuple(r) for r in nodes.collect()] == [(3, 0, None, 2, 0, 1, 0)]
    assert sorted(map(tuple, ends.collect())) == [(3, 3, 0), (4, 3, 0)]
