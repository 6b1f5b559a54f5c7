"""The trie equals one that lists every prefix of every conversation, however early containers burst."""

import hashlib
import random
from collections import defaultdict

from tanklevel.llm import conversation_trie
from tanklevel.llm.conversation_trie import prefix_trie


def plain(told):
    """Nodes from a dict of all prefixes; ``told`` maps conversations to lists of (role, text)."""
    members = defaultdict(list)
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = set()

    def visit(node):
        below = [visit(child) for child in children[node]]
        leaves = sum(n for n, _ in below) or 1
        saved = sum(s for _, s in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(told[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    visit(())
    return rows


def test_nodes_match_a_list_of_all_prefixes(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", 3)
    dice = random.Random(3)
    # Turns are made up for the test.
    say = [("user", "hi"), ("user", "hé"), ("", "userhi"), ("assistant", "")]
    told = {c: [dice.choice(say) for _ in range(dice.choice([0, 1, 2, 3, 5]))] for c in range(0, 120, 2)}
    told |= {c: [("user", "same")] * 12 for c in range(200, 215)}
    told |= {c: [("user", "same")] * 12 + [("user", f"end {c}")] for c in range(215, 219)}
    told[300] = [("user", f"turn {i}") for i in range(300)]
    rows = [(c, None if t == 0 else t, r or None, x or None, "x") for c, turns in told.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*told, 4]], "conv_id long")
    for size in (3, 1000):
        found = [tuple(row) for row in prefix_trie(turns, ids, container_size=size).collect()]
        assert len(found) == len(set(found)) and set(found) == plain(told)


def test_no_turns_give_a_root_or_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none).count() == 0
    silent = spark.createDataFrame([(7,), (5,), (None,)], "conv_id long")
    assert [tuple(r)[:7] for r in prefix_trie(none, silent).collect()] == [(5, 0, None, 2, 0, 1, 0)]


def test_turns_with_one_number_and_repeated_rows_all_count(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "b"), (None, 0, "user", "a")]
    nodes = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(n["depth"], n["n_convs"], n["conv_id"]) for n in nodes} == {(d, 2, 1) for d in range(4)}
