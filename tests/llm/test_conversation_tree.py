"""The tree of shared beginnings equals one built by hand from all prefixes."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from circulus.llm.conversation_tree import PackedTrie, conversation_tree

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(int)
    for conv_id in sorted(conversations):
        for d in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:d])].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]] += 1
    rows = set()
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(path))
        rows.add((own[0], len(path), members[path[:-1]][0] if path else None, len(own), children[path],
                  sum(not children[p] for p in below),
                  sum((len(members[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(conversations):
    return [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string, path string"


@pytest.mark.parametrize("block_turns", [1, 15, 10_000])
def test_nodes_equal_all_prefixes(spark, block_turns):
    # Turns are made up for the test; a few texts, so that beginnings are shared; half of all are one conversation.
    draw = random.Random(block_turns)
    conversations = {c: [(draw.choice("ua"), draw.choice(["x y", "z", "p  q\tr", ""])) for _ in range(draw.choice([0, 1, 2, 4, 7]))]
                     for c in range(150)} | {c: [("u", "same words"), ("a", "again")] for c in range(5_000, 5_150)}
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(3)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in conversation_tree(turns, every, block_turns=block_turns).collect()]
    assert len(found) == len(set(found)) and set(found) == all_prefixes(conversations)


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    # Turns are made up for the test.
    turns = spark.createDataFrame(
        [(1, 2, "a", "b", ""), (1, None, None, None, ""), (2, 0, "", "", ""), (2, 5, "a", "b", ""), (2, 5, "a", "b", ""),
         (None, 1, "a", "b", "")], SCHEMA)
    assert {tuple(r) for r in conversation_tree(turns).collect()} == all_prefixes(
        {1: [("", ""), ("a", "b")], 2: [("", ""), ("a", "b"), ("a", "b")]})
    assert conversation_tree(turns.where("false")).collect() == []


def test_a_long_conversation(spark):
    # Turns are made up for the test.
    long = {1: [("u", f"t{i % 7} {i}") for i in range(5_000)]}
    rows = {r.depth: r for r in conversation_tree(spark.createDataFrame(rows_of(long), SCHEMA)).collect()}
    assert len(rows) == 5_001 and rows[5_000].n_children == 0 and {r.n_leaves for r in rows.values()} == {1}


def test_two_arrays_hold_exactly_the_given_paths():
    draw = random.Random(3)
    paths = sorted({tuple(draw.choices(range(1, 40), k=draw.randint(0, 5))) for _ in range(800)})
    trie = PackedTrie([list(p) for p in paths])
    beginnings = {p[:d] for p in paths for d in range(len(p) + 1)}
    assert len(trie.slots) == len(beginnings)
    for path in {p + (i,) for p in beginnings for i in (1, 20, 39)}:
        assert (len(trie.walk(list(path))) == len(path) + 1) == (path in beginnings)
