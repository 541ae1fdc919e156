"""The prefix trie against one built node by node in plain Python."""

import hashlib
import random

import pytest

from toolcrib.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below),
                     sum(not any(len(m) > len(n) and m[:len(n)] == n for m in below) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows)


def rows_of(nodes):
    return sorted(tuple(r) for r in nodes.select(COLUMNS).collect())


@pytest.mark.parametrize("longest", [3, 20])
def test_equals_a_plain_trie(spark, longest):
    rng = random.Random(longest)
    turns = [("user", "a"), ("user", "bcd"), ("assistant", "a"), ("", ""), ("user", "\U0001f600é")]
    conversations = {}
    for conv in rng.sample(range(-5, 200_000), 150):
        start = rng.choice(list(conversations.values())) if conversations and rng.random() < 0.7 else []
        conversations[conv] = (start[:rng.randint(0, len(start))] + rng.choices(turns, k=rng.randint(0, 4)))[:longest] or turns[:1]
    rows = [(c, i or None, r or None, t or None, "x") for c, ts in conversations.items() for i, (r, t) in enumerate(ts)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    assert rows_of(prefix_trie.prefix_trie(table)) == plain_trie(conversations)


def test_members_without_turns(spark):
    turns = prefix_trie.turn_ids(spark.createDataFrame([(7, 1, "user", "hi")], "conv_id long, turn int, role string, text string"))
    members = spark.createDataFrame([(3,), (7,), (9,), (9,)], "conv_id long")
    assert rows_of(prefix_trie.trie_of(turns, members)) == plain_trie({3: [], 7: [("user", "hi")], 9: []})
    assert rows_of(prefix_trie.trie_of(turns.limit(0), members)) == plain_trie({3: [], 7: [], 9: []})


def test_repeated_turns_and_empty_table(spark):
    schema = "conv_id long, turn int, role string, text string"
    table = spark.createDataFrame([(1, 1, "user", "hi"), (1, 1, "user", "hi"), (2, 1, "user", "hi")], schema)
    assert rows_of(prefix_trie.prefix_trie(table)) == plain_trie({1: [("user", "hi")] * 2, 2: [("user", "hi")]})
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_ids_of_one_node_are_digested_in_parts(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LIST_BITS", 2)
    conversations = {c: [("user", "hi")] for c in (*range(95, 130), -9)}
    table = spark.createDataFrame([(c, 0, "user", "hi") for c in conversations],
                                  "conv_id long, turn int, role string, text string")
    assert rows_of(prefix_trie.prefix_trie(table)) == plain_trie(conversations)
