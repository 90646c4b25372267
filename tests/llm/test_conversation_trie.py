"""The prefix trie against one built with dictionaries."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from basketry.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def nodes_by_brute_force(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    below = lambda p: [q for q in members if q[: len(p)] == p]
    childless = lambda p: not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)
    return sorted(
        (
            min(ids), len(p), min(members[p[:-1]]) if p else -1, len(ids),
            sum(len(q) == len(p) + 1 for q in below(p)), sum(map(childless, below(p))),
            sum((len(members[q]) - 1) * len(q[-1][1]) for q in below(p) if q),
            sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(p)).encode()).hexdigest(),
        )
        for p, ids in members.items()
    )


def nodes_found(turns, ids=None):
    nodes, ends = conversation_trie.build_trie(turns, ids)
    whole = nodes.join(conversation_trie.ends_digest(ends), "path", "left")
    empty = sha256(b"").hexdigest()
    return sorted(
        (r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256 or empty)
        for r in whole.collect()
    )


@pytest.mark.parametrize("shard_turns", [50_000, 40])
def test_nodes_equal_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(2)
    # Made up for the test: few distinct turns, many copies of one conversation, one very long one.
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "yes", "no 𝒳"]))
    made = {i: [say() for _ in range(rng.randrange(5))] for i in range(60)}
    made |= {i: made[7] for i in range(60, 130)} | {500: made[7] + [say() for _ in range(60)]}
    rows = [(i, n, role or None, text or None) for i, turns in made.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no conversation")], TURNS)
    turns = turns.withColumn("path", F.lit("clash")).withColumn("chars", F.lit("clash"))
    got = nodes_found(turns, spark.createDataFrame([(i,) for i in made], "conv_id long"))
    assert got == nodes_by_brute_force(made)


def test_odd_turn_numbers(spark):
    """NULL comes first; repeated rows are turns of their own."""
    rows = [(1, 5, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b")]
    want = {1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "b"), ("user", "b")]}
    assert nodes_found(spark.createDataFrame(rows, TURNS)) == nodes_by_brute_force(want)


def test_no_conversations(spark):
    assert nodes_found(spark.createDataFrame([], TURNS)) == []
