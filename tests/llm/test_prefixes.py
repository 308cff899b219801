"""Prefix tries against a plain dictionary of all prefixes, on made-up chats."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickline.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, depth string"
CHATS = "conv_id long, messages array<struct<role:string,text:string>>, n_convs string"


def trie(chats):
    """Expected rows of ``prefix_trie`` for pairs (conv_id, messages)."""
    chats = [(c, [(role or "", text or "") for role, text in said or []]) for c, said in chats if c is not None]
    members = defaultdict(list)
    for c, said in chats:
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append((c, len(said)))
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, cs in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(cs) - 1) * len(p[-1][1].encode()) if p else 0
    ends = {p: ",".join(map(str, sorted(c for c, length in cs if length == len(p)))) for p, cs in members.items()}
    return Counter(
        (min(cs)[0], len(p), min(members[p[:-1]])[0] if p else None, len(cs), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, cs in members.items()
    )


def made_up_chats(n, seed):
    draw = random.Random(seed)
    say = lambda: (draw.choice(["user", "assistant"]), draw.choice(["Hi", "é", "", "yes please", "no"]))
    common = [("user", "Hello there"), ("assistant", "How can I help?")]
    chats = [(k, (common if draw.random() < 0.5 else []) + [say() for _ in range(draw.choice([0, 0, 1, 2, 3, 5]))]) for k in range(n)]
    return chats + [(n + k, common) for k in range(n)]


@pytest.mark.parametrize("at_once", [1, 7, 10_000])
def test_trie_equals_dictionary(spark, at_once):
    chats = made_up_chats(150, at_once) + [(7, [("user", "Hi")]), (-5, None), (None, [("user", "Hi")]), (9999, [(None, None)]), (10_000, [("user", "long" * 50)] * 400)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(at_once))
    try:
        got = prefixes.prefix_trie(spark.createDataFrame([(*c, "clash") for c in chats], CHATS).repartition(3))
        assert got.columns == prefixes.COLUMNS
        assert Counter(map(tuple, got.collect())) == trie(chats)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_empty_and_wordless_conversations(spark):
    make = lambda rows: Counter(map(tuple, prefixes.prefix_trie(spark.createDataFrame(rows, CHATS)).collect()))
    assert make([]) == Counter()
    assert make([(4, [], None), (2, None, None)]) == Counter([(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())])


def test_messages_are_in_order_of_turn(spark):
    rows = [(1, 2, "user", "c", None), (1, None, None, "a", None), (1, 1, "user", None, None), (1, 2, "assistant", "b", None), (1, 2, "user", "c", None), (2, 0, "user", "x", None)]
    got = {r.conv_id: [tuple(m) for m in r.messages] for r in prefixes.messages(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {1: [("", "a"), ("user", ""), ("assistant", "b"), ("user", "c"), ("user", "c")], 2: [("user", "x")]}


def test_range_minima():
    values = np.random.default_rng(2).integers(0, 6, 37)
    table = prefixes.Minima(values)
    for a in range(37):
        for b in range(a, 37):
            assert table.between(np.array([a]), np.array([b]))[0] == values[a : b + 1].min()
        for floor in range(7):
            up = next((k for k, v in enumerate(values[a:]) if v < floor), 37 - a)
            down = next((k for k, v in enumerate(values[a::-1]) if v < floor), a + 1)
            assert table.reach(np.array([a]), np.array([floor]), 1)[0] == up
            assert table.reach(np.array([a]), np.array([floor]), -1)[0] == down
