"""The conversation trie against a plain dictionary of prefixes. All conversations are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from lanecast.llm import turn_trie

TURNS = "conv_id long, turn long, role string, text string, digest string"


def expected(rows):
    """One tuple per node, from all prefixes of all rebuilt conversations."""
    own = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            own[c].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    own = {c: [(r.decode(), t.decode()) for _, _, r, t in sorted(turns)] for c, turns in own.items()}
    built = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        built[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(built[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        figures = (len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
        out.append((min(members[node]), len(node), parent, *figures))
    return sorted(out, key=str)


def trie(df):
    return sorted(map(tuple, turn_trie.prefix_trie(turn_trie.with_shared_openings(turn_trie.turn_chains(df))).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    """Common openings, copies, conversations that end inside others, repeated and missing turn numbers, nulls."""
    rng = random.Random(4)
    out = []
    for c in [*range(0, 90), *range(100, 130), *range(205, 240)]:
        for turn in range(rng.choice([1, 2, 3, 5, 8])):
            out.append((c, turn, rng.choice(["user", "user", None]), rng.choice(["hi", "é🙂", "", None]), "x"))
    out += [(7, None, "user", "first", ""), (7, 0, "user", "b", ""), (7, 0, "user", "a", ""), (7, 0, "user", "a", ""), (None, 1, "user", "no id", "")]
    out += [(50, i, "user", "again", "") for i in range(300)]
    return out


@pytest.mark.parametrize("block, ids", [(500_000, 65_536), (150, 3), (1, 1)])
def test_nodes(spark, monkeypatch, rows, block, ids):
    monkeypatch.setattr(turn_trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(turn_trie, "IDS", ids)
    some = rows if block > 1 else [r for r in rows if r[0] is not None and r[0] < 9]
    assert trie(spark.createDataFrame(some, TURNS)) == expected(some)


def test_no_conversations(spark):
    assert trie(spark.createDataFrame([], TURNS)) == []


def test_a_conversation_without_turns_is_the_root(spark):
    """Conversation 101 keeps no turn: its own first turns go, and none lead its hundred."""
    one = [(101, 0, "user", "gone", "")]
    assert zlib.crc32(b"101") % 6 > 0
    assert trie(spark.createDataFrame(one, TURNS)) == expected(one)


def test_range_minimum():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 5, 40)
    table = turn_trie.RangeMinimum(values)
    for start in range(40):
        for least in range(6):
            ways = ((1, values[start:]), (-1, values[: start + 1][::-1]))
            for way, ahead in ways:
                want = next((k for k, v in enumerate(ahead) if v < least), len(ahead))
                assert table.reach(np.array([start]), np.array([least]), way)[0] == want
        last = rng.integers(start, 40)
        assert table.of(np.array([start]), np.array([last]))[0] == values[start : last + 1].min()


def test_registered_tables(spark, odd):
    table = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text")
    found = turn_trie.conversation_trie(spark, odd)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == expected([tuple(r) for r in table.collect()])
