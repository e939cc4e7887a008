"""The conversation trie against one built from nested lists. Chat turns are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from carewatch.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth long"


def plain_trie(rows):
    """Nodes from rows (conv_id, turn, role, text), by following every conversation."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        opening = zlib.crc32(str(c).encode()) % 9
        rebuilt = tuple(turns.get(c - c % 5, [])[:opening] + turns[c][opening:])
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
        ends[rebuilt].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        found.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node],
                      saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(found, key=str)


def built(spark, rows):
    turns = conversation_trie.numbered_turns(spark.createDataFrame([(*r, "clash", 3) for r in rows], SCHEMA))
    return sorted((tuple(r) for r in conversation_trie.trie(*conversation_trie.continued(turns)).collect()), key=str)


def chats(seed):
    """Few different turns, so that conversations often agree, with nulls, repeated rows and ties."""
    draw = random.Random(seed)
    rows = [(c, draw.choice([None, *range(6)]), draw.choice(["user", "assistant", None]), draw.choice(["yes", "né", "", None]))
            for c in draw.sample(range(60), 40) for _ in range(draw.choice([1, 2, 3, 5, 12]))]
    return rows + rows[:5] + [(None, 1, "user", "lost")] + [(100 + c, t, "user", "same") for c in range(30) for t in range(4)]


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, seed):
    # Small blocks and pieces, so that conversations and lists are split.
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", 3)
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", 7)
    rows = chats(seed)
    assert built(spark, rows) == plain_trie(rows)


def test_one_long_conversation_and_an_empty_table(spark):
    rows = [(4, t, "user", "x" * (t % 3)) for t in range(3000)] + [(9, 0, "user", "")]
    assert built(spark, rows) == plain_trie(rows)
    assert built(spark, [(None, 1, "user", "lost")]) == []


def test_conversations_table(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
        found = conversation_trie.conversation_prefixes(spark, f"{data_root}/{folder}")
        assert sorted((tuple(r) for r in found.collect()), key=str) == plain_trie(rows)
