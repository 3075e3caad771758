"""The trie of branched conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tickerlake.llm import prefix_trie

FIELDS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(turns, branches):
    """All nodes, with every branch written out."""
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(found)] for c, found in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(own):
        base, head = branches.get(conv, (None, 0))
        whole = (*own.get(base, [])[:head], *own[conv][head:])
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
        ends[whole].append(str(conv))
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    parents = {node[:-1] for node in members if node}
    rows = []
    for node, convs in members.items():
        rows.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below[node]),
            sum(n not in parents for n in below[node]), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below[node] if n),
            hashlib.sha256(",".join(ends[node]).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def found(spark, turns, branches, **how):
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, depth string").repartition(3)
    plan = spark.createDataFrame([(c, *b) for c, b in branches.items()], "conv_id long, base_id long, head int")
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(frame, plan, **how).select(*FIELDS).collect()), key=str)


def made_up(n: int, seed: int = 4):
    """Invented short turns, so that many conversations start alike, and branches of all kinds."""
    pick = random.Random(seed)
    turns = [(c, t, pick.choice(["user", "user", None]), pick.choice(["a", "é", None])) for c in range(n) for t in range(pick.randint(1, 9))]
    turns += [(3, None, "user", "no turn"), (3, 2, "user", "a"), (3, 2, "user", "a"), (None, 0, "user", "a"), (2**60, 0, "user", "a")]
    turns += [(500, t, "user", f"long {t}") for t in range(40)]
    branches = {c: (pick.choice([c - c % 5, None, 777, 500]), pick.randint(0, 12)) for c in range(0, n, 2)}
    return turns, branches | {2**60: (500, 30), 501: (0, 3)}


@pytest.mark.parametrize("block", [4096, 7])
def test_nodes(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    turns, branches = made_up(60)
    assert found(spark, turns, branches) == plain_trie(turns, branches)


def test_branches_without_turns(spark):
    turns = [(5, 0, "user", "a"), (6, 0, "user", "b")]
    branches = {5: (None, 1), 6: (None, 3)}
    assert found(spark, turns, branches) == plain_trie(turns, branches) == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,6").hexdigest())]
    assert found(spark, [], {}) == []


def test_equal_fingerprints_of_different_turns_start_again(spark, monkeypatch):
    term, used = prefix_trie.Fingerprints.term, []

    def weak_at_first(self, i, text_id, place):
        used.append(self.seed)
        return term(self, i, text_id, place) * int(self.seed > 1)

    monkeypatch.setattr(prefix_trie.Fingerprints, "term", weak_at_first)
    turns, branches = made_up(12)
    assert found(spark, turns, branches, seed=1) == plain_trie(turns, branches)
    assert len(set(used)) == 2
