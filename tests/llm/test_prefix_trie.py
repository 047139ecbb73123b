import hashlib
import random

import pytest

from qualitas.llm import prefix_trie as P

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, DEPTH int"


def by_hand(conversations):
    """The same nodes from a dictionary of all openings."""
    said = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns, _ in conversations if c is not None]
    members = {}
    for c, turns in said:
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    below = {node: [o for o in members if len(o) == len(node) + 1 and o[:-1] == node] for node in members}

    def rollup(node):
        parts = [rollup(o) for o in below[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        return sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts)

    rows = set()
    for node, inside in members.items():
        ends = sorted(c for c, turns in said if turns == node)
        rows.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(below[node]),
                  *rollup(node), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def made_up(seed, n):
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(10 * n), n):
        turns = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "hé", "", None, "long " * 9]))
                 for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))]
        rows.append((c, turns, 1))
    # A third of the conversations are the same.
    return [(c, [("user", "hot")] * 2, 1) if i % 3 == 0 else (c, t, d) for i, (c, t, d) in enumerate(rows)]


@pytest.mark.parametrize("block_turns, fan_in", [(7, 2), (40, 3), (400_000, 64)])
def test_nodes_equal_those_built_by_hand(spark, monkeypatch, block_turns, fan_in):
    # Tasks read the block size from the module, so it's set where the functions are pickled from.
    monkeypatch.setattr(P, "FAN_IN", fan_in)
    rows = made_up(block_turns, 150) + [(None, [("user", "x")], 1), (5000, None, 1), (5001, [("user", "hot")] * 40, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    keys = [(k.key, k.conv_id, k.sizes) for k in P._turn_keys(df).collect()]
    forest = by_hand(rows)
    got = P.conversation_trie(df).collect()
    assert len(got) == len(forest) and {tuple(r) for r in got} == forest
    # The same with the given block size, in one process.
    keys.sort()
    cuts, turns = [[]], 0
    for k in keys:
        if turns >= block_turns:
            cuts, turns = [*cuts, []], 0
        cuts[-1].append(k)
        turns += len(k[2]) + 1
    pieces = [P._Forest([k[0] for k in c], [k[1] for k in c], [k[2] for k in c]).rows(i, 0).to_pandas() for i, c in enumerate(cuts)]
    assert sum((~p.is_open).sum() for p in pieces) <= len(forest)
    paths = [p[p.is_open] for p in pieces]
    closed = [p[~p.is_open] for p in pieces]
    while len(paths) > 1:
        groups = [P.pd.concat(paths[i:i + fan_in]) for i in range(0, len(paths), fan_in)]
        merged = [P._merged(g, False) for g in groups]
        paths, closed = [m[m.is_open] for m in merged], closed + [m[~m.is_open] for m in merged]
    closed.append(P._merged(paths[0], True))
    found = sorted((r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens)
                   for p in closed for r in p.itertuples())
    assert found == sorted((c, d, n, k, leaves, saved) for c, d, _, n, k, leaves, saved, _ in forest)


def test_no_conversations(spark):
    assert P.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turnless_conversations_are_the_root(spark):
    nodes = P.conversation_trie(spark.createDataFrame([(3, [], 1), (2, None, 1)], SCHEMA)).collect()
    assert [tuple(n) for n in nodes] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())]


def test_turns_of_nodes(spark):
    df = spark.createDataFrame([(3, [("user", "a"), ("assistant", "b")], 1), (2, [("user", "a")], 1)], SCHEMA)
    found = {(n.depth, n.role, n.text) for n in P.with_turns(P.conversation_trie(df), df).collect()}
    assert found == {(0, None, None), (1, "user", "a"), (2, "assistant", "b")}
