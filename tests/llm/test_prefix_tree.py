import random
from collections import defaultdict
from hashlib import sha256

from tablecare.llm.contraction import subtree_sums
from tablecare.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"
NODES = ["depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_sums(parents, values):
    total = dict(values)
    for node, value in values.items():
        up = parents[node]
        while up is not None:
            total[up] += value
            up = parents[up]
    return total


def summed(spark, parents, values):
    rows = [(n, p, values[n]) for n, p in parents.items()]
    got = subtree_sums(spark.createDataFrame(rows, "node long, parent long, x long"), ["x"]).collect()
    assert len(got) == len(parents)
    return {r["node"]: r["x"] for r in got}


def test_sums_of_chains_stars_and_random_trees(spark):
    rng = random.Random(3)
    parents = {n: n - 1 if n else None for n in range(40)}                       # a chain
    parents |= {100 + n: 100 if n else None for n in range(50)}                  # a star
    parents |= {1000 + n: 1000 + rng.randrange(n) if n else None for n in range(150)}
    parents |= {5000: None}
    values = {n: rng.randrange(100) for n in parents}
    assert summed(spark, parents, values) == plain_sums(parents, values)


def plain_tree(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaves = [m for m in below if not any(o[:-1] == m for o in members if o)]
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        out[min(ids), len(node)] = (
            len(node), min(members[node[:-1]]) if node else None, len(ids), sum(bool(m) and m[:-1] == node for m in members), len(leaves),
            sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m), sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


def test_tree_of_conversations_equals_plain_python(spark):
    rng = random.Random(11)
    # Made-up turns, few enough that conversations begin alike; -5 to 99,999 so that ids do not sort as text.
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["", "é", "hello", "b,c"])) for _ in range(rng.randrange(7))]
                     for c in [*range(-5, 40), 70_000, 99_999]}
    conversations |= {c: conversations[3] for c in range(200, 230)}
    rows = [(c, i if i else None, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], TURNS)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = {(r["conv_id"], r["depth"]): tuple(r[c] for c in NODES) for r in prefix_tree(turns, everyone).collect()}
    assert got == plain_tree(conversations)


def test_tree_of_odd_rows(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_tree(empty, empty.select("conv_id")).isEmpty()
    row = (4, 1, "user", "x" * 3_000_000)
    twice = spark.createDataFrame([row, row], TURNS).selectExpr("*", "1 AS node", "2 AS depth")
    got = {r["depth"]: (r["n_convs"], r["saved_tokens"]) for r in prefix_tree(twice, empty.select("conv_id")).collect()}
    assert got == {0: (1, 0), 1: (1, 0), 2: (1, 0)}
