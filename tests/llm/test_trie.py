"""Subtree sums and the trie of conversation prefixes, against plain versions over small invented rows."""

import hashlib
import random
from collections import defaultdict

from fundscope.llm.centroids import subtree_sums
from fundscope.llm.conversations import end_digests, prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, node string, bytes int"


def plain_trie(conversations):
    """Rows (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, digest) by walking all prefixes."""
    members = defaultdict(list)
    for c, said in sorted(conversations.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
        saved[p] = sum(saved[k] for k in children[p]) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
    ends = lambda p: ",".join(str(c) for c in members[p] if len(conversations[c]) == len(p))
    return {(members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves[p], saved[p],
             hashlib.sha256(ends(p).encode()).hexdigest()) for p in members}


def found(nodes, ends):
    rows = nodes.join(end_digests(ends), "node", "left").collect()
    none = hashlib.sha256(b"").hexdigest()
    return {(r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"] or none) for r in rows}


def test_trie_of_odd_conversations(spark):
    # All turns are made up for the test.
    rng = random.Random(3)
    said = {c: [(rng.choice(["user", "bot"]), rng.choice(["é", "yes", "", "no no"])) for _ in range(rng.choice([0, 1, 2, 5]))] for c in range(60)}
    said |= {100 + c: [("user", "hello"), ("bot", "hi")] for c in range(30)} | {200: [("user", "on")] * 70, 201: [("user", "on")] * 50}
    rows = [(c, k if k else None, role, text or None, "x", 1) for c, turns in said.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "without a conversation", "x", 1))
    ids = spark.createDataFrame([(c,) for c in said] + [(None,)], "conv_id long")
    assert found(*prefix_trie(spark.createDataFrame(rows, COLUMNS), ids)) == plain_trie(said)


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], COLUMNS)
    nodes, ends = prefix_trie(none)
    assert nodes.count() == 0 and end_digests(ends).count() == 0
    assert found(*prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long"))) == plain_trie({2: [], 4: []})


def test_digest_of_a_list_in_many_pieces(spark):
    ids = spark.range(0, 100_000, 3).selectExpr("named_struct('a', 1L, 'b', id % 2) node", "id conv_id")
    texts = [",".join(str(i) for i in range(0, 100_000, 3) if i % 2 == k) for k in (0, 1)]
    assert {r["node"]["b"]: r["ends_sha256"] for r in end_digests(ids).collect()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in enumerate(texts)}


def test_subtree_sums_of_a_deep_forest(spark):
    # a chain of 40 nodes with a branch at each, and a tree of its own
    parent = {k: k - 1 for k in range(1, 40)} | {100 + k: k for k in range(40)} | {501: 500}
    nodes = {0, 500, *parent}
    up = lambda n: [n] + (up(parent[n]) if n in parent else [])
    leaves = sorted(nodes - set(parent.values()))
    rows, seen = [], set()
    for path, leaf in enumerate(leaves):
        for depth, node in enumerate(reversed(up(leaf))):
            rows.append((path, depth, node, 0 if node in seen else node + 1))
            seen.add(node)
    sums = {r["node"]: r["v"] for r in subtree_sums(spark.createDataFrame(rows, "path int, depth int, node long, v long"), ["v"]).collect()}
    assert sums == {n: sum(m + 1 for m in nodes if n in up(m)) for n in nodes}
