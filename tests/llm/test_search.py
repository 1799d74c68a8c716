"""Ranked search and its tree, against plain versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fundscope.llm import search
from fundscope.llm.treap import Treap

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain_rank(docs, items, count):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df, found = Counter(t for _, c in held for t in c), []
    for item, wanted in items.items():
        scores = []
        for i, c in held:
            norm = 50 + 50 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in wanted if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:count])]
    return sorted(found)


def test_best_columns_of_a_grid():
    rng = np.random.default_rng(5)
    grid = np.where(rng.random((37, 300)) < 0.1, rng.integers(1, 6, (37, 300)), 0)
    row, column = np.nonzero(grid)
    tree = Treap(row, column, grid[row, column])
    for rows in ([3], [0, 5, 36], list(range(37))):
        total = grid[rows].sum(axis=0)
        order = [c for c in np.lexsort((np.arange(300), -total)) if total[c] > 0][:20]
        found, score = tree.best(np.array(rows), 20, batch=4)
        assert found.tolist() == order and score.tolist() == total[order].tolist()
    empty = Treap(*(np.empty(0, np.int64),) * 3)
    assert len(empty.best(np.array([0]), 5)[0]) == 0


@pytest.mark.parametrize("block,queue", [(2_000, search.QUEUE), (2, 128)])
def test_ranks_of_odd_texts(spark, odd_docs, texts, monkeypatch, block, queue):
    monkeypatch.setattr(search, "QUEUE", queue)
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    more = [(1000 + k, f"cat number{k} " + "rain " * (k % 7)) for k in range(200)]
    rows = [(7, "the CAT; rain!"), (8, None), (9, "no such thing"), (10, "漢字 éßü dog"), (10, "rain"), (None, "cat"), (11, texts[0])]
    items = spark.createDataFrame([(i, t, "x") for i, t in rows], "item_id int, text string, score string")
    wanted = {}
    for i, t in rows:
        if i is not None:
            wanted.setdefault(i, set()).update(terms(t))
    all_docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    found = sorted(tuple(r) for r in search.rank(all_docs, items, 20, block=block).collect())
    assert found == plain_rank(docs + more, wanted, 20) and len(found) > 40


def test_search_without_rows(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert search.rank(no_docs, items).count() == 0 and search.rank(odd_docs, items.where("false")).count() == 0
