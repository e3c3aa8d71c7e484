"""Linked groups against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from covermart.llm import jaccard_join
from covermart.llm.components import connected_components


def shingles(text, length):
    found = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(found[k : k + length]) for k in range(max(1, len(found) - length + 1))} if found else set()


def components(links, nodes):
    root = {n: n for n in nodes}
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected(texts, length, percent):
    sets = {i: shingles(t, length) for i, t in texts.items()}
    ids = sorted(i for i in sets if sets[i])
    links = [(a, b) for k, a in enumerate(ids) for b in ids[:k] if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in components(links, sets).items()}


def sample_texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 5)))
    texts = [[word() for _ in range(n)] for n in (1, 2, 3, 4, 9, 15, 30, 60, 120, 200, 400)]
    for _ in range(320):
        own = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(own) + 1)
            own[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
        texts.append(own or ["x"])
    texts = [" ".join(t) for t in texts] + [None, "", " \n ", None, "ONE two", "one TWO", "w " * 5000]
    return dict(enumerate(texts))


@pytest.mark.parametrize("length,percent,block", [(3, 90, 4096), (5, 80, 4096), (3, 90, 5)])
def test_groups_equal_brute_force(spark, monkeypatch, length, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    texts = sample_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, node string").repartition(5)
    rows = jaccard_join.similar_groups(docs, length=length, percent=percent).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts, length, percent)


def test_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (7, "a b c d"), (None, "a b c d"), (9, "x y z"), (9, "p q r"), (3, "p q r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.similar_groups(docs, length=3, percent=90).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 5), (3, 3), (5, 5), (5, 5), (7, 5), (9, 3), (9, 9)]
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    edges = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 560)] + [(7, 7), (None, 3)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == components(real, {x for e in real for x in e})
