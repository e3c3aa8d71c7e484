"""Benchmark matches against a brute-force search, on small texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from covermart.llm.decontaminate import find_matches, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window):
    own, hit, found, longest = tokens(text), set(), set(), 0
    for name, item in items:
        test = tokens(item)
        n = min(window, len(test))
        for i in range(len(own)):
            for j in range(len(test) - n + 1):
                if n and own[i : i + n] == test[j : j + n]:
                    hit |= set(range(i, i + n))
                    found.add(name or "")
                    k = n
                    while i + k < len(own) and j + k < len(test) and own[i + k] == test[j + k]:
                        k += 1
                    longest = max(longest, k)
    return len(own), len(hit), sorted(found), longest


def sample_texts():
    rng = random.Random(3)
    word = lambda: rng.choice(["ab", "Cd", "é", "x1", "the", "of", "Zz"])
    items = [(str(k), " ".join(word() for _ in range(rng.choice([1, 2, 4, 6, 12])))) for k in range(25)]
    items += [("none", None), ("blank", " .. "), (None, "q w e r t y"), ("7", "the the the the the")]
    texts = [", ".join(word() for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += [f"start {t}! End" for _, t in items[:10]] + [None, "", "...", "Q-w e r t y", "ab " * 3000]
    return texts, items


def test_matches_equal_brute_force(spark):
    texts, items = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    for window, block_words in ((3, 10**6), (5, 20)):
        rows = find_matches(docs, bench, window=window, block_words=block_words).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n_words, r.n_hit, r["items"], r.longest) == brute(texts[r.doc_id], items, window), r.doc_id
            spans = np.frombuffer(r.hit_spans, "<i4").reshape(-1, 2)
            assert sum(e - s for s, e in spans) == r.n_hit
            if r.longest:
                own = tokens(r.text)[r.longest_at : r.longest_at + r.longest]
                assert any(" ".join(own) in " ".join(tokens(t)) for i, t in items if (i or "") == r.longest_item)


def test_removal_keeps_columns_and_clean_rows(spark):
    docs = spark.createDataFrame(
        [(1, "one two three four five", "a"), (2, "clean text", None), (None, None, None), (2, "clean text", None)],
        "n_words long, text string, items string",
    )
    bench = spark.createDataFrame([(1, "Two, three four")], "item_id long, text string")
    left = remove_contaminated(docs, bench)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, docs.where("text is null or text like 'clean%'").collect()))
    assert remove_contaminated(docs, bench.limit(0)).count() == 4
    assert remove_contaminated(docs.limit(0), bench).count() == 0
    assert remove_contaminated(docs, bench, min_longest=4).count() == 4
