"""Scores against brute force, on texts made up for the test."""

from __future__ import annotations

import math
import random
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from covermart.llm import lm_scoring
from covermart.llm.words import joined, words


def lower_words(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").split()


def test_base_scores_equal_brute_force(spark):
    rng = random.Random(1)
    sounds = ["ka", "to", "mi", "ru", "é", "Sa"]
    word = lambda: "".join(rng.choice(sounds) for _ in range(rng.choice([1, 1, 2, 3])))
    texts = {i: " ".join(word() for _ in range(rng.randrange(60))) for i in range(200)}
    texts |= {200: None, 201: "", 202: "ka " * 30000, 203: None, 204: "KA to", 206: "never seen words"}
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()], "doc_id long, text string, score double")
    rows = lm_scoring.score_texts(docs, "doc_id % 4 != 2").collect()
    assert len(rows) == len(texts)
    counts = Counter(w for i, t in texts.items() if i % 4 != 2 for w in [*lower_words(t), None])
    total, each = sum(counts.values()), 0.5 * (len(counts) + 1)
    for r in rows:
        own = [*lower_words(texts[r.doc_id]), None]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 4 == 2, len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + each)) for w in own))
        assert r.score < 0
    held_out = [r for r in rows if r.held_out and r.doc_id < 200]
    assert sum(r.score for r in held_out) > sum(r.n_tokens for r in held_out) * math.log10(1 / 200)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = lm_scoring.score_texts(docs, "doc_id > 5").collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 0, 0), (3, 0, 0), (3, 0, 0)]
    assert lm_scoring.score_texts(docs.limit(0), "true").count() == 0


def test_probabilities_of_texts_do_not_exceed_one(spark):
    """Different texts share a probability of one at most, be their words frequent, rare or new."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.choice([1, 2, 3, 5])))
    known = [word() for _ in range(900)]
    training = [" ".join(rng.choice(known[: rng.choice([9, 900])]) for _ in range(rng.randrange(3))) for _ in range(3000)]
    others = {""} | set(known) | {word() for _ in range(2000)} | {chr(b) for b in range(33, 127)}
    others = {lower_words(t)[0] if t else t for t in others}
    docs = spark.createDataFrame([(1, t) for t in training] + [(2, t) for t in others], "doc_id long, text string")
    found = lm_scoring.score_texts(docs, "doc_id = 1").where("held_out").collect()
    assert len(found) == len(others)
    assert 0.3 < sum(10**r.score for r in found) <= 1.0


def events(rng, n):
    """Symbols that mostly follow from their first context."""
    slots = np.stack([rng.integers(0, 6, n), rng.integers(0, 3, n), rng.integers(0, 9, n)])
    return slots, np.where(rng.random(n) < 0.8, slots[0] * 2 + 1, rng.integers(0, 16, n))


def counted(slots, symbol):
    counts = np.zeros((lm_scoring.CONTEXTS, lm_scoring.SLOTS, 16))
    for k, slot in enumerate(slots):
        np.add.at(counts[k], (slot, symbol), 1)
    return counts


def test_mixed_bits_equal_brute_force():
    slots, symbol = events(np.random.default_rng(1), 400)
    seen = Counter()
    for *own, s in zip(*slots.tolist(), symbol.tolist()):
        for k, slot in enumerate(own):
            for bits in range(1, 5):
                seen[k, slot, f"{s:04b}"[:bits]] += 1
    expected = []
    for *own, s in zip(*slots.tolist(), symbol.tolist()):
        total = 0.0
        for bits in range(4):
            before, bit = f"{s:04b}"[:bits], f"{s:04b}"[bits]
            odds = [math.log((seen[k, slot, before + "1"] + 0.1) / (seen[k, slot, before + "0"] + 0.1)) for k, slot in enumerate(own)]
            one = 1 / (1 + math.exp(-max(-11.9, min(11.9, 0.4 * sum(odds)))))
            total += math.log10(one if bit == "1" else 1 - one)
        expected.append(total)
    mixer = lm_scoring.Mixer(4, counted(slots, symbol))
    assert mixer.log10(slots, symbol) == pytest.approx(expected, rel=1e-4)


def test_learning_helps_and_keeps_probabilities():
    rng = np.random.default_rng(2)
    slots, symbol = events(rng, 20_000)
    fresh, learned = (lm_scoring.Mixer(4, counted(slots, symbol)) for _ in range(2))
    learned.start()
    learned.learn(slots, symbol, np.ones(len(symbol)))
    learned.take(learned.learned())
    new_slots, new_symbol = events(rng, 5000)
    assert learned.log10(new_slots, new_symbol).mean() > fresh.log10(new_slots, new_symbol).mean() + 0.01
    every = np.repeat(new_slots[:, :50], 16, axis=1)
    chances = 10 ** learned.log10(every, np.tile(np.arange(16), 50))
    assert chances.reshape(50, 16).sum(axis=1) == pytest.approx(np.ones(50))


def test_word_order_counts(spark):
    rng = random.Random(3)
    sentence = "the old ship left the small harbour before the storm came in".split()
    texts = {i: " ".join(sentence) for i in range(0, 20, 2)} | {1: " ".join(sentence), 3: " ".join(rng.sample(sentence, len(sentence)))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_texts(docs, "doc_id % 2 = 0").collect()}
    assert found[1].base_score == pytest.approx(found[3].base_score)
    assert found[1].score > found[3].score + 3


def test_joined_slices_do_not_stay_in_memory():
    seen = []

    def parts():
        for _ in range(6):
            for w in words(pa.array(["ka to mi"])):
                seen.append(weakref.ref(w))
                yield w

    for large in joined(parts(), 20):
        assert len(large.hashes) == 9
        assert not any(w() for w in seen[:-1])  # the last one is still held by parts()
