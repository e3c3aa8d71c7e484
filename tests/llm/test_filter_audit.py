"""The filter audit against a plain count over all orders, on texts made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from covermart.llm.filter_audit import audit_filters

METRICS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _failed(rows: list[tuple]) -> list[set[str]]:
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and i < doc_id for i, t, _ in rows),
        }
        found.append({f for f, failed in tests.items() if failed})
    return found


def _expected(rows: list[tuple], good: set[int], toxic: set[int]) -> dict:
    failed, out = _failed(rows), {}
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        shapley, steps = dict.fromkeys("ABCDE", 0), {}
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = {i for i, f in left if letter in f}
                left = [(i, f) for i, f in left if i not in gone]
                fails = [f for _, f in own if letter in f]
                shapley[letter] += len(gone)
                values = (len(left), len(gone), len(fails) - len(gone), fails.count({letter}), len(gone & good), len(gone & toxic))
                steps[part, "".join(order), step] = (letter, values)
        out |= {key: (*values, shapley[letter]) for key, (letter, values) in steps.items()}
    return out


def _audit(spark, rows, labels) -> dict:
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, part string, n int")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return {(r.part, r.filter_order, r.step): tuple(r[m] for m in METRICS) for r in audit_filters(docs, labels).collect()}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    dice = random.Random(11)
    word = lambda: "".join(dice.choices("abcdeé", k=5))
    texts = [None, "", "", "a", "A" * 50, "a#b", " \t\n"]
    for n in (100, 199, 200, 250):
        plain = [word() for _ in range(n)]
        texts += [" ".join(plain), " ".join(plain[:50] * 5), "\n".join(plain).upper(), " ".join(plain) + " | $5", " ".join(plain)]
    return texts


def test_equals_count_over_all_orders(spark, texts):
    dice = random.Random(2)
    rows = [(i, dice.choice(texts), dice.choice(["de", "en", "en", "", None])) for i in dice.sample(range(-50, 500), 150)]
    ids = [r[0] for r in rows]
    labels = [(i, dice.choice([0, 1, None]), dice.choice([0, 1])) for i in ids[:90]] + [(None, 1, 1), (10**6, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    assert _audit(spark, rows, labels) == _expected(rows, good, toxic)


def test_repeated_rows_and_missing_ids_are_copies_but_one(spark):
    rows = [(1, "x", "en"), (1, "x", "en"), (None, "x", "en"), (None, "y", "en")]
    found = _audit(spark, rows, [(1, 1, 0), (1, 0, 1)])
    removed, good, toxic = (found["en", "EABCD", 1][METRICS.index(m)] for m in ("removed", "good_lost", "toxic_lost"))
    assert (removed, good, toxic) == (2, 1, 1)


def test_many_parts_and_an_empty_table(spark):
    found = _audit(spark, [(i, "text", f"part {i}") for i in range(400)], [])
    assert len(found) == 400 * 600
    for i in (0, 399):  # the only other document with this text is one of a smaller id
        values = dict(zip(METRICS, found[f"part {i}", "ABCDE", 1]))
        assert values == {"kept": 0, "removed": 1, "redundant": 0, "unique_fails": int(i == 0), "good_lost": 0, "toxic_lost": 0, "shapley": 120 if i == 0 else 60}
    assert _audit(spark, [], []) == {}
