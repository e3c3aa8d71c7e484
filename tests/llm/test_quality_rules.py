"""Quality rules against plain Python on small texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from covermart.llm.quality_rules import apply_rules, bucket_weights

SPACE = r"[^\x20\x09-\x0D]+"


def _expected(text: str | None) -> dict:
    text = text or ""
    words = re.findall(SPACE, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(inside),
        "base_failed": len(words) < 50 or 100 * len(inside) > 50 * len(words),
    }


def _texts() -> list[str | None]:
    dice = random.Random(3)
    few = ["an", "on", "it", "Ä", "\U0001f600", "<b>", "#1", "a b"]
    texts = ["", None, " \t\r\n", "one", "one two", "a b a b a b", "x\n x\nx\n\n\nx", "a b c a b c", "w " * 400, "no end\x0b\x0cof\rline"]
    for n in (3, 40, 60, 300):
        texts += [dice.choice(" \n\t").join(dice.choices(few, k=n)) for _ in range(5)]
        texts += [" ".join(str(dice.random()) for _ in range(n))]
    return texts


@pytest.fixture(scope="module")
def judged(spark):
    texts = _texts()
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(1, texts[1], "again"), (None, "a b c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    trusted = spark.createDataFrame([(12,), (13,), (13,), (None,)], "doc_id long")
    return rows, apply_rules(docs, trusted).collect()


def test_counts_equal_plain_python(judged):
    rows, found = judged
    want = Counter((doc_id, *_expected(text).values()) for doc_id, text, _ in rows)
    names = ["doc_id", *_expected("")]
    assert Counter(tuple(r[n] for n in names) for r in found) == want


def test_failed_rows_are_never_kept(judged):
    assert all(not (r.base_failed and r.kept) for r in judged[1])


def test_weights_are_smoothed_log_ratios(spark):
    frame = lambda trusted, *others: spark.createDataFrame([(trusted, True), *((t, False) for t in others)], "text string, trusted boolean")
    assert bucket_weights(frame("a b", "c"), 1) == [pytest.approx(0.0)]
    # Tokens and pairs: 6 of "a a a" (in 3 buckets), 4 of "b!", none of the empty text.
    n = 1 << 14
    weights = bucket_weights(frame("a a a", "b!", ""), n)
    seen = [math.log((k + n * k / 10) / (6 + n) * 10 / k) for k in (3, 2, 1)]
    want = Counter(round(x, 9) for x in [*seen, *[math.log(n / (6 + n))] * 4, *[0.0] * (n - 7)])
    assert Counter(round(w, 9) for w in weights) == want


def test_texts_unlike_trusted_ones_are_not_kept(spark):
    dice = random.Random(5)
    common = ["the", "of", "and", "to", *(f"word{i}" for i in range(200))]
    plain = [" ".join(dice.choices(common, k=120)) + "." for _ in range(60)]
    noisy = [" ".join(w + "$$$" for w in dice.choices(common, k=120)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(plain + noisy)), "doc_id long, text string")
    found = apply_rules(docs, spark.createDataFrame([(i,) for i in range(30)], "doc_id long"), buckets=256).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(60))


def test_empty_table_and_no_trusted_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert apply_rules(none, none.select("doc_id")).collect() == []
    one = spark.createDataFrame([(1, " ".join(map(str, range(80))))], "doc_id long, text string")
    (row,) = apply_rules(one, none.select("doc_id")).collect()
    assert row.kept and row.score == 0.0
