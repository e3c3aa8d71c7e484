"""Co-training on invented pages: held-out accuracy, and what happens without labels or texts."""

from __future__ import annotations

import random

from covermart.llm.quality import judge


def pages(n, seed=1):
    """Made-up texts: clean sentences, shouting junk, and clean ones with an insult."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "to", "mi", "ru", "sel", "an"]) for _ in range(rng.choice([1, 2, 3])))
    rows, labels = [], []
    for i in range(n):
        own = [word() for _ in range(rng.randrange(20, 80))]
        good, toxic = rng.random() > 0.3, rng.random() < 0.25
        if not good:
            own = [w.upper() + "!!" for w in own]
        if toxic:
            own[rng.randrange(len(own))] = rng.choice(["fool", "clown"])
        text = " ".join(own)
        rows.append((i, text, "en", "good.example" if good else rng.choice(["bad.example", "good.example"]), len(text)))
        labels.append((i, int(good), int(toxic)))
    return rows, labels


DOCS, LABELS = "doc_id long, text string, lang string, source string, n_chars long", "doc_id long, quality int, toxic int"


def test_held_out_pages_are_judged_right(spark):
    rows, labels = pages(600)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = {r.doc_id: r for r in judge(docs, spark.createDataFrame(labels[:300], LABELS)).collect()}
    test = labels[300:]
    assert len(found) == 600
    assert sum((found[i].score > 0.5) == bool(good) for i, good, _ in test) > 290
    assert sum(found[i].keep == bool(good and not toxic) for i, good, toxic in test) > 280


def test_missing_texts_labels_and_rows(spark):
    rows, labels = pages(200)
    rows += [(900, None, None, None, None), (901, "", "en", None, 0), (902, " \n ", None, "x", 3), (None, "ka to mi", "en", "x", 8)]
    rows += [rows[0]] * 2 + [(903, "ka to miru " * 20000, "en", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "score")
    given = spark.createDataFrame([*labels, (None, 1, 0), (5, None, None)], LABELS)
    found = judge(docs, given).collect()
    assert len(found) == len(rows)
    assert not any(r.keep for r in found if r.doc_id in (900, 901, 902))
    assert len({(r.score, r.keep) for r in found if r.doc_id == 0}) == 1
    unlabelled = judge(docs, given.limit(0)).collect()
    assert all(r.keep == (r.doc_id not in (900, 901, 902)) for r in unlabelled)
    assert judge(docs.limit(0), given).count() == 0
