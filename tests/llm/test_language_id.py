"""Language identification on two languages of invented words: held-out accuracy and odd rows."""

from __future__ import annotations

import random

from covermart.llm.language_id import detect_languages, fit_languages


def texts(rng, syllables, n):
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.choice([1, 2, 3])))
    return [" ".join(word() for _ in range(30)) for _ in range(n)]


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(1)
    sounds = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "eu", "ver", "ng"]}
    rows = [(lang, t) for lang, s in sounds.items() for t in texts(rng, s, 60)]
    rng.shuffle(rows)
    learn = spark.createDataFrame([*rows[:80], (None, "ka to"), ("xa", None)], "lang string, text string")
    model = fit_languages(learn)
    assert model.languages == ["xa", "xb"]
    test = spark.createDataFrame([*rows[80:], ("xb", "SCHVEREUNGNGVER"), ("xa", "torumika " * 20000)], learn.schema)
    found = detect_languages(test, model).collect()
    assert len(found) == 42 and all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)


def test_texts_without_letters_and_empty_models(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "12 -- !", "c"), (4, "“ — ”", "d"), (5, "ka", None), (5, "ka", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = fit_languages(spark.createDataFrame([("xa", "ka ka to"), ("xa", "ka")], "lang string, text string"))
    found = detect_languages(docs, model)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    assert sorted((r.doc_id, r.lang_pred, r.score) for r in found.collect()) == [
        (1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (4, "und", 0.0), (5, "xa", 1.0), (5, "xa", 1.0),
    ]
    nothing = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert {r.lang_pred for r in detect_languages(docs, nothing).collect()} == {"und"}
    assert detect_languages(docs.limit(0), model).count() == 0
