"""Removed lines against a comparison of all lines, on texts made up for the test."""

from __future__ import annotations

import random

from covermart.llm.line_dedup import remove_repeated_lines


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected(texts, min_words, near_words):
    seen, out = [], {}
    for i in sorted(texts):
        kept = []
        for line in (texts[i] or "").split("\n"):
            own = line.lower().split()
            again = len(own) >= min_words and any(
                own == x or (min(len(own), len(x)) >= near_words and one_edit(own, x)) for x in seen
            )
            if len(own) >= min_words:
                seen.append(own)
            if not again:
                kept.append(line)
        out[i] = None if texts[i] is None else "\n".join(kept)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(6)
    word = lambda: rng.choice(["a", "b", "Cc", "dd", "e"])
    lines = [[word() for _ in range(n)] for n in (0, 1, 2, 3, 4, 5, 6, 7, 9, 12, 20) for _ in range(3)]

    def line():
        own = list(rng.choice(lines))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            at = rng.randrange(len(own) + 1)
            own[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
        return rng.choice([" ", "  ", "\t"]).join(own)

    texts = {i: "\n".join(line() for _ in range(rng.randrange(7))) for i in range(150)}
    texts |= {200: None, 201: "", 202: "\n\n", 203: "one two three\r\n" * 2000, 204: "One  two three"}
    rows = [(i, t, "x", None) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, lines int").repartition(4)
    for least, near in ((3, 5), (3, 8), (1, 8)):
        found = remove_repeated_lines(docs, min_words=least, near_words=near)
        assert found.columns == docs.columns
        assert {r.doc_id: r.text for r in found.collect()} == expected(texts, least, near)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "first line here\nrest"), (1, "first line here\nrest"), (1, "other text now"), (None, "first line here"), (2, "first line here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = remove_repeated_lines(docs, removed_col="gone").collect()
    assert sorted((r.doc_id or 0, r.text, r.gone) for r in found) == [
        (0, "first line here", []), (1, "other text now", []), (1, "rest", [0]), (1, "rest", [0]), (2, "", [0]),
    ]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_rows_keep_long_lines(spark):
    line = "one two three four five six seven eight nine"
    near = line.replace("nine", "ten")
    rows = [(1, line), (1, line), (2, near), (2, near), (None, "so " + near), (None, "so " + near)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, "so " + near)] * 2 + [(1, line)] * 2 + [(2, "")] * 2


def test_short_lines_and_scripts_without_spaces(spark):
    rows = [(1, "Read more\n版权所有未经许可不得转载本站内容\nOk"), (2, "read more\n版权所有未经许可不得转载本站内容\nnew"), (3, "ok\n\nlast")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "new", 3: "\nlast"}
