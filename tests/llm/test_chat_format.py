"""Chat formatting: exact round trips, loss masks and templates that rewrite history.
All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from covermart.llm.chat_format import MARKED, Template, conversation_digests, escape, format_conversations, spans, unescape

PARTS = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "/s>", "s>", "INST]", "\n", "é", "word ", "<\\s>", ""]


def odd_rows():
    rng = random.Random(2)
    text = lambda: rng.choice([None, "", "".join(rng.choice(PARTS) for _ in range(rng.randrange(12)))])
    rows = [(rng.randrange(12), rng.choice([None, *range(40)]), rng.choice(["user", "assistant", None, "</s>"]), text()) for _ in range(300)]
    rows += [(99, k, ("user", "assistant")[k % 2], "long " * 50) for k in range(1500)] + rows[:10]
    return rows + [(None, 0, "assistant", "no id")]


def test_escaping_is_reversible():
    rng = random.Random(4)
    for _ in range(20000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(8)))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_digests_equal_the_input(spark):
    rows = odd_rows()
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    found = {r.conv_id: r for r in conversation_digests(df).collect()}
    assert set(found) == set(by)
    first = lambda x: (x is not None, x)
    for key, own in by.items():
        own.sort(key=lambda r: tuple(map(first, r[1:])))
        whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        got = found[key]
        assert got.n_turns == len(own)
        assert got.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (got.loss_chars, got.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert got.formatted_chars == len(MARKED.render([(r or "", t or "") for _, _, r, t in own]))
    assert conversation_digests(df.limit(0)).count() == 0


def test_pieces_make_up_the_rendered_text(spark):
    df = spark.createDataFrame([(1, 1, "assistant", "b<s>"), (1, 0, "user", "a"), (1, 2, "user", "c")], "conv_id int, turn int, role string, text string")
    rows = sorted(format_conversations(df).collect(), key=lambda r: r.position)
    text = "".join(r.piece for r in rows)
    assert text == MARKED.render([("user", "a"), ("assistant", "b<s>"), ("user", "c")])
    assert [unescape(text[r.loss_from : r.loss_to]) for r in rows if r.loss_from is not None] == ["b<s>"]


def test_rewriting_templates_are_detected():
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "more")]
    counting = Template(lambda t: f"{len(t)} turns: " + "".join(f"({r}:{x})" for r, x in t))
    assert [s.rewrites for s in spans(turns, counting)] == [True] * 3
    plain = Template(lambda t: "start " + "".join(f"({r}:{x})" for r, x in t))
    found = list(spans(turns, plain))
    assert not any(s.rewrites for s in found)
    assert [s.piece[s.text_from : s.text_to] for s in found] == ["hi", "hi", "more"]
