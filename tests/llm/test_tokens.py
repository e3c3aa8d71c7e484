"""Token counts, encodings and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import pyarrow as pa
import pytest

from covermart.llm.bpe_codec import encode_texts, encoding_digests
from covermart.llm.token_counts import with_token_counts
from covermart.llm.vocabulary import read_vocabulary

tokenizers = pytest.importorskip("tokenizers")
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def odd_texts() -> list[str | None]:
    """Strings made up for the test: many scripts, long runs, special tokens, nothing at all."""
    rng = random.Random(7)
    pool = [chr(c) for r in ((1, 0x250), (0x370, 0x400), (0x2000, 0x2070), (0x300, 0x320), (0x1F600, 0x1F640)) for c in range(*r)]
    texts = ["".join(rng.choice(pool) for _ in range(rng.randrange(150))) for _ in range(150)]
    texts += ["".join(rng.choice("ab cdeth  \n'sIA") for _ in range(rng.randrange(300))) for _ in range(150)]
    texts += ["a" * 1001, "\n\n  x " * 4000, "<|endoftext|>hi<|endoftext|> <|startoftext|>", "ΑΣ İ ß ﬁ"]
    return [*texts, "", None, None, " ", "same text", "same text"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, extra int").repartition(3)


def test_counts_equal_the_library(docs):
    content = read_vocabulary("byte_bpe_50k.json")
    library, texts = tokenizers.Tokenizer.from_str(content), odd_texts()
    counted = with_token_counts(docs, content)
    assert counted.columns == ["doc_id", "text", "extra", "n_bytes", "n_tokens"]
    rows = counted.collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        expected = len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens) == expected, repr(text[:50])
    assert with_token_counts(docs.limit(0), content).count() == 0


def test_encodings_equal_the_library(docs):
    content = read_vocabulary("word_bpe_49k.json")
    library, texts = tokenizers.Tokenizer.from_str(content), odd_texts()
    digests = {r.doc_id: r for r in encoding_digests(docs, content).collect()}
    rows = encode_texts(docs, content).collect()
    assert len(rows) == len(digests) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
        own = digests[r.doc_id]
        assert own.n_tokens == len(ids)
        assert own.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert own.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
    assert encode_texts(docs.limit(0), content).count() == 0


def test_encoding_holds_little_more_than_one_slice_of_texts(docs, monkeypatch):
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, encode, schema: encode)
    encode = encode_texts(docs.select("text"), read_vocabulary("word_bpe_49k.json"), decode=False)
    texts = ["zqxjkvwq " * 100_000] * 4
    found = encode(pa.RecordBatch.from_pydict({"text": t}) for t in (["zqxjkvwq"], texts))
    once = next(found).column("token_ids")[0].as_py()
    tracemalloc.start()
    try:
        several = [ids.values for batch in found for ids in batch.column("token_ids")]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(ids) for ids in several] == [100_000 * len(once)] * 4
    assert peak < 10 * sum(map(len, texts))
