"""Token counts of whole texts by merging many pre-tokens at once.

The distinct pre-tokens (words with their leading space) of a slice of texts
lie one after the other in a numpy array of symbols. In each step every
pre-token finds its own pair of lowest rank, and all pre-tokens apply theirs
at the same time; one that has no pair left is finished, and its surviving
symbols are its tokens. Only ranks beside a merge are looked up again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covermart.llm.vocabulary import BYTE_SYMBOLS, Vocabulary, read_vocabulary
from covermart.llm.words import cut, slices, text_buffers

# How the vocabulary splits a text before merging; a published constant of the format.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Counts of this many pre-tokens are remembered by a worker process, then forgotten and worked out anew.
REMEMBERED = 400_000
_NO_RANK = np.int64(1 << 40)


class PairRanks:
    """Merge ranks and results by pairs of symbol ids, for array lookups."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        self.size = max(ids.values()) + 1
        self.byte_ids = np.array([ids[s] for s in BYTE_SYMBOLS], dtype=np.int64)
        pairs = np.array([[ids[a] * self.size + ids[b], ids[a + b]] for a, b in vocabulary.merges], dtype=np.int64)
        self.order = np.argsort(pairs[:, 0])
        self.pairs, self.merged = pairs[self.order, 0], pairs[:, 1]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], _NO_RANK)


def count_tokens(pre_tokens: list[str], table: PairRanks) -> np.ndarray:
    """Tokens of each (non-empty) pre-token."""
    data = [t.encode() for t in pre_tokens]
    size = np.array([len(b) for b in data], dtype=np.int64)
    result = np.zeros(len(data), dtype=np.int64)
    symbol = table.byte_ids[np.frombuffer(b"".join(data), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(data)), size)
    rank = np.full(len(symbol), _NO_RANK)
    inner = np.flatnonzero(owner[:-1] == owner[1:])
    rank[inner] = table.ranks(symbol[inner], symbol[inner + 1])
    while len(symbol):
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        sizes = np.diff(np.append(starts, len(owner)))
        least = np.minimum.reduceat(rank, starts)
        over = least == _NO_RANK
        if over.any():
            result[owner[starts[over]]] = sizes[over]
            stay = np.repeat(~over, sizes)
            symbol, owner, rank = symbol[stay], owner[stay], rank[stay]
            least, sizes = least[~over], sizes[~over]
            if not len(symbol):
                break
        chosen = rank == np.repeat(least, sizes)
        # Of overlapping pairs (three equal symbols in a row), every second one counts, from the left.
        at = np.flatnonzero(chosen)
        run = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1)))
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        symbol[at] = table.merged[rank[at]]
        stay = np.ones(len(symbol), dtype=bool)
        stay[at + 1] = False
        moved = at - np.arange(len(at))
        symbol, owner, rank = symbol[stay], owner[stay], rank[stay]
        near = np.unique(np.concatenate((moved, moved[moved > 0] - 1)))
        rank[near] = _NO_RANK
        near = near[near + 1 < len(owner)]
        near = near[owner[near] == owner[near + 1]]
        rank[near] = table.ranks(symbol[near], symbol[near + 1])
    return result


@lru_cache(maxsize=2)
def _prepared(content: str) -> tuple[PairRanks, regex.Pattern, dict[str, int]]:
    """Merge table, special tokens and remembered counts; they outlive a task in its worker process."""
    vocabulary = Vocabulary(content)
    return PairRanks(vocabulary), regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)"), {}


def _counter(content, text_col: str, new_names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, special, known = _prepared(content.value)
        for batch in cut(batches, text_col):
            texts = batch.column(text_col)
            offsets, _ = text_buffers(texts)
            counts = []
            for first, last in slices(offsets):
                found = []
                for text in texts.slice(first, last - first).to_pylist():
                    parts = special.split(text) if text else []
                    found.append((max(0, len(parts) - 1), [t for part in parts for t in PRE_TOKENS.findall(part)]))
                if len(known) > REMEMBERED:
                    known.clear()
                if new := list(set().union(*(tokens for _, tokens in found)) - known.keys()):
                    known.update(zip(new, count_tokens(new, table).tolist()))
                counts += [n + sum(map(known.__getitem__, tokens)) for n, tokens in found]
            own = [batch.column(k) for k in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(np.diff(offsets)), pa.array(counts, pa.int64())], batch.schema.names + new_names
            )

    return run


def with_token_counts(
    docs: DataFrame, vocabulary: str, *, text_col: str = "text", bytes_col: str = "n_bytes", tokens_col: str = "n_tokens"
) -> DataFrame:
    """Add each text's UTF-8 size and its number of tokens to ``docs``.

    ``vocabulary`` is the content of a byte-level vocabulary file. The count is
    that of the ``tokenizers`` library without added special tokens; a special
    token's name inside a text counts as that one token. NULL and empty texts
    have no bytes and no tokens; repeated rows are counted alike. A column that
    has the name of a new one is replaced.
    """
    keep = [c for c in docs.columns if c not in (bytes_col, tokens_col)]
    new = [T.StructField(c, T.LongType()) for c in (bytes_col, tokens_col)]
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType([docs.schema[c] for c in keep] + new)
    return docs.select(*keep).mapInArrow(_counter(content, text_col, [bytes_col, tokens_col]), schema)


def token_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and token count per document, and whether it exceeds a context of 1024 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, read_vocabulary("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))
