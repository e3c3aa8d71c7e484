"""Benchmark decontamination with suffix arrays over the training texts.

The texts of a slice of documents form one shard. Its word suffixes that can
begin a match (their first words occur in the benchmark) are sorted into a
suffix array, in which every suffix of the benchmark items is looked up by
binary search. Each hit is a passage that both share word for word; hits are
then followed to their full length. Documents are only scanned, never
shuffled, so a hot source or a passage that many documents share changes
nothing.

The benchmark reaches the tasks in blocks of at most ``block_words`` words, one
scan per block, so neither the driver nor a task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covermart.llm.words import LETTERS_DIGITS, Words, cut, mix, words

_PROBE_BITS = 22
_FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hit_spans", T.BinaryType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest", T.LongType()),
    T.StructField("longest_item", T.StringType()),
    T.StructField("longest_at", T.LongType()),
]


@dataclass
class Block:
    """Benchmark items, prepared for lookups."""

    ids: list[str]
    hashes: np.ndarray  # of all words of all items
    left: np.ndarray  # how many words follow in the item, from each word on
    item: np.ndarray  # of each word
    low: np.ndarray  # of each test suffix: the least and the greatest suffix that begins with its window
    high: np.ndarray
    at: np.ndarray  # the word each test suffix starts at
    length: np.ndarray  # of its window
    probe: np.ndarray  # marks hashes of the first words of windows
    probe_words: int
    window: int


def _keys(columns: np.ndarray) -> np.ndarray:
    """Rows of word hashes as byte strings that sort like the rows."""
    return np.ascontiguousarray(columns.astype(">u8")).view(f"S{8 * columns.shape[1]}").ravel()


def _start(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    total = hashes[at]
    for k in range(1, n):
        total = mix(total + hashes[at + k])
    return (total >> np.uint64(64 - _PROBE_BITS)).astype(np.int64)


def _block(ids: list[str], texts: list[str | None], window: int) -> Block | None:
    parts = list(words(pa.array(texts, pa.string()), LETTERS_DIGITS))
    hashes = np.concatenate([w.hashes for w in parts])
    counts = np.concatenate([np.diff(w.bounds) for w in parts])
    if not len(hashes):
        return None
    item = np.repeat(np.arange(len(counts)), counts)
    left = np.cumsum(counts)[item] - np.arange(len(hashes))
    length = np.minimum(counts, window)[item]
    at = np.flatnonzero(left >= length)
    length = length[at]
    columns = np.arange(window)
    inside = columns < length[:, None]
    taken = hashes[np.minimum(at[:, None] + columns, len(hashes) - 1)]
    probe_words = min(3, int(length.min()))
    probe = np.zeros(1 << _PROBE_BITS, dtype=bool)
    probe[_start(hashes, at, probe_words)] = True
    low, high = (_keys(np.where(inside, taken, np.uint64(x))) for x in (0, 2**64 - 1))
    return Block(ids, hashes, left, item, low, high, at, length, probe, probe_words, window)


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, block_words: int) -> Iterator[Block]:
    """The benchmark in blocks of about ``block_words`` words, fetched one partition at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        ids.append(row[0] or "")
        texts.append(row[1])
        size += len(row[1] or "") // 5
        if size >= block_words:
            if block := _block(ids, texts, window):
                yield block
            ids, texts, size = [], [], 0
    if ids and (block := _block(ids, texts, window)):
        yield block


def _search(w: Words, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word of the shard, word of the benchmark) at which a shared window starts."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = np.repeat(w.bounds[1:], np.diff(w.bounds))
    at = np.flatnonzero(last - np.arange(len(last)) >= b.probe_words)
    at = at[b.probe[_start(w.hashes, at, b.probe_words)]] if len(at) else at
    if not len(at):
        return none
    columns = at[:, None] + np.arange(b.window)
    suffixes = _keys(np.where(columns < last[at][:, None], w.hashes[np.minimum(columns, len(last) - 1)], np.uint64(0)))
    order = np.argsort(suffixes, kind="stable")
    array = suffixes[order]
    first, end = np.searchsorted(array, b.low, "left"), np.searchsorted(array, b.high, "right")
    found = np.maximum(end - first, 0)
    test = np.repeat(np.arange(len(b.at)), found)
    rank = np.arange(len(test)) - np.repeat(np.cumsum(found) - found, found) + first[test]
    return at[order[rank]], test


def _lengths(w: Words, b: Block, here: np.ndarray, there: np.ndarray, done: np.ndarray) -> np.ndarray:
    """How many words agree from each pair of places on."""
    last = np.repeat(w.bounds[1:], np.diff(w.bounds))
    most = np.minimum(last[here] - here, b.left[there])
    size, open_ = done.copy(), np.flatnonzero(done < most)
    while len(open_):
        same = w.hashes[here[open_] + size[open_]] == b.hashes[there[open_] + size[open_]]
        open_ = open_[same]
        size[open_] += 1
        open_ = open_[size[open_] < most[open_]]
    return size


def _spans(hit: np.ndarray) -> bytes:
    """Starts and ends of the runs of True."""
    return np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0])))).astype("<i4").tobytes()


def _scan(b: Block | None, text_col: str, keep: list[str], again: bool) -> Callable:
    kept = [f.name for f in _FOUND]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, text_col):
            rows = []
            before = batch.select(kept).to_pylist() if again else None
            for w in words(batch.column(text_col), LETTERS_DIGITS):
                n, counts = len(w.bounds) - 1, np.diff(w.bounds)
                hit = np.zeros(len(w.hashes) + 1, dtype=np.int64)
                out = [[int(c), 0, b"", [], 0, None, None] for c in counts]
                here, test = _search(w, b) if b else (np.zeros(0, np.int64),) * 2
                if len(here):
                    np.add.at(hit, here, 1)
                    np.add.at(hit, here + b.length[test], -1)
                    size = _lengths(w, b, here, b.at[test], b.length[test])
                    row = np.searchsorted(w.bounds, here, side="right") - 1
                    item = b.item[b.at[test]]
                    for r, i in np.unique(np.stack([row, item]), axis=1).T:
                        out[r][3].append(b.ids[i])
                    best = np.lexsort((item, here, -size, row))
                    for k in best[np.unique(row[best], return_index=True)[1]]:
                        out[row[k]][4:] = int(size[k]), b.ids[item[k]], int(here[k] - w.bounds[row[k]])
                hit = np.cumsum(hit[:-1]) > 0
                for r in range(n):
                    own, x = hit[w.bounds[r] : w.bounds[r + 1]], out[r]
                    if again:
                        old = before[w.first_row + r]
                        for s, e in np.frombuffer(old["hit_spans"], "<i4").reshape(-1, 2):
                            own[s:e] = True
                        x[3] += old["items"]
                        if old["longest"] >= x[4]:
                            x[4:] = old["longest"], old["longest_item"], old["longest_at"]
                    if own.any():
                        x[1], x[2] = int(own.sum()), _spans(own)
                    x[3] = sorted(set(x[3]))
                rows += out
            types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.string()), pa.int64(), pa.string(), pa.int64()]
            found = [pa.array([x[k] for x in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + found, keep + kept)

    return run


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block_words: int = 1_000_000,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add to each document which of its words lie in passages shared with the benchmark.

    A passage is ``window`` consecutive words of an item, or a whole item of
    fewer words. Words are runs of letters, digits and non-ASCII characters;
    case of A-Z is ignored. New columns: ``n_words``; ``n_hit`` (words in
    such passages); ``hit_spans`` (32-bit
    little-endian starts and ends of the runs of shared words); ``items`` (ids
    as text, sorted, each once; a NULL id as ''); ``longest``, ``longest_item``
    and ``longest_at``: the longest match in words, its item and where it
    starts (0 and NULLs if there is none).

    NULL and empty texts have no words and match nothing, items without words
    or an empty benchmark match nothing, repeated rows are treated alike. Only
    the columns named in ``keep`` (default: all) stay; columns of ``docs`` named
    like a new one are replaced.
    """
    names = [f.name for f in _FOUND]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in names]
    out = docs.select(*dict.fromkeys([*keep, text_col]))
    blocks, again = benchmark_blocks(benchmark, item_id_col, item_text_col, window, block_words), False
    block = next(blocks, None)
    while True:
        following = next(blocks, None)
        columns = keep if following is None else list(dict.fromkeys([*keep, text_col]))
        schema = T.StructType([out.schema[c] for c in columns] + _FOUND)
        out = out.mapInArrow(_scan(block, text_col, columns, again), schema)
        if following is None:
            return out
        block, again = following, True


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", min_longest: int = 1, **options
) -> DataFrame:
    """Documents without a passage of the benchmark, with their own columns.

    Only matches of ``min_longest`` words or more count.
    """
    own = [f"own_{k}" for k in range(len(docs.columns))]  # so that no column clashes with a new one
    found = find_matches(docs.toDF(*own), benchmark, text_col=own[docs.columns.index(text_col)], **options)
    return found.where(F.col("longest") < min_longest).select(*own).toDF(*docs.columns)


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how much of it is shared with the benchmark and with which items."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = find_matches(docs, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
        "longest",
        "longest_item",
        "longest_at",
    )
