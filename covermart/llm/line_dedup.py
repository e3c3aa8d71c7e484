"""Removal of lines that repeat an earlier line, word for word or but for one word.

Two lines are one word edit apart exactly when deleting one word from one or
both gives the same rest: at the same place in both (a changed word), or in the
longer line only (an added or missing word). So each line emits its variants
with one word deleted as hashed keys, and equal keys are joined; the place of
the deletion, kept beside the key, verifies the distance. Lines are long, and
few have such a neighbour, so a cheaper join goes first: lines one edit apart
share their first or their last half, and only lines that share a half with a
different line emit variants.

Equal keys are streamed in sorted order with the earliest line in hand, so a
line that a third of all documents hold needs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.llm.words import Words, mix, words
from covermart.session import durable

_BASE = 0xD6E8FEB86659FD93
_FIELDS = {"key": pa.int64(), "kind": pa.int32(), "hash": pa.int64(), "id": pa.int64(), "doc": pa.int64(), "line": pa.int32()}
_ROWS = ", ".join(f"{n} {'int' if t == pa.int32() else 'long'}" for n, t in _FIELDS.items())
EQUAL, HALF = 0, 1


class Lines:
    """The lines of a slice of texts that hold words, and hashes of any of their word sequences."""

    def __init__(self, w: Words) -> None:
        breaks = np.flatnonzero(w.data == 10)
        before = np.searchsorted(breaks, w.starts)
        row = w.rows()
        edge = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (before[1:] != before[:-1]))) if len(row) else [])
        self.first, self.last = edge, np.append(edge[1:], len(row))
        self.row = row[edge]
        self.number = before[edge] - np.searchsorted(breaks, w.edges[:-1])[self.row]
        n = len(row) + 1
        power = np.full(n, _BASE, dtype=np.uint64)
        power[0] = 1
        inverse = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        inverse[0] = 1
        self.power, self.inverse = np.multiply.accumulate(power), np.multiply.accumulate(inverse)
        self.total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(w.hashes * self.power[:-1])))

    def rest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (self.total[last] - self.total[first]) * self.inverse[first]

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Of the words from ``first`` to before ``last``."""
        return mix(self.rest(first, last) + (last - first).astype(np.uint64))

    def without_one(self, first: int, last: int) -> np.ndarray:
        """Of a line's words without the first, the second and so on."""
        at = np.arange(first, last)
        ends = self.rest(at + 1, np.full(len(at), last)) * self.power[at - first]
        return mix(self.rest(np.full(len(at), first), at) + ends + np.uint64(last - first - 1))


def _batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(t) for c, t in zip(columns, _FIELDS.values())]
    return pa.RecordBatch.from_arrays(arrays, list(_FIELDS))


def _line_keys(min_words: int, near_words: int) -> Callable:
    """Each line under its own hash and, if long enough, under hashes of its halves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, docs = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "doc"))
            for w in words(batch.column("text")):
                lines = Lines(w)
                size = lines.last - lines.first
                own = np.flatnonzero(size >= min_words)
                near = own[size[own] >= near_words]
                hashes = lines.hashes(lines.first, lines.last)
                found = [(hashes[own], own, EQUAL)]
                for tag in (size[near] - 1, size[near]):  # lines of as many words or one more; or one fewer
                    half, salt = tag // 2, mix(tag.astype(np.uint64))
                    head = lines.hashes(lines.first[near], lines.first[near] + half)
                    tail = lines.hashes(lines.last[near] - half, lines.last[near])
                    found += [(mix(head + salt), near, HALF), (mix(tail ^ salt), near, HALF)]
                key, line = (np.concatenate([f[k] for f in found]) for k in (0, 1))
                kind = np.repeat([f[2] for f in found], [len(f[1]) for f in found])
                at = w.first_row + lines.row[line]
                yield _batch([key, kind, hashes[line], ids[at], docs[at], lines.number[line]])

    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _collected(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of (key, kind, hash, id, doc, line) in batches."""
    out: list[tuple] = []
    for row in rows:
        out.append(row)
        if len(out) == 50_000:
            yield _batch([np.array(c) for c in zip(*out)])
            out = []
    if out:
        yield _batch([np.array(c) for c in zip(*out)])


def _equal_and_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and hash: copies of an earlier line (kind EQUAL), and the first
    occurrence of each line that shares a half with a different one (kind HALF)."""

    def found():
        first = last = None  # the first row of the key, and the last one read
        alone = True
        for row in _rows(batches):
            key, kind, text = row[:3]
            if first is None or (key, kind) != first[:2]:
                first, alone = row, True
            elif kind == EQUAL:
                if row[4:] != first[4:]:
                    yield row
            elif text != last[2]:
                if alone:
                    yield first
                    alone = False
                yield row
            last = row

    return _collected(found())


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The given lines (numbers in ``lines``) as they are (kind -1) and without one word (kind: its place)."""
    for batch in batches:
        ids, docs = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "doc"))
        wanted = batch.column("lines").to_pylist()
        for w in words(batch.column("text")):
            lines = Lines(w)
            hashes = lines.hashes(lines.first, lines.last)
            found = []
            for k in range(len(lines.row)):
                at = w.first_row + lines.row[k]
                if lines.number[k] in wanted[at]:
                    keys = np.append(hashes[k], lines.without_one(lines.first[k], lines.last[k]))
                    n = len(keys)
                    found.append([keys, np.arange(-1, n - 1), *(np.full(n, x) for x in (hashes[k], ids[at], docs[at], lines.number[k]))])
            if found:
                yield _batch([np.concatenate(c) for c in zip(*found)])


def _near_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, kind and position: lines one word edit away from an earlier one."""

    def found():
        key = whole = kind = None
        whole_stays, last = True, None
        for row in _rows(batches):
            if row == last:  # a row given twice is no copy of itself
                continue
            last = row
            if row[0] != key:
                key, whole, kind, whole_stays = row[0], None, None, True
            place = row[3:]
            if row[1] == -1:
                whole = whole or row
                continue
            if whole and whole[3:] < place:  # an earlier line is this one without a word
                yield row
            elif whole and whole_stays:
                whole_stays = False
                yield whole
            if row[1] != kind:
                kind = row[1]
            else:  # an earlier line has another word here
                yield row

    return _collected(found())


def repeated_lines(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = 1, near_words: int = 8
) -> DataFrame:
    """Lines that repeat an earlier one, as ``doc`` (a hash of id and text) and ``lines`` (numbers from 0).

    Earlier means a smaller id (NULL first), then a smaller line number. Every line
    that holds words counts, unless ``min_words`` asks for more of them (a long line
    in a script without spaces is a single word); from ``near_words`` words on, one
    word may differ, be added or be missing. White space parts words, and case of
    A-Z is ignored.
    """
    return _repeated(docs.withColumn("doc", F.xxhash64(id_col, text_col)), id_col, text_col, min_words, near_words)


def _repeated(docs: DataFrame, id_col: str, text_col: str, min_words: int, near_words: int) -> DataFrame:
    ident = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id")
    text = F.col(text_col).alias("text")
    keys = docs.select(ident, "doc", text).mapInArrow(_line_keys(min_words, near_words), _ROWS)
    order = ["key", "kind", "hash", "id", "doc", "line"]
    first = durable(keys.repartition("key").sortWithinPartitions(*order).mapInArrow(_equal_and_near, _ROWS))
    near = first.where(F.col("kind") == HALF).groupBy("doc").agg(F.collect_set("line").alias("lines"))
    variants = docs.join(near, "doc").select(ident, "doc", text, "lines").mapInArrow(_variants, _ROWS)
    order = ["key", "kind", "id", "doc", "line"]
    copies = variants.repartition("key").sortWithinPartitions(*order).mapInArrow(_near_copies, _ROWS)
    copies = copies.union(first.where(F.col("kind") == EQUAL))
    return copies.groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str | None = None,
    min_words: int = 1,
    near_words: int = 8,
) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; the earliest of each stays.

    All documents and columns are returned; a text whose lines all go becomes
    empty, and one that loses none keeps its exact text. NULL texts stay NULL.
    Rows that repeat both id and text are one document and keep the same lines.
    ``removed_col`` names a new column for the numbers of the removed lines.
    """
    columns = docs.columns
    own = [f"own_{k}" for k in range(len(columns))]  # so that no column clashes with a new one
    ident, text = own[columns.index(id_col)], own[columns.index(text_col)]
    given = docs.toDF(*own).withColumn("doc", F.xxhash64(ident, text))
    found = _repeated(given, ident, text, min_words, near_words)  # both joins deal out the same texts, once
    joined = given.join(found, "doc", "left")
    kept = F.filter(F.split(text, "\n"), lambda x, k: ~F.array_contains("lines", k))
    joined = joined.withColumn(text, F.when(F.col("lines").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
    result = joined.select(*own, *([F.coalesce("lines", F.array().cast("array<int>"))] if removed_col else []))
    return result.toDF(*columns, *([removed_col] if removed_col else []))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and the numbers of the lines that went."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs, removed_col="removed_lines")
