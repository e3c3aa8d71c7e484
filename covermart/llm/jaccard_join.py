"""Exact Jaccard self-join of documents on word n-grams, as groups of linked documents.

Two sets of similar size that agree enough differ in at most ``d`` members. If
all n-grams are dealt by their hash into more than ``d`` slices, such sets are
equal in one slice at least. So each document goes to one tile per slice, named by its
size band, the slice and a hash of its members there, and every pair that can
link shares a tile. Within a tile, small bitmaps are compared: each bit in which
two bitmaps differ takes one member from the possible overlap. Pairs that pass
make families; within a family the sorted n-gram arrays are intersected.

Copies with equal sets are one node from the start, and in a tile or a family
only as many pairs are followed as it takes to connect it, so large groups of
copies are never spelled out as pairs. Tiles and families of more than
``BLOCK`` different sets are split into pairs of blocks for several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.llm.components import connected_components
from covermart.llm.words import cut, mix, runs, words
from covermart.session import durable
from covermart.sources.publish import stored

BLOCK = 4096
_BAND = 1.4  # sizes of a band differ by this factor at most
_SEED = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; one of fewer words has its whole sequence as one."""
    for w in words(texts):
        grams, at = runs(w, length)
        edge = np.searchsorted(at, w.bounds)
        for k in range(len(w.bounds) - 1):
            own = grams[edge[k] : edge[k + 1]]
            if not len(own) and w.bounds[k] < w.bounds[k + 1]:
                own = np.full(1, w.bounds[k + 1] - w.bounds[k], dtype=np.uint64)
                for h in w.hashes[w.bounds[k] : w.bounds[k + 1]]:
                    own = mix(own * _SEED + h)
            yield np.unique(own)


def bitmap(members: np.ndarray) -> np.ndarray:
    """One bit per two members or so; each member flips one, so two bitmaps differ in no more bits than
    their sets differ in members. Halves of a bitmap combine into the next smaller one."""
    size = 64
    while 2 * size < len(members):
        size *= 2
    bits = np.bincount((members & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.uint64)


def _key(members: np.ndarray) -> int:
    """One number that stands for a whole set."""
    return int(mix(members).sum(dtype=np.uint64).view(np.int64))


class Bands:
    """Size bands for one threshold in percent, and how many slices each needs."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.first = [1]
        while self.first[-1] < 1 << 40:
            self.first.append(max(self.first[-1] + 1, int(self.first[-1] * _BAND)))

    def of(self, size: int) -> range:
        """The bands in which a set meets partners of at most its own size."""
        low, own = np.searchsorted(self.first, [-(-size * self.percent // 100), size], side="right") - 1
        return range(int(low), int(own) + 1)

    @lru_cache(maxsize=None)
    def slices(self, band: int) -> tuple[int, int]:
        """Number of slices, and how many of them are equal at least in sets that link.

        So many that few sets of the band have as many empty slices as are
        equal for sure; the others then need no tiles for empty slices.
        """
        low, high = self.first[band], self.first[band + 1] - 1
        differ = high * (100 - self.percent) // self.percent
        n = differ + 1
        while n < 2 * differ and n - differ < 1.5 * n * math.exp(-low / n) + 1:
            n += 1
        return n, n - differ

    def tiles(self, members: np.ndarray) -> np.ndarray:
        """The tiles of a set (sorted hashes)."""
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(members))))
        found = []
        for band in self.of(len(members)) if len(members) else []:
            n, equal = self.slices(band)
            own = (members >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
            edge = np.searchsorted(own, np.arange(n + 1, dtype=np.uint64))
            place = np.arange(n, dtype=np.uint64) + np.uint64(band << 40)
            tiles, full = mix(total[edge[1:]] - total[edge[:-1]] + mix(place)), edge[1:] > edge[:-1]
            found.append(tiles if n - np.count_nonzero(full) >= equal else tiles[full])
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def link_forest(sizes: np.ndarray, bitmaps: list[np.ndarray], percent: int, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever is linked among some sets, without a link too many.

    Without ``sets``, pairs count as linked if their bitmaps allow it.
    """
    if sets is None and len(sizes) == 2 and len(bitmaps[0]) == len(bitmaps[1]):  # by far the most frequent case
        differ = int(np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum())
        near = differ * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent)
        return [(0, 1)] if near and 100 * min(sizes) >= percent * max(sizes) else []
    width = min(map(len, bitmaps))
    folded = np.stack([np.bitwise_xor.reduce(b.reshape(-1, width), axis=0) for b in bitmaps])
    order = np.argsort(sizes, kind="stable")
    size, bits = sizes[order], folded[order]
    root, links = np.arange(len(size)), []
    for i in range(1, len(size)):
        low = int(np.searchsorted(size[:i], -(-int(size[i]) * percent // 100)))
        differ = np.bitwise_count(bits[low:i] ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(differ * (100 + percent) <= (size[low:i] + size[i]) * (100 - percent))
        near = near[np.argsort(differ[near], kind="stable")] + low
        while len(near):
            j = near[0]
            if sets is not None:
                both = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if 100 * both < percent * (size[i] + size[j] - both):
                    near = near[1:]
                    continue
            links.append((int(order[i]), int(order[j])))
            root[root == root[j]] = root[i]
            near = near[root[near] != root[i]]
    return links


def _signatures(id_col: str, text_col: str, length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, text_col):
            sets = ngram_sets(batch.column(text_col), length)
            rows = [(len(s), _key(s), bitmap(s).tobytes()) for s in sets]
            size, key, bits = zip(*rows) if rows else ((), (), ())
            columns = [pa.array(size, pa.int64()), pa.array([k if n else None for k, n in zip(key, size)], pa.int64()), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *columns], [id_col, "n_shingles", "key", "bits"])

    return run


def _tiles(text_col: str, length: int, bands: Bands) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, text_col):
            tiles, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for members in ngram_sets(batch.column(text_col), length):
                tiles.append(bands.tiles(members))
                keys.append(np.full(len(tiles[-1]), _key(members)))
            columns = [pa.array(np.concatenate(tiles).view(np.int64)), pa.array(np.concatenate(keys))]
            yield pa.RecordBatch.from_arrays(columns, ["tile", "key"])

    return run


def _shared_tiles(block: int) -> Callable:
    """Of sorted (tile, key) rows, those of tiles with two keys or more; large tiles as pairs of blocks."""

    def finish(tile: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        new = np.concatenate(([True], (tile[1:] != tile[:-1]) | (key[1:] != key[:-1]))) if len(tile) else np.zeros(0, bool)
        tile, key = tile[new], key[new]
        _, group, sizes = np.unique(tile, return_inverse=True, return_counts=True)
        many = sizes[group] > 1
        tile, key, blocks = tile[many], key[many], -(-sizes[group][many] // block)
        out = [(tile[blocks == 1], key[blocks == 1])]
        for n in np.unique(blocks[blocks > 1]):
            own, ids = tile[blocks == n].view(np.uint64), key[blocks == n]
            part = mix(ids.view(np.uint64)) % np.uint64(n)
            for other in range(n):
                a, b = np.minimum(part, np.uint64(other)), np.maximum(part, np.uint64(other))
                out.append((mix(own + mix(a * np.uint64(n) + b + np.uint64(1))).view(np.int64), ids))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["tile", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            tile, key = (np.concatenate((r, batch.column(c).to_numpy())) for r, c in zip(rest, ("tile", "key")))
            cut = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0  # the last tile may go on
            rest = tile[cut:], key[cut:]
            if cut:
                yield finish(tile[:cut], key[:cut])
        yield finish(*rest)

    return run


def _link(percent: int, names: list[str]) -> Callable:
    """Forests of links of groups of rows that lie together: group, node, size, bitmap and perhaps members."""

    def groups(batches):
        rest: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in names)):
                if rest and rest[0][0] != row[0]:
                    yield rest
                    rest = []
                rest.append(row)
        if rest:
            yield rest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: dict[tuple[int, int], None] = {}

        def batch():
            return pa.RecordBatch.from_arrays([pa.array([e[k] for e in out], pa.int64()) for k in (0, 1)], ["a", "b"])

        for rows in groups(batches):
            nodes = [r[1] for r in rows]
            if len(names) == 4 and len(rows) == 2 and tuple(nodes) in out:
                continue
            sets = [np.frombuffer(r[4], np.uint64) for r in rows] if len(names) == 5 else None
            found = link_forest(np.array([r[2] for r in rows]), [np.frombuffer(r[3], np.uint64) for r in rows], percent, sets)
            out.update(dict.fromkeys((nodes[min(e)], nodes[max(e)]) for e in found))
            if len(out) > 100_000:
                yield batch()
                out = {}
        yield batch()

    return run


def _members(text_col: str, length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches, text_col):
            sets, keys = list(ngram_sets(batch.column(text_col), length)), batch.column("key").to_numpy()
            own = pa.array([k == _key(s) for k, s in zip(keys, sets)], pa.bool_())  # an id may have several texts
            columns = [*(batch.column(c) for c in names), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "members"]).filter(own)

    names = ["family", "node", "n_shingles", "bits"]
    return run


def similar_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents that are linked by similar n-gram sets.

    A document's set holds its distinct runs of ``length`` words (white space
    parts words, case of A-Z is ignored); one of fewer words has its whole
    sequence. Two documents link if their sets' intersection is at least
    ``percent`` percent of their union. Returns the id, ``n_shingles`` (the
    set's size) and ``component_id``: the smallest id that can be reached by
    links, the own one included.

    Ids are whole numbers; a NULL id gets the group its text belongs to, and
    rows that share an id but not a text are grouped by their texts. Documents without words link with
    nothing. Other columns are left out.
    """
    given = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    signed = given.mapInArrow(_signatures(id_col, "text", length), f"{id_col} long, n_shingles long, key long, bits binary")
    signed = durable(signed)
    nodes = signed.where("key is not null").groupBy("key").agg(
        F.min(id_col).alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits")
    )
    nodes = durable(nodes.where("node is not null"))

    tiles = given.select("text").mapInArrow(_tiles("text", length, Bands(percent)), "tile long, key long")
    shared = tiles.repartition("tile").sortWithinPartitions("tile", "key").mapInArrow(_shared_tiles(BLOCK), "tile long, key long")
    rows = shared.join(nodes, "key").select("tile", "node", "n_shingles", "bits")
    names = ["tile", "node", "n_shingles", "bits"]
    likely = rows.repartition("tile").sortWithinPartitions("tile", "node").mapInArrow(_link(percent, names), "a long, b long")
    families = stored(connected_components(likely).withColumnRenamed("component", "family"), "families")

    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    part = F.pmod(F.xxhash64("node"), F.col("blocks"))
    asked = families.join(sizes, "family").join(nodes, "node").withColumn("part", part)
    near = given.join(families.select(F.col("node").alias(id_col)), id_col, "left_semi")  # few texts, as a rule
    texts = near.join(asked, F.col(id_col) == F.col("node"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    texts = texts.withColumn("other", other).withColumn(
        "family", F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other"))
    )
    schema = "family long, node long, n_shingles long, bits binary, members binary"
    members = texts.select("text", "key", "family", "node", "n_shingles", "bits").mapInArrow(_members("text", length), schema)
    members = members.repartition("family").sortWithinPartitions("family", "node")
    links = members.mapInArrow(_link(percent, ["family", "node", "n_shingles", "bits", "members"]), "a long, b long")
    groups = connected_components(links)

    labels = nodes.join(groups, "node", "left").select("key", F.coalesce("component", "node").alias("component_id"))
    return signed.join(labels, "key", "left").select(
        id_col, "n_shingles", F.coalesce("component_id", F.col(id_col)).alias("component_id")
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group under 3-word n-grams at 90 percent similarity."""
    return similar_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), length=3, percent=90)
