"""A Merkle manifest of a dataset: one digest for everything, and a proof for each document.

Each source has a tree whose leaves are its documents' digests in order of id. While
more than one node remains, every ``FAN`` consecutive ones become the digest of
their digests. The sources' own digests, in order of source, are joined in the
same way. Whoever holds the last digest, the root, can check one document with the
siblings on its way up, without the rest of the data.

The leaves are never sorted to be numbered. Ids are set bits in a bitmap per source,
kept as 64-bit words, of which only those with a bit are stored. The bits of a word
are counted into a directory of running sums. A document's place is its word's
sum plus the bits before its own. The directory works in steps of 16 bits, so no group in it
has more than 65,536 rows, whatever the source.

Places then put digests into slots: ``SPAN`` consecutive nodes, three levels of a tree,
are one task's group at most, and one row goes up from each. Going down again, each
group gets the siblings above it and adds its own.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermart.session import durable

FAN = 16
SPAN_BITS = 12
SPAN = 1 << SPAN_BITS  # FAN ** 3
DIGIT = 16  # bits of a word's number that one step of the directory counts over
SOURCES = ""  # the name of the tree over all sources; a source's own begins with a sign

NODES = "tree string, place long, size long, digest string"
PATHS = "tree string, place long, before array<string>, after array<string>"


def digest(parts: Iterable[str]) -> str:
    """Lower-case hex SHA-256 of the joined parts."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 over a row's fields, each as byte length, colon and value, or ``-`` if NULL."""
    text = [f.cast("string") for f in fields.values()]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*sized), 256)


def _starts(counts: DataFrame, steps: int) -> DataFrame:
    """``counts`` (tree, word, n) with ``start``: the sum of ``n`` over smaller words of the tree."""
    group = F.shiftright("word", DIGIT) if steps else F.lit(0).cast("long")
    counts = counts.withColumn("group", group)
    earlier = Window.partitionBy("tree", "group").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if steps:
        groups = counts.groupBy("tree", F.col("group").alias("word")).agg(F.sum("n").alias("n"))
        above = _starts(groups, steps - 1).select("tree", F.col("word").alias("group"), F.col("start").alias("above"))
        counts = counts.join(above, ["tree", "group"]).withColumn("start", F.col("start") + F.col("above"))
    return counts.select("tree", "word", "n", "start")


def _placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves with their place in their source's order of ids, and the size of each source's tree."""
    word, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(63).cast("int")
    shifted = lambda start: F.call_function("shiftleft", F.lit(start).cast("long"), bit)
    bitmap = durable(leaves.groupBy("tree", word.alias("word")).agg(F.bit_or(shifted(1)).alias("bits")))
    counts = bitmap.select("tree", "word", F.bit_count("bits").cast("long").alias("n"))
    directory = _starts(counts, 3).drop("n").join(bitmap, ["tree", "word"])
    sizes = counts.groupBy("tree").agg(F.sum("n").alias("size"))
    rank = F.col("start") + F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1))))
    placed = leaves.withColumn("word", word).join(directory, ["tree", "word"]).withColumn("place", rank)
    return placed.drop("word", "bits", "start").join(sizes, "tree"), sizes


def _numbered(names: DataFrame) -> DataFrame:
    """Distinct ``tree`` names with their ``place`` in byte order, however many there are."""
    ordered = durable(names.orderBy("tree").select("tree", F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33)
    # One row per task of the sort.
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.col("at").bitwiseAND((1 << 33) - 1)
    return ordered.withColumn("part", part).join(starts, "part").select("tree", (within + F.col("start")).alias("place"))


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The given nodes and the levels above them, up to the single one that stands for the group."""
    levels = [digests]
    while len(levels) < 4 if size > SPAN else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(below[k : k + FAN]) for k in range(0, len(below), FAN)])
    return levels


def _raise(group: pa.Table) -> pa.Table:
    """One node in place of a group of consecutive ones."""
    nodes = group.sort_by("place").to_pydict()
    size = nodes["size"][0]
    (top,) = _levels(nodes["digest"], size)[-1]
    row = {"tree": nodes["tree"][0], "place": nodes["place"][0] // SPAN, "size": -(-size // SPAN), "digest": top}
    return pa.Table.from_pylist([row])


def _siblings(group: pa.Table, above: pa.Table) -> Iterable[tuple[int, list[str], list[str]]]:
    """For each node of a sorted group, by level up to the root: the siblings before it and those after it."""
    levels = _levels(group["digest"].to_pylist(), group["size"][0].as_py())
    (higher,) = above.select(["before", "after"]).to_pylist()
    for k in range(len(levels[0])):
        before, after, at = [], [], k
        for level in levels[:-1]:
            first = at - at % FAN
            before.append("".join(level[first:at]))
            after.append("".join(level[at + 1 : first + FAN]))
            at //= FAN
        yield k, before + higher["before"], after + higher["after"]


def _lower(group: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings on the way from each node of a group to the root."""
    group = group.sort_by("place")
    found = [(b, a) for _, b, a in _siblings(group, above)]
    lists = [pa.array(x, pa.list_(pa.string())) for x in zip(*found)]
    return pa.Table.from_arrays([group["tree"], group["place"], *lists], ["tree", "place", "before", "after"])


def _prove(group: pa.Table, above: pa.Table) -> pa.Table:
    """Each leaf's proof and the root that follows from the digest found now."""
    group = group.sort_by("place")
    found = group["found"].to_pylist()
    proofs, folded = [], []
    for k, before, after in _siblings(group, above):
        proofs.append(digest(x for pair in zip(before, after) for x in pair))
        value = found[k]
        for b, a in zip(before, after):
            value = digest((b, value, a))
        folded.append(value)
    kept = group.select(["tree", "id", "n_rows", "digest"])
    return kept.append_column("proof", pa.array(proofs, pa.string())).append_column("folded", pa.array(folded, pa.string()))


def _grouped(nodes: DataFrame):
    return nodes.groupBy("tree", F.shiftright("place", SPAN_BITS).alias("chunk"))


def _climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes after each three levels, up to one node per tree; ``largest`` is the size of the largest tree."""
    stages = [nodes]
    while largest > 1:
        stages.append(durable(_grouped(stages[-1].select("tree", "place", "size", "digest")).applyInArrow(_raise, NODES)))
        largest = -(-largest // SPAN)
    return stages


def _descend(stages: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The paths of the first stage's nodes, from those of the nodes above the last one."""
    for nodes in reversed(stages):
        paths = _grouped(nodes).cogroup(paths.groupBy("tree", "place")).applyInArrow(_lower, PATHS)
    return paths


def verified_manifest(
    docs: DataFrame, fields: list[str], *, id_col: str = "doc_id", source_col: str = "source", found: dict[str, str] | None = None
) -> DataFrame:
    """Build the manifest of ``docs`` and check each document against it.

    A document's digest covers ``fields``, in that order. ``found`` may name columns that
    hold a field's value as it is found now; without it documents are checked as given.
    Returns one row per source and id: the id, ``leaf``, ``subroot`` (of its source),
    ``root``, ``proof_sha256`` (digest of the siblings on its way up), ``folded_root``
    (worked out from the values found and the siblings), ``verified`` (it equals the
    root), the source and ``n_rows``.

    NULL sources are a source of their own, before all others. Rows that repeat source and
    id are one leaf, that of the smallest digest, and ``n_rows`` counts them; rows without
    an id count as having the smallest possible one. Only the named columns are read. An
    empty table gives no rows.
    """
    own = {f: F.col(f) for f in fields}
    now = {f: F.col((found or {}).get(f, f)) for f in fields}
    source = F.col(source_col).cast("string")
    same = F.lit(True)
    for f in found or {}:
        same = same & own[f].eqNullSafe(now[f])
    rows = docs.select(
        F.when(source.isNull(), "-").otherwise(F.concat(F.lit("="), source)).alias("tree"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
        row_digest(own).alias("digest"),
        F.when(~same, row_digest(now)).alias("changed"),
    )
    first = F.min(F.struct("digest", F.coalesce("changed", "digest").alias("found"))).alias("first")
    leaves = durable(rows.groupBy("tree", "id").agg(F.count("*").alias("n_rows"), first).select("tree", "id", "n_rows", "first.*"))

    placed, sizes = _placed(leaves)
    placed = durable(placed)
    n_sources, largest = sizes.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    stages = _climb(placed, largest)
    subroots = stages[-1].select("tree", F.col("digest").alias("subroot"))
    over = subroots.join(_numbered(subroots.select("tree")), "tree")
    tops = durable(over.select(F.lit(SOURCES).alias("tree"), "place", F.lit(n_sources).cast("long").alias("size"), F.col("subroot").alias("digest")))
    upper = _climb(tops, n_sources)

    none = F.array().cast("array<string>")
    start = upper[-1].select("tree", "place", none.alias("before"), none.alias("after"))
    of_sources = _descend(upper[:-1], start)
    above = over.join(of_sources.drop("tree"), "place").select("tree", F.lit(0).cast("long").alias("place"), "before", "after")
    above = _descend(stages[1:-1], durable(above))
    proven = _grouped(placed).cogroup(above.groupBy("tree", "place")).applyInArrow(
        _prove, "tree string, id long, n_rows long, digest string, proof string, folded string"
    )
    root = F.lit(upper[-1].first().digest if n_sources else None).cast("string")
    return proven.join(subroots, "tree").select(
        F.when(F.col("id") > -(1 << 63), F.col("id")).alias(id_col),
        F.col("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == root).alias("verified"),
        F.when(F.col("tree") != "-", F.substring("tree", 2, 1 << 30)).alias(source_col),
        "n_rows",
    )
