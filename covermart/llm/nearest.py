"""Exact top-k search by inner product over a Voronoi partition.

Queries and vectors are grouped by their nearest pivot. Each cell of vectors is
summed up by the few members closest to its pivot; the scores of a query against
these summaries bound its k-th best score from below. A group of queries (centre
``c``, radius ``r``, lowest bound ``b``) then needs only the vectors ``x`` with
``c.x + r|x| >= b``, and only these are copied to it. Every group is solved on
its own, in blocks of vectors of bounded size, and the blocks' best are merged.

On clustered vectors most copies fall away; on vectors without structure nearly
all are needed, and the work is that of comparing every query with every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GROUP_QUERIES = 1024
BLOCK_VECTORS = 16384
_AT_ONCE = 1 << 20  # scores held at a time
_EXACT = 1 << 20  # doubles add up products of smaller whole numbers exactly


def _column(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """Vectors of whole numbers, stored as bytes, as one matrix."""
    data = b"".join(batch.column(name).to_pylist())
    return np.frombuffer(data, dtype=np.int64).reshape(-1, width)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices."""
    if max((np.abs(x).max(initial=0) for x in (a, b))) < _EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, width: int) -> DataFrame:
    """Columns vec_id and v: floor(scale * x) of each component, for vectors without NULL or non-finite ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("v")
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            rows = np.zeros((len(column), width))
            owner = np.repeat(np.arange(len(column)), sizes)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rows[owner, place] = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            good = np.isfinite(rows).all(axis=1)
            limit = float(1 << 62)
            whole = np.clip(np.floor(rows[good] * scale), -limit, limit).astype(np.int64)
            ids = batch.column("vec_id").filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes() for x in whole], pa.binary())], ["vec_id", "v"])

    given = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"))
    given = given.where("vec_id is not null and v is not null and size(v) > 0 and not exists(v, x -> x is null)")
    return given.mapInArrow(run, "vec_id long, v binary")


def _nearest_pivot(pivots: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _column(batch, "v", pivots.shape[1]).astype(float)
            far = (v**2).sum(axis=1)[:, None] - 2 * v @ pivots.T + (pivots**2).sum(axis=1)
            cell = far.argmin(axis=1)
            near = np.sqrt(np.maximum(far[np.arange(len(v)), cell], 0))
            columns = [pa.array(cell.astype(np.int32)), pa.array(near)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["vec_id", "v", "cell", "far"])

    return run


def _bounds(summary_ids: np.ndarray, summary: np.ndarray, k: int) -> Callable:
    """Add to each query a lower bound of its k-th best score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _column(batch, "v", summary.shape[1])
            scores = _product(v, summary).astype(float)
            scores[batch.column("vec_id").to_numpy()[:, None] == summary_ids] = -np.inf
            best = -np.partition(-scores, k - 1, axis=1)[:, k - 1] if len(summary) >= k else np.full(len(v), -np.inf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best)], [*batch.schema.names, "bound"])

    return run


def _needed(groups: np.ndarray, centres: np.ndarray, radius: np.ndarray, bound: np.ndarray, blocks: int) -> Callable:
    """Copy each vector to the groups of queries that may need it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _column(batch, "v", centres.shape[1]).astype(float)
            size = np.sqrt((v**2).sum(axis=1))
            most = v @ centres.T + size[:, None] * radius
            most += 1e-6 * (1 + np.abs(most))  # more than rounding can take away
            for k in range(len(groups)):
                own = np.flatnonzero(most[:, k] >= bound[k])
                if len(own):
                    part = batch.take(pa.array(own))
                    block = (part.column("vec_id").to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                    columns = [pa.array(np.full(len(own), groups[k])), pa.array((block % np.uint64(blocks)).astype(np.int32))]
                    yield pa.RecordBatch.from_arrays([*columns, *part.columns], ["grp", "block", "vec_id", "v"])

    return run


def _solve(width: int, k: int) -> Callable:
    names = ["query_id", "vec_id", "score"]

    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        ids, query_ids = data.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        out = [np.zeros((3, 0), np.int64)]
        if len(ids) and len(query_ids):
            order = np.argsort(ids, kind="stable")
            ids, v, q = ids[order], _column(data, "v", width)[order], _column(queries, "v", width)
            step = max(1, _AT_ONCE // len(ids))
            for first in range(0, len(q), step):
                scores, own = _product(q[first : first + step], v), query_ids[first : first + step]
                other = own[:, None] != ids
                for row, (s, o) in enumerate(zip(scores, other)):
                    at = np.flatnonzero(o)
                    if len(at) > k:
                        least = np.partition(s[at], len(at) - k)[len(at) - k]
                        at = at[s[at] >= least]
                    at = at[np.argsort(-s[at], kind="stable")[:k]]
                    out.append(np.stack([np.full(len(at), own[row]), ids[at], s[at]]))
        return pa.table(list(np.concatenate(out, axis=1)), names)

    return run


def top_k(
    vectors: DataFrame,
    is_query: str,
    *,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 64,
) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, as query_id, rank, vec_id, score.

    Queries are the rows of ``vectors`` that the SQL condition ``is_query`` (on
    ``vec_id``) picks; a query is not its own neighbour. Components count as
    floor(scale * x), so scores are whole numbers and the result is exact. Ties
    go to the smaller id; a query with fewer candidates gets them all.

    Rows with a NULL id or vector, or a NULL or non-finite component, take no
    part. A shorter vector counts as 0 beyond its end. Of rows that repeat an
    id, all are candidates for other ids. Other columns are left out.
    """
    width = vectors.agg(F.max(F.size(vector_col))).first()[0] or 0
    spark = vectors.sparkSession
    if width < 1:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    data = whole_vectors(vectors, id_col, vector_col, scale, width)
    queries = data.where(is_query)
    n, n_queries = data.count(), queries.count()
    # Several cells for any table; each copies vectors anew, so their number grows slowly with
    # the vectors until groups of queries are full.
    wanted = max(1, min(256, max(n.bit_length() // 2, n_queries // GROUP_QUERIES)))
    chosen = data.select("v").distinct().orderBy(F.xxhash64("v")).limit(wanted).collect()
    if not chosen or not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.stack([np.frombuffer(r.v, np.int64) for r in chosen]).astype(float)
    celled = "vec_id long, v binary, cell int, far double"
    nearest = Window.partitionBy("cell").orderBy("far", "vec_id")
    cells = data.mapInArrow(_nearest_pivot(pivots), celled)
    summary = cells.withColumn("r", F.row_number().over(nearest)).where(F.col("r") <= max(4 * k, 64)).collect()
    summary_ids = np.array([r.vec_id for r in summary])
    summary_vectors = np.stack([np.frombuffer(r.v, np.int64) for r in summary])

    # A cell with many queries is solved as several groups.
    queries = queries.mapInArrow(_nearest_pivot(pivots), celled)
    sizes = {r.cell: r["count"] for r in queries.groupBy("cell").count().collect()}
    groups_of = {cell: -(-n // GROUP_QUERIES) for cell, n in sizes.items()}
    parts = F.create_map(*[F.lit(x) for pair in groups_of.items() for x in pair])[F.col("cell")]
    queries = queries.mapInArrow(_bounds(summary_ids, summary_vectors, k), celled + ", bound double")
    queries = queries.withColumn("grp", F.col("cell") + 256 * F.pmod(F.xxhash64("vec_id"), parts))
    groups = queries.groupBy("grp").agg(F.max("far").alias("radius"), F.min("bound").alias("bound")).collect()
    group_ids = np.array([r.grp for r in groups], dtype=np.int64)
    blocks = -(-n // BLOCK_VECTORS)
    copy = _needed(
        group_ids, pivots[group_ids % 256], np.array([r.radius for r in groups]), np.array([r.bound for r in groups]), blocks
    )
    copied = data.mapInArrow(copy, "grp long, block int, vec_id long, v binary")
    asked = queries.select("grp", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "v")
    solved = (
        asked.groupBy("grp", "block")
        .cogroup(copied.groupBy("grp", "block"))
        .applyInArrow(_solve(width, k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = solved.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of every twentieth one."""
    return top_k(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id % 20 = 0")
