"""Quality classification by co-training on two views of a document.

One classifier sees the text: shares of character kinds, repetition and the
presence of telling words. The other sees page metadata: source, language and
length. Both start from the labelled documents. In each round each of them
labels the unlabelled documents it is sure about for the other one to learn
from. In the end both are calibrated on labelled documents that neither learned
from, and their calibrated log odds are combined.

Fitting uses a bounded sample (``labelled`` and ``unlabelled`` documents at
most); scoring is one scan of all whole texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covermart.llm.words import cut, text_buffers, words

TELLING_WORDS = 300
METADATA_SLOTS = 256
ROUNDS = 3
SURE = 3.0  # log odds from which on a view labels for the other
METADATA = ("source", "lang", "n_chars")

_KINDS = [
    range(0x41, 0x5B),  # capitals
    range(0x30, 0x3A),  # digits
    b" \t\r\n",
    b"\n",
    b".,;:'\"-",
    b"!?",
    b"|",
    b"#$%&*@^~+=_/\\<>{}[]()`",
]
N_SHAPES = len(_KINDS) + 5


def text_shapes(texts: pa.Array) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    """Per text: shares of character kinds, repetition and lengths; and (text, distinct word hashes) of each."""
    offsets, data = text_buffers(texts)
    n = len(offsets) - 1
    shapes, found = np.zeros((n, N_SHAPES), dtype=np.float64), []
    size = np.maximum(np.diff(offsets), 1)
    own = data[offsets[0] : offsets[-1]]
    edge = offsets - offsets[0]
    for k, kind in enumerate(_KINDS):
        member = np.zeros(256, dtype=bool)
        member[list(kind)] = True
        at = np.flatnonzero(member[own])
        shapes[:, k] = np.diff(np.searchsorted(at, edge)) / size
    for w in words(texts):
        for k in range(len(w.bounds) - 1):
            h = w.hashes[w.bounds[k] : w.bounds[k + 1]]
            distinct = np.unique(h)
            if len(h):
                again = float((h[1:] == h[:-1]).mean()) if len(h) > 1 else 0.0
                row = shapes[w.first_row + k]
                row[-5:] = again, len(distinct) / len(h), np.log1p(len(h)), size[w.first_row + k] / len(h) / 10, 1
            found.append((w.first_row + k, distinct))
    shapes[:, : len(_KINDS)] = np.sqrt(shapes[:, : len(_KINDS)])
    return shapes, iter(found)


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression; the last column of ``x`` is constant."""
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class TwoViews:
    """Two linear classifiers and how their log odds are combined."""

    telling: np.ndarray  # hashes of words, sorted
    shape_weights: np.ndarray
    word_weights: np.ndarray
    metadata_weights: np.ndarray
    combined: np.ndarray  # weights of both views' log odds, and a constant

    def log_odds(self, shapes: np.ndarray, present: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """``present``: sum of the word weights that each text has."""
        views = np.stack([shapes @ self.shape_weights + present, metadata, np.ones(len(metadata))], axis=1)
        return views @ self.combined


def constant(share: float) -> TwoViews:
    """A model that gives every text the same probability."""
    odds = np.log(np.clip(share, 1e-6, 1 - 1e-6) / np.clip(1 - share, 1e-6, 1))
    none = np.zeros(0)
    return TwoViews(none.astype(np.uint64), np.zeros(N_SHAPES), none, np.zeros(METADATA_SLOTS + 1), np.array([0, 0, odds]))


def co_train(shapes: np.ndarray, hashes: list[np.ndarray], metadata: np.ndarray, label: np.ndarray) -> TwoViews:
    """Fit both views. ``label`` is 1, 0 or NaN (unlabelled); ``metadata`` is one row of 0 and 1 per text."""
    known = np.flatnonzero(~np.isnan(label))
    if not len(known) or label[known].min() == label[known].max():
        return constant(label[known].mean() if len(known) else 1.0)
    held = np.zeros(len(label), dtype=bool)
    held[known[::4]] = True

    # Words whose presence differs most between the labels, beyond chance.
    learn = known[~held[known]]
    keys, at = np.unique(np.concatenate([hashes[k] for k in learn]), return_inverse=True)
    yes = np.repeat(label[learn], [len(hashes[k]) for k in learn])
    seen, good, share = np.bincount(at), np.bincount(at, yes), label[learn].mean()
    signal = np.abs(good - share * seen) / np.sqrt(share * (1 - share) * seen + 1)
    telling = np.sort(keys[np.argsort(-signal, kind="stable")[:TELLING_WORDS]])
    present = np.zeros((len(label), len(telling)))
    for k, own in enumerate(hashes):
        present[k, np.isin(telling, own, assume_unique=True)] = 1
    views = [np.hstack([present, shapes]), metadata]

    labels = [np.where(held, np.nan, label) for _ in views]
    for _ in range(ROUNDS):
        sure = []
        for x, y in zip(views, labels):
            own = ~np.isnan(y)
            odds = x @ _fit(x[own], y[own])
            sure.append(np.where(np.abs(odds) >= SURE, odds > 0, np.nan))
        for k, y in enumerate(labels):
            new = np.isnan(label) & np.isnan(y)
            y[new] = sure[1 - k][new]
    weights = [_fit(x[~np.isnan(y)], y[~np.isnan(y)]) for x, y in zip(views, labels)]
    odds = np.stack([x[held] @ w for x, w in zip(views, weights)] + [np.ones(held.sum())], axis=1)
    one_kind = label[held].min() == label[held].max()
    combined = np.array([1.0, 0.0, 0.0]) if one_kind else _fit(np.clip(odds, -15, 15), label[held], 0.1)
    n = len(telling)
    return TwoViews(telling, weights[0][n:], weights[0][:n], weights[1], combined)


def _metadata_slots(columns: list[tuple[str, T.DataType]]) -> F.Column:
    """Hashed slots of the metadata columns; numbers by order of magnitude."""
    slots = []
    for name, kind in columns:
        value = F.floor(2 * F.log2(F.abs(name) + 1)) if isinstance(kind, T.NumericType) else F.col(name)
        slots.append(F.pmod(F.xxhash64(F.lit(name), value.cast("string")), F.lit(METADATA_SLOTS)).cast("int"))
    return F.array(*slots) if slots else F.array().cast("array<int>")


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in cut(batches, "text"):
        shapes, found = text_shapes(batch.column("text"))
        own = pa.array([h.tobytes() for _, h in found], pa.binary())
        columns = [pa.array([s.tobytes() for s in shapes], pa.binary()), own]
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*columns, *(batch.column(c) for c in rest)], ["shapes", "hashes", *rest])


def _slots_matrix(slots: list[list[int]]) -> np.ndarray:
    matrix = np.zeros((len(slots), METADATA_SLOTS + 1))
    matrix[:, -1] = 1
    for k, own in enumerate(slots):
        matrix[k, own] = 1
    return matrix


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    targets: list[str],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata_cols: tuple[str, ...] = METADATA,
    labelled: int = 5000,
    unlabelled: int = 2000,
) -> list[TwoViews]:
    """One model per column of 0 and 1 in ``labels`` (NULL: unlabelled), from a bounded sample.

    ``labels`` refers to ``docs`` by ``id_col``. If a target has labels of one
    kind only, its model gives every text that label's probability.
    """
    wanted = [F.col(t).cast("double").alias(f"t{k}") for k, t in enumerate(targets)]
    picked = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), *wanted)
    picked = picked.dropDuplicates(["id"]).orderBy(F.xxhash64("id")).limit(labelled)
    kinds = [(c, docs.schema[c].dataType) for c in metadata_cols if c in docs.columns]
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _metadata_slots(kinds).alias("slots"))
    chance = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_003)) / 1_000_003
    given = given.join(F.broadcast(picked.withColumn("is_labelled", F.lit(True))), "id", "left")
    chosen = given.where(F.col("is_labelled") | (chance < unlabelled / max(1, docs.count()))).where("text is not null")
    names = [f"t{k}" for k in range(len(targets))]
    fields = "shapes binary, hashes binary, slots array<int>, " + ", ".join(f"{t} double" for t in names)
    rows = chosen.select("text", "slots", *names).mapInArrow(_sample_features, fields).collect()
    if not rows:
        return [constant(1.0) for _ in targets]
    rows.sort(key=lambda r: r.hashes)
    shapes = np.stack([np.frombuffer(r.shapes) for r in rows])
    hashes = [np.frombuffer(r.hashes, np.uint64) for r in rows]
    metadata = _slots_matrix([r.slots for r in rows])
    return [co_train(shapes, hashes, metadata, np.array([np.nan if r[t] is None else r[t] for r in rows])) for t in names]


def _classify(shared, text_col: str, keep: list[str], names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models: list[TwoViews] = shared.value
        for batch in cut(batches, text_col):
            shapes, found = text_shapes(batch.column(text_col))
            present = np.zeros((len(models), len(shapes)))
            for row, own in found:
                for k, m in enumerate(models):
                    if len(m.telling) and len(own):
                        at = np.minimum(np.searchsorted(own, m.telling), len(own) - 1)
                        present[k, row] = m.word_weights[own[at] == m.telling].sum()
            slots = batch.column("own_slots").to_pylist()
            scores = []
            for k, m in enumerate(models):
                metadata = np.array([m.metadata_weights[sorted(set(s))].sum() for s in slots]) + m.metadata_weights[-1]
                odds = m.log_odds(shapes, present[k], metadata)
                scores.append(pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))).astype(float)))
            kept = [c for c in batch.schema.names if c in keep]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *scores], kept + names)

    return run


def classify(
    docs: DataFrame,
    models: list[TwoViews],
    names: list[str],
    *,
    text_col: str = "text",
    metadata_cols: tuple[str, ...] = METADATA,
) -> DataFrame:
    """Add each model's probability to ``docs``, as columns ``names``.

    NULL and empty texts are scored like any other, by their metadata and a
    length of 0. Repeated rows get equal scores; columns named like a new one
    are replaced. ``metadata_cols`` that ``docs`` lacks are left out, as in
    fitting.
    """
    keep = [c for c in docs.columns if c not in names]
    kinds = [(c, docs.schema[c].dataType) for c in metadata_cols if c in docs.columns]
    given = docs.select(*dict.fromkeys([*keep, text_col]), _metadata_slots(kinds).alias("own_slots"))
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(n, T.DoubleType()) for n in names])
    return given.mapInArrow(_classify(docs.sparkSession.sparkContext.broadcast(models), text_col, keep, names), schema)


def judge(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Add ``score`` (probability of good quality), ``toxicity`` and ``keep`` to ``docs``.

    Learns from the columns ``quality`` and ``toxic`` of ``labels``. A document
    is kept if it is more likely good than not and more likely harmless than
    toxic. A text that is NULL or holds white space only is not kept.
    """
    models = fit_quality(docs, labels, ["quality", "toxic"], **options)
    if not len(models[1].telling):  # no toxic example, or nothing else
        models[1] = constant(0.0)
    text = options.get("text_col", "text")
    found = classify(docs, models, ["score", "toxicity"], text_col=text)
    has_text = F.coalesce(F.col(text).rlike(r"\S"), F.lit(False))
    return found.withColumn("keep", has_text & (F.col("score") >= 0.5) & (F.col("toxicity") < 0.5))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality and toxicity of every document, and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return judge(docs, labels).select("doc_id", "score", "toxicity", "keep")
