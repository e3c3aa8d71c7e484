"""Language identification: known words first, character n-grams for the rest.

A word seen in training counts with its log frequency in each language. An
unseen word is read in character n-grams: at each place the longest n-gram that
training knows speaks for the word, from ``LONGEST`` bytes down to one. A
text's language is the one with the highest total.

The model is fitted on at most ``per_language`` texts of each language, so its
size is bounded and it can be sent to every task; all texts are then scored in
one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covermart.llm.words import Words, cut, words

LONGEST = 5
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of n-grams, by sorted keys."""

    languages: list[str]
    word_keys: np.ndarray
    word_logs: np.ndarray
    gram_keys: np.ndarray
    gram_logs: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _padded(w: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen words' bytes, each word between two spaces, and the word of each byte."""
    size = w.ends[chosen] - w.starts[chosen] + 2
    owner = np.repeat(np.arange(len(chosen)), size)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    edge = (place == 0) | (place == size[owner] - 1)
    source = np.where(edge, 0, w.starts[chosen][owner] + place - 1)
    return np.where(edge, 0x20, w.data[source]).astype(np.uint64), owner


def _grams(data: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams that start at each byte, and whether they end within the word."""
    key = np.full(len(data), n << 56, dtype=np.uint64)
    inside = np.zeros(len(data), dtype=bool)
    m = len(data) - n + 1
    if m > 0:
        for k in range(n):
            key[:m] += data[k : k + m] << np.uint64(8 * k)
        inside[:m] = owner[:m] == owner[n - 1 :]
    return key, inside


def _count(text_col: str, lang_col: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(lang_col).to_pylist(), dtype=object)
            for w in words(batch.column(text_col), LETTERS):
                owner = names[w.first_row + w.rows()] if len(w.hashes) else np.zeros(0, object)
                for name in set(owner):
                    own = np.flatnonzero(owner == name)
                    keys, first, counts = np.unique(w.hashes[own], return_index=True, return_counts=True)
                    data, word = _padded(w, own[first])
                    found = [(keys, counts, True)]
                    for n in range(1, LONGEST + 1):
                        grams, inside = _grams(data, word, n)
                        found.append((*np.unique(grams[inside], return_counts=True), False))
                    for keys, counts, is_word in found:
                        columns = [np.full(len(keys), is_word), keys.view(np.int64), counts.astype(np.int64)]
                        columns = [pa.array(c) for c in columns] + [pa.array([name] * len(keys), pa.string())]
                        yield pa.RecordBatch.from_arrays(columns, ["is_word", "key", "n", "language"])

    return run


def _logs(keys, language, n, languages: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed log frequencies of keys that occur ``least`` times or more."""
    known, row = np.unique(keys, return_inverse=True)
    counts = np.zeros((len(known), languages))
    np.add.at(counts, (row, language), n)
    size = counts.sum(axis=0)
    kept = counts.sum(axis=1) >= least
    return known[kept], np.log((counts[kept] + 0.1) / (size + 0.1 * len(known) + 0.1)).astype(np.float32)


def fit_languages(
    labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang", per_language: int = 1500, seed: int = 1
) -> LanguageModel:
    """Learn from labelled texts; rows with a NULL text or language teach nothing.

    ``per_language`` bounds how many texts of one language are read (about; the
    choice is by a hash of the text and ``seed``). Without any labelled text the
    model knows no language.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(text_col, lang_col)
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        none, empty = np.zeros(0, np.uint64), np.zeros((0, 0), np.float32)
        return LanguageModel([], none, empty, none, empty)
    share = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, per_language / v)])
    chance = F.pmod(F.xxhash64(F.col(text_col), F.lit(seed)), F.lit(1_000_003)) / 1_000_003
    sample = known.where(chance < share[F.col(lang_col)])
    counted = sample.mapInArrow(_count(text_col, lang_col), "is_word boolean, key long, n long, language string")
    table = counted.groupBy("is_word", "key", "language").agg(F.sum("n").alias("n")).toArrow()
    is_word, n = (table.column(c).to_numpy() for c in ("is_word", "n"))
    keys = table.column("key").to_numpy().view(np.uint64)
    language = np.searchsorted(languages, np.array(table.column("language").to_pylist(), dtype=object))
    own = is_word.astype(bool)
    word_keys, word_logs = _logs(keys[own], language[own], n[own], len(languages), 2)
    grams = [
        _logs(keys[own], language[own], n[own], len(languages), 2)
        for k in range(1, LONGEST + 1)
        for own in [~is_word.astype(bool) & (keys >> np.uint64(56) == k)]
    ]
    gram_keys, gram_logs = (np.concatenate(x) for x in zip(*grams))
    return LanguageModel(languages, word_keys, word_logs, gram_keys, gram_logs)


def _score_words(w: Words, m: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Scores per language of the distinct words of a slice, and which of them each word is."""
    keys, first, which = np.unique(w.hashes, return_index=True, return_inverse=True)
    at, known = _find(m.word_keys, keys)
    scores = np.zeros((len(keys), len(m.languages)), dtype=np.float32)
    scores[known] = m.word_logs[at[known]]
    unseen = np.flatnonzero(~known)
    if len(unseen):
        data, word = _padded(w, first[unseen])
        open_ = np.ones(len(data), dtype=bool)
        total, places = np.zeros((len(unseen), len(m.languages)), np.float32), np.zeros(len(unseen))
        for n in range(LONGEST, 0, -1):
            grams, inside = _grams(data, word, n)
            wanted = np.flatnonzero(open_ & inside)
            at, there = _find(m.gram_keys, grams[wanted])
            wanted, at = wanted[there], at[there]
            open_[wanted] = False
            for k in range(len(m.languages)):
                total[:, k] += np.bincount(word[wanted], m.gram_logs[at, k], len(unseen))
            places += np.bincount(word[wanted], minlength=len(unseen))
        scores[unseen] = total / np.maximum(places, 1)[:, None]
    return scores, which


def _detect(model, text_col: str, names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: LanguageModel = model.value
        for batch in cut(batches, text_col):
            texts, picked, sure = batch.column(text_col), [], []
            for w in words(texts, LETTERS):
                n = len(w.bounds) - 1
                total = np.zeros((n, len(m.languages)))
                if m.languages and len(w.hashes):
                    scores, which = _score_words(w, m)
                    for k in range(len(m.languages)):
                        total[:, k] = np.bincount(w.rows(), scores[which, k], n)
                for r in range(n):
                    has_words = m.languages and w.bounds[r] < w.bounds[r + 1]
                    if not has_words or not _LETTER.search(texts[w.first_row + r].as_py()):
                        picked.append(UNKNOWN)
                        sure.append(0.0)
                        continue
                    best = int(np.argmax(total[r]))
                    picked.append(m.languages[best])
                    sure.append(float(1 / np.exp(total[r] - total[r, best]).sum()))
            own = [batch.column(k) for k in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(picked, pa.string()), pa.array(sure, pa.float64())], batch.schema.names + names
            )

    return run


def detect_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score"
) -> DataFrame:
    """Add the predicted language and its share of the likelihood (0 to 1) to ``docs``.

    A NULL text, one without a letter, and any text under a model that knows no
    language get ``und`` and 0. Ties go to the first language by name. Columns
    named like a new one are replaced.
    """
    keep = [c for c in docs.columns if c not in (lang_col, score_col)]
    new = [T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType())]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema[c] for c in keep] + new)
    return docs.select(*keep).mapInArrow(_detect(shared, text_col, [lang_col, score_col]), schema)


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language per document; a third of the documents is held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = fit_languages(docs.where(~F.col("held_out")))
    return detect_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
