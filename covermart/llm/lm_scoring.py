"""Language-model scores by online logistic mixing of bit predictors.

Each token has a symbol of ten bits: the most frequent words and the end of a
text have symbols of their own, all others share one with the words whose last
two bytes hash alike. Each bit of a symbol is predicted from three contexts: the
symbol before, the one before that, and a hash of both. The log odds of the
contexts are added up with weights, which depend on the bit and on how much the
contexts have seen (the gate), and a last table refines the result by what really
happened at such odds. Weights and refinement are learned online, batch by batch,
with each token's own occurrence taken out of the counts.

Within its symbol, a word has the share of its own exact count, smoothed by the
probability of its spelling. Spellings are predicted in the same way, from the
bytes next to them. They run from the last byte to the first, so the probability
that a spelling has a given symbol is known exactly.

The counts of all words grow with the corpus and stay in Spark. The symbols'
counts are of fixed size, as the symbols are, and go to every task with the most
frequent words (``SENT_WORDS`` at most); all other words are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.llm.words import Words, joined, mix, words
from covermart.sources.publish import stored

SENT_WORDS = 1 << 18
CHUNK_BYTES = 4 << 20  # of text whose tokens are counted together
SCORED_BYTES = 2 << 20  # of text whose tokens are scored together
SYMBOL_BITS, BYTE_BITS = 10, 8
SHARED = 512  # symbols from here on are shared by words with like endings
CONTEXTS, SLOTS = 3, 1024
SPACE = 0x20  # closes a spelling
_LEVELS = 5
_STEPS = 24  # of the refinement, over log odds from -12 to 12
_PRIOR = 0.1
_AT_ONCE = 1 << 15


def _hashed(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    return (mix(a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64)) % np.uint64(size)).astype(np.int64)


def _level(seen: np.ndarray) -> np.ndarray:
    """How far to trust a context: 0 if it is new, more from 1, 8, 64 and 1024 occurrences on."""
    return sum((seen >= least).astype(np.int8) for least in (1, 8, 64, 1024))


class Mixer:
    """Bit predictors of symbols with ``bits`` bits, from the symbols' counts in each slot of each context.

    The counts become tables of log odds and levels at once, so that a bit costs a few look-ups.
    """

    def __init__(self, bits: int, counts: np.ndarray) -> None:
        self.bits = bits
        self.nodes = np.zeros((CONTEXTS * SLOTS, 2 << bits), np.float32)  # node i leads to 2 i and 2 i + 1
        self.nodes[:, 1 << bits :] = counts.reshape(CONTEXTS * SLOTS, 1 << bits)
        for k in range(bits - 1, -1, -1):
            below = self.nodes[:, 2 << k : 4 << k]
            self.nodes[:, 1 << k : 2 << k] = below[:, ::2] + below[:, 1::2]
        self.gates = bits * _LEVELS * _LEVELS
        self.weights = np.full((CONTEXTS, self.gates), 0.4)
        self.refined = np.zeros((2, self.gates, _STEPS))
        self.look_up(left_out=0)

    def look_up(self, left_out: int) -> None:
        """Prepare each node's level and the log odds at the node above it, less ``left_out`` occurrences of the node."""
        zeros, ones = self.nodes[:, ::2], self.nodes[:, 1::2]
        self.odds = np.empty_like(self.nodes)
        self.odds[:, ::2] = np.log((ones + _PRIOR) / (np.maximum(zeros - left_out, 0) + _PRIOR))
        self.odds[:, 1::2] = np.log((np.maximum(ones - left_out, 0) + _PRIOR) / (zeros + _PRIOR))
        self.level = _level(self.nodes[:, : 1 << self.bits] - left_out)

    def _bits(self, slots: np.ndarray, symbol: np.ndarray) -> Iterator[tuple]:
        """Each bit of the symbols with its gate and the log odds of its contexts."""
        slots = np.arange(CONTEXTS)[:, None] * SLOTS + slots
        odds, level = self.odds.reshape(-1), self.level.reshape(-1)
        above, first = slots[::2] << self.bits, slots << self.bits + 1
        for k in range(self.bits):
            node = (2 << k) + (symbol >> (self.bits - 1 - k))
            trust = level.take(above + (node >> 1))
            gate = k * _LEVELS * _LEVELS + trust[1] * np.int64(_LEVELS) + trust[0]
            yield node & 1, gate, odds.take(first + node)

    def _mixed(self, odds: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixed probability of a 1, and the step of its log odds."""
        x = np.clip(sum(self.weights[i].take(gate) * odds[i] for i in range(CONTEXTS)), -11.9, 11.9)
        return 1 / (1 + np.exp(-x)), (x + _STEPS / 2).astype(np.int64)

    def log10(self, slots: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol after its contexts."""
        seen = self.refined.sum(axis=0).ravel() + 30
        share, more = 0.5 + 15 / seen, self.refined[1].ravel() / (2 * seen)
        total = np.zeros(len(symbol))
        for first in range(0, len(symbol), _AT_ONCE):
            part = slice(first, first + _AT_ONCE)
            chance = np.ones(len(symbol[part]))
            for bit, gate, odds in self._bits(slots[:, part], symbol[part]):
                p, step = self._mixed(odds, gate)
                place = gate * _STEPS + step
                p = p * share.take(place) + more.take(place)  # half mixed, half what happened at such odds
                chance *= np.where(bit == 1, p, 1 - p)
            total[part] = np.log10(chance)
        return total

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "nodes"}  # tasks need the tables alone

    def start(self) -> None:
        """Get ready to learn from symbols that are in the counts."""
        self.look_up(left_out=1)
        self.curve = np.tile(np.eye(CONTEXTS) * 50.0, (self.gates, 1, 1))
        self.seen = np.zeros(self.gates)

    def learner(self) -> Mixer:
        """A copy that learns by itself; the tables are shared."""
        own = copy(self)
        for name in ("weights", "refined", "curve", "seen"):
            setattr(own, name, getattr(self, name).copy())
        return own

    def learn(self, slots: np.ndarray, symbol: np.ndarray, n: np.ndarray) -> None:
        """Adapt weights and refinement to symbols that occur ``n`` times and are in the counts.

        Steps are scaled by the curvature seen so far, so one pass is enough. Each step takes
        events from all over the (sorted) batch.
        """
        steps = -(-len(symbol) // _AT_ONCE)
        for first in range(steps):
            own = slice(first, None, steps)
            for bit, gate, odds in self._bits(slots[:, own], symbol[own]):
                p, step = self._mixed(odds, gate)
                off, bend = (bit - p) * n[own], np.maximum(p * (1 - p), 1e-3) * n[own]
                slope = np.stack([np.bincount(gate, off * o, self.gates) for o in odds], axis=1)
                for i in range(CONTEXTS):
                    for j in range(i + 1):
                        more = np.bincount(gate, bend * odds[i] * odds[j], self.gates)
                        self.curve[:, i, j] += more
                        self.curve[:, j, i] = self.curve[:, i, j]
                self.weights += np.linalg.solve(self.curve, slope[:, :, None])[:, :, 0].T
                self.seen += np.bincount(gate, n[own], self.gates)
                place = (bit * self.gates + gate) * _STEPS + step
                self.refined += np.bincount(place, n[own], self.refined.size).reshape(self.refined.shape)

    def learned(self) -> np.ndarray:
        """What was learned, so that the sum over tasks weighs each task by what it saw."""
        return np.concatenate([(self.weights * self.seen).ravel(), self.seen, self.refined.ravel()])

    def take(self, total: np.ndarray) -> Mixer:
        """Use what all tasks together learned, for scores."""
        n = self.gates * CONTEXTS
        seen = total[n : n + self.gates]
        self.weights = np.where(seen > 0, total[:n].reshape(CONTEXTS, -1) / np.maximum(seen, 1), self.weights)
        self.refined = total[n + self.gates :].reshape(self.refined.shape)
        self.look_up(left_out=0)
        return self


def _stored(rows: DataFrame) -> DataFrame:
    return stored(rows, "lm-scoring")


def _merged(batches: Iterator[pa.RecordBatch], rows: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Arrow batches put together until they hold at least ``rows`` rows; empty ones are left out."""
    held = []
    for batch in batches:
        held += [batch] if batch.num_rows else []
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _sparse(values: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(values)
    return pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(values[at].astype(float))], ["at", "value"])


def _summed(rows: DataFrame, task: Callable, size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` numbers that ``task`` makes of each partition."""
    total = rows.mapInArrow(task, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(size)
    result[total.column("at").to_numpy()] = total.column("value").to_numpy()
    return result


def _trained(rows: DataFrame, bits: int, events: Callable) -> Mixer:
    """Count and then learn the symbols that ``events`` finds in batches, as (slots, symbol, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXTS, SLOTS << bits))
        for slots, symbol, n in events(batches):
            for k in range(CONTEXTS):
                total[k] += np.bincount((slots[k] << bits) + symbol, n, SLOTS << bits)
        yield _sparse(total.ravel())

    mixer = Mixer(bits, _summed(rows, count, (CONTEXTS * SLOTS) << bits))
    mixer.start()
    shared = rows.sparkSession.sparkContext.broadcast(mixer)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value.learner()
        for event in events(batches):
            own.learn(*event)
        yield _sparse(own.learned())

    return mixer.take(_summed(rows, learn, mixer.gates * (CONTEXTS + 1) + mixer.refined.size))


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Parts of a byte array as a binary column."""
    size = ends - starts
    offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
    source = np.arange(offsets[-1]) - np.repeat(offsets[:-1], size) + np.repeat(starts, size)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data[source])])


def _parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts and ends of a binary column."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets[:-1], offsets[1:]


def _shared_symbol(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The symbol of words by their last byte and the one before it (``SPACE`` in words of one byte)."""
    return SHARED + _hashed(last, before, (1 << SYMBOL_BITS) - SHARED)


def _endings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _shared_symbol(data[ends - 1], np.where(ends - starts > 1, data[ends - 2], SPACE))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each chunk of texts and their number in training (``n``) and in all texts (``uses``)."""
    for batch in batches:
        training = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        for w in joined(words(batch.column("text")), CHUNK_BYTES):
            own = training[w.first_row : w.first_row + len(w.bounds) - 1]
            keys, first, which, uses = np.unique(w.hashes, return_index=True, return_inverse=True, return_counts=True)
            n = np.bincount(which, own[w.rows()], len(keys)).astype(np.int64)
            texts = _texts(w.data, w.starts[first], w.ends[first])
            columns = [pa.array(keys.view(np.int64)), texts, pa.array(n), pa.array(uses)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "word", "n", "uses"])


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of some words, from the last to the first and a space, with the three before it as one number; and its word."""
    size = ends - starts + 1
    owner = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    closing = place == size[owner] - 1
    own = np.where(closing, SPACE, data[np.where(closing, 0, ends[owner] - 1 - place)] if len(data) else SPACE).astype(np.int64)
    found = own.copy()
    for k in (1, 2, 3):
        found[k:] += np.where(place[k:] >= k, own[:-k], 0) << 8 * k
    return found, owner


def _spelling_slots(spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    past = [spelled >> 8 * k & 255 for k in (1, 2, 3)]
    two = past[0] * 256 + past[1]
    return np.stack([past[0], _hashed(two, past[0], SLOTS), _hashed(two, past[2] + 1, SLOTS)]), spelled & 255


def _spelling_events(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in _merged(batches):
        spelled, n = np.unique(_spelled(*_parts(batch.column("word")))[0], return_counts=True)
        yield *_spelling_slots(spelled), n.astype(float)


def _symbol_shares(spelling: Mixer) -> np.ndarray:
    """The probability that a spelling has each of the shared symbols."""
    last, before = (x.ravel() for x in np.meshgrid(np.arange(256), np.arange(256), indexing="ij"))
    data = np.stack([before, last], axis=1).astype(np.uint8).ravel()
    starts = np.arange(0, len(data), 2)
    chance = spelling.log10(*_spelling_slots(_spelled(data, starts, starts + 2)[0])).reshape(-1, 3)[:, :2].sum(axis=1)
    return np.bincount(_shared_symbol(last, before), 10**chance, 1 << SYMBOL_BITS)


def _word_chances(spelling, shares: np.ndarray, totals: np.ndarray, kinds: np.ndarray) -> Callable:
    """Each word's log10 probability among the words of its shared symbol."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _merged(batches):
            spelled, owner = _spelled(*_parts(batch.column("word")))
            spelled, which = np.unique(spelled, return_inverse=True)
            chance = spelling.value.log10(*_spelling_slots(spelled))[which]
            symbol, n = batch.column("symbol").to_numpy(), batch.column("n").to_numpy()
            spelled = np.bincount(owner, chance, len(n)) - np.log10(shares[symbol])
            unseen = np.log10(np.maximum(kinds[symbol], 1)) + spelled
            chance = np.where(n > 0, np.log10(n + 10.0**unseen), unseen) - np.log10(np.maximum(totals[symbol] + kinds[symbol], 1))
            names = ["key", "n", "uses", "symbol"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(chance)], [*names, "chance"])

    return run


@dataclass
class SentWords:
    """The most frequent words, sorted by their hashes."""

    keys: np.ndarray
    n: np.ndarray
    symbol: np.ndarray
    chance: np.ndarray  # log10, within the symbol

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word is, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes


def _frequent(vocabulary: DataFrame) -> DataFrame:
    """The words with symbols of their own: the most frequent ones in training."""
    return vocabulary.where("n > 0").orderBy(F.desc("n"), "key").limit(SHARED - 1)


def _sent(by_word: DataFrame) -> SentWords:
    """The most frequent words of all texts, those with symbols of their own among them."""
    top = _frequent(by_word).union(by_word.orderBy(F.desc("uses"), "key").limit(SENT_WORDS)).distinct().toArrow()
    key, n, symbol, chance = (top.column(c).to_numpy().copy() for c in ("key", "n", "symbol", "chance"))
    own = np.lexsort((key, -n))[: SHARED - 1]
    own = own[n[own] > 0]
    symbol[own], chance[own] = np.arange(1, len(own) + 1), 0.0
    order = np.argsort(key.view(np.uint64))
    return SentWords(key.view(np.uint64)[order], n[order], symbol[order], chance[order])


def _symbols(w: Words, at: np.ndarray, known: np.ndarray, sent: SentWords) -> np.ndarray:
    """Each token's symbol with the two before it, as one number; texts end with symbol 0."""
    own = _endings(w.data, w.starts, w.ends)
    own[known] = sent.symbol[at[known]]
    n = len(w.bounds) - 1
    symbol = np.zeros(len(own) + n, np.int32)
    symbol[np.arange(len(own)) + w.rows()] = own
    tokens = symbol.copy()
    tokens[1:] += symbol[:-1] << SYMBOL_BITS
    tokens[2:] += np.where(symbol[1:-1] == 0, 0, symbol[:-2]) << 2 * SYMBOL_BITS
    return tokens


def _slots(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = (1 << SYMBOL_BITS) - 1
    one, two = tokens >> SYMBOL_BITS & size, tokens >> 2 * SYMBOL_BITS
    return np.stack([one, two, _hashed(one, two, SLOTS)]), tokens & size


def _token_runs(shared) -> Callable:
    """The distinct runs of three symbols in each chunk of texts, and how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in joined(words(batch.column("text")), CHUNK_BYTES):
                tokens, n = np.unique(_symbols(w, *shared.value.find(w.hashes), shared.value), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(n)], ["tokens", "n"])

    return run


def _token_events(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in _merged(batches, 1 << 20):
        order = np.argsort(batch.column("tokens").to_numpy())
        yield *_slots(batch.column("tokens").to_numpy()[order]), batch.column("n").to_numpy()[order].astype(float)


def _score(shared, total: int, distinct: int) -> Callable:
    """Scores of each text but for the words that were not sent, whose hashes are listed in ``others``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, mixer, ends = shared.value
        each = math.log10(total + 0.5 * (distinct + 1))
        for batch in batches:
            names = [c for c in batch.schema.names if c != "text"]
            for w in joined(words(batch.column("text")), SCORED_BYTES):
                n, row = len(w.bounds) - 1, w.rows()
                at, known = sent.find(w.hashes)
                tokens, which = np.unique(_symbols(w, at, known, sent), return_inverse=True)
                size = np.diff(w.bounds)
                score = np.bincount(np.repeat(np.arange(n), size + 1), mixer.log10(*_slots(tokens))[which], n)
                at, own, other = at[known], row[known], row[~known]
                score += np.bincount(own, sent.chance[at], n)
                base = np.bincount(own, np.log10(sent.n[at] + 0.5) - each, n) + math.log10(ends + 0.5) - each
                seen = np.bincount(own, sent.n[at] > 0, n) + (ends > 0)
                edges = pa.array(np.searchsorted(other, np.arange(n + 1)).astype(np.int32))
                others = pa.ListArray.from_arrays(edges, pa.array(w.hashes[~known].view(np.int64)))
                given = [batch.column(c).slice(w.first_row, n) for c in names]
                found = [pa.array(size + 1), pa.array(seen.astype(np.int64)), pa.array(base), pa.array(score), others]
                yield pa.RecordBatch.from_arrays([*given, *found], [*names, "n_tokens", "n_known", "base", "score", "others"])

    return run


def score_texts(docs: DataFrame, is_training: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all texts with a model learned from those that the SQL condition ``is_training`` picks.

    Texts are lower-cased (A-Z); tokens are the words between white space and
    one end mark per text. Returns the id and ``held_out`` (not in training),
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability under word counts with 0.5 added to
    each), ``score`` (under the mixing model) and ``bits_per_byte`` (of that
    model; NULL for an empty text).

    NULL and empty texts hold the end mark alone. Repeated rows are scored
    alike, and each counts in training. Without any training text nothing is
    known and the model gives each bit even odds. Other columns are left out.
    """
    context = docs.sparkSession.sparkContext
    given = docs.select(F.col(id_col).alias("id"), (~F.expr(f"coalesce({is_training}, false)")).alias("held_out"),
        F.octet_length(text_col).alias("n_bytes"), F.col(text_col).alias("text"))
    training = given.where("not held_out").select("text")
    found = given.select("held_out", "text").mapInArrow(_distinct_words, "key long, word binary, n long, uses long")
    sums = [F.sum(c).alias(c) for c in ("n", "uses")]
    vocabulary = _stored(found.groupBy("key", "word").agg(*sums))
    ends = training.count()

    spelling = _trained(vocabulary.where("n > 0").select("word"), BYTE_BITS, _spelling_events)
    with_symbol = vocabulary.mapInArrow(_with_symbol, "key long, word binary, n long, uses long, symbol long")
    by_symbol = with_symbol.where("n > 0").groupBy("symbol").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
    symbol, n, kinds = (by_symbol.column(c).to_numpy() for c in ("symbol", "n", "kinds"))
    total, distinct = int(n.sum()) + ends, int(kinds.sum()) + (ends > 0)
    frequent = _frequent(with_symbol.select("key", "n", "symbol")).toArrow()
    own, own_n = frequent.column("symbol").to_numpy(), frequent.column("n").to_numpy()
    size = 1 << SYMBOL_BITS  # what is left to the words that share a symbol
    totals = np.bincount(symbol, n, size) - np.bincount(own, own_n, size)
    kinds = np.bincount(symbol, kinds, size) - np.bincount(own, minlength=size)
    chances = _word_chances(context.broadcast(spelling), _symbol_shares(spelling), totals, kinds)
    by_word = _stored(with_symbol.mapInArrow(chances, "key long, n long, uses long, symbol long, chance double"))

    sent = _sent(by_word)
    runs = training.mapInArrow(_token_runs(context.broadcast(sent)), "tokens int, n long")
    mixer = _trained(_stored(runs.groupBy("tokens").agg(F.sum("n").alias("n"))), SYMBOL_BITS, _token_events)
    kind = given.schema["id"].dataType.simpleString()
    fields = f"id {kind}, held_out boolean, n_bytes int, n_tokens long, n_known long, base double, score double, others array<long>"
    scored = given.mapInArrow(_score(context.broadcast((sent, mixer, ends)), total, distinct), fields)
    scored = _stored(scored.withColumn("row", F.monotonically_increasing_id()))

    each = math.log10(total + 0.5 * (distinct + 1))
    others = scored.select("row", F.explode("others").alias("key")).join(by_word.select("key", "n", "chance"), "key")
    others = others.groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more_known"),
        F.sum(F.log10(F.col("n") + 0.5) - each).alias("more_base"),
        F.sum("chance").alias("more_score"),
    )
    more = lambda name: F.coalesce(F.col(name), F.lit(0))
    score = F.col("score") + more("more_score")
    return scored.drop("others").join(others, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_known") + more("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more("more_base")).alias("base_score"),
        score.alias("score"),
        (-score * math.log2(10) / F.when(F.col("n_bytes") > 0, F.col("n_bytes"))).alias("bits_per_byte"),
    )


def _with_symbol(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with the symbol that their endings share."""
    for batch in batches:
        symbol = pa.array(_endings(*_parts(batch.column("word")))) if batch.num_rows else pa.array([], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns, symbol], [*batch.schema.names, "symbol"])


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model and word-count scores per document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_texts(docs, "crc32(cast(doc_id as string)) % 5 != 1")
