"""Byte-pair encoding and decoding that works out shared word beginnings once.

An encoding is right exactly when each two neighbouring tokens could stand
side by side, that is, no merge would have crossed their border earlier than
the merges that built them. So the encoding of a word's beginning follows from
one fact per position: the last token there. The distinct words of a slice of
texts form a trie, which is walked depth first with a stack of these last
tokens; words that begin alike share the stack up to where they part.
"""

from __future__ import annotations

import hashlib
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covermart.llm.vocabulary import Vocabulary, read_vocabulary, symbols
from covermart.llm.words import SLICE_BYTES, cut

# How the vocabulary splits a normalised text into words; a published constant of the format.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Encodings of this many words, and borders of this many token pairs, are remembered during a task.
REMEMBERED = 250_000
_NEVER = 1 << 40


class TrieEncoder:
    """Encodes sets of distinct words (as byte symbols) with one vocabulary.

    Tokens are kept by id: what is remembered of borders then holds no strings of its own.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.ids, self.merges, self.end = vocabulary.ids, vocabulary.merges, vocabulary.end
        self.tokens, self.size = vocabulary.tokens, max(vocabulary.tokens) + 1
        self.tails = {t[k:] for t in self.ids for k in range(len(t))}
        self.edges: dict[int, tuple[list, list] | None] = {}
        self.fits: dict[int, bool] = {}  # by left id * size + right id

    def _edges(self, own: int) -> tuple[list, list] | None:
        """The pieces at a token's left and right edge while it is built, each with the rank of the
        merge that takes it up. None for a token that no text is encoded to."""
        if own not in self.edges:
            token = self.tokens[own]
            stem = token.removesuffix(self.end) if self.end else token
            parts = [*stem[:-1], stem[-1:] + token[len(stem) :]]
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((self.merges.get(p, _NEVER), k) for k, p in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = (token, _NEVER)
            self.edges[own] = ([*left, whole], [*right, whole]) if parts == [token] else None
        return self.edges[own]

    def _border(self, one: int, two: int) -> bool:
        """Whether no merge crosses the border between two tokens side by side."""
        before, after = self._edges(one), self._edges(two)
        if before is None or after is None:
            return False
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = before[1][i], after[0][j]
            rank = self.merges.get((x, y), _NEVER)
            if rank < x_until and rank <= y_until and rank != _NEVER:
                return False
            if x_until == y_until == _NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _last(self, word: str, stop: int, end: str, stack: list[tuple[int, int]]) -> tuple[int, int]:
        """The last token's id in the encoding of word[:stop] + end, and where it starts."""
        ids, fits = self.ids, self.fits
        for start in range(stop - 1, -1, -1):
            token = word[start:stop] + end
            if token not in self.tails:  # nor does any longer token end like this
                break
            own = ids.get(token)
            if own is not None:
                if not start:
                    if self._edges(own):
                        return own, 0
                    continue
                before = stack[start][0]
                pair = before * self.size + own
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._border(before, own)
                if fit:
                    return own, start
        raise ValueError(f"the vocabulary has no token for {word[stop - 1 : stop]!r}")

    def encode(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word and its token ids. Sorted words are their trie in depth-first order."""
        if len(self.fits) > 2 * REMEMBERED:
            self.fits.clear()
        before = ""
        stack = [(-1, 0)]  # stack[d]: the last token of the first d symbols
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del stack[shared + 1 :]
            for stop in range(len(stack), len(word) + (not self.end)):
                stack.append(self._last(word, stop, "", stack))
            token, at = self._last(word, len(word), self.end, stack) if self.end else stack[len(word)]
            tokens = [token]
            while at:
                token, at = stack[at]
                tokens.append(token)
            yield word, tokens[::-1]
            before = word


def normalise(text: str) -> str:
    """Composed characters in lower case, letter by letter."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


def _codec(content, text_col: str, remember: Callable, make: Callable, fields: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(content.value)
        encoder, known = TrieEncoder(vocabulary), {}
        special = regex.compile("(" + ("|".join(map(regex.escape, vocabulary.special)) or r"(?!)") + ")")
        marks = {t: remember([i], vocabulary.tokens) for t, i in vocabulary.special.items()}

        def columns(texts: pa.Array) -> list[pa.Array]:
            nonlocal known
            found = []
            for text in texts.to_pylist():
                parts = special.split(text or "")
                found.append([w for k, p in enumerate(parts) for w in ([p] if k % 2 else WORDS.findall(normalise(p)))])
            if len(known) > REMEMBERED or not known:
                known = dict(marks)
            if new := set().union(*found) - known.keys():
                spelled = {symbols(w): w for w in new}
                for word, ids in encoder.encode(list(spelled)):
                    known[spelled[word]] = remember(ids, vocabulary.tokens)
            return make([[known[w] for w in own] for own in found], vocabulary.tokens)

        for batch in cut(batches, text_col, SLICE_BYTES):
            own = [batch.column(k) for k in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*own, *columns(batch.column(text_col))], batch.schema.names + fields)

    return run


def _run(
    docs: DataFrame, vocabulary: str, text_col: str, remember: Callable, make: Callable, new: list[tuple[str, T.DataType]]
) -> DataFrame:
    """Add columns ``new``: ``make`` builds them from what ``remember`` keeps of each word's token ids."""
    names = [n for n, _ in new]
    keep = [c for c in docs.columns if c not in names]
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(n, t) for n, t in new])
    return docs.select(*keep).mapInArrow(_codec(content, text_col, remember, make, names), schema)


def encode_texts(docs: DataFrame, vocabulary: str, *, text_col: str = "text", decode: bool = True) -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (the text they stand for) to ``docs``.

    ``vocabulary`` is the content of a vocabulary file with word-end marks. Ids
    and decoded text equal those of the ``tokenizers`` library without added
    special tokens: decoding joins the tokens by one space, word-end marks
    included. NULL and empty texts have no tokens and an empty decoded text;
    repeated rows are encoded alike; columns named like a new one are replaced.
    With ``decode=False`` the decoded text is left out.
    """

    def remember(ids, tokens):
        return array("i", ids).tobytes()

    def make(texts, tokens):
        found = [b"".join(words) for words in texts]
        edges = np.cumsum([0, *map(len, found)]) // array("i").itemsize
        ids = np.frombuffer(b"".join(found), np.intc)
        columns = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32()))]
        if decode:
            spelled = [" ".join([tokens[i] for i in memoryview(own).cast("i")]) for own in found]
            columns.append(pa.array(spelled, pa.string()))
        return columns

    new = [("token_ids", T.ArrayType(T.IntegerType())), ("decoded", T.StringType())]
    return _run(docs, vocabulary, text_col, remember, make, new if decode else new[:1])


def encoding_digests(docs: DataFrame, vocabulary: str, *, text_col: str = "text") -> DataFrame:
    """Like ``encode_texts``, but keep only the number of tokens and digests of ids and decoded text.

    New columns: ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one
    space) and ``decoded_sha256``. They let two runs, or two tokenizers, be
    compared without storing every id.
    """

    def remember(ids, tokens):
        return " ".join(map(str, ids)), " ".join([tokens[i] for i in ids]), len(ids)

    def make(texts, tokens):
        columns = [pa.array([sum([w[2] for w in words]) for words in texts], pa.int64())]
        for k in (0, 1):
            joined = (" ".join([w[k] for w in words]) for words in texts)
            columns.append(pa.array([hashlib.sha256(x.encode()).hexdigest() for x in joined], pa.string()))
        return columns

    new = [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    return _run(docs, vocabulary, text_col, remember, make, new)


def encoding_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text per document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return encoding_digests(docs, read_vocabulary("word_bpe_49k.json")).select(
        F.col("doc_id"), "n_tokens", "ids_sha256", "decoded_sha256"
    )
