"""Chat formatting with a template that is treated as a black box.

A template is any function from a list of turns to a text. The formatter
renders successive beginnings of a conversation and compares each output with
the one before: what a turn added is its span. A second rendering with a
placeholder as the turn's text shows where in the span that text lies, which
gives the loss mask without knowing the template. A template that changes what
it wrote for earlier turns is detected, since then the old output no longer
begins the new one.

Conversations are dealt out by id, sorted, and streamed turn by turn. With a
template whose ``context`` is known, a task holds no more than that many turns,
however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Turn = tuple[str, str]  # role and text
PLACEHOLDER = "text"
# Strings that mark turns; inside roles and texts they get a backslash after their first character.
OPEN, ROLE_END, CLOSE = "<s>[INST]", "[/INST]", "</s>"
_CONTROL = regex.compile(r"(<)(\\*)(?=/?s>)|(\[)(\\*)(?=/?INST\])")
_ESCAPED = regex.compile(r"(<\\*)\\(?=/?s>)|(\[\\*)\\(?=/?INST\])")


def escape(text: str) -> str:
    """Make control strings in a text harmless; ``unescape`` gives the text back."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1] or m[2], text)


@dataclass(frozen=True)
class Template:
    """``render`` turns a list of (role, text) into a text. ``context`` says on how many turns
    before it a turn's output may depend (None: on all of them)."""

    render: Callable[[list[Turn]], str]
    context: int | None = None


def marked_turns(turns: list[Turn]) -> str:
    return "".join(f"{OPEN}{escape(role)}{ROLE_END}{escape(text)}{CLOSE}" for role, text in turns)


MARKED = Template(marked_turns, context=1)


def read_turns(pieces: Iterable[str]) -> Iterator[Turn]:
    """The turns of a text in the ``MARKED`` format, which may come in pieces of any size."""
    rest = ""
    for piece in pieces:
        rest += piece
        *whole, rest = rest.split(CLOSE)
        for turn in whole:
            role, _, text = turn.removeprefix(OPEN).partition(ROLE_END)
            yield unescape(role), unescape(text)


@dataclass
class Span:
    """What one turn added to the output, and where its own text lies in that (from, to)."""

    piece: str
    text_from: int | None
    text_to: int | None
    rewrites: bool


def spans(turns: Iterable[Turn], template: Template) -> Iterator[Span]:
    """Render successive beginnings and locate each turn.

    If a turn changes earlier output, ``rewrites`` is True, ``piece`` is what
    follows the part that stayed, and the place of the text is unknown.
    """
    before: list[Turn] = []
    for role, text in turns:
        old, new = template.render(before), template.render([*before, (role, text)])
        probe = template.render([*before, (role, PLACEHOLDER)])
        same = len(old)
        if not new.startswith(old):
            same = next((k for k, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new)))
        at = probe.find(PLACEHOLDER, same)
        if same < len(old) or at < 0:
            yield Span(new[same:], None, None, same < len(old))
        else:
            tail = len(probe) - at - len(PLACEHOLDER)
            yield Span(new[same:], at - same, len(new) - tail - same, False)
        before.append((role, text))
        if template.context is not None:
            del before[: len(before) - template.context]


def _conversations(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Rows of sorted batches as (conversation, iterator over its rows)."""
    rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in columns)))
    ahead = [next(rows, None)]

    def own(key):
        while ahead[0] is not None and ahead[0][0] == key:
            yield ahead[0]
            ahead[0] = next(rows, None)

    while ahead[0] is not None:
        key = ahead[0][0]
        turns = own(key)
        yield key, turns
        for _ in turns:  # what the caller left
            pass


_FORMATTED = [
    ("position", T.LongType(), pa.int64()),
    ("start", T.LongType(), pa.int64()),
    ("piece", T.StringType(), pa.string()),
    ("loss_from", T.LongType(), pa.int64()),
    ("loss_to", T.LongType(), pa.int64()),
    ("rewrites", T.BooleanType(), pa.bool_()),
]
_BATCH_CHARS = 1 << 20


def format_conversations(
    conversations: DataFrame,
    template: Template = MARKED,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    loss_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """Format conversations; one row per turn, in order within each partition.

    Columns: the id, ``position`` (from 0), ``start`` (characters before this
    turn), ``piece`` (what the turn adds; a conversation's pieces in order are
    its formatted text), ``loss_from`` and ``loss_to`` (the characters of the
    formatted text that a loss is taken on: the texts of ``loss_roles``; NULL
    for other turns) and ``rewrites`` (the template changed earlier output; such
    a conversation has no usable mask).

    Turns are ordered by turn number, NULL first, then role and text; repeated
    rows are turns of their own. A NULL role or text counts as empty; a NULL id
    is a conversation of its own. Other columns are left out.
    """
    ident = conversations.schema[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for key, rows in _conversations(counted(batches), ["id", "role", "text"]):
            roles: list[str] = []

            def turns(rows=rows, roles=roles):
                for _, role, text in rows:
                    roles[:] = [role or ""]
                    yield role or "", text or ""

            start = 0
            for k, s in enumerate(spans(turns(), template)):
                masked = roles[0] in loss_roles and s.text_from is not None
                mask = (start + s.text_from, start + s.text_to) if masked else (None, None)
                out.append((key, k, start, s.piece, *mask, s.rewrites))
                start += len(s.piece)
                size += len(s.piece)
                if size > _BATCH_CHARS:
                    yield batch(out)
                    out, size = [], 0
        if out:
            yield batch(out)

    id_type: list[pa.DataType] = []

    def counted(batches):
        for b in batches:
            id_type[:] = [b.schema.field("id").type]
            yield b

    def batch(rows):
        types = [*id_type, *(t for _, _, t in _FORMATTED)]
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
        return pa.RecordBatch.from_arrays(columns, [id_col, *(n for n, _, _ in _FORMATTED)])

    dealt = (
        conversations.select(
            F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")
        )
        .repartition("id")
        .sortWithinPartitions("id", "turn", "role", "text")
    )
    schema = T.StructType([T.StructField(id_col, ident.dataType)] + [T.StructField(n, t) for n, t, _ in _FORMATTED])
    return dealt.mapInArrow(run, schema)


def conversation_digests(conversations: DataFrame, **options) -> DataFrame:
    """Format conversations in the ``MARKED`` format and read them back from the output.

    Per conversation: ``n_turns`` and ``turns_sha256`` (of role, newline, text,
    newline per turn read back), ``loss_chars`` and ``loss_sha256`` (of the
    masked text) and ``formatted_chars``. Equal digests before and after a
    change of the format show that no turn was lost or altered.
    """
    formatted = format_conversations(conversations, MARKED, **options)
    ident = formatted.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, id_type = [], []

        def typed():
            for b in batches:
                id_type[:] = [b.schema.field(ident).type]
                yield b

        for key, rows in _conversations(typed(), [ident, "start", "piece", "loss_from", "loss_to"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            sums = [0, 0, 0]  # turns, characters under the mask, characters

            def pieces(rows=rows, loss=loss, sums=sums):
                for _, start, piece, masked, to in rows:
                    sums[2] += len(piece)
                    if masked is not None:
                        text = unescape(piece[masked - start : to - start])
                        sums[1] += len(text)
                        loss.update(text.encode())
                    yield piece

            for role, text in read_turns(pieces()):
                sums[0] += 1
                turns.update(f"{role}\n{text}\n".encode())
            out.append((key, sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2]))
        if out:
            types = [*id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], names)

    names = [ident, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [formatted.schema[ident].dataType, T.LongType(), T.StringType(), T.LongType(), T.StringType(), T.LongType()]
    return formatted.mapInArrow(run, T.StructType([T.StructField(n, t) for n, t in zip(names, kinds)]))
