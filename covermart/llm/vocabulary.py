"""Byte-pair vocabularies as the ``tokenizers`` library stores them (JSON files)."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import cached_property


def _byte_symbols() -> list[str]:
    """One printable character per byte value: itself if printable in Latin-1, else the next free one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(free)) for b in range(256)]


BYTE_SYMBOLS = _byte_symbols()
TO_SYMBOLS = {b: s for b, s in enumerate(BYTE_SYMBOLS)}


def symbols(text: str) -> str:
    """A text as one printable character per UTF-8 byte."""
    return text.encode().decode("latin-1").translate(TO_SYMBOLS)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file; ``folder`` defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@dataclass
class Vocabulary:
    """Token ids, merge ranks and special tokens of one vocabulary file."""

    content: str = field(repr=False)

    def __post_init__(self) -> None:
        parsed = json.loads(self.content)
        model = parsed["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.merges = {tuple(m.split(" ") if isinstance(m, str) else m): k for k, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}

    @cached_property
    def tokens(self) -> dict[int, str]:
        return {i: t for t, i in [*self.ids.items(), *self.special.items()]}
