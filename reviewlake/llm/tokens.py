"""Token ids of whole texts from a word-level tokenizer file.

The tokenizer of ``word_bpe_49k.json`` drops white space and never joins
characters across it, so a text's ids are the ids of its words in a row.  Words
repeat, so a task keeps the ids of the words it met last, up to a number of
bytes.  A new word is put into lower case, cut where the tokenizer cuts it, and
its parts are merged.  A text that spells a special token goes to the tokenizer
whole, and so does one with the control characters that only Python takes for
white space.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import regex

REMEMBERED_BYTES = 120 << 20  # of words and parts in a generation, roughly; a task keeps two generations
ENTRY_BYTES = 200  # of a short word with its ids

# Up to here, the tokenizer and Python agree on letters, numbers and lower case.
_LATIN = regex.compile("[!-~\xa1-\u012f\u0131-\u024f]+")
# Where the tokenizer cuts lower-case words, and the spaces between words.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^ \p{L}\p{N}]+| ")


def _spelled() -> dict[int, str]:
    """The characters that stand for bytes from 128 on in the tokenizer's words.

    Bytes that are no visible Latin-1 character are numbered from 256 on, after
    the 33 such bytes below 128.
    """
    hidden = [*range(128, 161), 173]
    return {b: chr(256 + 34 + hidden.index(b)) if b in hidden else chr(b) for b in range(128, 256)}


_SPELLED = _spelled()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = ["\x1c", "\x1d", "\x1e", "\x1f", *special]
        self.forget()

    def forget(self) -> None:
        """Drop all words."""
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.size = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _cut(self, word: str) -> list[str]:
        """The parts of any word, as the tokenizer spells their bytes."""
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))]

    def _part(self, part: str) -> bytes:
        """The ids of a part."""
        found = self.parts.get(part)
        if found is None:
            found = self.parts[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(part)]).tobytes()
            self.size += ENTRY_BYTES + 4 * len(part)
        return found

    def _learn(self, words: set[str]) -> None:
        """Make sure that ``self.new`` holds all of ``words``."""
        if self.size > REMEMBERED_BYTES:
            self.old, self.new, self.parts, self.size = self.new, {}, {}, 0
        mixed = []
        for word in words.difference(self.new):
            self.size += ENTRY_BYTES + 4 * len(word)
            if word in self.old:
                self.new[word] = self.old[word]
            elif word.isascii() and word.isalpha():
                self.new[word] = self._part(word.lower())
            elif _LATIN.fullmatch(word):
                mixed.append(word)
            else:
                self.new[word] = b"".join(map(self._part, self._cut(word)))
        own, at = [], 0
        for part in _PARTS.findall(" ".join([*mixed, ""]).lower()):
            if part != " ":
                own.append(self._part(part if part.isascii() else part.encode().decode("latin-1").translate(_SPELLED)))
            else:
                self.new[mixed[at]] = own[0] if len(own) == 1 else b"".join(own)
                own, at = [], at + 1

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        texts = [t or "" for t in texts]
        whole = [any(s in t for s in self.whole) for t in texts]
        words = [[] if w else t.split() for t, w in zip(texts, whole, strict=True)]
        self._learn({w for ws in words for w in ws})
        ids = self.new.__getitem__
        return [self._ids([t])[0] if w else b"".join(map(ids, ws)) for t, w, ws in zip(texts, whole, words, strict=True)]


_ENCODERS: dict[str, WordEncoder] = {}


@contextmanager
def word_encoder(path: str) -> Iterator[WordEncoder]:
    """This process's encoder for a tokenizer file, for one task.

    The file is loaded once.  The words of the newer generation stay for the
    next task, which meets most of them again.
    """
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    try:
        yield _ENCODERS[path]
    finally:
        _ENCODERS[path].old = {}
