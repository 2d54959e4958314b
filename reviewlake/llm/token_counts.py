"""Number of tokens of every text, mostly without running the merges.

A byte-level tokenizer first cuts a text into pre-tokens and then merges each
on its own.  Many vocabulary strings come out of both steps as one token.
:func:`whole_tokens` proves for each vocabulary string whether it does; such a
pre-token counts as one, and only the others are merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.words import text_slices

REMEMBERED_COUNTS = 1_000_000  # merged pre-tokens a process keeps

# the pre-token pattern of the byte-level vocabulary
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# characters that pattern libraries of different ages may class differently; a
# text that holds one goes to the tokenizer whole
UNSURE = regex.compile(r"[\p{Cn}\p{Co}\x1c-\x1f\x85\u180e]")


def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core already
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that, as a text of their own, are one token."""
    tokenizer = load_tokenizer(path)
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    found = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(s for i, (s, e) in enumerate(zip(strings, found, strict=True))
                     if e.ids == [i] and s not in special and PRE_TOKEN.fullmatch(s))


class TokenCounter:
    """Counts tokens of texts, given the strings proved to be whole tokens."""

    def __init__(self, path: str, whole: frozenset[str]):
        self.tokenizer = load_tokenizer(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = dict.fromkeys(whole, 1)
        self.merged: dict[str, int] = {}
        self.unsure: set[str] = set()

    def _merge(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        out = []
        for text in texts:
            pieces = PRE_TOKEN.findall(text)
            rest = [p for p in pieces if p not in self.whole]
            self._learn(set(rest))
            if any(s in text for s in self.special) or not self.unsure.isdisjoint(rest):
                out += self._merge([text])
            else:
                out.append(len(pieces) - len(rest) + sum(map(self.merged.__getitem__, rest)))
        return out

    def _learn(self, pieces: set[str]) -> None:
        if len(self.merged) > REMEMBERED_COUNTS:
            self.merged = {}
            self.unsure = set()
        new = pieces.difference(self.merged)
        tokenize = self.tokenizer.model.tokenize
        for piece in [p for p in new if p.isascii() and p.lstrip(" ").isalpha()]:
            # letters after at most one space are one pre-token; the model spells the space so
            self.merged[piece] = len(tokenize(piece.replace(" ", "\u0120")))
        new = list(new.difference(self.merged))
        self.merged.update(zip(new, self._merge(new), strict=True))
        self.unsure.update(filter(UNSURE.search, new))


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text",
                 limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row.

    Whole texts are counted, without begin, end or other added tokens.  A null
    or empty text has no bytes and no tokens.  Repeated rows are counted each.
    Columns of ``docs`` that bear one of the three names are replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c not in ("n_bytes", "n_tokens", "over_limit")])
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _COUNTERS:
            _COUNTERS[tokenizer_path] = TokenCounter(tokenizer_path, whole.value)
        counter = _COUNTERS[tokenizer_path]
        for batch in batches:
            for start, texts in text_slices(batch.column(text)):
                values = texts.to_pylist()
                counts = counter.count(values)
                rows = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([len(v.encode()) for v in values], pa.int64()),
                     pa.array(counts, pa.int64()), pa.array([c > limit for c in counts], pa.bool_())],
                    names=[*rows.schema.names, "n_bytes", "n_tokens", "over_limit"])

    schema = kept.select("*", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens"),
                         F.lit(True).alias("over_limit")).schema
    return kept.mapInArrow(run, schema)
