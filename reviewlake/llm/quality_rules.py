"""Quality rules that compare a text with what is usual in its language.

Besides counting rules for length and repetition, each text's shares of
character classes and of common words are compared with its language's
reference by Jensen-Shannon distance.  References are the mean shares over all
documents that pass the counting rules, and a language's common words are those
that most of its documents use, so both follow the corpus in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.words import distinct_sorted, shingle_hashes, text_bytes, text_slices, word_hashes

COMMON_WORDS = 24  # of each language
NO_LANGUAGE = ""  # texts without a language; they may be in any, so they have no common words

CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "stop", "mark", "beyond_ascii")
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.28
MIN_CHARACTERS = 200  # shorter texts have no meaningful shares
MIN_WORDS = 100
MIN_DOCUMENTS = 20  # fewer make no reference

SHARE = 1 << 30  # shares are summed as integers, so the sum doesn't depend on its order

_CLASS = np.full(256, 6)
_CLASS[:128] = 5
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 4
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[128:192] = 7  # continues a character
_CLASS[[ord(c) for c in "#*$%&|<>"]] = 8  # marks that are counted on their own as well

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


Reference = tuple[int, np.ndarray, np.ndarray]  # documents counted, summed character and word shares


def common_words(docs: DataFrame) -> dict[str, np.ndarray]:
    """By language: hashes, in ascending order, of the words that most documents use.

    Texts of fewer than ``MIN_WORDS`` words don't count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met: dict[str, list[np.ndarray]] = {}
            for start, texts in text_slices(batch.column("text")):
                langs = batch.column("lang").slice(start, len(texts)).to_pylist()
                hashes, bounds = word_hashes(texts)
                own, own_bounds = distinct_sorted(hashes, bounds)
                for i in np.flatnonzero(np.diff(bounds) >= MIN_WORDS):
                    if langs[i]:
                        met.setdefault(langs[i], []).append(own[own_bounds[i]:own_bounds[i + 1]])
            for lang, words in met.items():
                word, n = np.unique(np.concatenate(words), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]).take(pa.array(np.zeros(len(word), np.int32))), pa.array(word.view(np.int64)), pa.array(n, pa.int64())],
                    names=["lang", "word", "n"])

    counts = docs.select("text", "lang").mapInArrow(run, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "word")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_WORDS)
    # a few words for each language
    return {r["lang"]: np.sort(np.array(r["words"], np.int64).view(np.uint64))
            for r in top.groupBy("lang").agg(F.collect_list("word").alias("words")).collect()}


def _duplicate_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _repeated_words(runs: np.ndarray) -> int:
    """Words covered by 3-word windows that occur twice or more."""
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.pad(counts[which] > 1, 2)
    return int((again[2:] | again[1:-1] | again[:-2]).sum())


def measure(texts: pa.Array, langs: list[str | None],
            common_words: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, list[np.ndarray]]:
    """The counting metrics, character-class counts and common-word counts."""
    data, bounds = text_bytes(texts)
    hashes, word_bounds = word_hashes(texts, fold_case=False)
    runs, run_bounds = shingle_hashes(hashes, word_bounds, 3)
    kind = _CLASS[data]
    chars = np.stack([np.bincount(kind[a:b], minlength=9) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    symbols = chars[:, 8]
    chars = chars[:, :7] + np.outer(symbols, np.arange(7) == 5)
    metrics = {
        "n_words": np.diff(word_bounds),
        "word_chars": chars.sum(1) - chars[:, 3],
        "n_symbols": symbols,
        "n_dup_lines": np.array([_duplicate_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": np.array([_repeated_words(runs[a:b]) for a, b in
                                    zip(run_bounds[:-1], run_bounds[1:], strict=True)], np.int64),
    }
    folded = word_hashes(texts)[0]
    words = []
    for i, lang in enumerate(langs):
        own, common = folded[word_bounds[i]:word_bounds[i + 1]], common_words.get(lang, folded[:0])
        at = np.searchsorted(common, own)
        hit = at < len(common)
        hit[hit] = common[at[hit]] == own[hit]
        words.append(np.append(np.bincount(at[hit], minlength=len(common)), len(own) - hit.sum()))
    return metrics, chars, words


def base_failed(metrics: dict[str, np.ndarray], min_words: int = 50, max_repeated_percent: int = 50) -> np.ndarray:
    """Texts with too few words, or mostly made of repeated 3-word windows."""
    return (metrics["n_words"] < min_words) | (
        100 * metrics["n_repeat_words"] > max_repeated_percent * metrics["n_words"])


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance, 0 to 1, of two histograms."""
    p, q = counts / counts.sum(), reference / reference.sum()
    m = (p + q) / 2

    def divergence(x: np.ndarray) -> float:
        return float((x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum())

    return max(0.0, (divergence(p) + divergence(q)) / 2) ** 0.5


def language_references(docs: DataFrame, common_words: dict[str, np.ndarray]) -> dict[str, Reference]:
    """By language, the reference that ``MIN_DOCUMENTS`` or more documents make."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list] = {}
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                langs = batch.column("lang").slice(start, len(texts)).to_pylist()
                metrics, chars, words = measure(texts, langs, common_words)
                for i in np.flatnonzero(~base_failed(metrics)):
                    lang = langs[i] or NO_LANGUAGE
                    both = np.concatenate([chars[i] * SHARE // chars[i].sum(), words[i] * SHARE // words[i].sum()])
                    own = sums.setdefault(lang, [0, np.zeros(len(both), np.int64)])
                    own[0] += 1
                    own[1] += both
        rows = [(lang, n, at, int(v)) for lang, (n, both) in sums.items() for at, v in enumerate(both)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.string(), pa.int64(), pa.int32(), pa.int64()])],
            names=["lang", "n", "at", "share"])

    shares = docs.select("text", "lang").mapInArrow(run, "lang string, n long, at int, share long")
    # a few dozen rows for each language
    rows = shares.groupBy("lang", "at").agg(F.sum("n").alias("n"), F.sum(F.col("share").cast("double")).alias("share")).where(
        F.col("n") >= MIN_DOCUMENTS)
    found: dict[str, dict[int, tuple[int, float]]] = {}
    for r in rows.collect():
        found.setdefault(r["lang"], {})[r["at"]] = (r["n"], r["share"])
    out = {}
    for lang, by_place in found.items():
        both = np.array([by_place[i][1] for i in range(len(by_place))])
        out[lang] = by_place[0][0], both[:len(CHARACTER_CLASSES)], both[len(CHARACTER_CLASSES):]
    return out


def distances(chars: np.ndarray, words: np.ndarray, lang: str | None,
              references: dict[str, Reference]) -> tuple[float | None, float | None]:
    """How far a text's characters and words are from what is usual."""
    own = references.get(lang or NO_LANGUAGE)
    near = [own] if lang else list(references.values())
    return (min((distance(chars, r[1]) for r in near if r), default=None) if chars.sum() >= MIN_CHARACTERS else None,
            distance(words, own[2]) if own and words.sum() >= MIN_WORDS else None)


def judge(docs: DataFrame) -> DataFrame:
    """Add the metrics, both distances, ``base_failed`` and ``kept`` to ``docs``.

    ``docs`` has ``text`` and ``lang``.  A null or empty text has no words and
    fails.  A text without a language may be in any, so its characters are compared
    with the nearest reference.  A distance is null, and doesn't count against the
    text, when the text is shorter than ``MIN_CHARACTERS`` or ``MIN_WORDS`` or
    fewer than ``MIN_DOCUMENTS`` documents make its reference.  Rows are judged each on
    their own, so repeated rows get the same verdict.  Columns of ``docs`` that
    bear an added name are replaced.
    """
    common = common_words(docs)
    references = language_references(docs, common)
    added = [*METRICS, "character_distance", "word_distance", "base_failed", "kept"]
    own = docs.select(*[c for c in docs.columns if c not in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                rows = batch.slice(start, len(texts))
                langs = rows.column("lang").to_pylist()
                metrics, chars, words = measure(texts, langs, common)
                failed = base_failed(metrics)
                far = [distances(*row, references) for row in zip(chars, words, langs, strict=True)]
                kept = [not f and (c or 0) <= MAX_CHARACTER_DISTANCE and (w or 0) <= MAX_WORD_DISTANCE
                        for f, (c, w) in zip(failed, far, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(metrics[m], pa.int64()) for m in METRICS),
                     *(pa.array([f[i] for f in far], pa.float64()) for i in (0, 1)),
                     pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_())],
                    names=[*rows.schema.names, *added])

    schema = own.select("*", *[F.lit(0).cast("long").alias(m) for m in METRICS],
                        F.lit(None).cast("double").alias("character_distance"),
                        F.lit(None).cast("double").alias("word_distance"),
                        F.lit(True).alias("base_failed"), F.lit(True).alias("kept")).schema
    return own.mapInArrow(run, schema)
