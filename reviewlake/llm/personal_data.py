"""Personal data in whole texts, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  A person stays recognisable, though, when words of the texts with an
address hardly occur without it.  How much a term reveals about a protected value is
measured over the corpus by pointwise mutual information,

    log(N * both / (with_term * with_value)) / log(N / with_value),

in numbers of documents: 1 when the term never occurs without the value, 0 when
they have nothing to do with each other.  Terms above a threshold are replaced
wherever they occur.  Rare terms reach 1 easily by chance, so value and term must
also meet more often, in texts that aren't copies, than any term would by chance.
A value known from a single text reveals no terms: every rare word of that text
fits it equally well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.config import new_run_dir
from reviewlake.llm.words import mix, shingle_hashes, text_slices, word_hashes

KINDS = ("email", "ip", "card", "phone", "term")
REPLACEMENT = {kind: f"[{kind.upper()}]" for kind in KINDS}

NEAR = 80  # characters before and after a value that tell a copied passage
DISCLOSURE = 0.8
FLUSH = 1_000_000  # counts a task holds before it passes them on
TERMS_AT_ONCE = 100_000  # terms sent to the tasks together

SPANS = "array<struct<kind:string,start:int,stop:int>>"
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()})

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``.

    Starts from each ``@``, so that long runs of letters cost no more than
    short ones.
    """
    stop = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > stop and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            stop = m.end()
            yield start, stop
        at = text.find("@", max(at + 1, stop))


def passes_luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all values found by pattern, in code points."""
    out = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def lower(text: str) -> str:
    """Lower case without changing any position."""
    out = text.lower()
    return out if len(out) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def _signature(text: str) -> tuple[int, int]:
    """Two values that copies and near copies of a text mostly share."""
    runs = shingle_hashes(*word_hashes(next(text_slices(pa.array([text])))[1]), 3)[0]
    return int(runs.min().view(np.int64)), int(mix(~runs).min().view(np.int64))


def documents_with_values(docs: DataFrame) -> DataFrame:
    """One row per document with protected values: hashes of each value and its
    surroundings, the text's signature, and all its terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                rows = []
                for text in texts.to_pylist():
                    found: dict[int, int] = {}
                    spans = pattern_spans(text)
                    for kind, start, stop in spans:
                        around = _TERM.findall(lower(text[max(0, start - NEAR):start] + " " + text[stop:stop + NEAR]))
                        value = text[start:stop] if kind == "email" else _NO_DIGIT.sub("", text[start:stop])
                        found.setdefault(_hash(f"{kind} {value.lower()}"), _hash(" ".join(around)))
                    if found:
                        at = 0
                        rest = []
                        for _, start, stop in sorted(spans, key=lambda s: s[1]):
                            rest.append(text[at:start])
                            at = max(at, stop)
                        terms = set(_TERM.findall(lower(" ".join([*rest, text[at:]]))))
                        rows.append((list(found.items()), *_signature(text), sorted(terms)))
                values = [[{"value": v, "context": c} for v, c in r[0]] for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, pa.list_(pa.struct({"value": pa.int64(), "context": pa.int64()}))),
                     *(pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2)),
                     pa.array([r[3] for r in rows], pa.list_(pa.string()))],
                    names=["found", "first", "second", "terms"])

    return docs.select("text").mapInArrow(
        run, "found array<struct<value:long,context:long>>, first long, second long, terms array<string>")


def term_counts(docs: DataFrame) -> DataFrame:
    """The number of documents with each term: ``term`` and ``with_term``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["term", "n"])

        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                for text in texts.to_pylist():
                    counts.update(set(_TERM.findall(lower(text))))
                if len(counts) > FLUSH:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("with_term"))


def _matcher(terms: list[str]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, len(term))
    found.make_automaton()
    return found


def _occurrences(text: str, matcher) -> Iterator[tuple[int, int]]:
    """Spans of whole-word occurrences of the matcher's terms."""
    for last, size in matcher.iter(text):
        start, stop = last + 1 - size, last + 1
        if not (start and text[start - 1].isalpha()) and not text[stop:stop + 1].isalpha():
            yield start, stop


def _blocks(terms: DataFrame) -> Iterator[list[str]]:
    rows = terms.toLocalIterator()
    while block := [r[0] for r in islice(rows, TERMS_AT_ONCE)]:
        yield block


def revealing_terms(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """The terms of the corpus that reveal a protected value: column ``term``."""
    spark = docs.sparkSession

    def stored(rows: DataFrame, label: str) -> DataFrame:
        path = new_run_dir(spark, label)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def texts():
        """Different texts of a group; copies and copied passages count once."""
        return F.least(*(F.count_distinct(c) for c in ("context", "first", "second")))

    met = stored(documents_with_values(docs), "values")
    values = met.select(F.inline("found"), "first", "second")
    repeated = (values.groupBy("value").agg(F.count("*").alias("with_value"), texts().alias("texts"))
                .where("texts > 1").drop("texts"))
    both = (met.select(F.inline("found"), "first", "second", "terms").join(repeated, "value")
            .select("value", "with_value", "context", "first", "second", F.explode("terms").alias("term"))
            .groupBy("value", "with_value", "term").agg(F.count("*").alias("both"), texts().alias("texts"))
            .where("texts > 1"))
    both = stored(both.select("term", "both", "with_value", "texts"), "pairs")
    if both.isEmpty():
        return both.select("term")
    counted = stored(term_counts(docs), "terms")
    total, n_terms = docs.count(), counted.count()

    shared = F.log(total * F.col("both") / (F.col("with_term") * F.col("with_value")))
    # the chance of so many meetings is below exp(-surprise); one in n_terms leaves less than one false term a value
    usual = F.col("with_value") / total
    alone = F.col("with_term") - F.col("both")
    met_share = F.col("texts") / (F.col("texts") + alone)
    surprise = F.col("texts") * F.log(met_share / usual) + F.when(
        alone > 0, alone * F.log((1 - met_share) / (1 - usual))).otherwise(0)
    return (both.where(F.col("with_value") < total).join(counted, "term")
            .where(shared >= disclosure * F.log(F.lit(total) / F.col("with_value")))
            .where((met_share > usual) & (surprise >= math.log(n_terms))).select("term").distinct())


def sanitise(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` with ``text`` cleaned and a column ``spans`` of what was replaced.

    Each span has a kind (``email``, ``ip``, ``card``, ``phone`` or ``term``), and
    its start and end in code points of the text as it was; spans stand by kind
    in this order, then by start.  In ``text`` each is replaced by its kind in
    brackets; of two that overlap, the first and then the longer one.  A null text
    stays null and has no spans.  Repeated rows are cleaned each.  A column
    ``spans`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c != "spans"]
    place = names.index("text")

    def with_spans(rows: DataFrame, find, clean: bool = False) -> DataFrame:
        """Add what ``find()`` finds in each text; at last also clean the text."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            spans_of = find()
            for batch in batches:
                for start, texts in text_slices(batch.column("text")):
                    own = batch.slice(start, len(texts))
                    values, spans = own.column("text").to_pylist(), own.column("spans").to_pylist()
                    for text, known in zip(values, spans, strict=True):
                        known += [{"kind": k, "start": a, "stop": b} for k, a, b in spans_of(text or "")]
                        known.sort(key=lambda s: (KINDS.index(s["kind"]), s["start"]))
                    columns = list(own.columns[:-1])
                    if clean:
                        columns[place] = pa.array(map(_replace, values, spans), pa.string())
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, pa.list_(_SPAN))], names=own.schema.names)

        return rows.mapInArrow(run, rows.schema)

    rows = with_spans(docs.select(*names, F.array().cast(SPANS).alias("spans")), lambda: pattern_spans)
    for block in _blocks(revealing_terms(docs, disclosure)):
        terms = spark.sparkContext.broadcast(block)

        def find(terms=terms):
            matcher = _matcher(terms.value)
            return lambda text: [("term", *span) for span in _occurrences(lower(text), matcher)]

        rows = with_spans(rows, find)
    return with_spans(rows, lambda: lambda text: [], clean=True)


def _replace(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["stop"])):
        if s["start"] >= at:
            out += [text[at:s["start"]], REPLACEMENT[s["kind"]]]
            at = s["stop"]
    return "".join(out) + text[at:]
