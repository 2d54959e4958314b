"""Resampling towards a target text, against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from reviewlake.llm import importance_sampling
from tests.llm.rows import frame, sentence


def features(text):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return own, [" ".join(own[i:i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1)]


def by_hand(rows, target, percent=5, least_words=20, buckets=10_000, seed=42):
    def counts(texts):
        return Counter(crc32(f.encode()) % buckets for t in texts for f in features(t)[1])

    s, t = counts(x for _, x in rows), counts(target)
    all_s, all_t = s.total(), t.total()
    out, able = {}, []
    for i, text in rows:
        own, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
                     for b in (crc32(f.encode()) % buckets for f in found))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32)))
        out[i] = [len(found), weight, score, None]
        if len(own) >= least_words:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:len(able) * percent // 100], 1):
        out[i][3] = rank
    return out


def texts():
    rng = random.Random(8)
    lines = [sentence(rng, n) for n in (1, 1, 2, 2, 3, 4, 9, 30)] + ["", " ", "Don't -- 3.14 ÉTÉ 你好\t!", "x" * 700 + " Z9"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for i in range(80)]
    return [*rows, (90, None), (91, ""), (92, "\n\n"), (93, "one"), (94, sentence(rng, 20_000)), (-5, rows[0][1])]


def test_scores_and_draw_equal_a_plain_version(spark):
    rows, target = texts(), [texts()[3][1], "other WORDS\nhere", None]
    found = importance_sampling.resample(frame(spark, rows), frame(spark, [(t,) for t in target], "text string"), percent=30)
    assert {r[0]: list(r[1:]) for r in found.collect()} == by_hand(rows, target, percent=30)


def test_repeated_ids_missing_ids_and_other_columns(spark):
    rows = [(1, "a b c", 7), (1, "d e", 8), (None, "f", 9)]
    docs = frame(spark, rows, "doc_id long, text string, weight long")
    found = importance_sampling.resample(docs, frame(spark, [("a",)], "text string")).collect()
    assert [(r.doc_id, r.n_features, r.rank) for r in found] == [(1, 9, None)]


def test_empty_tables(spark):
    none = frame(spark, [])
    assert importance_sampling.resample(none, none).count() == 0
    found = importance_sampling.resample(frame(spark, [(1, "a b")]), none).collect()
    assert [(r.doc_id, r.n_features, r.rank) for r in found] == [(1, 3, None)]
