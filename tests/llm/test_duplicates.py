"""Near duplicates, repeated lines and benchmark leaks against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import decontamination, line_dedup, near_dedup
from tests.llm.rows import documents, frame, sentence, shingles


def similar(a: set, b: set, percent: int) -> bool:
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def groups_by_hand(rows, percent):
    sets = {i: shingles(t) for i, t in rows}
    smallest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if smallest[a] < smallest[b] and similar(sets[a], sets[b], percent):
                    smallest[b], changed = smallest[a], True
    return {i: (len(sets[i]), smallest[i], smallest[i] == i) for i in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_brute_force(spark, percent):
    rows = documents()
    found = near_dedup.near_duplicates(frame(spark, rows), percent).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == groups_by_hand(rows, percent)


def test_large_group_of_near_copies_links_every_pair(spark):
    rng = random.Random(5)
    base = sentence(rng, 150).split()
    rows = []
    for i in range(150):
        own = list(base)
        for _ in range(rng.randint(0, 5)):
            own[rng.randrange(len(own))] = f"edit{rng.randrange(40)}"
        rows.append((i, " ".join(own)))
    found = near_dedup.near_duplicates(frame(spark, rows), 85).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == groups_by_hand(rows, 85)


def test_equal_hashes_of_different_sets_link_nothing(spark, monkeypatch):
    for name in ("sketch", "shingle_sets"):
        plain = getattr(near_dedup, name)
        monkeypatch.setattr(near_dedup, name, lambda *a, plain=plain: plain(*a).withColumn("set_hash", F.lit(7).cast("long")))
    rows = documents(count=20)
    found = near_dedup.near_duplicates(frame(spark, rows), 85).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == groups_by_hand(rows, 85)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    rows = [(i, t, "kept", i) for i, t in documents()] + [(None, "no id", "kept", 0)]
    docs = frame(spark, rows, "doc_id long, text string, component_id string, n_shingles long")
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    expected = {i for i, (_, _, kept) in groups_by_hand(documents(), 80).items() if kept}
    assert {r.doc_id for r in left.collect()} == expected | {None}


def lines_by_hand(rows, percent=80):
    seen, gone = [], set()
    for i, text in sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]):
        for n, line in enumerate(text.split("\n")):
            own = shingles(line)
            if any(similar(own, other, percent) for other in seen):
                gone.add((i, n))
            seen.append(own)
    return gone


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(3)
    lines = [sentence(rng, rng.randint(1, 40)) for _ in range(60)] + ["", "  "]
    rows = []
    for i in range(50):
        own = []
        for line in rng.choices(lines, k=6):
            words = line.split(" ")
            if rng.random() < .5:
                words[rng.randrange(len(words))] = f"new{rng.randrange(5)}"
            own.append(" ".join(words))
        rows.append((i, "\n".join(own)))
    rows += [(60, None), (61, "")]
    docs = frame(spark, rows)
    expected = lines_by_hand(rows)
    assert {(r.doc_id, r.line_no) for r in line_dedup.repeated_lines(docs).collect()} == expected
    for r in line_dedup.drop_repeated_lines(docs).collect():
        text = dict(rows)[r.doc_id]
        kept = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (r.doc_id, n) not in expected)
        assert (r.text, r.n_removed) == (kept, sum(d == r.doc_id for d, _ in expected))


def contained(item, text):
    size = min(len((item or "").split()), 5)
    own = shingles(item, size or 1)
    return bool(own) and len(own & shingles(text, size)) >= .8 * len(own)


def test_leaks_equal_brute_force(spark):
    rng = random.Random(4)
    items = [(i, sentence(rng, n)) for i, n in enumerate([3, 5, 9, 20, 45, 150, 700, 1, 2, 6, 7, 12])] + [(90, None), (91, "")]
    rows = [(i, t) for i, t in documents(count=10)]
    for i, text in items[:12]:
        words = text.split()
        rows.append((100 + i, f"{sentence(rng, 900)} {text.upper()} {sentence(rng, 50)}"))
        words[0] = "other"
        rows.append((200 + i, f"{sentence(rng, 10)} {' '.join(words)} {sentence(rng, 3000)}"))
        rows.append((300 + i, " ".join(words[:len(words) // 2])))
    expected = {(d, i) for d, t in rows for i, x in items
                if contained(x, t)}
    docs, benchmark = frame(spark, rows), frame(spark, items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == expected
    left = {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()}
    long = {i for i, x in items if len((x or "").split()) >= 5}
    assert left == {d for d, _ in rows} - {d for d, i in expected if i in long}


def test_short_items_are_found_in_every_document(spark):
    rng = random.Random(12)
    vocabulary = [sentence(rng, 1) for _ in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=1 + i % 10))) for i in range(60)]
    rows = []
    for i in range(300):
        own = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(5)]
        rows.append((i, " ".join([own[0], rng.choice(items)[1], *own[1:3], rng.choice(items)[1], *own[3:]])))
    found = decontamination.find_leaks(frame(spark, rows), frame(spark, items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(d, i) for d, t in rows for i, x in items if contained(x, t)}


def test_empty_tables(spark):
    none = frame(spark, [])
    assert near_dedup.near_duplicates(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert decontamination.find_leaks(none, frame(spark, [], "item_id long, text string")).count() == 0


def test_only_the_first_of_equal_lines_stays(spark):
    line = "the same line stands in every one of these documents"
    rows = [(1, f"one of its own\n{line}\n{line}"), (2, line), (2, line), (3, f"{line}\nanother line of its own here"),
            (4, line.upper() + " x"), (5, "\n \n"), (6, None)]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(set(map(tuple, found))) == [(1, 2, 1), (2, 0, 1), (3, 0, 1), (4, 0, 1)]


def test_rarity_is_counted_over_all_documents(spark, monkeypatch):
    counted = []

    def ranks(lines, rank=line_dedup.rarity_ranks):
        counted.extend(r.doc_id for r in lines.select("doc_id").collect())
        return rank(lines)

    monkeypatch.setattr(line_dedup, "rarity_ranks", ranks)
    line_dedup.repeated_lines(frame(spark, [(i, f"line of document {i}") for i in range(50)]))
    assert sorted(counted) == list(range(50))
