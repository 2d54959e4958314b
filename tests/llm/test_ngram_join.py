"""The n-gram join against brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from reviewlake.llm import ngram_join, steps
from tests.llm.rows import documents, frame, sentence, shingles


def groups_by_hand(rows, percent, size=4):
    sets = {i: shingles(t, size) for i, t in rows}
    smallest = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(smallest[a], smallest[b])
            if smallest[a] != low or smallest[b] != low:
                smallest[a] = smallest[b] = low
                changed = True
    return {i: (len(sets[i]), smallest[i]) for i in sets}


def near_copies(seed, count, words, edits, choices):
    """Copies of one text, each with a few words replaced."""
    rng = random.Random(seed)
    base = sentence(rng, words).split()
    rows = []
    for i in range(count):
        own = list(base)
        for _ in range(rng.randint(0, edits)):
            own[rng.randrange(len(own))] = f"edit{rng.randrange(choices)}"
        rows.append((i, " ".join(own)))
    return rows


@pytest.mark.parametrize("percent", [60, 85])
def test_groups_equal_brute_force(spark, percent):
    rows = documents(seed=7)
    found = ngram_join.join_similar(frame(spark, rows), percent).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == groups_by_hand(rows, percent)


@pytest.mark.parametrize("seed,words,edits,choices", [(1, 160, 6, 30), (2, 40, 2, 3), (3, 12, 1, 4)])
def test_groups_of_near_copies_lose_no_link(spark, monkeypatch, seed, words, edits, choices):
    monkeypatch.setattr(ngram_join, "BLOCK", 16)  # so that posting lists are split
    rows = near_copies(seed, 130, words, edits, choices)
    found = ngram_join.join_similar(frame(spark, rows), 85).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == groups_by_hand(rows, 85)


def test_repeated_ids_missing_ids_and_other_columns(spark):
    rows = [(5, "a b c d", 1), (5, "e f g h i", 1), (2, "A B  c d", 1), (9, "e f g h i", 1), (None, "a b c d", 1), (7, "x", 1)]
    found = ngram_join.join_similar(frame(spark, rows, "doc_id long, text string, n long")).collect()
    assert sorted(tuple(r) for r in found) == [(2, 1, 2), (5, 2, 2), (7, 1, 7), (9, 2, 2)]


def test_empty_table(spark):
    assert ngram_join.join_similar(frame(spark, [])).count() == 0


def test_files_written_stay_smaller_than_the_texts(spark, monkeypatch, tmp_path):
    folders = itertools.count()
    monkeypatch.setattr(steps, "new_run_dir", lambda spark, label: str(tmp_path / f"{label}-{next(folders)}"))
    monkeypatch.setattr(steps.Steps, "drop", lambda self, *names: None)  # what would be deleted counts, too
    rng = random.Random(5)
    rows = []
    for base in range(40):
        words = [f"{rng.randrange(10 ** 6)}" for _ in range(900)]
        rows += [(base * 10 + i, " ".join([*words, f"copy{i}"])) for i in range(2)]
    found = ngram_join.join_similar(frame(spark, rows), 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 10 * 10 for i, _ in rows}
    written = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert written < sum(len(text) for _, text in rows)
