"""What jobs leave in the shared folder while their result is read."""

from __future__ import annotations

from pathlib import Path

import pytest

from reviewlake.config import shared_dir
from reviewlake.llm import line_dedup, near_dedup, ngram_join
from tests.llm.rows import documents, frame


@pytest.mark.parametrize(("job", "label", "left"), [
    (line_dedup.drop_repeated_lines, "lines", {"gone"}),
    (near_dedup.drop_near_duplicates, "near-duplicates", {"dropped"}),
    (ngram_join.join_similar, "ngram-join", {"placed"}),
])
def test_only_what_the_result_reads_stays(spark, job, label, left):
    root = Path(shared_dir(spark).removeprefix("file:")) / "reviewlake"
    before = set(root.glob(f"{label}-*"))
    result = job(frame(spark, documents(count=20)))
    (made,) = set(root.glob(f"{label}-*")) - before
    assert {p.name for p in made.iterdir()} == left
    assert result.count() > 0
