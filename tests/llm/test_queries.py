"""The functions over a folder of tables return what they promise."""

from __future__ import annotations

import hashlib

import pytest

from reviewlake.llm import queries
from tests.conftest import data_dir

COLUMNS = {
    "language_scores": ["doc_id", "n_tokens", "target_loss", "background_loss", "score"],
    "token_file_index": ["doc_id", "start", "n_tokens", "ids_crc32"],
    "near_duplicate_groups": ["doc_id", "n_shingles", "component_id", "kept"],
    "document_token_counts": ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    "document_quality": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "sampled_towards_benchmark": ["doc_id", "n_features", "weight", "score", "rank"],
    "similar_document_groups": ["doc_id", "n_shingles", "component_id"],
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_one_row_per_document(spark, name):
    folder = data_dir("sf0.001")
    found = getattr(queries, name)(spark, folder)
    assert set(COLUMNS[name]) <= set(found.columns)
    ids = sorted(r.doc_id for r in found.select("doc_id").collect())
    assert ids == sorted(r.doc_id for r in queries.documents(spark, folder).select("doc_id").collect())


def test_digest_of_personal_data_covers_the_pattern_spans(spark):
    for r in queries.personal_data_spans(spark, data_dir("sf0.001")).collect():
        spans = [s for s in r.spans.split(",") if s and not s.startswith("term:")]
        assert [sum(s.startswith(k) for s in spans) for k in ("email:", "ip:", "card:", "phone:")] == [r.n_email, r.n_ip, r.n_card, r.n_phone]
        assert hashlib.sha256(",".join(spans).encode()).hexdigest() == r.base_sha256
