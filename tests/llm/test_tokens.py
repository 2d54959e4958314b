"""Token files, packing and token counts against the tokenizer itself."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlake.llm import packing, token_counts, token_files, tokens
from tests.conftest import data_dir
from tests.llm.rows import BYTE_FILE, WORD_FILE, documents, frame


def texts(spark):
    """Invented texts with special strings and white space, and stored ones."""
    odd = ["<|endoftext|> a<s>b", "A's  b's\n\n  x ", "Hello,World!! (a-b) co-op 12,5", "  lead", "a b́ ẞ",
           "x  y   z\tq", "ABC def.GHI", "don't 'tis I'LL"]
    stored = [r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("text").collect()]
    return list(enumerate([*(t for _, t in documents(count=5)), *odd, *stored]))


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_the_ids_in_order(spark, scratch):
    rows, tokenizer = texts(spark), Tokenizer.from_file(WORD_FILE)
    path = f"{scratch}/tokens"
    token_files.write_token_files(frame(spark, rows[::-1]), path, WORD_FILE, end_id=2)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksum(token_files.read_token_files(spark, path)).collect()}
    start = 0
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i].ids, found[i].start, found[i].n_tokens, sums[i]) == (ids, start, len(ids), crc(ids))
        start += len(ids)
    assert len(found) == len(rows)


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packing_places_every_token_once(spark, capacity):
    rows, tokenizer = texts(spark), Tokenizer.from_file(WORD_FILE)
    pieces = packing.pack_documents(frame(spark, rows), WORD_FILE, capacity).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        cut = [ids[a:a + capacity] for a in range(0, len(ids), capacity)]
        assert [(p.piece, p.start, p.length, p.ids_crc32) for p in sorted(own[i], key=lambda p: p.piece)] == [
            (n, n * capacity, len(x), crc(x)) for n, x in enumerate(cut)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.05 * sum(p.length for p in pieces) / capacity + 1


def test_counts_equal_the_tokenizer(spark):
    rows, tokenizer = texts(spark), Tokenizer.from_file(BYTE_FILE)
    docs = frame(spark, [(i, t, "old") for i, t in rows], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, BYTE_FILE).collect()}
    for i, text in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 512)


def test_empty_tables(spark, scratch):
    none = frame(spark, [])
    token_files.write_token_files(none, f"{scratch}/none", WORD_FILE, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
    assert packing.pack_documents(none, WORD_FILE).count() == 0
    assert token_counts.count_tokens(none, BYTE_FILE).count() == 0


def test_encoder_equals_the_tokenizer_on_any_characters(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 50_000)  # so that words are forgotten and learned again
    rng = random.Random(6)
    pools = ["abcXYZ'’stremvld019.-_!?", "éèÀßſİıΣςσŒǅª²½", "̀́‍​", "你好日本語한국กำ", "\U0001f600\U0001f468", "  \u0085\t\n",
             "\x00\x01\x1c\x7f", "".join(map(chr, range(0x20, 0x3000, 37)))]
    texts = ["".join(rng.choice(rng.choice(pools)) if rng.random() < .85 else " " for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    encoder, tokenizer = tokens.WordEncoder(WORD_FILE), Tokenizer.from_file(WORD_FILE)
    found = [ids for i in range(0, len(texts), 100) for ids in encoder.encode(texts[i:i + 100])]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in expected]


def test_encoder_merges_each_word_of_a_large_vocabulary_once():
    encoder, n = tokens.WordEncoder(WORD_FILE), 150_000
    words = ["".join("abcdefghijklmnop"[i >> k & 15] for k in range(0, 20, 4)) for i in range(n)]
    for start in range(0, n, 10_000):
        encoder.encode([" ".join(words[start:start + 10_000])])
    assert len(encoder.parts) == n


def test_words_stay_for_the_next_task():
    with tokens.word_encoder(WORD_FILE) as encoder:
        encoder.encode(["several words"])
    with tokens.word_encoder(WORD_FILE) as encoder:
        assert {"several", "words"} <= set(encoder.new)
