"""Small invented documents with odd rows, and plain versions of shared terms."""

from __future__ import annotations

import os
import random
import re

WORD_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

ODD_TEXTS = [None, "", " \n\t ", "one", "two words\n\n", "café naïve 你好 \U0001f642", "it's  DON'T 3.14 x\x1cy"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def documents(seed: int = 1, count: int = 40) -> list[tuple[int, str | None]]:
    """Invented texts: odd ones, copies, near copies, and one very long."""
    rng = random.Random(seed)
    texts = [*ODD_TEXTS, sentence(rng, 20_000)]
    texts += [sentence(rng, rng.randint(3, 120)) for _ in range(count)]
    for text in texts[len(ODD_TEXTS) + 1:][:count // 2]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [text.upper(), " ".join(words)]
    return list(enumerate(texts, 1))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    own = words(text)
    if len(own) < size:
        return {tuple(own)} if own else set()
    return {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}
