"""Small made-up corpora for the operators' tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a documents table from texts; ids count from 0 unless given."""

    def make(texts, ids=None, langs=None):
        ids = range(len(texts)) if ids is None else ids
        langs = langs or ["en"] * len(texts)
        rows = [(i, t, lang, "s", len(t or "")) for i, t, lang in zip(ids, texts, langs, strict=True)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


def prose(seed: int, words: int = 60, vocabulary: int = 500) -> str:
    """Random words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


#: Texts that break careless code: nothing, blanks, one word, control and non-Latin characters, one very long text.
ODD_TEXTS = [None, "", "  \n\t ", "word", "A\x00b\x1cc\x85d", "漢字 テスト 🙂", "ΣΑΣ ǅ ſ K", "x" * 5000, prose(1, 60_000)]
