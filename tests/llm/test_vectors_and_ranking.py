from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from tests.llm.conftest import ODD_TEXTS, prose

from trailhead.llm import lexical_ranking
from trailhead.llm.lexical_ranking import best_documents
from trailhead.llm.vector_codes import Codebook, codebook_digest, compressed, decoded_vector, fit_codebooks

VECTORS = "vec_id long, embedding array<float>, code string"


def brute_codes(vectors: np.ndarray) -> tuple[list[np.ndarray], list[str], np.ndarray]:
    """Codebooks, codes and errors by comparing every part with every entry."""
    parts = np.split(np.floor(1024 * vectors.astype("f8")).astype(int), 4, axis=1)
    books = [p[:256].copy() for p in parts]
    for last in [False] * 4 + [True]:
        far = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books, strict=True)]
        nearest = [f.argmin(axis=1) for f in far]
        if last:
            return (books, [bytes(c).hex() for c in np.stack(nearest, 1).astype("u1")],
                    sum(f.min(axis=1) for f in far))
        for part, book, own in zip(parts, books, nearest, strict=True):
            for entry in np.unique(own):
                book[entry] = part[own == entry].sum(axis=0) // (own == entry).sum()


@pytest.mark.parametrize("count", [700, 40])
def test_codes_against_brute_force(spark, count):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(count, 8)).astype("f4")
    vectors[10:count // 3] = vectors[3]  # many copies of one vector
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], VECTORS).repartition(5)
    books, codes, errors = brute_codes(vectors)
    entries = fit_codebooks(table)
    assert codebook_digest(entries) == codebook_digest(books)
    rows = {r["vec_id"]: (r["code"], r["error"]) for r in compressed(table, entries).collect()}
    assert rows == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors.tolist(), strict=True))}
    back = np.stack([decoded_vector(entries, c) for c in codes])
    assert ((back - np.floor(1024 * vectors) / 1024) ** 2).sum() * 1024 ** 2 == pytest.approx(errors.sum())


def test_unusable_vectors_have_no_code(spark):
    odd = [None, [float("nan"), 1.0], [1.0, None], [float("inf"), 0.0], [0.0, 0.0], [1e30, 0.0]]
    odd = [v and v * 2 for v in odd]
    table = spark.createDataFrame(list(enumerate(odd)), "vec_id long, embedding array<float>")
    assert {(r["vec_id"], r["error"]) for r in compressed(table, fit_codebooks(table)).collect()} == {(4, 0), (5, 0)}
    none = table.where("vec_id < 4")
    assert fit_codebooks(none) == [] and compressed(none, []).count() == 0
    assert compressed(table.limit(0), fit_codebooks(table.limit(0))).count() == 0


def test_a_search_far_from_all_entries_finds_the_nearest():
    book = Codebook(np.array([[0, 0], [0, 0], [5, 5], [5, 5]]))
    best, far = book.nearest(np.array([[0, 0], [10 ** 6, 10 ** 6], [-3, 2], [3, 2]]))
    assert best.tolist() == [0, 2, 0, 0]
    assert far.tolist() == [0, 2 * (10 ** 6 - 5) ** 2, 13, 13]


def brute_ranking(texts: list[str | None], items: dict[int, str], k: int = 10) -> set[tuple]:
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "") for t in texts]
    ascii_lower = {c: c + 32 for c in range(65, 91)}
    terms = [Counter(w.translate(ascii_lower) for w in t) for t in terms]
    documents, total = sum(map(bool, terms)), sum(map(Counter.total, terms))
    found = set()
    for item, text in items.items():
        scores = Counter()
        for word in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.translate(ascii_lower)):
            holders = [d for d, t in enumerate(terms) if word in t]
            weight = floor(1000 * log((2 * documents + 2) / (2 * len(holders) + 1)))
            for d in holders:
                times, norm = terms[d][word], 25 + 75 * terms[d].total() * documents // total
                scores[d] += weight * (10 ** 9 * times // (1000 * times + 8 * norm))
        ranked = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        found |= {(item, rank, d, -s) for rank, (s, d) in enumerate(ranked, 1)}
    return found


def test_ranking_against_brute_force(spark, corpus, monkeypatch):
    texts = [*ODD_TEXTS, *(prose(s, 5 + s % 90, 200) for s in range(300)), *["w1 W2, w3"] * 30, "Écru écru ZÜRICH-7 zürich"]
    items = {0: "w1 w2 w2 w9", 1: "ÉCRU écru zürich", 2: "!?", 3: "nowhere", 4: prose(8, 40, 200), 5: "漢字 word 7"}
    table = spark.createDataFrame([*items.items(), (6, None), (None, "w1"), (0, items[0])], "item_id long, text string")
    expected = brute_ranking(texts, items)
    assert set(map(tuple, best_documents(corpus(texts).repartition(7), table).collect())) == expected
    # small tiles and blocks change nothing
    for name, size in {"BLOCK_TERMS": 20, "TILE_TERMS": 3, "TILE_DOCUMENTS": 16}.items():
        monkeypatch.setattr(lexical_ranking, name, size)
    assert set(map(tuple, best_documents(corpus(texts), table).collect())) == expected
    assert best_documents(corpus([]), table).count() == 0
    assert best_documents(corpus(texts), table.limit(0)).count() == 0
    assert best_documents(corpus([None, ""]), table).count() == 0
