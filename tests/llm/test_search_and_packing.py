from __future__ import annotations

import os

import numpy as np
from tests.llm.conftest import ODD_TEXTS, prose
from tokenizers import Tokenizer

from trailhead.llm.graph_search import nearest_neighbours
from trailhead.llm.packing import pack_groups, packed, place_lengths, token_ids, token_pieces

VECTORS = "vec_id long, embedding array<float>, rank string"


def test_nearest_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 12)).astype("f4")
    vectors[100:500] = vectors[7]  # many copies of one vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, VECTORS)
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5]
        assert len(found[query]) == 5
        assert all(abs(scores[i] - s) < 1e-12 for i, s in found[query])
        hits += len({i for i, _ in found[query]} & set(best.tolist()))
    assert hits >= 0.9 * 30 * 5
    assert [i for i, _ in found[150]] == [7, 100, 101, 102, 103]  # ties go to smaller ids


def test_vectors_without_direction_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0, 0.0], [nan, 1.0], [1.0, None], [inf, 1.0], [1.0, 0.0], [1.0, 1.0]]
    table = spark.createDataFrame([(i, v, None) for i, v in enumerate(odd)], VECTORS)
    assert [(r["query_id"], r["vec_id"]) for r in nearest_neighbours(table, table).orderBy("query_id").collect()] == [
        (5, 6), (6, 5)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_packing_places_all_tokens(corpus, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = [*ODD_TEXTS, "a <|endoftext|>  b\n\n c", *(prose(s, 10 + 40 * s) for s in range(40))]
    pieces = packed(token_pieces(corpus(texts), path), 2).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(by_doc[doc], key=lambda p: p["piece"])
        assert b"".join(p["ids"] for p in own) == np.array(ids, "<u4").tobytes()
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert all(p["length"] == 2048 for p in own[1:])
        assert len(own) == -(-len(ids) // 2048)
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert sum(p["length"] for p in own) <= 2048


def test_very_long_white_space_is_encoded_like_any_text(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    text = "a" + " " * 1_500_000 + "b"
    assert token_ids(text, path).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing_wastes_little_and_takes_an_empty_table(corpus, tokenizers_dir):
    lengths = np.random.default_rng(1).integers(1, 2049, 5000)
    sequences, _ = place_lengths(lengths)
    assert sequences.max() + 1 <= 1.02 * lengths.sum() / 2048 + 1
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    assert packed(token_pieces(corpus([]), path), pack_groups(0)).count() == 0
