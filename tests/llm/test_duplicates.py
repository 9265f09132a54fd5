from __future__ import annotations

import random
from hashlib import sha256

from tests.llm.conftest import ODD_TEXTS, prose

from trailhead.llm import shingle_join
from trailhead.llm.bloom import key_filter, without_ids
from trailhead.llm.components import connected_components
from trailhead.llm.exact_dedup import duplicate_groups, without_duplicates
from trailhead.llm.shingle_join import near_duplicates, shingle_set, without_near_duplicates


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_groups_against_a_dictionary(corpus):
    texts = [*ODD_TEXTS, "Same", "sAME", "same ", "Écru", "écru", *["copy"] * 50, *(prose(s) for s in range(200))]
    rows = {r["doc_id"]: r for r in duplicate_groups(corpus(texts)).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(lowered(text), []).append(i)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        group = groups[lowered(text)]
        assert tuple(rows[i])[1:] == (max(group), len(group), i == max(group), sha256(lowered(text)).hexdigest())
    kept = without_duplicates(corpus(texts))
    assert kept.columns == corpus([]).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(max, groups.values()))


def test_exact_groups_with_null_and_repeated_ids(corpus):
    docs = corpus(["a", "A", "b", "b", "c", "c"], ids=[None, 1, 2, 2, None, None])
    kept = sorted((r["doc_id"] or 0, r["kept"]) for r in duplicate_groups(docs).collect())
    assert kept == [(0, False), (0, True), (0, True), (1, True), (2, True), (2, True)]
    assert duplicate_groups(corpus([])).count() == 0


def test_filters_miss_no_key(spark):
    keys = spark.range(5000).selectExpr("id * 7919 k").union(spark.range(100).selectExpr("id * 7919 k"))
    asked = spark.range(20000).selectExpr("id", "id * 7919 k")
    held = {r["id"] for r in asked.where(key_filter(keys, 5100)("k")).collect()}
    again = {r["id"] for r in asked.where(key_filter(keys, 5100, repeated=True)("k")).collect()}
    assert held >= set(range(5000)) and len(held) < 5300
    assert again >= set(range(100)) and len(again) < 300


def test_rows_with_null_ids_stay(corpus, spark):
    docs = corpus(["a", "b", "c"], ids=[1, 2, None])
    dropped = spark.createDataFrame([(1,), (None,)], "doc_id long")
    assert {r["text"] for r in without_ids(docs, dropped).collect()} == {"b", "c"}
    clashing = docs.selectExpr("*", "true AS _asked0", "doc_id AS _DROPPED0")
    kept = without_ids(clashing, dropped)
    assert kept.columns == clashing.columns and kept.count() == 2


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(7, i) for i in range(10, 40)] + [(50, 50)]
    names = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert names == {i: 100 for i in range(100, 131)} | {i: 7 for i in [7, *range(10, 40)]} | {50: 50}


def brute_force(texts: list[str | None]) -> list[tuple[int, int]]:
    """(set size, component) of each text by comparing all of them."""
    sets = []
    for text in texts:
        words = lowered(text).split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return [(len(s), c) for s, c in zip(sets, component, strict=True)]


def edited(text: str, *at: int) -> str:
    words = text.split()
    for i in at:
        words[i] = f"edit{i}"
    return " ".join(words)


def test_near_duplicates_against_brute_force(corpus):
    base, passage = prose(1, 200), prose(2, 60)
    drifting = [base]
    for i in range(30):  # each close to the one before, the last far from the first
        drifting.append(edited(drifting[-1], 6 * i + 3))
    texts = [*ODD_TEXTS, *drifting, *(edited(base, i) for i in range(0, 200, 3)),
             *(f"{prose(100 + s, 40 + s)} {passage} {prose(200 + s, 10 + s)}" for s in range(60)),
             "a b c", "A  b\nc", "a b", passage, f"{passage} more", "x y z u v w", "x y z u v"]
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(corpus(texts)).collect()}
    expected = brute_force(texts)
    assert [rows[i] for i in range(len(texts))] == expected
    kept = {r["doc_id"] for r in without_near_duplicates(corpus(texts)).collect()}
    assert kept == {c for _, c in expected}
    assert near_duplicates(corpus([])).count() == 0


def test_a_partner_in_a_large_group_of_growing_texts(corpus):
    texts = []
    for seed in (7, 10, 11):
        grown, ending = prose(seed, 260, 90_000).split(), prose(seed + 1000, 16, 90_000)
        texts += [" ".join(grown[:130 + 2 * i]) for i in range(60)]
        # the last text is close to the one before it alone, by an ending that no other has
        texts += [f"{' '.join(grown[:180])} {ending}",
                  f"{prose(seed + 2000, 22, 90_000)} {' '.join(grown[22:180])} {ending}"]
    expected = brute_force(texts)
    assert {c for _, c in expected} == {0, 62, 124}
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(corpus(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == expected


def test_long_texts_are_hashed_like_short_ones():
    text = prose(5, 400_000, 90_000)  # several pieces
    words = text.split()
    assert len(shingle_set(text)) == len({tuple(words[i:i + 5]) for i in range(len(words) - 4)})
    tail = " ".join(words[-50:])
    assert set(shingle_set(tail)) <= set(shingle_set(text))
    assert len(shingle_set("y" * 3_000_000 + " z")) == 1


def test_a_very_long_word_leaves_the_other_shingles_unchanged():
    before, after = prose(8, 300, 90_000), prose(9, 300, 90_000)
    for length in (60_000, 140_000, 1_000_000):
        blob = "漢x" * (length // 4)  # made-up text without white space
        found = shingle_set(f"{before} {blob} {after}")
        assert set(shingle_set(before)) | set(shingle_set(after)) <= set(found)
        assert len(found) == 601 - 4
        # the same word in the same place of another stretch
        assert set(shingle_set(f"{blob} {after}")) <= set(found)
        assert len(set(shingle_set(f"{blob}y {after}")) - set(found)) == 1


def test_near_misses_of_a_large_group_are_not_compared_with_its_members(corpus):
    base = prose(21, 146, 90_000)
    close = [edited(base, i) for i in range(0, 146, 2)]
    misses = [edited(base, *range(i, i + 126, 18)) for i in range(18)]  # seven edits leave too little in common
    texts = [base, *close, *misses, edited(misses[3], 1), " ".join(base.split()[:128]), " ".join(base.split()[20:])]
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(corpus(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts)


def test_a_large_group_without_its_original_is_not_compared_pair_by_pair(corpus, monkeypatch):
    base, draw = prose(31, 146, 90_000), random.Random(5)
    # made-up copies of one text that is itself missing; the first ones are close to the last hundred only
    texts = [edited(base, *draw.sample(range(146), edits)) for edits in [3] * 150 + [2] * 150 + [1] * 100]
    compared, similar_pairs = [], shingle_join.similar_pairs

    def counted(docs, pairs):
        compared.append(pairs.count())
        return similar_pairs(docs, pairs)

    monkeypatch.setattr(shingle_join, "similar_pairs", counted)
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(corpus(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts)
    assert sum(compared) < 20 * len(texts), compared
