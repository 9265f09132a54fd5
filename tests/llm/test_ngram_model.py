from __future__ import annotations

from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np
from tests.llm.conftest import ODD_TEXTS, prose

from trailhead.llm import ngram_model
from trailhead.llm.ngram_model import discounts, text_score, tokens_of, train_pair_model


def words_of(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()] + ["</s>"]


def brute_force(training: list[str | None], texts: list[str | None]) -> list[tuple]:
    """Token counts and both scores, from dictionaries."""
    words, pairs = Counter(), Counter()
    for text in training:
        tokens = words_of(text)
        words.update(tokens)
        pairs.update(zip(["<s>", *tokens], tokens))
    after, before = defaultdict(list), Counter(w for _, w in pairs)
    for (first, _), n in pairs.items():
        after[first].append(n)
    off = discounts([sum(n == k for n in pairs.values()) for k in (1, 2, 3, 4)])
    word_off = discounts([sum(n == k for n in before.values()) for k in (1, 2, 3, 4)])
    spare = sum(word_off[min(n, 3)] for n in before.values()) / len(pairs) if pairs else 1

    def probability(first: str, word: str) -> float:
        alone = spare / (len(words) + 1)
        if word in before:
            alone += (before[word] - word_off[min(before[word], 3)]) / len(pairs)
        if first not in after:
            return alone
        n, total = pairs[first, word], sum(after[first])
        return (n - off[min(n, 3)] + sum(off[min(m, 3)] for m in after[first]) * alone) / total

    rows = []
    for text in texts:
        tokens = words_of(text)
        rows.append((len(tokens), sum(w in words for w in tokens),
                     sum(log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in tokens),
                     sum(log10(probability(a, b)) for a, b in zip(["<s>", *tokens], tokens))))
    return rows


def assert_scores(docs, model, expected) -> None:
    rows = docs.select("doc_id", text_score(model, "text").alias("s")).orderBy("doc_id").collect()
    for row, want in zip(rows, expected, strict=True):
        got = row["s"]
        assert tuple(got)[:2] == want[:2]
        assert isclose(got["base_score"], want[2], rel_tol=1e-9, abs_tol=1e-9)
        assert isclose(got["score"], want[3], rel_tol=1e-9, abs_tol=1e-9)
        assert isclose(got["perplexity"], 10 ** (-want[3] / want[0]), rel_tol=1e-6)


def test_scores_against_brute_force(corpus, monkeypatch):
    training = [*ODD_TEXTS, *(prose(s, 10 + s, 80) for s in range(120)), *["the same words again"] * 400]
    asked = [*ODD_TEXTS, *(prose(s, 50, 120) for s in range(200, 230)), "the same words", "again the THE"]
    expected = brute_force(training, asked)
    assert_scores(corpus(asked), train_pair_model(corpus(training).repartition(3)), expected)
    # many small files, and frequent words spread over them, change nothing
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", 5000)
    monkeypatch.setattr(ngram_model, "COUNTED_TOGETHER", 3000)
    model = train_pair_model(corpus(training).repartition(3))
    assert model.shards > 5 and len(model.frequent) > 1
    assert_scores(corpus(asked), model, expected)


def test_probabilities_add_up_to_one(corpus):
    texts = [prose(s, 30, 40) for s in range(20)]
    model = train_pair_model(corpus(texts))
    known = np.unique(np.concatenate([tokens_of(t) for t in texts])) >> np.uint64(32)
    unknown = np.uint64(12345)
    for first in [*known[:5], unknown]:
        pairs = first << np.uint64(32) | np.append(known, unknown)
        assert isclose(model.probabilities(pairs).sum(), 1, rel_tol=1e-9)


def test_a_model_of_nothing(corpus):
    texts = ["a b", None]
    assert_scores(corpus(texts), train_pair_model(corpus([])), [(3, 0, 0, 0), (1, 0, 0, 0)])
    assert_scores(corpus(texts), train_pair_model(corpus([None])), brute_force([None], texts))
    assert corpus([]).select(text_score(train_pair_model(corpus(texts)), "text")).count() == 0
