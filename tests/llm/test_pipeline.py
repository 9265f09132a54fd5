"""Every pipeline stage on a small made-up table with nulls, repeats, odd texts and columns with clashing names."""

from __future__ import annotations

from pyspark.sql import functions as F
from tests.llm.conftest import ODD_TEXTS, prose

import corpus_pipeline


def test_stages_keep_what_they_should(spark, corpus, tokenizers_dir):
    base = prose(1, 200)
    texts = [*ODD_TEXTS, base, base, base.upper(), f"{base} more", prose(2), 'db_pwd = "Zq8!mPw2#rT"']
    docs = corpus(texts, langs=["en", None] * 7 + ["en"]).withColumns({"_asked": F.lit(1), "_dropped": F.lit("x")})
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "no-such-folder").cache()
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name != "sequence packing":
            assert docs.columns == [*corpus([]).columns, "_asked", "_dropped"]
        assert stage(spark, corpus([]), "no-such-folder").count() == 0
        if name == "secret masking":
            assert docs.where("doc_id = 14").first()["text"] == 'db_pwd = "[secret]"'
    letters = {i for i, t in enumerate(texts) if any(c.isalpha() for c in t or "")}
    assert kept["language identification"] == letters
    assert kept["exact deduplication"] == letters - {9, 10}
    assert kept["near deduplication"] == letters - {9, 10, 12} == kept["secret masking"] == kept["sequence packing"]


def test_a_corpus_without_labels_passes(spark, corpus):
    docs = corpus([prose(1), "two words", "12"], langs=[None] * 3)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["doc_id"] for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()) == [0, 1]
