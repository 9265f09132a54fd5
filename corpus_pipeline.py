"""From raw documents to packed training sequences.

``run`` applies the stages in order and stores the result of each, so a
failed run can be looked into stage by stage.  All stages but the last return
the columns of ``documents`` (``doc_id, text, lang, source, n_chars``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.exact_dedup import without_duplicates
from trailhead.llm.frames import stored
from trailhead.llm.language_id import UNDETERMINED, language_of, train_language_model
from trailhead.llm.packing import pack_groups, packed, token_pieces
from trailhead.llm.secret_scan import masked
from trailhead.llm.shingle_join import without_near_duplicates
from trailhead.session import read_table


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Set each document's language to the predicted one; drop documents in no language, that is without any letter.

    Where no document has a label to learn from, languages stay unknown.
    """
    predict = language_of(spark, train_language_model(docs))
    predicted = F.nullif(predict("text")["lang_pred"], F.lit(UNDETERMINED))
    return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce(predicted, "lang"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar texts."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys in the texts."""
    return docs.withColumn("text", masked("text")["text"]).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of the documents with their place in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(token_pieces(docs, tokenizer), pack_groups(docs.count()))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents`` and return the packed sequences."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
