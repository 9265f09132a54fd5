"""Exact duplicates by two passes with a Bloom filter.

The first pass puts a digest of every text into a filter that also knows which
bits were set twice.  The second pass asks it for every digest: only rows whose
digest may occur again are shuffled and compared; the rest are unique and pass
straight through.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from trailhead.llm.bloom import key_filter, without_ids
from trailhead.llm.frames import stored
from trailhead.session import read_table


def _digests(texts: pa.Array) -> pa.Array:
    # bytes.lower() changes A to Z alone
    return pa.array([sha256((t.as_py() or "").encode("utf-8", "replace").lower()).hexdigest() for t in texts],
                    pa.string())


_digests.__annotations__ = {"texts": pa.Array, "return": pa.Array}
#: SHA-256 of a text after lower-casing A to Z; a null text counts as empty.
text_digest = arrow_udf(_digests, StringType())


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts, apart from the case of A to Z, the row with the largest id
    is kept.  Rows that repeat an id share its decision.  A row with a null id
    is kept only if its whole group has none.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256")), "digests")
    key = F.xxhash64("text_sha256")
    may_repeat = key_filter(rows.select(key), rows.count(), repeated=True)
    asked = rows.withColumn("_again", may_repeat(key))
    groups = stored(asked.where("_again").groupBy("text_sha256")
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "duplicate-groups")
    repeated = asked.where("_again").join(groups, "text_sha256")
    single = asked.where("not _again").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return (single.unionByName(repeated)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts; rows with a null id stay."""
    dropped = duplicate_groups(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias(id_col))
    return without_ids(docs, dropped, id_col)


def exact_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate group of every document."""
    return duplicate_groups(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
