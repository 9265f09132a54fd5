"""Random shards of a corpus by an external shuffle in two passes.

The first pass scatters rows by a seeded hash into buckets that fit into
memory.  The second pass draws a Fisher-Yates permutation of each bucket and
writes it; one after another, the shuffled buckets fill the shards, whose row
counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.session import job_folder, read_table

#: Text bytes in a bucket, about.
BUCKET_BYTES = 32 << 20


def permutation(size: int, seed: int) -> np.ndarray:
    """A uniformly random order of ``size`` rows: Fisher-Yates, drawn from the end."""
    order = np.arange(size)
    draws = np.random.default_rng(seed).integers(0, np.arange(size, 0, -1))
    for last, drawn in zip(range(size - 1, 0, -1), draws, strict=False):
        order[last], order[drawn] = order[drawn], order[last]
    return order


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0, bucket_bytes: int = BUCKET_BYTES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all rows in random order as ``path/shard=0`` and so on, and return the written table.

    Every column is kept; ``shard`` and ``slot`` (place in the shard, from 0)
    are added, and replace columns of those names.  The same rows, seed and
    number of shards give the same shards.  Rows alike in id and text share a
    bucket.
    """
    docs = docs.drop("shard", "slot", "_bucket", "_bucket_order")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    text_key = F.crc32(F.col(text_col).cast("binary"))
    scattered = docs.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), id_col, text_key), F.lit(buckets)))
    # one count per bucket: eight bytes for every BUCKET_BYTES of text
    counts = np.zeros(buckets + 1, np.int64)
    for bucket, count in scattered.groupBy("_bucket").count().toLocalIterator():
        counts[bucket + 1] = count
    first = np.cumsum(counts)
    borders = first[-1] * np.arange(shards + 1) // shards
    kept = docs.columns

    def shuffle(table: pa.Table) -> pa.Table:
        # rows arrive in any order; only rows alike in id and text may change places
        table = table.sort_by([("_bucket_order", "ascending")]).drop_columns("_bucket_order")
        bucket = table["_bucket"][0].as_py()
        places = first[bucket] + np.arange(table.num_rows)
        shard = np.searchsorted(borders, places, side="right") - 1
        return (table.select(kept).take(pa.array(permutation(table.num_rows, hash((seed, bucket)) & 0x7FFFFFFF)))
                .append_column("slot", pa.array(places - borders[shard]))
                .append_column("shard", pa.array(shard.astype(np.int32))))

    schema = docs.withColumns({"slot": F.lit(0).cast("long"), "shard": F.lit(0)}).schema
    scattered.withColumn("_bucket_order", F.xxhash64(F.lit(~seed), id_col, text_key)).groupBy("_bucket").applyInArrow(shuffle, schema).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, read back from 16 written shards."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    written = write_shards(docs, job_folder(spark, "shards"))
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
