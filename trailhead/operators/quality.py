"""Data-quality checks that return findings as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_audit(df: DataFrame, keys: list[str], min_rows: int = 1) -> DataFrame:
    """Row count and key uniqueness of a staged table (NULL keys equal).

    One row: ``row_count, distinct_keys, duplicate_keys, excess_rows, passed``.
    Both aggregations are partial before their shuffle, so a hot key costs
    one row per partition.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_keys"),
    ).select(
        "row_count",
        "distinct_keys",
        "duplicate_keys",
        (F.col("row_count") - F.col("distinct_keys")).alias("excess_rows"),
        ((F.col("row_count") >= min_rows) & (F.col("duplicate_keys") == 0)).alias("passed"),
    )
