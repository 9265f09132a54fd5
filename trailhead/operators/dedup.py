"""Keep the current row(s) of versioned or repeatedly reported records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """Exactly one row per key: the first row under ``order``.

    ``row_number() == 1`` is planned with a partial ``WindowGroupLimit`` before
    the shuffle, so a hot key is cut to one row per input partition early.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_ranked_rows(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """All rows tied for first place per key (``rank() == 1``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")
