"""Writes that are safe to re-run.

Each sink is split into a pure step, ``(target, batch) -> next state`` as a
DataFrame, and a write step.  The pure steps are what tests exercise; the
write steps never overwrite a path the same plan is reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from trailhead.operators.tables import new_version_path, path_exists, publish_version


def write_clustered(df: DataFrame, path: str, dist_key: str, sort_keys: list[str], mode: str = "errorifexists") -> None:
    """Write with rows of one ``dist_key`` co-located and sorted within files."""
    (df.repartition(dist_key).sortWithinPartitions(*sort_keys)
       .write.mode(mode).parquet(path))


def append_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Add ``df`` to a table partitioned by ``partition_col``.

    Dynamic partition overwrite replaces exactly the partitions present in
    ``df``: a re-run of a day replaces that day and touches no other.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def rows_absent_from(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target`` (NULL keys equal)."""
    existing = target.select(*keys).distinct()
    cond = [batch[k].eqNullSafe(existing[k]) for k in keys]
    return batch.join(existing, cond, "left_anti")


def replace_window(target: DataFrame, batch: DataFrame, date_col: str, since: str) -> DataFrame:
    """Next state of a dated table: rows dated ``>= since`` are replaced by
    ``batch``; older and NULL-dated rows stay.  A window date that the batch
    lacks loses its old rows."""
    keep = target.where(F.col(date_col).isNull() | (F.col(date_col) < F.lit(since).cast("date")))
    return keep.unionByName(batch.select(*target.columns))


TOMBSTONE = "_tombstone"


def replace_window_partitions(spark: SparkSession, batch: DataFrame, target: str, date_col: str, since: str,
                              staging: str) -> None:
    """Replace the target's rows dated ``>= since`` with ``batch`` on disk.

    The batch is staged first.  The target is partitioned by ``date_col``
    and written with dynamic partition overwrite, so a run rewrites only its
    window, never the older history.  A window date that has old rows but no
    new ones receives a single tombstone row, which makes the overwrite
    replace that partition too; readers skip tombstones
    (:func:`read_window_table`).  A batch without rows is valid, also for a
    new target.  The dates are a bounded list of days.
    """
    batch.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(batch.schema).parquet(staging)
    out = staged.withColumn(TOMBSTONE, F.lit(False))
    if path_exists(spark, target):
        window = read_window_table(spark, target, batch.schema).where(F.col(date_col) >= F.lit(since).cast("date"))
        emptied = window.select(date_col).distinct().join(staged, date_col, "left_anti").collect()
        fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in staged.schema.fields if f.name != date_col]
        marks = spark.createDataFrame(emptied, f"{date_col} date")
        out = out.unionByName(marks.select(*fill, date_col, F.lit(True).alias(TOMBSTONE)))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col).parquet(target))


def read_window_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Rows of a table maintained by :func:`replace_window_partitions`; ``schema`` is that of its batches."""
    stored = StructType([*schema.fields, StructField(TOMBSTONE, BooleanType())])
    return spark.read.schema(stored).parquet(target).where(~F.col(TOMBSTONE)).select(*schema.names)


def upsert_by_sequence(
    target: DataFrame | None,
    batch: DataFrame,
    key: str,
    insert_cols: list[str],
    update_cols: list[str],
    seq: Column,
) -> DataFrame:
    """Keyed upsert, expressed as one aggregation.

    A new key is inserted with all columns.  For an existing key only
    ``update_cols`` change, even to NULL.  Inside the batch the first row
    under ``seq`` supplies the insert-only columns and the last row the
    updates.  The state keeps ``_first_seq`` / ``_last_seq``, so applying a
    batch twice, or an older batch after a newer one, changes nothing.
    """
    incoming = batch.select(
        key, *insert_cols, *update_cols, seq.alias("_first_seq"), seq.alias("_last_seq")
    )
    rows = incoming if target is None else target.select(*incoming.columns).unionByName(incoming)
    merged = rows.groupBy(key).agg(
        F.min_by(F.struct(*insert_cols, "_first_seq"), "_first_seq").alias("_ins"),
        F.max_by(F.struct(*update_cols, "_last_seq"), "_last_seq").alias("_upd"),
    )
    return merged.select(key, "_ins.*", "_upd.*")


def stage_and_publish(
    spark: SparkSession,
    df: DataFrame,
    base: str,
    validate=None,
    dist_key: str | None = None,
    sort_keys: list[str] | None = None,
    partition_col: str | None = None,
) -> tuple[str, DataFrame | None, bool]:
    """Write ``df`` as a new staged version of ``base``, validate, publish.

    Returns ``(version_path, findings, published)``.  ``validate`` takes the
    staged DataFrame and returns a one-row findings DataFrame with a boolean
    ``passed`` column; when it fails the version stays unpublished and the
    live table keeps its previous content.
    """
    path = new_version_path(base)
    writer_df = df
    if dist_key:
        writer_df = writer_df.repartition(dist_key).sortWithinPartitions(*(sort_keys or []))
    writer = writer_df.write.mode("errorifexists")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
    staged = spark.read.parquet(path)
    findings = validate(staged) if validate is not None else None
    passed = True
    if findings is not None:
        passed = bool(findings.select(F.bool_and("passed")).first()[0])
    if passed:
        publish_version(spark, path)
    return path, findings, passed
