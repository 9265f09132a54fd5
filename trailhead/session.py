"""Session-level helpers: table loading and shared job folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one stored table (``{base_dir}/{name}.parquet``), keeping only ``columns``.

    Selecting right away lets Catalyst prune the Parquet read schema.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def register_tables(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Expose stored tables as temporary views for ad-hoc SQL."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs: ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or streaming checkpoints put them
    under this folder, which every executor can reach.  It is read from the
    session; an unset value is an error rather than a silent local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/trailhead/{job}-{uuid.uuid4().hex[:12]}"
