"""Published tables: staged versions behind an atomic publish marker.

A job writes a complete new version into its own folder, validates it, and
only then creates a marker file naming it.  Readers open the newest marked
version, so the live table is never empty or half-written and an unvalidated
version is never seen.  Nothing is deleted; retiring old versions is left to
the storage retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKERS = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether any file under ``path`` has content; a partitioned table without rows has none."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and fs.getContentSummary(p).getLength() > 0


def table_names(spark: SparkSession, base_dir: str) -> list[str]:
    """Names of the tables stored as ``{base_dir}/{name}.parquet``."""
    fs, p = _fs(spark, base_dir)
    files = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(f.removesuffix(".parquet") for f in files if f.endswith(".parquet"))


def new_version_path(base: str) -> str:
    """A fresh version folder under ``base``; names sort by creation time."""
    return f"{base.rstrip('/')}/v-{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, version_path: str) -> None:
    """Make ``version_path`` the live version by creating its marker file."""
    base, name = version_path.rstrip("/").rsplit("/", 1)
    fs, p = _fs(spark, f"{base}/{_MARKERS}/{name}")
    fs.create(p, False).close()


def current_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest published version of ``base``, or None."""
    fs, p = _fs(spark, f"{base.rstrip('/')}/{_MARKERS}")
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p))
    return f"{base.rstrip('/')}/{names[-1]}" if names else None


def read_current(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame | None:
    """The live content of a published table, or ``None`` when nothing is published."""
    path = current_version(spark, base)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
