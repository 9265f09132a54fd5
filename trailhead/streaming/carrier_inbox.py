"""Carrier files loaded straight from the folder they land in.

The inbox holds one text file per landing, under
``file_name=<name>/landed_at=<time>/``; Spark turns both into columns.  The
backlog is loaded in one batch, then a stream takes each new file.  Files load
into the tables of the consolidation (:func:`trailhead.plans.carriers.load_new_files`),
beside which ``landings`` tells what became of every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailhead.operators.changelog import BATCH_COL, rows_before, write_batch
from trailhead.operators.tables import has_data
from trailhead.plans.carriers import load_new_files
from trailhead.sources.carrier_feeds import FEED_FIELDS, FEED_LAYOUTS, FeedLayout, configured, tag_feed_lines
from trailhead.streaming.batches import with_cached

LANDING = ["file_name", "landed_at"]
LANDING_SCHEMA = ("file_name string, landed_at timestamp_ntz, carrier string, status string, data_lines bigint, "
                  "loaded_lines bigint, quarantined_lines bigint")
_FILE_SCHEMA = "value string, file_name string, landed_at string"


def with_place(lines: DataFrame) -> DataFrame:
    """Lines with the file and the stretch of it that they were read from."""
    return lines.select("file_name", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), F.col("value").alias("line"),
                        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_from"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file_name, landed_at, line_no, line``: lines numbered from 1 in file order.

    A stretch of a file is read by one task from top to bottom, so stretches in
    order, and rows in the order they were read, give the file's own order.
    """
    in_file = Window.partitionBy(*LANDING).orderBy("_path", "_from", "_read")
    return lines.withColumn("_read", F.monotonically_increasing_id()).select(
        *LANDING, F.row_number().over(in_file).alias("line_no"), "line")


def landing_results(lines: DataFrame, known: DataFrame | None, layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> DataFrame:
    """One row per landing in ``lines``: its carrier, status and line counts.

    A file name that landed before, in ``known`` or in ``lines``, is
    ``SKIPPED``; one without a configured carrier is ``QUARANTINED``; others
    are ``LOADED``, except for lines without the right number of fields.
    """
    counts = tag_feed_lines(lines, layouts).groupBy(*LANDING).agg(
        F.first("carrier").alias("carrier"), F.count_if("is_data").alias("data_lines"),
        F.count_if(F.col("is_data") & (F.col("n_fields") == len(FEED_FIELDS))).alias("whole"))
    repeated = F.col("landed_at") > F.min("landed_at").over(Window.partitionBy("file_name"))
    if known is not None:
        counts = counts.join(known.select("file_name", F.lit(True).alias("_known")).distinct(), "file_name", "left")
        repeated = repeated | F.col("_known").isNotNull()
    status = (F.when(repeated, "SKIPPED").when(F.col("carrier").isin(configured(layouts)), "LOADED").otherwise("QUARANTINED"))
    loaded = F.when(F.col("status") == "LOADED", F.col("whole")).otherwise(0)
    return counts.withColumn("status", status).select(
        *LANDING, "carrier", "status", "data_lines", loaded.alias("loaded_lines"),
        F.when(F.col("status") == "SKIPPED", 0).otherwise(F.col("data_lines") - loaded).alias("quarantined_lines"))


def _load(spark: SparkSession, lines: DataFrame, batch_id: int, target_base: str, layouts: dict[str, FeedLayout]) -> None:
    path = f"{target_base}/landings"
    known = rows_before(spark, path, batch_id, f"{LANDING_SCHEMA}, {BATCH_COL} long")
    new = numbered_lines(lines if known is None else lines.join(known.select(*LANDING), LANDING, "left_anti"))
    load_new_files(spark, new, batch_id, target_base, layouts)
    write_batch(landing_results(new, known, layouts), path, batch_id)


def load_backlog(spark: SparkSession, inbox: str, target_base: str, layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> None:
    """Load all files in the inbox as batch 0, once.

    ``landings`` is written last: a backlog that broke off is loaded again in
    place, and one that is complete is left to the stream.
    """
    if not has_data(spark, f"{target_base}/landings"):
        lines = with_place(spark.read.schema(_FILE_SCHEMA).option("lineSep", "\n").text(inbox))
        with_cached(lines, lambda batch: _load(spark, batch, 0, target_base, layouts))


def start_inbox_stream(spark: SparkSession, inbox: str, target_base: str, checkpoint: str, available_now: bool = True,
                       max_files: int | None = None, layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> StreamingQuery:
    """Load each new file of the inbox.  Files of the backlog are seen once more and left out."""
    reader = spark.readStream.schema(_FILE_SCHEMA).option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def apply(df: DataFrame, batch_id: int) -> None:
        with_cached(df, lambda batch: _load(spark, batch, batch_id + 1, target_base, layouts))

    w = with_place(reader.text(inbox)).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_landings(spark: SparkSession, target_base: str) -> DataFrame:
    """What became of every landed file so far."""
    path = f"{target_base}/landings"
    if not has_data(spark, path):
        return spark.createDataFrame([], LANDING_SCHEMA)
    return spark.read.schema(LANDING_SCHEMA).parquet(path).drop(BATCH_COL)
