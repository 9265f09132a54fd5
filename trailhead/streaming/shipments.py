"""Carrier API responses as a stream, upserted into the shipments table.

Each micro-batch classifies its responses, records an ingest report row
per response and merges the valid records into the rows of the keys it
touches.  The merge is the sequence-stamped upsert of the batch job, so a
replayed or reordered batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailhead.operators.changelog import merge_into_state, read_state, write_batch
from trailhead.operators.tables import has_data
from trailhead.plans.shipments import SHIPMENT_COLUMNS, SHIPMENT_SCHEMA, apply_shipments
from trailhead.sources.api_payloads import classify_responses, ingest_report, shipment_records
from trailhead.streaming.batches import with_cached

API_RESPONSE_SCHEMA = "response_id bigint, carrier string, received_at timestamp_ntz, body string"


def upsert_batch(spark: SparkSession, responses: DataFrame, batch_id: int, table_path: str, report_path: str) -> None:
    classified = classify_responses(responses)
    write_batch(ingest_report(classified), report_path, batch_id)
    merge_into_state(spark, table_path, batch_id, ["shipment_id"], shipment_records(classified), apply_shipments)


def start_shipment_stream(spark: SparkSession, landing: str, table_path: str, report_path: str, checkpoint: str,
                          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(API_RESPONSE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def apply(df: DataFrame, batch_id: int) -> None:
        with_cached(df, lambda batch: upsert_batch(spark, batch, batch_id, table_path, report_path))

    responses = reader.parquet(landing).select("response_id", "carrier", "received_at", "body")
    w = responses.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_shipments(spark: SparkSession, table_path: str) -> DataFrame:
    """The current shipments table (empty until the stream has written a batch)."""
    if not has_data(spark, table_path):
        return spark.createDataFrame([], SHIPMENT_SCHEMA)
    return read_state(spark, table_path, ["shipment_id"]).select(*SHIPMENT_COLUMNS)
