"""Continuous ingestion of landed CSV deliveries into bronze.

Each delivery lands as files holding its text lines (``line_no, line``) under a ``batch_id=<n>``
directory. The stream reads new files oldest first, types the lines exactly as the batch bronze
load does, stamps the processing time, and appends to bronze partitioned by invoice day. Spark's
file sink commits each micro-batch once in its metadata log and the source records which files it
has taken in the checkpoint, so a restart resumes where it stopped without duplicates. A re-sent
file is a new file and is ingested again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.plans.pipeline import bronze_rows
from salesmart.sources.csv import scan_lines

CSV_DELIVERY_SCHEMA = "line_no bigint, line string, batch_id bigint"


def csv_delivery_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed CSV delivery lines as a stream, oldest files first."""
    return (
        spark.readStream.schema(CSV_DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def start_bronze_ingest(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
                        files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start appending typed, stamped delivery lines to the bronze table at ``bronze_path``."""
    typed = scan_lines(csv_delivery_stream(spark, landing, files_per_trigger))
    rows = bronze_rows(typed, F.current_timestamp())
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("invoice_date_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(bronze_path)
