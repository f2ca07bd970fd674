"""Continuous ingestion of feed files into bronze with Structured Streaming.

Files landing in a folder are read as a file stream against the feed's declared schema
(the same CSV rules as the batch loader) and appended to the bronze table folder by the
file sink. Progress lives in the checkpoint folder and the sink's commit log: a query that
is stopped and started again with the same checkpoint resumes after the last committed
batch, so no file is lost or read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokewise.sources import schemas
from spokewise.sources.csv_feeds import csv_reader_options, text_schema, typed_feed


def feed_stream(spark: SparkSession, landing: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of feed files arriving under ``landing`` (a folder or glob)."""
    ddl = schemas.BRONZE_DDL[feed]
    reader = spark.readStream.schema(text_schema(ddl)).options(**csv_reader_options(multi_line=True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return typed_feed(reader.csv(landing), ddl)


def start_feed_ingest(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    feed: str = schemas.CRM_SALES_DETAILS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending the feed's landing files to ``bronze_path`` (Parquet).

    With ``available_now`` the query processes every file present and then stops, which
    suits scheduled runs; otherwise it keeps running and picks up files as they land.
    """
    rows = feed_stream(spark, landing, feed, max_files_per_trigger)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, bronze_path: str, feed: str = schemas.CRM_SALES_DETAILS) -> DataFrame:
    """The bronze rows committed so far (the sink's commit log hides partial batches)."""
    return spark.read.schema(schemas.struct(schemas.BRONZE_DDL[feed])).parquet(bronze_path)
