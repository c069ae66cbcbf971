"""Streaming load of calendar rows into the availability fact.

Calendar files arriving in a folder are read as a stream, typed by the fact rules (narrow, no
state) and appended to a Parquet fact table by Spark's file sink. The sink commits each
micro-batch in a metadata log next to the data and the source records its progress in the
checkpoint, so a restarted query resumes after the last committed batch: no row is lost or
written twice. Readers of the table go through the same log and never see half-written batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgepole.operators.warehouse import conform_schema, fact_availability_columns
from lodgepole.schemas import FACT_AVAILABILITY_SCHEMA, RAW_CALENDAR_SCHEMA
from lodgepole.sources.tables import nullify_tokens


def typed_calendar_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of typed fact rows over the calendar files at `source`."""
    reader = spark.readStream.schema(RAW_CALENDAR_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = nullify_tokens(reader.parquet(source).select("listing_id", "date", "available", "price", "city"))
    return conform_schema(raw.select(*fact_availability_columns()), FACT_AVAILABILITY_SCHEMA)


def stream_calendar_load(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
) -> None:
    """Process every calendar file available now, in one or more micro-batches, then stop.

    Rerunning with the same `checkpoint` resumes from the recorded progress.
    """
    query = (
        typed_calendar_stream(spark, source, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError("calendar stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()


def read_fact(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed fact rows written by the stream."""
    return spark.read.schema(FACT_AVAILABILITY_SCHEMA).parquet(table_path)
