"""Streaming cleaning of listing rows, with rejected rows quarantined.

Listing files arriving in a folder are read as a stream. Each micro-batch is cleaned by the
same rules as the batch job; kept rows are appended to the clean table and rows dropped for
price go, with their reason, to a quarantine table. Both tables are written inside
``foreachBatch`` into a folder named by the micro-batch id, replacing that folder: if a batch is
replayed after a failure (Spark replays the last uncommitted batch with the same id and the
same rows), it overwrites its own earlier output instead of adding to it. So a restarted query
neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgepole.operators.cleaning import clean_listings, price_rejects
from lodgepole.schemas import CLEAN_LISTINGS_SCHEMA, RAW_LISTINGS_SCHEMA
from lodgepole.sources.tables import nullify_tokens

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
BATCH_FOLDER = "stream_batch"


def _write_batch(clean_path: str, rejects_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            folder = f"{BATCH_FOLDER}={batch_id}"
            clean_listings(nullify_tokens(batch)).write.mode("overwrite").parquet(f"{clean_path}/{folder}")
            price_rejects(batch).write.mode("overwrite").parquet(f"{rejects_path}/{folder}")
        finally:
            batch.unpersist()

    return write


def stream_listings_clean(
    spark: SparkSession,
    source: str,
    clean_path: str,
    rejects_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
) -> None:
    """Clean every listings file available now, in one or more micro-batches, then stop."""
    reader = spark.readStream.schema(RAW_LISTINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(_write_batch(clean_path, rejects_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError("listings stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.schema(CLEAN_LISTINGS_SCHEMA).parquet(clean_path).select(*CLEAN_LISTINGS_SCHEMA.fieldNames())


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return spark.read.schema(REJECTS_SCHEMA).parquet(rejects_path).select(*REJECTS_SCHEMA.fieldNames())
