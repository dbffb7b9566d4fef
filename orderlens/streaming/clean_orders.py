"""Clean raw orders continuously as new order files arrive.

Each order row is cleaned on its own (a customer key and a readable date are
required), so the stream keeps no state. The file source records which files
each micro-batch took and the file sink commits each batch exactly once, both
in the checkpoint folder, so a restarted query resumes where it stopped with no
row lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.cleaning import clean_orders
from ..sources.schemas import ORDERS, RAW_ORDERS
from ..sources.tables import bind_schema


def cleaned_order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                         fmt: str = "parquet", file_pattern: str | None = None) -> DataFrame:
    """A streaming DataFrame of cleaned orders read from new files in the folder ``source``.

    ``file_pattern`` (a glob such as 'raw_orders*.parquet') picks the order files
    when the folder holds other files too.
    """
    reader = spark.readStream.schema(RAW_ORDERS).format(fmt)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return clean_orders(bind_schema(reader.load(source), RAW_ORDERS))


def start_clean_orders(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str | None = None, file_pattern: str | None = None) -> StreamingQuery:
    """Start appending cleaned orders from ``source`` to the Parquet table at ``target``.

    ``available_now`` processes every file present at start in one or more
    batches and then stops; otherwise the query keeps polling at
    ``processing_time``.
    """
    stream = cleaned_order_stream(spark, source, max_files_per_trigger, file_pattern=file_pattern)
    writer = (stream.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start(target)


def stream_clean_orders(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Process every order file now in ``source`` into ``target`` and return the cleaned table."""
    query = start_clean_orders(spark, source, target, checkpoint, max_files_per_trigger,
                               file_pattern=file_pattern)
    query.awaitTermination()
    return spark.read.schema(ORDERS).parquet(target)
