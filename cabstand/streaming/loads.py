"""Streaming ingestion of trip files into the insert-only tables and the clean lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, shiftleft
from pyspark.sql.streaming import DataStreamWriter

from cabstand.functions.file_names import file_month_number
from cabstand.lake.clean import LAKE_PARTITIONING, LAKE_YEAR, clean_trips
from cabstand.loading.merge import MergeFunction, staged_merge
from cabstand.loading.outcomes import outcome_table
from cabstand.loading.targets import insert_new_trips
from cabstand.services import Service
from cabstand.sinks.appends import BatchAppender
from cabstand.sinks.catalog import Database
from cabstand.sinks.parquet import cluster_for_write, write_load
from cabstand.sources.months import MonthlyFile
from cabstand.streaming.arrivals import (
    FileStream,
    checkpointed_writer,
    read_csv_file_stream,
)


def merge_stream(
    raw_stream: FileStream, service: Service, folder: str
) -> DataStreamWriter:
    """Merge each file from :func:`read_raw_stream` into the service's insert-only table.

    The table is the only deduplication state. A watermark would drop late-arriving months, and a state
    store without one would hold a second copy of every key. Files in the same batch are processed in
    month order. The batch ID is used as the load ID, so a replayed batch overwrites its own output.
    """
    delivery_hash = crc32(col("delivery").cast("binary"))
    arrival_order = shiftleft(file_month_number().cast("bigint"), 32) + delivery_hash

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        insert_new_trips(
            batch_df.withColumn("arrival", arrival_order), service, folder, batch_id
        )

    return raw_stream.each_batch(process_batch, folder, service.name)


def csv_merge_stream(
    database: Database, landing_path: str, merge_fn: MergeFunction = staged_merge
) -> DataStreamWriter:
    """Run ``merge_fn`` for each new monthly CSV file in ``landing_path``, replacing manual loads.

    Files in the same batch are processed in month order. An invalid file doesn't stop the
    stream: every outcome is recorded in the ``outcomes`` table. A replayed batch inserts no
    duplicates, because its row fingerprints are already stored.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = sorted(
            {MonthlyFile.named(name) for (name,) in batch_df.distinct().collect()}
        )
        outcomes_df = outcome_table(
            database.spark, merge_fn(database, landing_path, files)
        )
        write_load(outcomes_df, database.path("outcomes"), batch_id)

    file_stream = read_csv_file_stream(database.spark, landing_path)
    return checkpointed_writer(file_stream, database.folder).foreachBatch(process_batch)


def lake_stream(
    records: FileStream, lake: str, year: int = LAKE_YEAR
) -> DataStreamWriter:
    """Clean incoming records and append them to the lake exactly once.

    The lake stays a plain table, so it can be compacted or reloaded between runs.
    """
    appender = BatchAppender(lake, LAKE_PARTITIONING)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = cluster_for_write(
            clean_trips(batch_df, year), LAKE_PARTITIONING, sort_by=["source_file"]
        )
        appender.append(cleaned_df, batch_id)

    return records.each_batch(process_batch, lake)
