"""Streaming file sources, and helpers to run a query until all available data is processed.

Each job in this package returns a writer that checkpoints next to its output. Schedule it with
:func:`run_available_now`, or ``start()`` it to keep running; both resume from the checkpoint.
Streams track files by path, so a file that is overwritten in place is not reprocessed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from cabstand import filesystem
from cabstand.operators.joins import union_all
from cabstand.services import SERVICE_NAMES, SERVICES, Service
from cabstand.sources.trips import read_months, table_path, unite

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_MONTHLY_FILE_PATTERN = ".*/([a-z]+_tripdata_[^/]+)"


@dataclass(frozen=True)
class FileStream:
    """A stream of Parquet ``files`` and a function to ``read`` each batch in the declared schema.

    Spark fixes the schema for the lifetime of a stream, but columns and types drift between months.
    The stream therefore contains only paths, and each file is read with its stored schema.
    """

    files: DataFrame
    read: Callable[[DataFrame], DataFrame]

    def each_batch(
        self,
        handler: Callable[[DataFrame, int], None],
        output_dir: str,
        name: str = "stream",
    ) -> DataStreamWriter:
        """Return a :func:`checkpointed_writer` passing each batch's rows and ID to ``handler``."""
        writer = checkpointed_writer(self.files, output_dir, name)
        return writer.foreachBatch(
            lambda df, batch_id: handler(self.read(df), batch_id)
        )


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows of a Parquet table, either a single file or a growing directory."""
    # A streaming source path must be a directory or a glob, and the table may be a single file.
    return _stream_reader(spark, schema, files_per_batch).parquet(
        filesystem.build_glob_pattern([path])
    )


def read_raw_stream(
    spark: SparkSession,
    input_dir: str,
    service: Service,
    files_per_batch: int | None = None,
) -> FileStream:
    """Stream a service's records with its declared schema, from its table or landing directory.

    Monthly files may land anywhere under ``{input_dir}/{service}/``, and must appear atomically.
    The ``delivery`` column distinguishes files with the same name in different directories.
    """
    is_table = filesystem.exists(spark, table_path(input_dir, service))
    if is_table:
        source_path = filesystem.build_glob_pattern([table_path(input_dir, service)])
        glob = "*"
    else:
        source_path = f"{input_dir}/{service.name}"
        glob = "*.parquet"
        filesystem.make_dirs(spark, source_path)
    files_df = _stream_reader(spark, _FILE_SCHEMA, files_per_batch).load(
        source_path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=glob
    )

    def read_batch(batch_df: DataFrame) -> DataFrame:
        paths = [
            row.path
            for row in batch_df.filter(col("service") == service.name).collect()
        ]
        if is_table:
            table_df = batch_df.sparkSession.read.schema(
                service.parquet_schema
            ).parquet(*paths)
            return table_df.withColumn("delivery", lit(""))
        expr = f"substring_index(_metadata.file_path, '/{service.name}_tripdata_', 1) AS delivery"
        return read_months(batch_df.sparkSession, paths, service, expr)

    return FileStream(
        files_df.select("path", lit(service.name).alias("service")), read_batch
    )


def read_records_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> FileStream:
    """Read both services' records as one stream in the canonical schema."""
    streams = {
        service: read_raw_stream(spark, input_dir, service, files_per_batch)
        for service in SERVICES
    }
    return FileStream(
        union_all(stream.files for stream in streams.values()),
        lambda df: unite(
            {service: stream.read(df) for service, stream in streams.items()}
        ),
    )


def read_csv_file_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream each new monthly CSV's ``file_name``, once per part file, without opening any."""
    glob = f"{input_dir}/{{{','.join(SERVICE_NAMES)}}}/*_tripdata_*.{{csv,csv.gz}}"
    files_df = _stream_reader(spark, _FILE_SCHEMA).load(
        glob, "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        regexp_extract("path", _MONTHLY_FILE_PATTERN, 1).alias("file_name")
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the queries concurrently over all available data, then stop. Raise if any query fails."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def checkpointed_writer(
    df: DataFrame, output_dir: str, name: str = "stream"
) -> DataStreamWriter:
    """Return a stream writer whose checkpoint is under ``output_dir``, hidden from readers."""
    return df.writeStream.option(
        "checkpointLocation", f"{output_dir}/_checkpoints/{name}"
    )


def _stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest, which can skip copied files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
