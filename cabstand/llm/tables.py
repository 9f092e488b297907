"""Intermediate tables for corpus jobs, and the row keys used to join them back to the input."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64, zeroifnull

from cabstand import filesystem
from cabstand.scratch import create_scratch_folder, unique_name, working_folder
from cabstand.session import setting

Store = Callable[[DataFrame], DataFrame]

ROW_KEY = ["id", "mark"]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    Each table checkpoints a step: losing an executor reruns only the current step's tasks, and a
    step's shuffle files are deleted once its table is written. A job therefore needs disk space for
    its largest step rather than for all steps combined.
    """
    with working_folder(spark) as folder:
        yield lambda df: _write_and_reload(df, f"{folder}/{unique_name('step')}")


def materialize_for_application(df: DataFrame) -> DataFrame:
    """Materialize ``df`` until the application ends, so a job's result can still read from it."""
    return _write_and_reload(
        df, f"{create_scratch_folder(df.sparkSession, 'result')}/rows"
    )


def publish(df: DataFrame, folder: str, name: str) -> None:
    """Atomically write ``df`` as the new table ``name`` in ``folder``."""
    with working_folder(df.sparkSession, folder) as staging:
        _write_and_reload(df, f"{staging}/{name}")
        filesystem.rename(df.sparkSession, f"{staging}/{name}", f"{folder}/{name}")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each input row into a ``row`` struct alongside its ``text`` and ``ROW_KEY`` columns.

    Rows with the same key have the same text, even when ids are null or duplicated. The struct
    prevents name collisions between input columns and those a job adds.
    """
    return docs.select(
        struct("*").alias("row"),
        zeroifnull(col("doc_id").cast("long")).alias("id"),
        xxhash64(text_or_empty()).alias("mark"),
        col("text").cast("string").alias("text"),
    )


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)
