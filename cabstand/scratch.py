"""Working storage that outlives any executor: the shared folder in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cabstand.filesystem import get_hadoop_fs_and_path
from cabstand.session import is_local


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, for use as a folder or catalog object name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    folder = f"{_shared_root(spark)}/{unique_name(prefix)}"
    fs, path = get_hadoop_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def working_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a temporary folder and delete it on exit, even if the block raises.

    Output that will be renamed into a table must be on the table's file system. In that case, pass
    the table's folder as ``parent``; the temporary folder is hidden from the table's readers.
    """
    folder = f"{parent or _shared_root(spark)}/{unique_name('_working')}"
    fs, path = get_hadoop_fs_and_path(spark, folder)
    fs.mkdirs(path.suffix("/files"))
    try:
        yield f"{folder}/files"
    finally:
        fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, to truncate lineage or reuse them across steps.

    Unlike a checkpoint, the copy is columnar and has size statistics, so downstream steps can prune
    columns and choose join strategies based on its actual size.
    """
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "step")
    )


@contextmanager
def working_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running streams don't leak files."""
    with working_folder(rows.sparkSession) as folder:
        yield _materialize_to_parquet(rows, folder)


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabstand-"))
    return sc.getCheckpointDir()
