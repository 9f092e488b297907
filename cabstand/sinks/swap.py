"""Crash-safe partition overwrite for Parquet tables.

Spark's dynamic overwrite deletes a partition before it moves the new one in, so a crash between
the two steps loses data, and it cannot truncate a partition at all. Here the new partitions are
staged in full, marked as pending by one atomic rename, and then swapped in. An interrupted swap
is completed by the next writer; until then :func:`read_current` overlays the pending partitions.

Replaced files are archived in ``_replaced``, hidden from readers, so jobs can report what changed.
A run, such as a stream, deletes its own files from all but its most recent archives of a table;
the session setting ``spark.cabstand.keptChanges`` sets how many are retained (default 2). Files
from earlier runs are never deleted, so a run leaves one old copy of each partition it modified.

A table supports one writer at a time, and its file system must rename directories atomically.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, ifnull, lit
from pyspark.sql.types import StructType

from cabstand import filesystem
from cabstand.scratch import unique_name, working_folder
from cabstand.sinks.parquet import read_table

RETAINED_CHANGES_KEY = "spark.cabstand.keptChanges"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class _RunArtifacts:
    """The data files and archives that the current run created for a table."""

    files: set[str] = field(default_factory=set)
    archives: deque[str] = field(default_factory=deque)


_run_artifacts: dict[str, _RunArtifacts] = defaultdict(_RunArtifacts)


def read_current(
    spark: SparkSession, table_dir: str, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Read a table's latest state, including any pending partitions, without moving files."""
    table_df = read_table(spark, table_dir, schema)
    if not (pending := _list_pending_partitions(spark, table_dir, partition_by)):
        return table_df
    values = (
        ifnull(col(name).cast("string"), lit(_NULL_PARTITION)) for name in partition_by
    )
    path = format_string(
        partition_path(partition_by, ["%s"] * len(partition_by)), *values
    )
    unchanged_df = table_df.filter(~path.isin(pending))
    return unchanged_df.union(read_table(spark, f"{table_dir}/_pending/new", schema))


def open_for_update(
    spark: SparkSession, table_dir: str, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Complete any pending swap and read the table. Writers must read their target this way."""
    finish_pending_swap(spark, table_dir, partition_by)
    return read_table(spark, table_dir, schema)


def replace_partitions(
    df: DataFrame,
    table_dir: str,
    partition_by: Sequence[str],
    emptied: Iterable[Sequence] = (),
) -> DataFrame:
    """Overwrite the partitions present in ``df`` and return their previous rows.

    ``df`` may be derived from the table itself, and is written without repartitioning. The
    partitions whose values are listed in ``emptied`` are replaced even if they get no new rows.
    """
    spark = df.sparkSession
    artifacts = _run_artifacts[table_dir]
    finish_pending_swap(spark, table_dir, partition_by)
    with working_folder(spark, table_dir) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(f"{staging_dir}/new")
        for values in emptied:
            filesystem.make_dirs(
                spark, f"{staging_dir}/new/{partition_path(partition_by, values)}"
            )
        artifacts.files.update(
            list_data_files(spark, f"{staging_dir}/new", partition_by)
        )
        filesystem.rename(spark, staging_dir, f"{table_dir}/_pending")
    artifacts.archives.append(finish_pending_swap(spark, table_dir, partition_by))
    while len(artifacts.archives) > max(
        int(spark.conf.get(RETAINED_CHANGES_KEY, "2")), 1
    ):
        _remove_run_files(
            spark, artifacts.archives.popleft(), artifacts.files, partition_by
        )
    return read_table(spark, f"{artifacts.archives[-1]}/old", df.schema)


def finish_pending_swap(
    spark: SparkSession, table_dir: str, partition_by: Sequence[str]
) -> str | None:
    """Swap in pending partitions and return the archive path, or None if no swap is pending."""
    pending_dir = f"{table_dir}/_pending"
    if not filesystem.exists(spark, pending_dir):
        return None
    for partition in _list_pending_partitions(spark, table_dir, partition_by):
        swap_in(
            spark,
            f"{pending_dir}/new/{partition}",
            table_dir,
            partition,
            f"{pending_dir}/old",
        )
    archive_dir = new_archive_path(table_dir)
    filesystem.rename(spark, pending_dir, archive_dir)
    return archive_dir


def swap_in(
    spark: SparkSession, source: str, target_dir: str, name: str, archive_dir: str
) -> None:
    """Move ``source`` to ``{target_dir}/{name}``, and any old data to ``{archive_dir}/{name}``."""
    if filesystem.exists(spark, f"{target_dir}/{name}"):
        filesystem.rename(spark, f"{target_dir}/{name}", f"{archive_dir}/{name}")
    filesystem.rename(spark, source, f"{target_dir}/{name}")


def new_archive_path(target_dir: str) -> str:
    """Return a unique archive path for the files replaced by one change to ``target_dir``."""
    return f"{target_dir}/_replaced/{unique_name('change')}"


def partition_path(columns: Sequence[str], values: Sequence) -> str:
    """Build a Hive-style partition path from numbers, dates, nulls or strings needing no escape."""
    path_values = (_NULL_PARTITION if value is None else value for value in values)
    return "/".join(
        f"{column}={value}" for column, value in zip(columns, path_values, strict=True)
    )


def list_data_files(
    spark: SparkSession, table_dir: str, partition_by: Sequence[str]
) -> list[str]:
    """List the files in all partitions, as paths relative to ``table_dir``."""
    partition_glob = partition_path(partition_by, ["*"] * len(partition_by))
    return filesystem.find(spark, table_dir, f"{partition_glob}/*")


def _remove_run_files(
    spark: SparkSession,
    archive_dir: str,
    run_files: set[str],
    partition_by: Sequence[str],
) -> None:
    """Delete this run's files from one of its archives, or the archive if it has no other files."""
    archived_files = set(list_data_files(spark, f"{archive_dir}/old", partition_by))
    run_paths = [f"{archive_dir}/old/{name}" for name in archived_files & run_files]
    for uri in [archive_dir] if archived_files <= run_files else run_paths:
        fs, path = filesystem.get_hadoop_fs_and_path(spark, uri)
        fs.delete(path, True)
    run_files -= archived_files


def _list_pending_partitions(
    spark: SparkSession, table_dir: str, partition_by: Sequence[str]
) -> list[str]:
    partition_glob = partition_path(partition_by, ["*"] * len(partition_by))
    return filesystem.find(spark, f"{table_dir}/_pending/new", partition_glob)
