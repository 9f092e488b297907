"""Process a queue of monthly merge loads, using a ledger to resume after interruptions.

Each batch of runs is merged under one load ID and is complete once recorded in the ledger. If it
is interrupted before then, its runs stay pending and the next attempt overwrites their output.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from cabstand.loading.targets import insert_new_trips, read_target
from cabstand.operators.joins import union_all
from cabstand.services import Service
from cabstand.session import map_concurrently
from cabstand.sinks.parquet import read_loads, write_load
from cabstand.sources.literals import inline_table
from cabstand.sources.months import MonthlyFile

_LEDGER = "run_id bigint, service_type string, rows_read bigint, rows_inserted bigint"


def work_queue(
    spark: SparkSession,
    raw: Mapping[Service, DataFrame],
    queue: Mapping[int, MonthlyFile],
    folder: str,
    max_runs: int | None = None,
) -> list[int]:
    """Process pending runs in ID order, up to ``max_runs`` if given, and return their IDs.

    A run merges the records of ``raw`` whose ``source_file`` is the run's month into the service's
    insert-only table under ``folder``.
    """
    completed_runs = dict(
        _read_ledger_entries(spark, folder).select("run_id", "load_id").collect()
    )
    runs = {
        run_id: queue[run_id]
        for run_id in sorted(queue.keys() - completed_runs.keys())[:max_runs]
    }
    if not runs:
        return []
    load_id = max(completed_runs.values(), default=-1) + 1

    # Keep each file's first run in the batch; later runs would only find duplicate fingerprints.
    first_run_ids = {file.stem: run_id for run_id, file in reversed(runs.items())}
    order_df = inline_table(
        spark, first_run_ids.items(), "source_file string, arrival bigint"
    )
    # Unlike the join, this filter is pushed down to the scan, so other months are skipped.
    is_requested = col("source_file").isin(list(first_run_ids))
    requested_dfs = {
        s: raw[s].filter(is_requested).join(broadcast(order_df), "source_file")
        for s in raw
    }
    map_concurrently(
        spark, lambda s: insert_new_trips(requested_dfs[s], s, folder, load_id), raw
    )

    written_dfs = (
        read_target(spark, folder, s).filter(col("load_id") == load_id) for s in raw
    )
    read_counts, insert_counts = map_concurrently(
        spark, _count_rows_per_file, [list(requested_dfs.values()), list(written_dfs)]
    )
    ledger_entries = [
        (
            run_id,
            file.service,
            read_counts.get(file.stem, 0),
            insert_counts.pop(file.stem, 0),
        )
        for run_id, file in runs.items()
    ]
    write_load(
        inline_table(spark, ledger_entries, _LEDGER).coalesce(1),
        f"{folder}/ledger",
        load_id,
    )
    return list(runs)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the read, inserted, skipped and target table row counts for each completed run."""
    cumulative_window = Window.partitionBy("service_type").orderBy("run_id")
    return _read_ledger_entries(spark, folder).select(
        "run_id",
        "service_type",
        "rows_read",
        "rows_inserted",
        (col("rows_read") - col("rows_inserted")).alias("rows_skipped"),
        F.sum("rows_inserted").over(cumulative_window).alias("target_rows"),
    )


def _read_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_loads(spark, f"{folder}/ledger", StructType.fromDDL(_LEDGER))


def _count_rows_per_file(tables: list[DataFrame]) -> dict[str, int]:
    source_files_df = union_all(df.select("source_file") for df in tables)
    return dict(source_files_df.groupBy("source_file").count().collect())
