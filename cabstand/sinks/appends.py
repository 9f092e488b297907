"""Exactly-once appends of streaming micro-batches to a plain partitioned Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cabstand import filesystem
from cabstand.scratch import working_folder
from cabstand.sinks.swap import list_data_files, finish_pending_swap


class BatchAppender:
    """Idempotent micro-batch writer for a single stream and table.

    Each batch is fully staged, then committed by a single rename to a receipt folder named after
    its batch ID. Its files are then moved into the table's partitions. The receipt acts as a commit
    marker: a replayed batch only moves the files that an interrupted attempt left there.
    """

    def __init__(self, folder: str, partition_by: Sequence[str]) -> None:
        self._folder = folder
        self._partition_by = partition_by
        self._own_receipt: str | None = None

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch without repartitioning or sorting, unless it was already appended."""
        spark = batch_df.sparkSession
        receipt_path = f"{self._folder}/_checkpoints/receipts/{batch_id}"
        finish_pending_swap(spark, self._folder, self._partition_by)
        if not filesystem.exists(spark, receipt_path):
            self._commit(batch_df, receipt_path)
        for data_file in list_data_files(spark, receipt_path, self._partition_by):
            filesystem.rename(
                spark, f"{receipt_path}/{data_file}", f"{self._folder}/{data_file}"
            )

    def _commit(self, batch_df: DataFrame, receipt_path: str) -> None:
        """Commit a new batch. The previous batch can't be replayed, so delete its empty receipt."""
        spark = batch_df.sparkSession
        with working_folder(spark, self._folder) as staging_path:
            batch_df.write.parquet(staging_path, "append", list(self._partition_by))
            filesystem.rename(spark, staging_path, receipt_path)
        if self._own_receipt:
            fs, path = filesystem.get_hadoop_fs_and_path(spark, self._own_receipt)
            fs.delete(path, True)
        self._own_receipt = receipt_path
