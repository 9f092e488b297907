"""Estimate scan size after row group pruning, using Parquet footer statistics."""

import string
from collections.abc import Collection, Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame


def estimate_scan_bytes(
    files_df: DataFrame, columns: Collection[str], bounds: Mapping[str, tuple]
) -> DataFrame:
    """Estimate the compressed ``bytes`` a scan of ``columns`` reads for each URI in ``files_df``.

    ``bounds`` maps filter columns, which also count as read, to inclusive (lower, upper) ranges. A
    row group is pruned if its statistics rule out any of the ranges. Tasks read only the footers.
    """

    # Nested functions are serialized with the task, so the executors don't need this package.
    def may_match(chunk: pq.ColumnChunkMetaData, lower: object, upper: object) -> bool:
        stats = chunk.statistics
        if stats is None or not stats.has_min_max:
            return stats is None or stats.num_values > 0
        return stats.min <= upper and stats.max >= lower

    def estimate_file_bytes(uri: str) -> int:
        fs, path = FileSystem.from_uri(quote(uri, safe=string.punctuation))
        footer = pq.read_metadata(path, filesystem=fs)
        total = 0
        for group in map(footer.row_group, range(footer.num_row_groups)):
            chunks = {
                c.path_in_schema: c for c in map(group.column, range(group.num_columns))
            }
            if all(may_match(chunks[name], *limits) for name, limits in bounds.items()):
                total += sum(
                    chunks[name].total_compressed_size for name in {*columns, *bounds}
                )
        return total

    def estimate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"bytes": list(map(estimate_file_bytes, batch[0].to_pylist()))}
            )

    return files_df.mapInArrow(estimate_batches, "bytes bigint")
