"""Load valid CSV lines and quarantine malformed ones instead of rejecting whole months."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabstand import filesystem
from cabstand.functions.file_names import file_stem
from cabstand.scratch import working_folder
from cabstand.services import FIELDS
from cabstand.sinks.parquet import read_table
from cabstand.sinks.swap import new_archive_path, swap_in
from cabstand.sources.csv_binding import parse_by_name
from cabstand.sources.csv_files import CsvFiles

_TABLE_COLUMNS = {
    "trips": ("line_id", "file_name", "service_type", *FIELDS),
    "quarantine": ("line_id", "file_name", "reason", "column_name", "line_text"),
}


def load_with_quarantine(
    files: CsvFiles, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid, typed rows to ``trips`` and malformed lines to ``quarantine``; return both.

    Quarantined rows keep the raw text, the ``reason`` and the failing ``column_name``. A single job
    parses each line once and routes it to exactly one of the two tables under ``output_dir``.
    Reloading a file overwrites only that file's partition in each table.
    """
    spark = files.lines.sparkSession
    routed_df = parse_by_name(files).withColumns(
        {
            "table": expr("IF(reason IS NULL, 'trips', 'quarantine')"),
            "stem": file_stem("file_name"),
            "line_text": expr("IF(reason IS NULL, NULL, line_text)"),
        }
    )
    archive = new_archive_path(output_dir)
    with working_folder(spark, output_dir) as staging_dir:
        routed_df.write.parquet(staging_dir, "append", ["table", "stem"])
        stems = files.headers.select(file_stem("file_name")).distinct().collect()
        for table_name, (stem,) in product(_TABLE_COLUMNS, stems):
            partition_dir = f"{table_name}/stem={stem}"
            filesystem.make_dirs(spark, f"{staging_dir}/table={partition_dir}")
            swap_in(
                spark,
                f"{staging_dir}/table={partition_dir}",
                output_dir,
                partition_dir,
                archive,
            )
    trips_df, quarantine_df = (
        read_table(
            spark, f"{output_dir}/{table_name}", routed_df.select(*columns).schema
        )
        for table_name, columns in _TABLE_COLUMNS.items()
    )
    return trips_df, quarantine_df
