"""Read monthly CSV files as unparsed lines.

A monthly file is stored at ``{folder}/{service}/{stem}.csv`` or ``.csv.gz``. It is a single file or
a directory of part files that each start with the header, so a large month can be read in parallel.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabstand import filesystem
from cabstand.functions.file_names import source_file_name_sql
from cabstand.services import Service, service_named
from cabstand.sources.literals import inline_table
from cabstand.sources.months import MonthlyFile, locate_files

CSV_EXTENSIONS = (".csv.gz", ".csv")

_LARGEST_UNSPREAD_GZIP = 64 * 2**20


@dataclass(frozen=True)
class CsvFiles:
    """The ``headers`` (file_name, header_line) and ``lines`` (line_id, file_name, line_text)."""

    headers: DataFrame
    lines: DataFrame

    def only(self, files: Iterable[MonthlyFile]) -> "CsvFiles":
        """Filter the headers and lines to the given monthly files."""
        names = sorted(
            {file.stem + extension for file in files for extension in CSV_EXTENSIONS}
        )
        is_requested = col("file_name").isin(names)
        return CsvFiles(
            self.headers.filter(is_requested), self.lines.filter(is_requested)
        )

    def spread(self) -> "CsvFiles":
        """Repartition the lines if their scan would leave at least half of the cores idle.

        Spark splits input by stored size, so highly compressed text can leave a single task with
        too many lines to parse in reasonable time.
        """
        parallelism = self.lines.sparkSession.sparkContext.defaultParallelism
        if 2 * self.lines.rdd.getNumPartitions() > parallelism:
            return self
        return CsvFiles(self.headers, self.lines.repartition(parallelism))


def read_lines(
    spark: SparkSession, paths: Sequence[str], service: Service
) -> DataFrame:
    """Read the non-header lines of a service's monthly files; see :func:`lines_sql`.

    Gzip is not splittable, so one task decompresses each file. If any is large, the lines are
    rebalanced across the cluster before parsing, which is most of the work.
    """
    text_df = spark.read.text(list(paths), recursiveFileLookup=True)
    df = spark.sql(
        lines_sql("{scan}"), scan=text_df.selectExpr(*line_columns_sql(service))
    )
    gzip_sizes = (
        filesystem.file_size(spark, path) for path in paths if path.endswith(".gz")
    )
    return (
        df.hint("rebalance")
        if max(gzip_sizes, default=0) > _LARGEST_UNSPREAD_GZIP
        else df
    )


def line_columns_sql(service: Service) -> list[str]:
    """Build the select list that :func:`lines_sql` requires over a text scan of monthly files."""
    return [
        f"{source_file_name_sql(service.name)} AS file_name",
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS scan_id",
        "value AS line_text",
    ]


def lines_sql(scan: str) -> str:
    """Build a query for the ``line_id``, ``file_name`` and ``line_text`` of non-header lines.

    Spark's CSV reader would drop lines of control characters along with the header, so the files
    are read as text. The text source has no line numbers, so a first pass finds each split's offset
    without parsing. ``line_id`` is the line number within a monthly file, with the header as 1.
    """
    offset = "sum(count(*)) OVER (PARTITION BY file_name ORDER BY part, split_start) - count(*)"
    return f"""
        SELECT /*+ BROADCAST(splits) */
            earlier_lines + scan_id - first_id + 1 AS line_id, file_name, line_text
        FROM {scan} AS scanned JOIN (
            SELECT part, split_start, min(scan_id) AS first_id, {offset} AS earlier_lines
            FROM {scan} GROUP BY file_name, part, split_start
        ) AS splits USING (part, split_start)
        WHERE split_start > 0 OR scan_id > first_id"""


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], service: Service
) -> CsvFiles:
    """Read the headers and lines of a service's monthly files."""
    headers = [(path.rpartition("/")[2], _read_header(spark, path)) for path in paths]
    return CsvFiles(
        inline_table(spark, headers, "file_name string, header_line string"),
        read_lines(spark, paths, service),
    )


def read_csv_months(
    spark: SparkSession, folder: str, files: Sequence[MonthlyFile]
) -> CsvFiles:
    """Read one service's requested monthly CSV files from ``folder``, skipping missing ones."""
    paths = locate_files(spark, folder, files, CSV_EXTENSIONS)
    return read_csv_files(spark, list(paths.values()), service_named(files[0].service))


def read_csv_without_schema(
    spark: SparkSession, path: str, infer_types: bool = True
) -> DataFrame:
    """Read any CSV file with a header for exploration, with inferred types or all strings."""
    reader = spark.read.options(header=True, escape='"', recursiveFileLookup=True)
    return reader.csv(path, inferSchema=infer_types)


def _read_header(spark: SparkSession, path: str) -> str:
    for pattern in ("[^_.]*/[^_.]*", "[^_.]*"):
        if part_files := filesystem.find(spark, path, pattern):
            return filesystem.read_first_line(spark, f"{path}/{part_files[0]}")
    return filesystem.read_first_line(spark, path)
