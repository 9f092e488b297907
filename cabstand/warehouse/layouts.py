"""Storage layouts for raw trips and their scan costs: plain, day-partitioned, or also vendor-clustered."""

from dataclasses import dataclass
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cabstand.functions.times import day_of, within_days_sql
from cabstand.services import Service
from cabstand.sinks.catalog import Database
from cabstand.sinks.parquet import cluster_for_write
from cabstand.sources.footers import estimate_scan_bytes

# Layout name -> (partition columns, clustering columns within each partition).
LAYOUTS = {
    "plain": ((), ()),
    "partitioned": (("pickup_date",), ()),
    "clustered": (("pickup_date",), ("vendorid",)),
}


class ScanCost(NamedTuple):
    """Scan metrics: files opened, their size, and rows read after statistics-based data skipping."""

    files_read: int
    bytes_in_files: int
    rows_read: int


@dataclass(frozen=True)
class RawTable:
    """A service's raw trips, stored in one of the :data:`LAYOUTS`."""

    database: Database
    service: Service
    layout: str

    @classmethod
    def store(
        cls, database: Database, raw_df: DataFrame, service: Service, layout: str
    ) -> "RawTable":
        """Create or replace the table from all rows of ``raw_df``, without cleaning them."""
        table = cls(database, service, layout)
        partition_by, cluster_by = LAYOUTS[layout]
        if partition_by:
            raw_df = raw_df.withColumn(
                "pickup_date", day_of(service.column("pickup_datetime"))
            )
        database.replace_table(
            table.name,
            cluster_for_write(raw_df, partition_by, cluster_by),
            partition_by,
        )
        return table

    @property
    def name(self) -> str:
        """The unqualified table name."""
        return f"{self.service.name}_tripdata_{self.layout}"

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the trips picked up from ``start_date`` to ``end_date``, inclusive.

        Partition pruning needs a filter on the partition column itself, so it is used where it exists.
        """
        df = self.database.read(self.name)
        if "pickup_date" in df.columns:
            return df.filter(col("pickup_date").between(start_date, end_date))
        return df.filter(
            within_days_sql(
                self.service.column("pickup_datetime"), start_date, end_date
            )
        )

    def vendors(self, start_date: date, end_date: date) -> DataFrame:
        """Return the distinct vendor IDs, including null, with a pickup in the date range."""
        return (
            self.between(start_date, end_date)
            .selectExpr("vendorid AS vendor_id")
            .distinct()
        )

    def vendor_trips(self, vendor: int, start_date: date, end_date: date) -> DataFrame:
        """Return one vendor's trips in the date range."""
        return self.between(start_date, end_date).filter(col("vendorid") == vendor)

    def vendor_bytes(
        self, start_date: date, end_date: date, vendor: int | None = None
    ) -> tuple[int, int]:
        """Estimate the files and bytes a ``vendorid`` scan of the date range reads after data skipping."""
        df = self.database.read(self.name)
        bounds = {} if vendor is None else {"vendorid": (vendor, vendor)}
        if "pickup_date" in df.columns:
            df = self.between(start_date, end_date)
        else:
            time_range = datetime.combine(start_date, time.min), datetime.combine(
                end_date, time.max
            )
            bounds[self.service.column("pickup_datetime")] = time_range
        sizes_df = estimate_scan_bytes(
            df.select("_metadata.file_path").distinct(), ["vendorid"], bounds
        )
        return tuple(
            sizes_df.selectExpr("count_if(bytes > 0)", "zeroifnull(sum(bytes))").first()
        )

    def partition_stats(self) -> DataFrame:
        """Return the row count and size in bytes of each daily partition. Only file footers are read."""
        file_stats_df = (
            self.database.read(self.name)
            .groupBy("pickup_date", "_metadata.file_name", "_metadata.file_size")
            .count()
        )
        return file_stats_df.groupBy(
            lit(self.name).alias("table_name"),
            col("pickup_date").alias("partition_date"),
        ).agg(
            F.sum("count").alias("total_rows"), F.sum("file_size").alias("stored_bytes")
        )


def measure_scan(filtered_df: DataFrame) -> tuple[int, ScanCost]:
    """Execute a filtered scan of a single table, and return the matching row count and scan metrics."""
    execution = filtered_df._jdf.queryExecution()
    row_count = execution.toRdd().count()
    metrics = execution.executedPlan().collectLeaves().head().metrics()
    metric_values = (
        metrics.apply(name).value()
        for name in ("numFiles", "filesSize", "numOutputRows")
    )
    return row_count, ScanCost(*metric_values)
