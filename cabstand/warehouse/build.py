"""End-to-end warehouse builds, from raw files to marts.

Every step overwrites its output, so an interrupted build is safe to rerun.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from cabstand import filesystem
from cabstand.plans.staging import DEFAULT_YEARS, Years, trips_union
from cabstand.services import SERVICES, Service
from cabstand.sources.csv_binding import parse_by_position
from cabstand.sources.csv_files import read_csv_months
from cabstand.sources.months import monthly_files
from cabstand.sources.trips import read_raw, unite
from cabstand.warehouse.external import (
    create_external_csv_table,
    create_external_parquet_table,
)
from cabstand.warehouse.star_schema import StarSchema

_ORIGIN_FILE = "_origin.json"


@dataclass(frozen=True)
class Origin:
    """A warehouse's source metadata, stored with its data because views may be lost with the catalog."""

    source: str
    source_format: str
    start_year: int
    end_year: int

    @classmethod
    def of(cls, spark: SparkSession, warehouse_path: str) -> "Origin":
        """Load the source metadata of the latest build at ``warehouse_path``."""
        if not filesystem.exists(spark, path := f"{warehouse_path}/{_ORIGIN_FILE}"):
            raise FileNotFoundError(f"there is no built warehouse at {warehouse_path}")
        return cls(**json.loads(filesystem.read_first_line(spark, path)))

    def trips_union(self, spark: SparkSession) -> DataFrame:
        """Recompute the rows of the ``trips_union`` view from the source files, in any session."""
        years = Years(self.start_year, self.end_year)
        return trips_union(
            unite({s: self._raw(spark, s, years) for s in SERVICES}), years
        )

    def _raw(self, spark: SparkSession, service: Service, years: Years) -> DataFrame:
        if self.source_format == "parquet":
            return read_raw(spark, self.source, service)
        files = [file for year in years for file in monthly_files(service.name, year)]
        lines = read_csv_months(spark, self.source, files).lines
        return parse_by_position(lines, service).filter("reason IS NULL")


def build_from_csv(
    star: StarSchema, lake: str, lookups: str, years: Years = DEFAULT_YEARS
) -> None:
    """Register the CSV files under ``lake`` as external tables, and build the star schema from them."""
    raw_db = star.layer("raw")
    star.build(
        {s: create_external_csv_table(raw_db, lake, s, years) for s in SERVICES},
        lookups,
        years,
    )
    _write_source_metadata(star, lake, "csv", years)


def build_from_parquet(
    star: StarSchema, folder: str, lookups: str, years: Years = DEFAULT_YEARS
) -> None:
    """Register the Parquet trips in ``folder`` as external tables, and build the star schema from them."""
    raw_db = star.layer("raw")
    star.build(
        {s: create_external_parquet_table(raw_db, folder, s) for s in SERVICES},
        lookups,
        years,
    )
    _write_source_metadata(star, folder, "parquet", years)


def _write_source_metadata(
    star: StarSchema, source_path: str, source_format: str, years: Years
) -> None:
    origin = Origin(
        filesystem.qualify_path(star.spark, source_path),
        source_format,
        years.start,
        years.end,
    )
    content = json.dumps(asdict(origin)).encode()
    filesystem.write_bytes(star.spark, f"{star.folder}/{_ORIGIN_FILE}", content)
