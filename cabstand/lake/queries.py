"""Named lake queries that read a dataset folder and build the lake in scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.lake import reports
from cabstand.lake.clean import LAKE_YEAR, append_year
from cabstand.loading.publish import publish_months
from cabstand.scratch import create_scratch_folder, working_folder
from cabstand.services import SERVICE_NAMES
from cabstand.sources.dataset import read_csv_deliveries
from cabstand.sources.months import monthly_files


def build_clean_lake(
    spark: SparkSession, dataset_path: str, year: int = LAKE_YEAR
) -> DataFrame:
    """Write a year of cleaned trips for both services to a new lake and read it back."""
    return append_year(spark, dataset_path, create_scratch_folder(spark, "lake"), year)


def lake_service_report(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Build the lake and compare services by trip count, average distance and average duration."""
    return reports.service_report(build_clean_lake(spark, dataset_path))


def lake_revenue_by_month(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Build the lake and aggregate revenue by month and service."""
    return reports.revenue_by_month(build_clean_lake(spark, dataset_path))
