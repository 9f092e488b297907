"""Convert monthly CSV files to typed Parquet and publish them to the data lake."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabstand import filesystem
from cabstand.loading.intake import STAGED_PARTITIONING, take_in_by_name
from cabstand.loading.outcomes import Outcome, load_by_service, require_success
from cabstand.scratch import working_folder
from cabstand.services import Service
from cabstand.session import map_concurrently
from cabstand.sinks.swap import new_archive_path, partition_path, swap_in
from cabstand.sources.csv_files import CSV_EXTENSIONS
from cabstand.sources.literals import inline_table
from cabstand.sources.months import MonthlyFile, locate_files, monthly_files
from cabstand.sources.trips import source_file_sql


def publish_months(
    spark: SparkSession,
    source: str,
    target: str,
    files: Sequence[MonthlyFile],
    include_csv: bool = False,
) -> list[Outcome]:
    """Publish each valid month in ``source`` as ``{target}/{service}/{stem}.parquet``.

    One job per service converts all its months into a hidden staging directory. Months with no
    malformed lines are then renamed into place, replacing any previous version; the rest are
    discarded. ``include_csv`` also copies the valid months' source files to ``{service}/csv/``.
    """
    archive = new_archive_path(target)

    def publish_service(
        service: Service, service_files: list[MonthlyFile]
    ) -> dict[MonthlyFile, Outcome]:
        filesystem.make_dirs(spark, f"{target}/{service.name}")
        with working_folder(spark, target) as staging_dir:
            outcomes = take_in_by_name(
                spark, source, service, service_files, staging_dir
            )
            valid_files = [
                file for file, outcome in outcomes.items() if outcome.status == "ok"
            ]
            for file in valid_files:
                staged_path = f"{staging_dir}/{partition_path(STAGED_PARTITIONING, (file.stem, None))}"
                if outcomes[file].rows == 0:
                    inline_table(spark, [], service.schema).write.parquet(staged_path)
                swap_in(
                    spark,
                    staged_path,
                    target,
                    f"{service.name}/{file.stem}.parquet",
                    archive,
                )
        if include_csv:
            csv_paths = locate_files(
                spark, source, valid_files, CSV_EXTENSIONS
            ).values()
            map_concurrently(
                spark,
                partial(_publish_original, spark, service, target, archive),
                csv_paths,
            )
        return outcomes

    return load_by_service(spark, files, publish_service)


def backfill(
    spark: SparkSession,
    source: str,
    target: str,
    service: str,
    year: int,
    months: str | Iterable[int] = "all",
    include_csv: bool = False,
) -> Sequence[Outcome]:
    """Publish the given months of a year. If any fail, raise ``LoadError`` after attempting all."""
    files = monthly_files(service, year, months)
    return require_success(publish_months(spark, source, target, files, include_csv))


def read_published(spark: SparkSession, target: str, service: Service) -> DataFrame:
    """Read all published months for a service and add a ``source_file`` column."""
    month_paths = [
        f"{target}/{name}"
        for name in filesystem.find(spark, target, f"{service.name}/*.parquet")
    ]
    df = spark.read.schema(service.schema).parquet(*month_paths)
    return df.selectExpr("*", f"{source_file_sql(service)} AS source_file")


def _publish_original(
    spark: SparkSession, service: Service, target: str, archive: str, path: str
) -> None:
    file_name = path.rpartition("/")[2]
    with working_folder(spark, target) as staging_dir:
        filesystem.copy(spark, path, f"{staging_dir}/{file_name}")
        swap_in(
            spark,
            f"{staging_dir}/{file_name}",
            target,
            f"{service.name}/csv/{file_name}",
            archive,
        )
