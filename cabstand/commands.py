"""CLI command implementations. Each takes the Spark session followed by its CLI options."""

import inspect
import json
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last

from cabstand import filesystem
from cabstand.lake import upkeep
from cabstand.lake.clean import append_year, read_lake
from cabstand.lake.reports import revenue_by_month, service_report
from cabstand.loading import queue
from cabstand.loading.database import ingest_months
from cabstand.loading.drift import consolidate_months
from cabstand.loading.merge import partitioned_merge, staged_merge
from cabstand.loading.outcomes import require_success
from cabstand.loading.publish import backfill
from cabstand.loading.quarantine import load_with_quarantine
from cabstand.loading.upsert import upsert_trips
from cabstand.plans.inputs import read_models
from cabstand.plans.sql import run_sql
from cabstand.plans.staging import Years, valid_records
from cabstand.products import catalogue
from cabstand.quality.profiles import schema_report
from cabstand.quality.suite import raise_on_errors
from cabstand.services import SERVICES, service_named
from cabstand.sinks.catalog import Database
from cabstand.sinks.jdbc import Connection
from cabstand.sinks.parquet import write_table
from cabstand.sources.csv_files import read_csv_months, read_csv_without_schema
from cabstand.sources.dataset import read_load_queue
from cabstand.sources.json_documents import read_documents
from cabstand.sources.months import MonthlyFile, monthly_files
from cabstand.sources.trips import read_raw, to_canonical_schema
from cabstand.streaming import figures, loads
from cabstand.streaming.arrivals import (
    run_available_now,
    read_raw_stream,
    read_records_stream,
)
from cabstand.warehouse import incremental
from cabstand.warehouse.audit import audit_warehouse
from cabstand.warehouse.build import build_from_csv, build_from_parquet
from cabstand.warehouse.external import preview_table
from cabstand.warehouse.layouts import RawTable
from cabstand.warehouse.star_schema import StarSchema

Query = Callable[[SparkSession, str], DataFrame]

RECORD_STREAMS = {
    "lake": loads.lake_stream,
    "revenue": figures.month_revenue_stream,
    "pickups": figures.hourly_pickups_stream,
}

_QUERY_PACKAGES = (
    "plans loading warehouse lake products quality reports learning streaming".split()
)
_MAX_DISPLAY_ROWS = 100


def discover_queries() -> dict[str, Query]:
    """Return the public functions from each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"cabstand.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def describe(
    spark: SparkSession, source: str, as_text: bool, output: str | None
) -> None:
    """Preview any CSV file and its inferred table schema; optionally convert it to Parquet."""
    df = read_csv_without_schema(spark, source, infer_types=not as_text)
    if output:
        df = write_table(df, output)
    _show(preview_table(df))
    _show(schema_report(df, "csv_table"))


def publish(
    spark: SparkSession,
    source: str,
    lake: str,
    service: str,
    year: int,
    months: str,
    with_csv: bool,
) -> None:
    """Convert monthly CSV files to Parquet in the lake; missing months are skipped."""
    backfill(spark, source, lake, service, year, months, with_csv)


def ingest(
    spark: SparkSession,
    source: str,
    service: str,
    year: int,
    months: str,
    url: str,
    properties: Path | None,
    table: str,
    batch_size: int,
) -> None:
    """Append monthly CSV files to a table in a relational database."""
    connection = Connection(
        url, json.loads(properties.read_text()) if properties else {}
    )
    files = monthly_files(service, year, months)
    require_success(ingest_months(spark, source, files, connection, table, batch_size))


def merge_staged(
    spark: SparkSession,
    source: str,
    warehouse: str,
    name: str,
    service: str,
    year: int,
    months: str,
) -> None:
    """Insert new rows from monthly CSV files via a staging table."""
    database = Database.create(spark, f"{name}_staged", f"{warehouse}/staged")
    require_success(
        staged_merge(database, source, monthly_files(service, year, months))
    )


def merge_partitioned(
    spark: SparkSession,
    source: str,
    lake: str,
    warehouse: str,
    name: str,
    service: str,
    year: int,
    months: str,
) -> None:
    """Land monthly CSV files in the lake and insert new rows into a day-partitioned table."""
    database = Database.create(spark, f"{name}_partitioned", f"{warehouse}/partitioned")
    files = monthly_files(service, year, months)
    require_success(
        partitioned_merge(database, read_csv_months(spark, source, files), lake, files)
    )


def work_queue(
    spark: SparkSession, source: str, target: str, output: str | None
) -> None:
    """Process pending merge loads from a dataset's ``load_runs`` table and show the load ledger."""
    raw_dfs = {service: read_raw(spark, source, service) for service in SERVICES}
    queue.work_queue(spark, raw_dfs, read_load_queue(spark, source), target)
    _write_or_show(queue.read_ledger(spark, target).orderBy(desc("run_id")), output)


def quarantine(
    spark: SparkSession, source: str, target: str, service: str, year: int, months: str
) -> None:
    """Load valid CSV rows and quarantine malformed rows with a rejection reason."""
    csv_data = read_csv_months(spark, source, monthly_files(service, year, months))
    _, quarantined_df = load_with_quarantine(csv_data, target)
    _show(quarantined_df.groupBy("file_name", "reason", "column_name").count())


def upsert(
    spark: SparkSession, source: str, target: str, service: str, year: int, months: str
) -> None:
    """Upsert monthly raw Parquet trips into a table; later files take precedence."""
    upsert_trips(
        _read_records(spark, source, monthly_files(service, year, months)), target
    )


def unite(spark: SparkSession, source: str, target: str, output: str | None) -> None:
    """Union monthly Parquet files with schema drift into a table per service; report data loss."""
    report = consolidate_months(spark, source, target)
    _write_or_show(
        report.orderBy(desc("lost_values"), "source_file", "column_name"), output
    )


def store(
    spark: SparkSession,
    source: str,
    warehouse: str,
    name: str,
    service: str,
    layout: str,
    output: str | None,
) -> None:
    """Copy a service's raw Parquet trips into a plain, day-partitioned or clustered table."""
    database = Database.create(spark, f"{name}_layouts", f"{warehouse}/layouts")
    taxi_service = service_named(service)
    table = RawTable.store(
        database, read_raw(spark, source, taxi_service), taxi_service, layout
    )
    if layout != "plain":
        _write_or_show(table.partition_stats().orderBy(desc("total_rows")), output)


def build(
    spark: SparkSession,
    source: str,
    source_format: str,
    lookups: str | None,
    warehouse: str,
    name: str,
    start_year: int,
    end_year: int,
) -> None:
    """Build the star schema and run data quality checks; fail on errors but not on warnings."""
    build_fn = build_from_csv if source_format == "csv" else build_from_parquet
    star_schema = StarSchema(spark, name, warehouse)
    build_fn(star_schema, source, lookups or source, Years(start_year, end_year))
    report = star_schema.test()
    _show(report.filter("status <> 'pass'"))
    raise_on_errors(report)


def audit(spark: SparkSession, warehouse: str, output: str | None) -> None:
    """Run data quality checks on an existing warehouse without rebuilding it; fail on errors."""
    report = audit_warehouse(spark, warehouse)
    _write_or_show(report.orderBy(desc("regressed"), desc("failures")), output)
    raise_on_errors(report)


def refresh(
    spark: SparkSession,
    source: str,
    target: str,
    service: str,
    year: int,
    months: str,
    start_year: int,
    end_year: int,
) -> None:
    """Merge monthly raw Parquet trips into the fact table and revenue mart; show the changes."""
    records = _read_records(spark, source, monthly_files(service, year, months))
    fact = incremental.merge_into_fact(
        valid_records(records, Years(start_year, end_year)), target
    )
    _show(incremental.get_mart_changes(incremental.refresh_month_mart(fact, target)))


def clean(
    spark: SparkSession, source: str, lake: str, year: int, services: Sequence[str]
) -> None:
    """Clean a year of raw Parquet trips and append them to the partitioned lake."""
    _show(service_report(append_year(spark, source, lake, year, services)))


def lake_report(spark: SparkSession, lake: str) -> None:
    """Show per-service metrics and monthly revenue for an existing lake."""
    if not filesystem.exists(spark, lake):
        raise FileNotFoundError(f"there is no lake at {lake}")
    trips = read_lake(spark, lake)
    _show(service_report(trips))
    _show(revenue_by_month(trips))


def reload(
    spark: SparkSession, source: str, lake: str, service: str, year: int, month: int
) -> None:
    """Reload a redelivered monthly file, replacing its rows in the clean lake."""
    file = MonthlyFile(service, year, month)
    _show(upkeep.reload_file(_read_records(spark, source, [file]), file, lake))


def compact(spark: SparkSession, lake: str, target_bytes: int) -> None:
    """Compact small files in the clean lake to the target file size."""
    _show(upkeep.compact(spark, lake, target_bytes))


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    target: str,
    name: str,
    files_per_batch: int | None,
    watch: bool,
) -> None:
    """Incrementally update a table from the monthly files that arrived since the last run."""
    if job == "merge":
        writers = [
            loads.merge_stream(read_raw_stream(spark, source, s), s, target)
            for s in SERVICES
        ]
    elif job == "merge-csv":
        writers = [
            loads.csv_merge_stream(
                Database.create(spark, f"{name}_merged", target), source
            )
        ]
    else:
        writers = [
            RECORD_STREAMS[job](
                read_records_stream(spark, source, files_per_batch), target
            )
        ]
    if watch:
        for writer in writers:
            writer.start()
        spark.streams.awaitAnyTermination()
    else:
        run_available_now(*writers)


def products(
    spark: SparkSession, source: str, target: str, fields: Sequence[str]
) -> None:
    """Export selected product fields from JSON files and write the average price by brand."""
    exported = catalogue.export_fields(
        read_documents(spark, source), f"{target}/products", fields
    )
    if set(catalogue.DEFAULT_FIELDS) <= set(fields):
        avg_prices = catalogue.average_price_by_brand(exported)
        saved_prices = write_table(avg_prices, f"{target}/avg_price_by_brand")
        _show(saved_prices.orderBy(desc_nulls_last("avg_price")))


def sql(
    spark: SparkSession,
    statement: str,
    source: str,
    lookups: str | None,
    parameters: dict[str, object],
    start_year: int,
    end_year: int,
    output: str | None,
) -> None:
    """Run SQL against dataset or warehouse models, or a clean lake exposed as ``trips``."""
    if filesystem.find(spark, source, "year=*"):
        views = {"trips": read_lake(spark, source)}
    else:
        views = read_models(
            spark, source, lookups or source, Years(start_year, end_year)
        )
    _write_or_show(run_sql(spark, statement, views, **parameters), output)


def query(
    spark: SparkSession, query_name: str, source: str, output: str | None
) -> None:
    """Run a named query on a dataset folder, or a report on an existing warehouse."""
    _write_or_show(discover_queries()[query_name](spark, source), output)


COMMANDS = (
    describe,
    publish,
    ingest,
    merge_staged,
    merge_partitioned,
    work_queue,
    quarantine,
    upsert,
    unite,
    store,
    build,
    audit,
    refresh,
    clean,
    lake_report,
    reload,
    compact,
    stream,
    products,
    sql,
    query,
)


def _read_records(
    spark: SparkSession, source: str, files: Sequence[MonthlyFile]
) -> DataFrame:
    """Read one service's monthly records. Raise if empty, as the request likely has a typo."""
    service = service_named(files[0].service)
    stems = [file.stem for file in files]
    raw_df = read_raw(spark, source, service).filter(col("source_file").isin(stems))
    if raw_df.isEmpty():
        raise FileNotFoundError(f"{source} holds no records of {', '.join(stems)}")
    return to_canonical_schema(raw_df, service)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    """Write ``df`` as Parquet to the new folder ``output`` if given; otherwise preview it."""
    if output:
        df.write.parquet(output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
