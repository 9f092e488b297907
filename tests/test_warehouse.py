"""Tests for the published star schema, its incremental updates and raw trip table layouts."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence, transform

from cabstand import filesystem
from cabstand.plans import expected_sql as model_sql
from cabstand.plans.fact import FACT_COLUMNS
from cabstand.plans.staging import Years, valid_records
from cabstand.quality.suite import run_checks
from cabstand.reports import expected_sql as report_sql
from cabstand.reports import queries as reports
from cabstand.scratch import unique_name
from cabstand.services import YELLOW
from cabstand.sinks.catalog import Database
from cabstand.sinks.swap import replace_partitions
from cabstand.sources.months import MonthlyFile
from cabstand.warehouse import expected_sql, incremental, queries
from cabstand.warehouse.audit import audit_warehouse
from cabstand.warehouse.build import build_from_parquet
from cabstand.warehouse.external import create_external_csv_table
from cabstand.warehouse.star_schema import MODEL_LAYERS, StarSchema
from tests.support.builders import (
    csv_line,
    make_fact_df,
    write_landing_csv,
    write_landing_parquet,
    raw,
    records,
    trip,
)
from tests.support.faults import stop_at
from tests.support.results import assert_matches_sql, list_data_files, rows, values
from tests.support.shuffles import get_shuffle_bytes, get_shuffle_row_counts


@pytest.fixture(scope="module")
def star(spark, awkward, tmp_path_factory) -> StarSchema:
    """Build a star schema over the partial output of a failed build with a different year range."""
    star = StarSchema(
        spark, unique_name("star"), str(tmp_path_factory.mktemp("warehouse"))
    )
    with stop_at(Database, "replace_table", 7):
        build_from_parquet(star, awkward, awkward, Years(2018, 2021))
    build_from_parquet(star, awkward, awkward)
    return star


@pytest.mark.parametrize(
    "model", [m for m in MODEL_LAYERS if hasattr(model_sql, m.upper())]
)
def test_published_model_matches_expected_sql(star, awkward, model):
    published_df = star.models()[model].drop("pickup_month")
    assert_matches_sql(published_df, getattr(model_sql, model.upper()), awkward)


def test_only_marts_are_materialized(spark, star):
    for model, layer in MODEL_LAYERS.items():
        table_type = spark.catalog.getTable(f"{star.name}_{layer}.{model}").tableType
        assert table_type == ("EXTERNAL" if layer == "marts" else "VIEW")


def test_fact_columns_have_catalog_descriptions(spark, star):
    columns = spark.catalog.listColumns(f"{star.name}_marts.fact_trips")
    assert all(column.description for column in columns)


def test_fact_table_is_partitioned_by_month_and_sorted_by_service_and_payment(star):
    (file,) = Path(star.folder).glob(
        "marts/fact_trips/pickup_month=2020-03-01/*.parquet"
    )
    table = pq.read_table(file, columns=["service_type", "payment_type_id"])
    assert table["service_type"].unique().to_pylist() == ["green", "yellow"]
    assert table == table.sort_by([(name, "ascending") for name in table.column_names])


@pytest.mark.parametrize(
    "report", ["dashboard_overview", "payment_type_mix", "route_matrix"]
)
def test_warehouse_report_matches_expected_sql_on_raw_trips(
    spark, star, awkward, report
):
    result_df = getattr(reports, report)(spark, star.folder)
    assert_matches_sql(result_df, getattr(report_sql, report.upper()), awkward)


def test_audit_of_copied_warehouse_needs_no_catalog_and_leaves_marts_unchanged(
    spark, star, awkward, tmp_path
):
    copy_dir = shutil.copytree(star.folder, tmp_path / "copy")
    files_before = list_data_files(copy_dir / "marts")

    first_audit_df = audit_warehouse(spark.newSession(), str(copy_dir))

    assert list_data_files(copy_dir / "marts") == files_before
    assert set(rows(first_audit_df, "failures_before", "regressed")) == {(None, False)}
    baseline_df = first_audit_df.drop("failures_before", "regressed")
    assert_matches_sql(baseline_df, expected_sql.QUALITY_REPORT, awkward)

    (rate_code_file,) = copy_dir.glob("marts/dim_rate_code/*.parquet")
    shutil.copy(rate_code_file, rate_code_file.with_name("again.parquet"))
    second_audit_df, third_audit_df = (
        audit_warehouse(spark, str(copy_dir)).filter("regressed") for _ in range(2)
    )
    assert rows(second_audit_df) == [
        ("dim_rate_code", "rate_code_id", "unique", 0, 7, "error", True)
    ]
    assert third_audit_df.isEmpty()


def test_quality_checks_scan_fact_table_four_times(spark, star):
    rows_scanned = spark.sparkContext.accumulator(0)
    models = star.models()
    trips_df = models["fact_trips"]

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    run_checks(
        models | {"fact_trips": trips_df.mapInArrow(count_rows, trips_df.schema)}
    )
    assert rows_scanned.value == 4 * trips_df.count()


def test_star_schema_is_built_from_monthly_parquet_files(spark, awkward, tmp_path):
    write_landing_parquet(
        tmp_path / "raw",
        trip(),
        trip(file="2020-04"),
        trip(service="green", vendorid=2),
    )
    star = StarSchema(spark, unique_name("monthly"), str(tmp_path / "warehouse"))
    build_from_parquet(star, str(tmp_path / "raw"), awkward)
    row_counts = dict(rows(star.inventory(), "model", "row_count"))
    assert (row_counts["trips_union"], row_counts["fact_trips"]) == (3, 2)


def test_external_table_reads_files_in_place_within_year_range(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    for year in (2018, 2019):
        write_landing_csv(
            lake_dir, MonthlyFile("yellow", year, 1), csv_line(extra=year), "cut,short"
        )
    database = Database.create(spark, unique_name("raw"), str(tmp_path / "catalog"))

    table_name = create_external_csv_table(database, str(lake_dir), YELLOW)
    assert values(spark.table(table_name), "extra") == [2019]

    write_landing_csv(lake_dir, MonthlyFile("yellow", 2020, 1), csv_line(extra=2020))
    spark.sql(f"REFRESH TABLE {table_name}_lines")
    assert values(spark.table(table_name), "extra") == [2019, 2020]
    assert not list_data_files(tmp_path / "catalog")


def test_merge_retried_after_failure_matches_full_build(spark, tmp_path):
    existing_trips = [trip("2019-01-01 08:00:00"), trip("2019-02-01 08:00:00"), trip()]
    late_trips = [
        trip("2019-02-01 08:00:00", total_amount=5),
        trip(total_amount=99),
        trip(vendorid=2),
    ]
    incoming_df = valid_records(records(spark, *late_trips))
    warehouse_dir = str(tmp_path)
    incremental.merge_into_fact(
        valid_records(records(spark, *existing_trips)), warehouse_dir
    )
    january_files = list_data_files(tmp_path / "fact_trips/pickup_month=2019-01-01")

    with stop_at(filesystem, "rename", 3):
        incremental.merge_into_fact(incoming_df, warehouse_dir)
    update = incremental.merge_into_fact(incoming_df, warehouse_dir)

    assert sorted(update.months) == [date(2019, 2, 1), date(2020, 3, 1)]
    assert rows(update.table, *FACT_COLUMNS) == rows(
        make_fact_df(spark, *existing_trips, *late_trips)
    )
    assert (
        list_data_files(tmp_path / "fact_trips/pickup_month=2019-01-01")
        == january_files
    )


def test_merging_late_records_shuffles_affected_month_only_once(
    spark, tmp_path, monkeypatch
):
    existing_trips = [
        trip("2019-01-01 08:00:00"),
        *(trip(seconds=60 + n) for n in range(3000)),
    ]
    late_trips = [
        trip(total_amount=5),
        trip(seconds=61, total_amount=99),
        *[trip(vendorid=None)] * 2,
    ]
    incremental.merge_into_fact(
        valid_records(records(spark, *existing_trips)), str(tmp_path)
    )
    shuffle_bytes = []

    def measure_and_replace(df, *args):
        shuffle_bytes.extend(get_shuffle_bytes(df))
        return replace_partitions(df, *args)

    monkeypatch.setattr(incremental, "replace_partitions", measure_and_replace)
    update = incremental.merge_into_fact(
        valid_records(records(spark, *late_trips)), str(tmp_path)
    )
    changes_df = incremental.summarize_fact_changes(update)

    assert rows(changes_df) == [
        (2019, 1, 1, 0, 0, 1, 12.0),
        (2020, 3, 3000, 1, 1, 3001, 36005.0),
    ]
    assert sum(shuffle_bytes) < 1.3 * max(shuffle_bytes)
    assert sum(get_shuffle_row_counts(changes_df)) < len(existing_trips) / 10


def test_mart_row_is_deleted_when_its_only_trip_changes_service(spark, tmp_path):
    write_landing_parquet(
        tmp_path, trip(), trip(service="green", file="2020-11", total_amount=20)
    )
    assert rows(queries.mart_incremental_refresh(spark, str(tmp_path))) == [
        (2020, 3, "green", "insert", None, None, 1, 20.0),
        (2020, 3, "yellow", "delete", 1, 12.0, None, None),
    ]


def test_partition_statistics_report_rows_and_bytes_per_day(spark, awkward):
    stats_df = queries.day_partitioned_tables(spark, awkward)
    stats_rows = stats_df.collect()
    assert_matches_sql(
        stats_df.drop("stored_bytes"), expected_sql.ROWS_PER_PICKUP_DAY, awkward
    )
    assert all(row.stored_bytes > 0 for row in stats_rows)
    assert stats_rows == sorted(stats_rows, key=lambda row: -row.total_rows)


def test_partitioning_prunes_files_and_clustering_skips_rows(spark, tmp_path):
    trips_df = raw(spark, trip("2019-01-10 08:00:00"), trip("2019-06-10 08:00:00"))[
        YELLOW
    ]
    vendor_ids = explode(transform(sequence(lit(1), lit(100_000)), lambda n: n % 4))
    trips_df.withColumn("vendorid", vendor_ids).write.parquet(
        str(tmp_path / "yellow_trips.parquet")
    )

    scan_cost_df = queries.layout_scan_cost(spark, str(tmp_path)).filter(
        "query = 'vendor_trip_count'"
    )

    cost_by_layout = {row.layout: row for row in scan_cost_df.collect()}
    assert {row.rows_matched for row in cost_by_layout.values()} == {25_000}
    assert (
        cost_by_layout["partitioned"].files_read
        < cost_by_layout["partitioned"].table_files
    )
    assert (
        cost_by_layout["clustered"].rows_read
        < cost_by_layout["partitioned"].rows_read
        == 100_000
    )
