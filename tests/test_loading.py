"""Tests for the load jobs: written data, status reporting and failure recovery."""

import pytest

from cabstand import filesystem
from cabstand.loading import queries, queue
from cabstand.loading.merge import partitioned_merge, read_merged, staged_merge
from cabstand.loading.publish import publish_months, read_published
from cabstand.loading.quarantine import load_with_quarantine
from cabstand.loading.targets import read_target
from cabstand.loading.upsert import upsert_trips
from cabstand.scratch import unique_name
from cabstand.services import YELLOW
from cabstand.sinks.catalog import Database
from cabstand.sources.csv_files import read_csv_months
from cabstand.sources.dataset import read_csv_deliveries
from cabstand.sources.months import monthly_files
from tests.support.builders import csv_line, write_landing_csv, raw, records, trip
from tests.support.faults import stop_at
from tests.support.results import list_data_files, rows, values

MARCH, APRIL, MAY, JUNE, JULY = monthly_files("yellow", 2020, range(3, 8))


@pytest.fixture
def source(tmp_path) -> str:
    """Write three monthly CSV files and return their directory.

    March duplicates a trip, April corrects it and adds another, and May is intentionally malformed.
    """
    path = tmp_path / "source"
    write_landing_csv(path, MARCH, csv_line(), csv_line())
    write_landing_csv(
        path,
        APRIL,
        csv_line(fare_amount=9),
        csv_line("2020-04-01 08:00:00", fare_amount=4),
    )
    write_landing_csv(
        path, MAY, csv_line("2020-05-01 08:00:00"), csv_line(fare_amount="ten")
    )
    return str(path)


def test_invalid_gzip_file_fails_only_its_own_month(spark, source, tmp_path):
    # Simulate an error page saved in place of the data file.
    write_landing_csv(tmp_path / "source", JUNE).write_text("<html>Not found</html>")
    succeeded, failed = publish_months(
        spark, source, str(tmp_path / "lake"), [MARCH, JUNE]
    )
    assert (succeeded.status, failed.status) == ("ok", "error")
    assert "GZIP" in failed.detail


def test_retrying_interrupted_publish_adds_no_duplicates(spark, source, tmp_path):
    lake = str(tmp_path / "lake")
    with stop_at(filesystem, "rename", 2):
        publish_months(spark, source, lake, [MARCH, APRIL])
    publish_months(spark, source, lake, [MARCH, APRIL])
    assert values(read_published(spark, lake, YELLOW), "fare_amount") == [4, 9, 10, 10]


def test_staged_merge_inserts_corrections_and_ignores_replays(spark, source):
    database = Database.scratch(spark, "staged")
    staged_merge(database, source, [MARCH])
    outcomes = staged_merge(database, source, [MAY, APRIL, MARCH])

    target = read_merged(database, YELLOW)
    assert [outcome.status for outcome in outcomes] == ["error", "ok", "ok"]
    assert values(target, "fare_amount") == [4, 9, 10, 10]
    assert target.columns == [
        "unique_row_id",
        "filename",
        *YELLOW.schema.names,
        "pickup_month",
    ]
    assert database.read("yellow_tripdata_staging").isEmpty()


def test_staged_merge_prunes_unaffected_partitions(spark, source, tmp_path):
    database = Database.create(spark, unique_name("staged"), str(tmp_path / "tables"))
    write_landing_csv(tmp_path / "source", JUNE, csv_line("2020-06-01 08:00:00"))
    staged_merge(database, source, [MARCH])
    # Corrupt the partition that should be pruned so that any read of it fails.
    next(tmp_path.glob("tables/yellow_tripdata/*/*.parquet")).write_bytes(b"no parquet")
    for file, status in ((JULY, "skip"), (JUNE, "ok")):
        assert [
            outcome.status for outcome in staged_merge(database, source, [file])
        ] == [status]


def test_partitioned_merge_ignores_corrections_and_sets_table_metadata(
    spark, source, tmp_path
):
    database = Database.scratch(spark, "partitioned")
    lake = tmp_path / "lake"
    for files in ([MARCH], [MAY, APRIL, MARCH]):
        partitioned_merge(
            database, read_csv_months(spark, source, files), str(lake), files
        )

    assert rows(read_merged(database, YELLOW), "filename", "fare_amount") == [
        (f"{MARCH.stem}.csv", 10),
        (f"{MARCH.stem}.csv", 10),
        (f"{APRIL.stem}.csv", 4),
    ]
    columns = spark.catalog.listColumns(database.qualified("yellow_tripdata"))
    assert all(column.description for column in columns)
    assert [column.name for column in columns if column.isPartition] == ["pickup_date"]
    tables = spark.sql(f"SHOW TABLES IN {database.name}").filter("NOT isTemporary")
    assert values(tables, "tableName") == ["yellow_tripdata"]
    assert (lake / "yellow" / f"{APRIL.stem}.csv").exists()


def test_partitioned_merge_skips_when_only_requested_month_is_missing(
    spark, source, tmp_path
):
    database = Database.scratch(spark, "none")
    csv_files = read_csv_months(spark, source, [JUNE])
    (outcome,) = partitioned_merge(database, csv_files, str(tmp_path / "lake"), [JUNE])
    assert outcome.status == "skip"
    assert read_merged(database, YELLOW).isEmpty()


def test_run_interrupted_before_ledger_write_is_retried_without_duplicates(
    spark, tmp_path
):
    tables = raw(
        spark, trip(), trip(), trip(file="2020-04"), trip("2020-04-01 08:00:00")
    )
    runs = {1: MARCH, 2: APRIL, 3: JUNE, 4: APRIL}
    target_dir = str(tmp_path)

    assert queue.work_queue(spark, tables, runs, target_dir, max_runs=1) == [1]
    with stop_at(queue, "write_load"):
        queue.work_queue(spark, tables, runs, target_dir, max_runs=1)
    assert queue.work_queue(spark, tables, runs, target_dir) == [2, 3, 4]
    assert queue.work_queue(spark, tables, runs, target_dir) == []

    assert rows(queue.read_ledger(spark, target_dir).drop("service_type")) == [
        (1, 2, 2, 0, 2),
        (2, 2, 1, 1, 3),
        (3, 0, 0, 0, 3),
        (4, 2, 0, 2, 3),
    ]
    assert read_target(spark, target_dir, YELLOW).count() == 3


def test_upsert_keeps_latest_record_when_retrying_interrupted_older_file(
    spark, tmp_path
):
    target_dir = str(tmp_path)
    older = records(spark, trip(total_amount=50))
    newer = (trip(file="2020-04", total_amount=total) for total in (None, 7, 8))
    upsert_trips(records(spark, *newer, trip("2020-01-01 08:00:00")), target_dir)
    january_files = list_data_files(tmp_path / "pickup_month=2020-01-01")

    with stop_at(filesystem, "rename", 3):
        upsert_trips(older, target_dir)
    target = upsert_trips(older, target_dir)

    assert rows(
        target, "total_amount", "right(first_file, 2)", "right(source_file, 2)"
    ) == [
        (8, "03", "04"),
        (12, "01", "01"),
    ]
    assert list_data_files(tmp_path / "pickup_month=2020-01-01") == january_files


def test_every_line_is_either_loaded_or_quarantined(spark, awkward, tmp_path):
    files = read_csv_deliveries(spark, awkward)
    loaded, quarantined = (
        values(df, "line_id") for df in load_with_quarantine(files, str(tmp_path))
    )
    non_blank_ids = values(files.lines.filter("trim(line_text) <> ''"), "line_id")
    assert loaded and quarantined
    assert sorted(loaded + quarantined) == non_blank_ids


def test_reloading_quarantined_month_replaces_only_its_own_rows(
    spark, source, tmp_path
):
    def load(*files):
        return load_with_quarantine(
            read_csv_months(spark, source, files), str(tmp_path / "out")
        )

    assert rows(load(APRIL, MAY)[1], "file_name", "line_id") == [
        (f"{MAY.stem}.csv.gz", 3)
    ]
    write_landing_csv(tmp_path / "source", MAY, csv_line(fare_amount=7))
    trips, quarantined = load(MAY)
    assert values(trips, "fare_amount") == [4, 7, 9] and quarantined.isEmpty()


def test_inferred_ddl_creates_table_with_expected_schema(spark, awkward):
    ddl_by_file = dict(rows(queries.csv_table_definitions(spark, awkward)))
    spark.sql(ddl_by_file["green_tripdata_2020-05.csv.gz"])
    assert spark.table("green_tripdata_2020_05").dtypes == [
        ("trip_type", "bigint"),
        ("note", "string"),
        ("VendorID", "bigint"),
        ("lpep_pickup_datetime", "timestamp_ntz"),
    ]
