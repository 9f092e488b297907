"""Tests for streaming jobs across multiple micro-batches, mid-batch failures and restarts."""

import os
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabstand import filesystem
from cabstand.lake.clean import clean_trips, read_lake
from cabstand.lake.upkeep import compact
from cabstand.loading.merge import merge_into_days, read_merged_trips
from cabstand.loading.targets import read_target
from cabstand.services import YELLOW
from cabstand.sinks.catalog import Database
from cabstand.sources.dataset import TABLE_SCHEMAS
from cabstand.sources.literals import inline_table
from cabstand.sources.months import monthly_files
from cabstand.sources.trips import read_records
from cabstand.streaming import csv_quality, figures, loads
from cabstand.streaming.arrivals import (
    run_available_now,
    read_raw_stream,
    read_records_stream,
    read_table_stream,
)
from cabstand.warehouse import incremental
from tests.support.builders import (
    csv_header,
    csv_line,
    write_landing_csv,
    write_landing_parquet,
    make_raw_table,
    trip,
)
from tests.support.faults import stop_at
from tests.support.results import rows, values


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def run_and_replay_last_batch(run_stream: Callable[[], None], target: str) -> None:
    """Run a stream, then rerun it as if it had crashed just before committing its last batch."""
    run_stream()
    (commits_dir,) = Path(target).glob("_checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    run_stream()


def test_merge_stream_keeps_rows_from_first_file_for_each_trip(spark, landing, target):
    def run_stream() -> None:
        run_available_now(
            loads.merge_stream(
                read_raw_stream(spark, str(landing), YELLOW), YELLOW, target
            )
        )

    march_trips = [trip(total_amount=1), trip(total_amount=1)]
    write_landing_parquet(landing, *march_trips, trip(file="2020-04", total_amount=2))
    write_landing_parquet(landing, *march_trips, under="again")
    run_stream()
    write_landing_parquet(landing, *march_trips, under="once_more")
    write_landing_parquet(
        landing, trip(file="2020-05"), trip("2019-01-01 08:00:00", total_amount=3)
    )
    run_and_replay_last_batch(run_stream, target)

    assert values(read_target(spark, target, YELLOW), "total_amount") == [1, 1, 3]


def test_csv_stream_merges_new_files_and_reports_malformed_file(spark, landing):
    database = Database.scratch(spark, "landed")
    march, april, may = monthly_files("yellow", 2020, [3, 4, 5])

    def run_stream() -> None:
        run_available_now(
            loads.csv_merge_stream(database, str(landing), merge_into_days)
        )

    run_stream()
    write_landing_csv(landing, april, csv_line(total_amount=1))
    run_stream()
    write_landing_csv(
        landing, march, csv_line(total_amount=2), csv_line(vendorid=2, total_amount=3)
    )
    # This file is intentionally malformed.
    write_landing_csv(landing, may, csv_line(vendorid=4), "cut,short")
    run_and_replay_last_batch(run_stream, database.folder.removeprefix("file:"))

    assert values(read_merged_trips(database), "total_amount") == [1, 3]
    outcomes_df = spark.read.parquet(database.path("outcomes"))
    assert rows(outcomes_df, "file_month", "status") == [
        (3, "ok"),
        (4, "ok"),
        (5, "error"),
    ]


def test_lake_stream_preserves_source_duplicates_and_is_idempotent(
    spark, landing, target
):
    def run_stream() -> None:
        run_available_now(
            loads.lake_stream(
                read_records_stream(spark, str(landing), files_per_batch=1), target
            )
        )

    write_landing_parquet(
        landing, trip(), trip(), trip("2020-12-01 08:00:00"), trip(trip_distance=0)
    )
    run_stream()
    write_landing_parquet(
        landing, trip("2020-01-01 08:00:00", service="green", file="2020-11")
    )
    run_and_replay_last_batch(run_stream, target)

    assert values(read_lake(spark, target), "month") == [1, 3, 3, 12]


@pytest.mark.parametrize("rename", [1, 2, 3])
def test_lake_can_be_compacted_between_stream_failure_and_restart(
    spark, landing, target, rename
):
    def run_stream() -> None:
        run_available_now(
            loads.lake_stream(
                read_records_stream(spark, str(landing), files_per_batch=1), target
            )
        )

    write_landing_parquet(landing, trip(), trip(file="2020-04"))
    run_stream()
    write_landing_parquet(landing, trip(file="2020-05"), trip("2020-05-01 08:00:00"))
    with stop_at(filesystem, "rename", rename):
        run_stream()
    assert rows(compact(spark, target), "files_before > 1", "files_after") == [
        (True, 1)
    ]
    run_stream()

    assert values(read_lake(spark, target), "month") == [3, 3, 3, 5]


@pytest.mark.parametrize("deliveries", [[[1, 2, 3]], [[1], [3, 2]], [[3], [2], [1]]])
def test_streams_match_batch_jobs_under_schema_drift(
    spark, landing, tmp_path, deliveries
):
    source_dir, (lake_dir, mart_dir, hourly_dir, merged_dir) = str(landing), (
        str(tmp_path / name) for name in "abcd"
    )
    (landing / "yellow").mkdir(parents=True)
    for months in deliveries:
        for month in months:
            table = make_raw_table(
                YELLOW, [trip(f"2020-0{month}-05 10:00:00", passenger_count=2)]
            )
            if month == 1:
                table = table.drop_columns("total_amount")
            if month == 2:
                passenger_count_int = table["passenger_count"].cast("int32")
                table = table.drop_columns("passenger_count")
                table = table.append_column("Passenger_Count", passenger_count_int)
            pq.write_table(
                table, landing / f"yellow/yellow_tripdata_2020-0{month}.parquet"
            )
        run_available_now(
            loads.lake_stream(read_records_stream(spark, source_dir), lake_dir),
            figures.month_revenue_stream(
                read_records_stream(spark, source_dir), mart_dir
            ),
            figures.hourly_pickups_stream(
                read_records_stream(spark, source_dir), hourly_dir
            ),
            loads.merge_stream(
                read_raw_stream(spark, source_dir, YELLOW), YELLOW, merged_dir
            ),
        )

    assert rows(read_lake(spark, lake_dir, True)) == rows(
        clean_trips(read_records(spark, source_dir))
    )
    totals = rows(
        incremental.read_month_mart(spark, mart_dir), "month", "total_revenue"
    )
    assert totals == [(2, 12), (3, 12)]
    assert (
        rows(figures.read_hourly_pickups(spark, hourly_dir), "passengers", "revenue")
        == [(2, 12)] * 2
    )
    merged_rows = rows(
        read_target(spark, merged_dir, YELLOW), "total_amount", "passenger_count"
    )
    assert merged_rows == [(None, 2), (12, 2), (12, 2)]


def test_stream_retains_only_last_two_archives(spark, landing, target):
    write_landing_parquet(
        landing, *(trip(file=f"2020-{month:02d}") for month in range(1, 11))
    )
    run_available_now(
        figures.hourly_pickups_stream(
            read_records_stream(spark, str(landing), 1), target
        )
    )
    assert values(figures.read_hourly_pickups(spark, target), "pickups") == [10]
    assert len(os.listdir(f"{target}/_replaced")) == 2


def test_stream_ingests_file_with_old_modification_time(spark, landing, target):
    def run_stream() -> None:
        run_available_now(
            loads.lake_stream(read_records_stream(spark, str(landing)), target)
        )

    write_landing_parquet(landing, trip())
    run_stream()
    write_landing_parquet(landing, trip("2020-01-01 08:00:00"))
    old_mtime = datetime(2020, 2, 1).timestamp()
    os.utime(landing / "yellow/yellow_tripdata_2020-01.parquet", (old_mtime, old_mtime))
    run_stream()

    assert values(read_lake(spark, target), "month") == [1, 3]


def test_late_record_replaces_aggregated_record_from_another_service(
    spark, landing, target
):
    def run_stream() -> None:
        run_available_now(
            figures.month_revenue_stream(
                read_records_stream(spark, str(landing)), target
            )
        )

    def read_revenue() -> list[tuple]:
        mart_df = incremental.read_month_mart(spark, target)
        return rows(mart_df, "month", "service_type", "total_trips", "total_revenue")

    write_landing_parquet(landing, trip(), trip(), trip("2020-04-01 08:00:00"))
    run_stream()
    assert read_revenue() == [(3, "yellow", 1, 12), (4, "yellow", 1, 12)]

    write_landing_parquet(
        landing, trip(service="green", file="2020-09", total_amount=30)
    )
    with stop_at(incremental, "refresh_month_mart"):
        run_stream()
    run_stream()
    assert read_revenue() == [(3, "green", 1, 30), (4, "yellow", 1, 12)]


def test_late_rows_are_counted_by_event_time_after_far_future_timestamp(
    spark, landing, target
):
    def run_stream() -> None:
        run_available_now(
            figures.hourly_pickups_stream(
                read_records_stream(spark, str(landing)), target
            )
        )

    write_landing_parquet(
        landing, trip(), trip(pulocationid=11), trip("2086-01-01", file="2020-03")
    )
    run_stream()
    write_landing_parquet(
        landing, trip("2020-03-05 10:59:59", file="2020-12", passenger_count=4)
    )
    run_and_replay_last_batch(run_stream, target)

    assert rows(figures.read_hourly_pickups(spark, target)) == [
        (10, datetime(2020, 3, 5, 10), 2, 5, 24),
        (11, datetime(2020, 3, 5, 10), 1, 1, 12),
    ]


def test_line_counts_accumulate_and_malformed_lines_are_quarantined_once(
    spark, landing, target
):
    file_name = "yellow_tripdata_2020-03.csv.gz"
    headers_df = inline_table(
        spark, [(file_name, csv_header())], TABLE_SCHEMAS["csv_files"]
    )

    def append_lines(lines: dict[int, str]) -> None:
        data = [(line_id, file_name, line) for line_id, line in lines.items()]
        inline_table(spark, data, TABLE_SCHEMAS["csv_lines"]).write.parquet(
            str(landing), "append"
        )

    def run_stream() -> None:
        lines = read_table_stream(spark, str(landing), TABLE_SCHEMAS["csv_lines"])
        run_available_now(csv_quality.quality_stream(lines, lambda: headers_df, target))

    # Lines 2 and 5 are intentionally malformed.
    append_lines({1: csv_line(vendorid=None), 2: csv_line(fare_amount="ten"), 3: " "})
    run_stream()
    append_lines(
        {4: csv_line(None, fare_amount=-1, trip_distance=0), 5: csv_line() + ",more"}
    )
    with stop_at(csv_quality, "write_load", 2):
        run_stream()
    run_stream()

    assert rows(csv_quality.read_counts(spark, target)) == [
        (file_name, 2, 2, 1, 1, 1, 1)
    ]
    assert rows(csv_quality.read_quarantine(spark, target), "line_id", "reason") == [
        (2, "bad_value"),
        (5, "surplus_fields"),
    ]
