"""Tests for the cleaned data lake and its maintenance jobs."""

import pytest
from pyspark.sql.functions import array_repeat, explode

from cabstand import filesystem
from cabstand.lake.clean import LAKE_PARTITIONING, append_year, clean_trips, read_lake
from cabstand.lake.queries import lake_revenue_by_month
from cabstand.lake.upkeep import compact, reload_file
from cabstand.sources.months import MonthlyFile
from tests.support.builders import write_landing_parquet, records, trip
from tests.support.faults import stop_at
from tests.support.results import list_data_files, rows, values

MARCH_FILE = MonthlyFile("yellow", 2020, 3)


@pytest.fixture
def lake(spark, tmp_path) -> str:
    """Build a lake where the March file has a January row and the April file a late March row."""
    write_landing_parquet(
        tmp_path / "raw",
        trip("2020-01-01 08:00:00", file="2020-03", total_amount=1),
        trip(total_amount=2),
        trip(file="2020-04", total_amount=3),
        trip("2020-04-01 08:00:00", total_amount=4),
    )
    append_year(
        spark, str(tmp_path / "raw"), str(tmp_path / "lake"), services=["yellow"]
    )
    return str(tmp_path / "lake")


def test_lake_filters_are_looser_than_staging_but_exclude_other_years(spark):
    valid = [
        trip(seconds=0),
        trip(seconds=10**6),
        trip(total_amount=-1),
        trip(pulocationid=None),
    ]
    invalid = [
        trip(vendorid=2, seconds=-1),
        trip(vendorid=2, passenger_count=None),
        trip(vendorid=2, file="2019-12"),
        trip("2019-12-31 23:59:59", vendorid=2, file="2020-01"),
    ]
    assert values(clean_trips(records(spark, *valid, *invalid)), "vendor_id") == [
        1
    ] * len(valid)


def test_passenger_count_is_null_on_overflow(spark):
    overflow_df = records(
        spark, trip(passenger_count=1e30), trip(passenger_count=-1e30)
    )
    assert values(clean_trips(overflow_df), "passenger_count") == [None]


def test_append_year_rejects_unknown_service(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="unknown service"):
        append_year(spark, awkward, str(tmp_path), services=["blue"])


def test_monthly_revenue_is_sorted(spark, awkward):
    revenue = lake_revenue_by_month(spark, awkward).collect()
    assert revenue == sorted(revenue)


def test_reload_replaces_only_source_file_rows_across_partitions(spark, lake, tmp_path):
    april_files = list_data_files(tmp_path / "lake/year=2020/month=4")
    updates = records(
        spark, trip(total_amount=20), trip("2020-02-01 08:00:00", total_amount=30)
    )

    report = reload_file(updates, MARCH_FILE, lake)

    assert rows(report.drop("year", "service_type")) == [
        (2, 0, 0, 1, 1, 30.0),
        (3, 2, 1, 1, 2, 23.0),
        (4, 1, 0, 0, 1, 4.0),
    ]
    assert list_data_files(tmp_path / "lake/year=2020/month=4") == april_files


def test_interrupted_reload_preserves_rows_from_other_files_and_can_be_retried(
    spark, lake
):
    updates = records(spark, trip(total_amount=20))
    with stop_at(filesystem, "rename", 5):
        reload_file(updates, MARCH_FILE, lake)
    assert values(read_lake(spark, lake), "total_amount") == [3, 4, 20]
    reload_file(updates, MARCH_FILE, lake)
    assert values(read_lake(spark, lake), "total_amount") == [3, 4, 20]


def test_interrupted_compaction_preserves_all_rows_including_duplicates(
    spark, lake, tmp_path
):
    rows_before = rows(
        append_year(spark, str(tmp_path / "raw"), lake, services=["yellow"])
    )
    with stop_at(filesystem, "rename", 3):
        compact(spark, lake)
    assert values(compact(spark, lake), "files_after") == [1, 1, 1]
    assert rows(read_lake(spark, lake)) == rows_before


def test_partition_above_target_size_is_compacted_into_multiple_files(spark, tmp_path):
    copies = explode(array_repeat("fare_amount", 900))
    fragmented = (
        clean_trips(records(spark, trip()))
        .withColumn("fare_amount", copies)
        .repartition(9)
    )
    fragmented.write.parquet(str(tmp_path), "append", list(LAKE_PARTITIONING))
    total_bytes = sum(
        (tmp_path / name).stat().st_size for name in list_data_files(tmp_path)
    )

    report = compact(spark, str(tmp_path), target_bytes=total_bytes // 3 + 1)

    assert rows(report, "row_count", "files_before", "files_after") == [(900, 9, 3)]
