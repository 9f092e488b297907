"""Tests for physical plans and task distribution when one key holds a third of the rows."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from cabstand.commands import discover_queries
from cabstand.lake.clean import clean_trips
from cabstand.operators.insert_only import rows_to_insert
from cabstand.operators.joins import join_aggregate, apply_bloom_filter
from cabstand.operators.running import with_exclusive_running_total
from cabstand.plans.fact import fact_trips
from cabstand.plans.inputs import read_trips, read_valid_records
from cabstand.services import YELLOW
from cabstand.sinks.catalog import Database
from cabstand.sinks.parquet import cluster_for_write, write_table
from cabstand.sources import csv_files
from cabstand.sources.csv_binding import parse_by_position
from cabstand.sources.months import MonthlyFile
from cabstand.sources.trips import read_records, split_by_file_month
from cabstand.warehouse.layouts import RawTable
from tests.support.builders import csv_line, write_landing_csv
from tests.support.results import list_data_files, get_physical_plan
from tests.support.shuffles import collect_shuffles

NUM_ROWS = 90_000


@pytest.fixture
def miniature(spark) -> SparkSession:
    """Return a session with size thresholds lowered so that kilobytes behave like gigabytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    return session


@pytest.fixture
def skewed(miniature) -> DataFrame:
    df = miniature.range(0, NUM_ROWS, numPartitions=12)
    return df.selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "xxhash64(id) AS payload"
    )


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_max_task_rows(df: DataFrame) -> int:
    task_stats_df = df.groupBy(spark_partition_id()).agg(count("*"), F.max("payload"))
    return max(row_count for _, row_count, _ in task_stats_df.collect())


def test_skewed_partition_is_written_by_multiple_tasks(skewed, tmp_path):
    flagged_df = skewed.withColumn("is_hot", col("key") < 0)
    write_table(
        cluster_for_write(flagged_df, ["is_hot"]), str(tmp_path / "t"), ["is_hot"]
    )
    assert len(list_data_files(tmp_path / "t/is_hot=true")) >= 3


@pytest.mark.parametrize("partitions", ["40", "4000"])
def test_cluster_for_write_uses_bypass_merge_sort_shuffle(
    miniature, skewed, partitions
):
    miniature.conf.set("spark.sql.shuffle.partitions", partitions)
    (shuffle,) = collect_shuffles(cluster_for_write(skewed, ["key"]))
    handle = shuffle.shuffleDependency().shuffleHandle()
    assert handle.getClass().getSimpleName() == "BypassMergeSortShuffleHandle"


def test_clustered_write_spreads_duplicate_rows_across_tasks(miniature, tmp_path):
    ids_df = miniature.range(1, 10 * NUM_ROWS, numPartitions=12)
    duplicates_df = ids_df.selectExpr("int(sign(id)) AS day", "day AS vendor")
    write_table(
        cluster_for_write(duplicates_df, ["day"], ["vendor"]),
        str(tmp_path / "t"),
        ["day"],
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("t/*/*.parquet")
    ]
    assert max(row_counts) <= sum(row_counts) / 3


def test_clustering_lets_vendor_scan_skip_most_files_in_large_partition(miniature):
    raw_df = miniature.range(0, NUM_ROWS, numPartitions=12).selectExpr(
        "TIMESTAMP_NTZ '2020-03-05 10:00:00' AS tpep_pickup_datetime",
        "xxhash64(id) AS payload",
        "pmod(payload, 4) AS vendorid",
    )
    database = Database.scratch(miniature, "layouts")
    day = date(2020, 3, 5)
    unclustered, clustered = (
        RawTable.store(database, raw_df, YELLOW, layout)
        for layout in ("partitioned", "clustered")
    )
    files_read, bytes_read = clustered.vendor_bytes(day, day, vendor=1)
    assert 1 < files_read < clustered.vendor_bytes(day, day)[0] / 2
    assert bytes_read < unclustered.vendor_bytes(day, day, vendor=1)[1] / 4


def test_bloom_filter_output_stays_bounded_as_history_grows(spark):
    incoming_df = spark.range(-1000, 1000)
    for history_size in (50_000, 500_000):
        filtered_df = apply_bloom_filter(spark.range(history_size), incoming_df, ["id"])
        assert (
            filtered_df.filter("id < 1000").count()
            == 1000
            <= filtered_df.count()
            <= 1005
        )


def test_running_total_for_skewed_group_is_exact_and_spread_across_tasks(miniature):
    steps_df = miniature.range(0, NUM_ROWS, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, NULL, id % 3) AS key",
        "id DIV 3 AS step",
        "xxhash64(id) AS payload",
    )
    totals_df = with_exclusive_running_total(steps_df, ["key"], [col("step")], "step")
    assert totals_df.filter("total_before = step * (step - 1) / 2").count() == NUM_ROWS
    assert get_max_task_rows(totals_df.filter("total_before >= 0")) < NUM_ROWS / 5


def test_join_aggregate_spreads_skewed_key_across_tasks(skewed):
    joined_df = join_aggregate(
        skewed, skewed.groupBy("key").count().filter("count > 1"), "key"
    )
    assert get_max_task_rows(joined_df) < NUM_ROWS / 9


def test_insert_only_merge_spreads_skewed_key_across_tasks(miniature, skewed):
    incoming_df = skewed.selectExpr("*", "IF(payload % 50 = 0, 2, 1) AS arrival")
    existing_df = miniature.range(10).toDF("key")
    with rows_to_insert(incoming_df, existing_df, "key", "arrival") as inserts_df:
        assert get_max_task_rows(inserts_df) < NUM_ROWS / 9


def test_large_gzip_file_is_parsed_by_multiple_tasks(miniature, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_LARGEST_UNSPREAD_GZIP", 1000)
    month = MonthlyFile("yellow", 2020, 3)
    write_landing_csv(
        tmp_path, month, *(csv_line(extra=i) for i in range(NUM_ROWS // 3))
    )
    lines_df = csv_files.read_csv_months(miniature, str(tmp_path), [month]).lines
    parsed_df = parse_by_position(lines_df, YELLOW).selectExpr("extra AS payload")
    assert get_max_task_rows(parsed_df) < NUM_ROWS / 9


def test_fact_trips_uses_one_shuffle_with_map_side_deduplication(spark, dataset):
    operators = get_plan_operators(fact_trips(read_valid_records(spark, dataset)))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_read_trips_pushes_down_filters_and_prunes_columns(spark, dataset):
    plan = get_physical_plan(read_trips(spark, dataset, "total_amount"))
    filters = re.findall(r"^PushedFilters: (.*)", plan, re.MULTILINE)
    assert len(filters) == 2
    assert all("GreaterThan(trip_distance,0.0)" in pushed for pushed in filters)
    assert "tip_amount" not in plan and "source_file" not in plan


def test_source_file_filters_are_pushed_down(spark, dataset):
    records_df = read_records(spark, dataset)
    _, later_df = split_by_file_month(records_df, "2020-09")
    assert "GreaterThan(source_file,green_tripdata_2020-09)" in get_physical_plan(
        later_df
    )
    assert "StringStartsWith(source_file,yellow_tripdata_2020-)" in get_physical_plan(
        clean_trips(records_df)
    )


def test_reversal_matching_filters_charges_before_shuffle(spark, dataset):
    operators = get_plan_operators(
        discover_queries()["reversal_matching"](spark, dataset)
    )
    assert (
        operators[-operators[::-1].index("BroadcastHashJoin") :].count("Exchange") == 2
    )


def test_funnel_scans_each_service_once(spark, dataset):
    assert (
        get_plan_operators(
            discover_queries()["raw_to_fact_funnel"](spark, dataset)
        ).count("Scan")
        == 2
    )


def test_date_range_filter_prunes_partitions(spark, awkward):
    plan = get_physical_plan(
        discover_queries()["vendors_in_date_range"](spark, awkward)
    )
    assert re.search(
        r"^PartitionFilters: .*pickup_date#\d+ >= 2019-06-01", plan, re.MULTILINE
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("trips_union", 0),
        ("check_measures", 0),
        ("check_not_null", 1),
        ("check_accepted_values", 1),
        ("check_unique_trips", 1),
        ("raw_quality_profile", 1),
        ("trips_star_join", 1),
        ("approx_fare_quantiles", 1),
        ("approx_distinct_trips", 2),
        ("raw_to_fact_funnel", 2),
        ("weekday_hour_demand", 2),
        ("dashboard_overview", 3),
        ("route_matrix", 3),
        ("peak_concurrent_trips", 3),
    ],
)
def test_report_has_expected_shuffle_count_and_no_expensive_operators(
    spark, dataset, name, shuffles
):
    report_df = discover_queries()[name](spark, dataset)
    assert get_plan_operators(report_df).count("Exchange") == shuffles
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(report_df),
    )
