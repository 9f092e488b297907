"""Tests for table and file writers and for job scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from cabstand import filesystem, scratch
from cabstand.session import setting, tune_for_partitioned_tables
from cabstand.sinks.catalog import Database
from cabstand.sinks.parquet import (
    cluster_for_write,
    filter_partitions,
    read_loads,
    write_load,
    write_table,
)
from cabstand.sinks.swap import (
    RETAINED_CHANGES_KEY,
    open_for_update,
    read_current,
    replace_partitions,
)
from cabstand.sources.csv_files import read_csv_months
from cabstand.sources.literals import inline_table
from tests.support.faults import InjectedFailure, stop_at
from tests.support.results import list_data_files, rows, values


@pytest.fixture
def table(spark):
    return lambda *data: inline_table(spark, data, "day int, value int").coalesce(1)


def test_clustered_write_produces_one_sorted_file_per_partition(spark, tmp_path):
    input_df = spark.range(0, 600, numPartitions=6).selectExpr(
        "id % 3 AS day", "-id AS value"
    )
    write_table(
        cluster_for_write(input_df, ["day"], ["value"]), str(tmp_path / "t"), ["day"]
    )
    values_per_file = [
        pq.read_table(tmp_path / name)["value"].to_pylist()
        for name in list_data_files(tmp_path)
    ]
    assert [len(file_values) for file_values in values_per_file] == [200, 200, 200]
    assert all(file_values == sorted(file_values) for file_values in values_per_file)


def test_write_table_does_not_overwrite_existing_directory(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        write_table(table((1, 1)), str(tmp_path))
    assert list_data_files(tmp_path) == {"notes.txt"}


def test_filter_partitions_prunes_unlisted_partitions(table, tmp_path):
    stored_df = write_table(
        table((1, 1), (2, 2), (None, 3)), str(tmp_path / "t"), ["day"]
    )
    # Corrupt the excluded partition's file so that the read fails if it is opened.
    next(tmp_path.glob("t/day=2/*.parquet")).write_bytes(b"no parquet")
    assert values(filter_partitions(stored_df, ["day"], [(1,), (None,)]), "value") == [
        1,
        3,
    ]


def test_write_load_overwrites_only_matching_load_id(spark, table, tmp_path):
    for load_id, row in [(0, (1, 1)), (1, (1, 2)), (1, (2, 3))]:
        write_load(table(row), str(tmp_path), load_id, ["day"])
    assert rows(read_loads(spark, str(tmp_path), table().schema)) == [
        (1, 1, 0),
        (2, 3, 1),
    ]


def test_replace_partitions_overwrites_or_empties_only_affected_partitions(
    spark, table, tmp_path
):
    table_dir = str(tmp_path)
    replace_partitions(table((1, 1), (2, 2), (None, 3)), table_dir, ["day"])
    previous_df = replace_partitions(
        table((1, 10), (4, 40)), table_dir, ["day"], emptied=[(None,)]
    )
    assert rows(previous_df) == [(None, 3), (1, 1)]
    assert rows(read_current(spark, table_dir, previous_df.schema, ["day"])) == [
        (1, 10),
        (2, 2),
        (4, 40),
    ]


def test_archive_cleanup_deletes_only_files_from_current_run(spark, table, tmp_path):
    table_dir = tmp_path / "t"
    write_table(table((1, 0), (2, 0)), str(table_dir), ["day"])
    with setting(spark, RETAINED_CHANGES_KEY, "1"):
        for batch in ([(1, 1)], [(1, 2), (2, 2)], [(1, 3)], [(1, 4)]):
            previous_df = replace_partitions(table(*batch), str(table_dir), ["day"])
    archived = (
        pq.ParquetFile(file).read() for file in table_dir.glob("_replaced/**/*.parquet")
    )
    assert sorted(arrow_table["value"][0].as_py() for arrow_table in archived) == [
        0,
        0,
        3,
    ]
    assert rows(previous_df) == [(1, 3)]
    assert spark.conf.get(RETAINED_CHANGES_KEY, None) is None


@pytest.mark.parametrize("rename", range(1, 7))
def test_replace_partitions_is_atomic_when_any_rename_fails(
    spark, table, tmp_path, rename
):
    table_dir = str(tmp_path)
    updates_df = table((1, 10), (None, 20))
    replace_partitions(table((1, 1), (None, 2), (3, 3)), table_dir, ["day"])
    with stop_at(filesystem, "rename", rename):
        replace_partitions(updates_df, table_dir, ["day"])
    expected = [1, 2, 3] if rename == 1 else [3, 10, 20]
    files_after_failure = list_data_files(tmp_path)

    assert (
        values(read_current(spark, table_dir, updates_df.schema, ["day"]), "value")
        == expected
    )
    assert list_data_files(tmp_path) == files_after_failure
    assert (
        values(open_for_update(spark, table_dir, updates_df.schema, ["day"]), "value")
        == expected
    )


def test_catalog_table_is_fully_replaced_and_recoverable_from_files(spark, table):
    database = Database.scratch(spark, "first")
    database.replace_table("t", table((1, 1), (2, 2)), ["day"])
    assert rows(database.replace_table("t", table((3, 3)), ["day"])) == [(3, 3)]

    new_database = Database.create(spark, scratch.unique_name("later"), database.folder)
    new_database.create_if_absent("t", table().schema, ["day"])
    new_database.append("t", table((4, 40)))
    assert rows(new_database.read("t"), "day", "value") == [(3, 3), (4, 40)]


def test_temporary_table_and_its_files_are_removed_on_failure(spark, table, tmp_path):
    database = Database.create(spark, scratch.unique_name("staging"), str(tmp_path))
    with pytest.raises(InjectedFailure), database.temporary_table(
        table().schema
    ) as table_name:
        database.append(table_name, table((1, 1)))
        raise InjectedFailure
    assert not database.has(table_name)
    assert not list(tmp_path.iterdir())


def test_materialize_writes_to_session_checkpoint_dir(spark, table):
    (file,) = scratch.materialize(table((1, 1))).inputFiles()
    assert Path(urlparse(file).path).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_tuning_preserves_explicit_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    session.conf.set(config_key, "5m")
    tune_for_partitioned_tables(session)
    assert session.conf.get(config_key) == "5m"
