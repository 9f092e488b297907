"""Tests for consolidating monthly Parquet files with schema drift."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from cabstand.loading.drift import consolidate_months
from tests.support.results import rows

NEW_YORK_DST_GAP_TIME = datetime(2020, 3, 8, 2, 30)

# Synthetic data; some values are intentionally malformed.
COLUMNS_BY_MONTH = {
    "01": {
        "VendorID": [2.0, 2.5, 2.0**63, float("nan")],
        "vendorid": [7, 7, 7, 7],
        "fare_amount": [".70", "1e3", None, "-3"],
        "a `note`.": ["x", None, None, None],
    },
    "02": {
        "vendorid": ["4.0"],
        "fare_amount": pa.array([5], pa.int8()),
        "tpep_pickup_datetime": [NEW_YORK_DST_GAP_TIME.replace(tzinfo=UTC)],
        "tpep_dropoff_datetime": [1583634600],
    },
    "03": {"extra": pa.array([], pa.string())},
}


def test_consolidation_preserves_valid_values_under_schema_drift(spark, tmp_path):
    for service in ("yellow", "green"):
        (tmp_path / service).mkdir()
    for month, columns in COLUMNS_BY_MONTH.items():
        pq.write_table(
            pa.table(columns), tmp_path / f"yellow/yellow_tripdata_2020-{month}.parquet"
        )

    report = consolidate_months(spark, str(tmp_path), str(tmp_path / "united"))

    assert report.count() == 3 * 18 + 1
    stored_columns = report.filter("stored_type IS NOT NULL")
    assert rows(stored_columns, "right(source_file, 2)", "* EXCEPT (source_file)") == [
        ("01", "a `note`.", "string", None, 4, 0, 1, None),
        ("01", "fare_amount", "string", "double", 4, 2, 1, -2.3),
        ("01", "vendorid", "double", "bigint", 4, 1, 3, 2),
        ("02", "fare_amount", "tinyint", "double", 1, 1, 0, 5),
        ("02", "tpep_dropoff_datetime", "bigint", "timestamp", 1, 0, 1, None),
        ("02", "tpep_pickup_datetime", "timestamp", "timestamp", 1, 1, 0, None),
        ("02", "vendorid", "string", "bigint", 1, 1, 0, 4),
        ("03", "extra", "string", "double", 0, 0, 0, None),
    ]
    df = spark.read.parquet(str(tmp_path / "united/yellow_tripdata"))
    assert rows(df, "count(*)", "max(tpep_pickup_datetime)") == [
        (5, NEW_YORK_DST_GAP_TIME)
    ]
