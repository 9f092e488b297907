"""Builders for small synthetic test inputs: trip records, CSV files and dataset directories."""

import gzip
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cabstand.plans.fact import fact_trips
from cabstand.plans.staging import valid_records
from cabstand.services import SERVICES, YELLOW, Service, service_named
from cabstand.sources.months import MonthlyFile
from cabstand.sources.trips import unite

_TRIP_DEFAULTS = {
    "vendorid": 1,
    "passenger_count": 1,
    "trip_distance": 2.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 10,
    "dolocationid": 20,
    "payment_type": 1,
    "trip_type": 1,
    "fare_amount": 10,
    "tip_amount": 2,
    "total_amount": 12,
}


def trip(
    pickup: str | None = "2020-03-05 10:00:00",
    seconds: int = 600,
    service: str = "yellow",
    file: str | None = None,
    **fields: object,
) -> dict:
    """Build a raw trip record from valid defaults, overridden by ``fields``.

    ``file`` is the source file's month (YYYY-MM) and defaults to the pickup month.
    """
    start = datetime.fromisoformat(pickup) if pickup else None
    return {
        **_TRIP_DEFAULTS,
        "service": service,
        "source_file": f"{service}_tripdata_{file or (pickup or '2020-03')[:7]}",
        "pickup_datetime": start,
        "dropoff_datetime": start and start + timedelta(seconds=seconds),
        **fields,
    }


def make_raw_table(service: Service, trips: Iterable[dict]) -> pa.Table:
    """Build an Arrow table of the trips that belong to ``service``, using its Parquet schema."""
    service_rows = [
        {service.column(name): value for name, value in record.items()}
        for record in trips
        if record["service"] == service.name
    ]
    return pa.Table.from_pylist(service_rows, to_arrow_schema(service.parquet_schema))


def raw(spark: SparkSession, *trips: dict) -> dict[Service, DataFrame]:
    """Build one raw DataFrame per service from the trips."""
    return {
        s: spark.createDataFrame(make_raw_table(s, trips), s.parquet_schema)
        for s in SERVICES
    }


def records(spark: SparkSession, *trips: dict) -> DataFrame:
    """Union the trips into one DataFrame with normalized column names."""
    return unite(raw(spark, *trips))


def make_fact_df(spark: SparkSession, *trips: dict) -> DataFrame:
    """Build the fact table from the trips."""
    return fact_trips(valid_records(records(spark, *trips)))


def write_landing_parquet(landing_dir: Path, *trips: dict, under: str = "") -> None:
    """Write the trips to monthly Parquet files, grouped by ``source_file``."""
    for stem in sorted({record["source_file"] for record in trips}):
        service = service_named(MonthlyFile.named(stem).service)
        table = make_raw_table(
            service, [record for record in trips if record["source_file"] == stem]
        )
        output_dir = landing_dir / service.name / under
        output_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.drop_columns("source_file"), output_dir / f"{stem}.parquet"
        )


def csv_header(service: Service = YELLOW) -> str:
    """Return the CSV header for the service's standard schema."""
    return ",".join(service.schema.names)


def csv_line(*args: object, **fields: object) -> str:
    """Format a :func:`trip` as a CSV line in its service's standard schema, without escaping."""
    record = trip(*args, **fields)
    values = (record.get(name) for name in service_named(record["service"]).fields)
    return ",".join("" if value is None else str(value) for value in values)


def write_landing_csv(
    landing_dir: Path, file: MonthlyFile, *lines: str, header: str | None = None
) -> Path:
    """Write a monthly gzipped CSV file, using the standard header by default."""
    path = landing_dir / file.service / f"{file.stem}.csv.gz"
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "\n".join([header or csv_header(service_named(file.service)), *lines])
    path.write_bytes(gzip.compress(f"{text}\n".encode()))
    return path


def make_csv_tables(
    files: Mapping[str, Sequence[str]], first_id: int = 0
) -> dict[str, list[dict]]:
    """Build ``csv_files`` and ``csv_lines`` rows from each file's lines (header first)."""
    data_lines = [(name, line) for name, (_, *lines) in files.items() for line in lines]
    return {
        "csv_files": [
            {"file_name": name, "header_line": files[name][0]} for name in files
        ],
        "csv_lines": [
            {"line_id": line_id, "file_name": name, "line_text": line}
            for line_id, (name, line) in enumerate(data_lines, first_id)
        ],
    }
