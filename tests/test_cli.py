"""End-to-end CLI tests covering options, output tables and exit codes."""

import json
import shlex

import pytest

from cabstand.cli import main
from cabstand.scratch import unique_name
from cabstand.sources.months import MonthlyFile
from tests.support.awkward import REQUESTS
from tests.support.builders import (
    csv_line,
    write_landing_csv,
    write_landing_parquet,
    trip,
)
from tests.support.results import rows, values

MARCH_ARGS = "--service yellow --year 2020 --months 3"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a directory of CSV, Parquet and lookup files."""
    write_landing_csv(tmp_path / "csv", MonthlyFile("yellow", 2020, 3), csv_line())
    # April's second row is deliberately malformed.
    write_landing_csv(
        tmp_path / "csv",
        MonthlyFile("yellow", 2020, 4),
        csv_line(),
        csv_line(extra="x"),
    )
    write_landing_parquet(
        tmp_path / "raw", trip(), trip(service="green", vendorid=None)
    )
    (tmp_path / "zone_lookup.csv").write_text(
        "id,borough,zone,class\n10,North,Hill,Boro\n"
    )
    (tmp_path / "payment_lookup.csv").write_text("code,description\n1,Card\n")
    return lambda command: main(shlex.split(command.replace("~", str(tmp_path))))


@pytest.fixture
def stored(spark, tmp_path):
    return lambda path, column: values(spark.read.parquet(str(tmp_path / path)), column)


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "How fresh each service's data is." in capsys.readouterr().out


def test_publish_fails_on_invalid_month_but_skips_missing_month(run, stored):
    publish = "publish --source ~/csv --lake ~/lake --service yellow --year 2020"
    assert run(f"{publish} --months 1,3") == 0
    assert run(publish) == 1
    assert run(f"{publish} --months 13") == 1
    assert stored("lake/yellow/*.parquet", "total_amount") == [12]


def test_describe_infers_csv_schema_and_converts_to_parquet(run, stored, capsys):
    assert run("describe --source ~/zone_lookup.csv --output ~/zones") == 0
    assert "id INT,borough STRING" in capsys.readouterr().out
    assert stored("zones", "id") == [10]
    assert run("describe --source ~/absent.csv") == 1


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            "merge-staged --source ~/csv --warehouse ~/w --name cli",
            "w/staged/yellow_tripdata",
        ),
        (
            "merge-partitioned --source ~/csv --lake ~/lake --warehouse ~/w --name cli",
            "w/partitioned/yellow_tripdata",
        ),
        ("quarantine --source ~/csv --target ~/t", "t/trips"),
        ("upsert --source ~/raw --target ~/t", "t"),
        ("refresh --source ~/raw --target ~/t", "t/fact_trips"),
    ],
    ids=lambda text: text.split()[0],
)
def test_load_command_writes_requested_month(run, stored, command, table):
    assert run(f"{command} {MARCH_ARGS}") == 0
    assert stored(table, "total_amount") == [12]


def test_work_queue_processes_all_load_requests(run, stored, awkward):
    assert run(f"work-queue --source {awkward} --target ~/t") == 0
    assert len(stored("t/ledger", "run_id")) == len(REQUESTS)


def test_store_writes_raw_trips_in_requested_layout(run, capsys):
    assert (
        run("store --source ~/raw --warehouse ~/w --service green --layout clustered")
        == 0
    )
    assert "green_tripdata_clustered|2020-03-05" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("source", "exit_code"), [("~/csv", 0), ("~/raw --source-format parquet", 1)]
)
def test_build_fails_on_null_vendor_but_not_on_unknown_zone(
    run, stored, source, exit_code
):
    options = f"--lookups ~ --warehouse ~/w --name {unique_name('cli')}"
    assert run(f"build --source {source} {options}") == exit_code
    assert "warn" in stored("w/audit/quality_report", "status")
    assert (
        run("sql 'SELECT * FROM fact_trips NATURAL JOIN dim_vendor' --source ~/w") == 0
    )


def test_builds_reloads_and_compacts_lake(run, stored):
    reload = "reload --source ~/raw --lake ~/lake --service yellow --year 2020"
    assert run("clean --source ~/raw --lake ~/lake --year 2020") == 0
    assert run(f"{reload} --month 3") == 0
    assert run(f"{reload} --month 9") == 1
    assert run("compact --lake ~/lake") == 0
    assert run("lake-report --lake ~/lake") == 0
    assert run("lake-report --lake ~/pond") == 1
    assert stored("lake", "service_type") == ["green", "yellow"]


def test_published_months_can_be_streamed(run, stored):
    assert run(f"publish --source ~/csv --lake ~/published {MARCH_ARGS}") == 0
    assert (
        run("stream lake --source ~/published --target ~/lake --files-per-batch 1") == 0
    )
    assert stored("lake", "passenger_count") == [1]


def test_product_files_are_exported_and_reported(run, stored, tmp_path):
    (tmp_path / "feed.json").write_text(
        json.dumps({"products": [{"price": 2}]}, indent=1)
    )
    assert run("products --source ~/feed.json --target ~/out") == 0
    assert stored("out/avg_price_by_brand", "brand") == ["N/A"]


def test_sql_and_named_queries_run_on_source_directory(run, stored, capsys):
    query = "SELECT pickup_zone FROM mart_zones_stats WHERE total_pickups = :n"
    assert (
        run(f"""sql '{query}' --source ~/raw --lookups ~ --parameters '{{"n": 1}}'""")
        == 0
    )
    assert "Hill" in capsys.readouterr().out
    assert run("query trips_per_month --source ~/raw --output ~/out") == 0
    assert stored("out", "trips") == [1, 1]


def test_sql_reads_lake_and_writes_full_result(run, stored):
    assert run("clean --source ~/raw --lake ~/lake --year 2020") == 0
    query = "SELECT explode(sequence(1, 150)) AS n FROM trips"
    assert run(f"sql '{query}' --source ~/lake --output ~/out") == 0
    assert len(stored("out", "n")) == 300


def test_audit_fails_on_errors_but_not_on_warnings(run, stored, tmp_path):
    assert run("audit --warehouse ~/w") == 1
    assert (
        run(
            f"build --source ~/csv --lookups ~ --warehouse ~/w --name {unique_name('w')}"
        )
        == 0
    )
    assert run("audit --warehouse ~/w --output ~/out") == 0
    assert set(stored("out", "status")) == {"pass", "warn"}
    (file,) = tmp_path.glob("w/marts/fact_trips/*/*.parquet")
    file.with_name("again.parquet").write_bytes(file.read_bytes())
    assert run("audit --warehouse ~/w") == 1


def test_unions_monthly_files_with_schema_drift(run, stored):
    assert run("unite --source ~/raw --target ~/united") == 0
    assert stored("united/green_tripdata", "passenger_count") == [1]
