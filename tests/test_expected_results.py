"""Compare each query that has a SQL equivalent with its reference SQL run in DuckDB.

The reference SQL is the constant named after the query in its package's ``expected_sql`` module.
"""

from importlib import import_module
from importlib.util import find_spec

import pytest

from cabstand.commands import Query, discover_queries
from tests.support.results import assert_matches_sql

QUERIES = discover_queries()

# These queries write one partition per day, so run them on a dataset that spans few days.
DAY_PARTITIONED_QUERIES = {"vendors_in_date_range", "clustered_vendor_count"}


def get_expected_sql(query: Query) -> str | None:
    module = query.__module__.replace(".queries", ".expected_sql")
    return find_spec(module) and getattr(
        import_module(module), query.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_expected_sql(query)]
)
def test_query_matches_expected_sql(spark, dataset, awkward, name):
    data_dir = awkward if name in DAY_PARTITIONED_QUERIES else dataset
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_expected_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_revenue_trend",
        "load_gaps",
        "mart_incremental_refresh",
        "near_duplicate_trips",
        "raw_quality_profile",
        "stream_clean_lake",
    ],
)
def test_query_matches_expected_sql_on_empty_input(spark, empty, name):
    assert_matches_sql(
        QUERIES[name](spark, empty), get_expected_sql(QUERIES[name]), empty
    )
