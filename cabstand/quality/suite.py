"""Data quality checks for the star schema, and reporting of their results."""

from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cabstand.quality import checks
from cabstand.services import SERVICE_NAMES
from cabstand.session import map_concurrently
from cabstand.sources.literals import inline_table

Models = Mapping[str, DataFrame]

# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "vendor_id": "dim_vendor",
    "rate_code_id": "dim_rate_code",
    "payment_type_id": "dim_payment_type",
    "pickup_location_id": "dim_zones",
    "dropoff_location_id": "dim_zones",
}

# Non-nullable columns of each table. The first is the primary key.
_REQUIRED_COLUMNS = {
    "dim_vendor": ("vendor_id", "vendor_name"),
    "dim_zones": ("location_id", "borough", "zone", "service_zone"),
    "dim_payment_type": ("payment_type_id", "payment_type_description"),
    "dim_rate_code": ("rate_code_id", "rate_code_description", "rate_code_group"),
    "fact_trips": (
        "trip_id",
        *FOREIGN_KEYS,
        "pickup_datetime",
        "dropoff_datetime",
        "service_type",
    ),
}

_RATE_CODE_GROUPS = ("Standard", "Airport", "Outer zone", "Special", "Unknown")

_REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, status string"


class QualityError(RuntimeError):
    """Raised when data quality checks with severity 'error' fail."""


@dataclass(frozen=True)
class Check:
    """A data quality check on a model or one of its columns.

    ``failing`` is either a SQL predicate that matches invalid rows, or a function that takes all
    models and returns the violations. ``tally`` is the SQL aggregate that computes the failure
    count from those rows.
    """

    model: str
    column: str
    name: str
    failing: str | Callable[[Models], DataFrame]
    severity: str = "error"
    tally: str = "count(*)"


def not_null(model: str, column: str) -> Check:
    """Build a check that counts one failure per row where the column is null."""
    return Check(model, column, "not_null", f"{column} IS NULL")


def unique(model: str, column: str) -> Check:
    """Build a check that counts one failure per duplicated value."""
    return Check(
        model,
        column,
        "unique",
        lambda m: checks.find_duplicate_values(m[model], column),
    )


def accepted_values(model: str, column: str, values: Sequence) -> Check:
    """Build a check that counts one failure per distinct value not in ``values``."""
    predicate = f"{column} NOT IN ({', '.join(map(repr, values))})"
    return Check(
        model, column, "accepted_values", predicate, tally=f"count(DISTINCT {column})"
    )


def relationships(model: str, parents: Mapping[str, str]) -> Iterator[Check]:
    """Yield a warning-level check per foreign key that counts rows with no matching parent."""

    def find_orphans(models: Models) -> DataFrame:
        return checks.find_orphaned_keys(
            models[model], {key: models[p] for key, p in parents.items()}
        )

    for column in parents:
        count_expr = f"sum(row_count) FILTER (WHERE column_name = '{column}')"
        yield Check(model, column, "relationships", find_orphans, "warn", count_expr)


STAR_SCHEMA_CHECKS = (
    *(unique(model, columns[0]) for model, columns in _REQUIRED_COLUMNS.items()),
    *(
        not_null(model, column)
        for model, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
    not_null("trips_union", "service_type"),
    *relationships("fact_trips", FOREIGN_KEYS),
    accepted_values("trips_union", "service_type", SERVICE_NAMES),
    accepted_values("fact_trips", "service_type", SERVICE_NAMES),
    accepted_values("dim_rate_code", "rate_code_group", _RATE_CODE_GROUPS),
    Check("fact_trips", "", "measures", checks.INVALID_MEASURES),
    Check(
        "fact_trips",
        "",
        "duration",
        checks.INVALID_DURATION,
        tally="count(DISTINCT struct(service_type))",
    ),
    Check(
        "mart_month_revenue",
        "",
        "mart_matches_fact",
        lambda m: checks.find_mart_fact_mismatches(
            m["mart_month_revenue"], m["fact_trips"]
        ),
    ),
)


def run_checks(
    models: Models, suite: Sequence[Check] = STAR_SCHEMA_CHECKS
) -> DataFrame:
    """Return one row per check with its ``failures`` and ``status`` ('pass' or its severity).

    Checks run concurrently, and a failing check does not stop the run. Predicate checks on the
    same model share a single scan, as do checks that use the same function.
    """
    spark = models[suite[0].model].sparkSession
    checks_by_scan: dict[object, list[Check]] = defaultdict(list)
    for check in suite:
        checks_by_scan[
            check.model if isinstance(check.failing, str) else check.failing
        ].append(check)
    failures = ChainMap(
        *map_concurrently(
            spark, partial(_count_failures, models), checks_by_scan.values()
        )
    )

    def build_report_row(check: Check) -> tuple:
        status = check.severity if failures[check] else "pass"
        return check.model, check.column, check.name, failures[check], status

    return inline_table(spark, map(build_report_row, suite), _REPORT_SCHEMA).coalesce(1)


def raise_on_errors(report: DataFrame) -> None:
    """Raise :class:`QualityError` if the report contains any errors. Warnings are ignored."""
    errors = [
        f"{row.check_name} on {row.model} {row.column_name}".rstrip()
        + f": {row.failures}"
        for row in report.filter("status = 'error'").collect()
    ]
    if errors:
        raise QualityError("; ".join(sorted(errors)))


def _count_failures(models: Models, sharing: Sequence[Check]) -> dict[Check, int]:
    first_check = sharing[0]
    if isinstance(first_check.failing, str):
        # Filter first so that predicate pushdown can skip data based on file statistics.
        violations = models[first_check.model].filter(
            " OR ".join(f"({check.failing})" for check in sharing)
        )
        count_exprs = [
            f"{check.tally} FILTER (WHERE {check.failing})" for check in sharing
        ]
    else:
        violations, count_exprs = first_check.failing(models), [
            check.tally for check in sharing
        ]
    counts = violations.selectExpr(
        *(f"zeroifnull({expr})" for expr in count_exprs)
    ).first()
    return dict(zip(sharing, counts, strict=True))
