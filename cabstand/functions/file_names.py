"""What a name such as ``yellow_tripdata_2020-03`` says, with or without an extension."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, substring_index


def source_file_name_sql(service: str) -> str:
    """Return SQL for the name of a row's monthly source file or folder of part files."""
    prefix = f"{service}_tripdata_"
    suffix = f"substring_index(_metadata.file_path, '/{prefix}', -1)"
    return f"concat('{prefix}', substring_index({suffix}, '/', 1))"


def expected_file_prefix(period: str) -> Column:
    """Return the expected file name or prefix for a row's ``service_type`` and ``period``.

    This is constant within a single service's scan, so filters on it push down to the file scan.
    """
    return concat("service_type", lit(f"_tripdata_{period}"))


def file_stem(name: Column | str) -> Column:
    """Return the file name without its extensions."""
    return substring_index(name, ".", 1)


def file_service(name: str) -> Column:
    """Extract the service from the file name."""
    return substring_index(name, "_", 1)


def file_period(name: str = "source_file") -> Column:
    """Extract the file's month as a ``YYYY-MM`` string, which sorts chronologically."""
    return substring(substring_index(name, "_", -1), 1, 7)


def file_month_number(name: str = "source_file") -> Column:
    """Return the file's month index, matching :func:`cabstand.functions.times.month_number`."""
    period = file_period(name)
    return substring(period, 1, 4).cast("int") * 12 + substring(period, 6, 2).cast(
        "int"
    )
