"""Identify and locate monthly files, the unit in which trips are delivered and loaded."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cabstand import filesystem
from cabstand.services import service_named


@dataclass(frozen=True, order=True)
class MonthlyFile:
    """One service's records of one month. An unknown service or month raises ``ValueError``."""

    service: str
    year: int
    month: int

    def __post_init__(self) -> None:
        service_named(self.service)
        if not 1 <= self.month <= 12:
            raise ValueError(f"month {self.month} is not between 1 and 12")

    @classmethod
    def named(cls, file_name: str) -> "MonthlyFile":
        """The file that a name such as ``green_tripdata_2020-03.csv.gz`` stands for."""
        service, _, period = file_name.partition("_tripdata_")
        return cls(service, int(period[:4]), int(period[5:7]))

    @property
    def stem(self) -> str:
        """The file's name without an extension."""
        return f"{self.service}_tripdata_{self.year:04d}-{self.month:02d}"


def monthly_files(
    service: str, year: int, months: str | Iterable[int] = "all"
) -> list[MonthlyFile]:
    """Return a year's files for ``months``: 'all', a list of numbers, or a string like '1 2 3'."""
    if isinstance(months, str):
        months = (
            range(1, 13)
            if months == "all"
            else map(int, months.replace(",", " ").split())
        )
    files = [MonthlyFile(service, year, month) for month in months]
    if not files:
        raise ValueError("no months were given")
    return files


def locate_files(
    spark: SparkSession,
    input_dir: str,
    files: Sequence[MonthlyFile],
    extensions: Sequence[str],
) -> dict[MonthlyFile, str]:
    """Resolve each file to its path under ``{input_dir}/{service}/``, omitting missing files.

    If a file exists with several extensions, the first match in ``extensions`` takes precedence.
    """
    existing_files = set(filesystem.find(spark, input_dir, "*/*_tripdata_*"))
    paths: dict[MonthlyFile, str] = {}
    for file in files:
        for extension in extensions:
            relative_path = f"{file.service}/{file.stem}{extension}"
            if relative_path in existing_files:
                paths.setdefault(file, f"{input_dir}/{relative_path}")
    return paths
