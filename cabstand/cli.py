"""Command-line interface. Options are derived from the function signatures in ``commands``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cabstand.commands import COMMANDS, RECORD_STREAMS, discover_queries
from cabstand.lake.upkeep import TARGET_FILE_BYTES
from cabstand.loading.database import DEFAULT_TABLE
from cabstand.loading.outcomes import LoadError
from cabstand.plans.staging import DEFAULT_YEARS
from cabstand.products.catalogue import DEFAULT_FIELDS
from cabstand.quality.suite import QualityError
from cabstand.services import SERVICE_NAMES
from cabstand.session import get_session
from cabstand.sinks.jdbc import BATCH_SIZE
from cabstand.warehouse.layouts import LAYOUTS

log = logging.getLogger("cabstand")

_POSITIONAL = {
    "job": {
        "choices": ["merge", "merge-csv", *RECORD_STREAMS],
        "help": "what to keep current",
    },
    "statement": {"help": "SQL text; write parameters as :name"},
    "query_name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "see 'cabstand list'",
    },
}

_OPTIONS = {
    "source": {"required": True, "help": "folder or file to read"},
    "target": {"required": True, "help": "folder to write"},
    "lake": {"required": True, "help": "folder of the lake"},
    "warehouse": {"required": True, "help": "folder of the warehouse's tables"},
    "lookups": {
        "help": "folder with zone_lookup and payment_lookup, if not the source"
    },
    "name": {"default": "trips", "help": "first part of the catalog schemas' names"},
    "output": {
        "help": "new folder for the whole result as Parquet; else 100 rows are shown"
    },
    "source_format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "of the raw trips",
    },
    "service": {"required": True, "choices": SERVICE_NAMES},
    "services": {"nargs": "+", "choices": SERVICE_NAMES, "default": SERVICE_NAMES},
    "year": {"required": True, "type": int},
    "month": {"required": True, "type": int},
    "months": {"default": "all", "help": "'all', or numbers such as 1,2,3"},
    "start_year": {
        "type": int,
        "default": DEFAULT_YEARS.start,
        "help": "first pickup year",
    },
    "end_year": {"type": int, "default": DEFAULT_YEARS.end, "help": "last pickup year"},
    "as_text": {"action": "store_true", "help": "keep all columns as text"},
    "layout": {
        "choices": LAYOUTS,
        "default": "partitioned",
        "help": "how the rows are stored",
    },
    "with_csv": {"action": "store_true", "help": "also publish the gzip CSV files"},
    "url": {"required": True, "help": "JDBC address of the database"},
    "properties": {
        "type": Path,
        "help": "JSON file with JDBC properties such as the user",
    },
    "table": {"default": DEFAULT_TABLE, "help": "name of the database table"},
    "batch_size": {"type": int, "default": BATCH_SIZE, "help": "rows per insert"},
    "target_bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size of a good file",
    },
    "files_per_batch": {
        "type": int,
        "help": "work off a backlog in steps; merges take it whole",
    },
    "watch": {
        "action": "store_true",
        "help": "keep running instead of stopping when caught up",
    },
    "fields": {"nargs": "+", "default": DEFAULT_FIELDS, "help": "product keys to keep"},
    "parameters": {
        "type": json.loads,
        "default": {},
        "help": "JSON object of parameter values",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 on a load failure, data quality failure or invalid request."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        command(spark, **options)
    except (
        LoadError,
        QualityError,
        AnalysisException,
        FileNotFoundError,
        ValueError,
    ) as error:
        log.error("%s failed: %s", command.__name__, error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cabstand", description="Taxi trip jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        for option in list(inspect.signature(command).parameters)[1:]:
            if option in _POSITIONAL:
                subparser.add_argument(option, **_POSITIONAL[option])
            else:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option]
                )
    return parser
