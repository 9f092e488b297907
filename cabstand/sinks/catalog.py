"""Helpers for managing tables and views in the Spark catalog."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand import filesystem
from cabstand.scratch import create_scratch_folder, unique_name, working_folder
from cabstand.sources.literals import inline_table


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are stored as Parquet under ``folder``.

    The files are the source of truth and the catalog only holds metadata, so a session without a
    persistent metastore can re-register tables written by an earlier session.
    """

    spark: SparkSession
    name: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, folder: str) -> "Database":
        """Create the database if it does not exist."""
        folder = filesystem.qualify_path(spark, folder)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [name, folder]
        )
        return cls(spark, name, folder)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Database":
        """Create an empty database whose files are deleted when the application exits."""
        return cls.create(
            spark, unique_name(prefix), create_scratch_folder(spark, prefix)
        )

    def qualified(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.name}.{table}"

    def path(self, table: str) -> str:
        """Return the table's storage location."""
        return f"{self.folder}/{table}"

    def has(self, table: str) -> bool:
        """Return whether the table or view exists in this database."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read a table or view from this database."""
        return self.spark.table(self.qualified(table))

    def replace_view(self, view: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def replace_table(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table from ``df`` and read it back."""
        writer = df.write.options(
            path=self.path(table), partitionOverwriteMode="static"
        )
        writer.saveAsTable(
            self.qualified(table), "parquet", "overwrite", list(partition_by)
        )
        return self.read(table)

    def replace_external(
        self,
        table: str,
        path: str,
        file_format: str,
        schema: StructType,
        **options: str,
    ) -> None:
        """Create or replace an external table over the files at ``path``; no data is copied."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        location = filesystem.qualify_path(self.spark, path)
        self.spark.catalog.createTable(
            self.qualified(table), location, file_format, schema, **options
        )

    def create_if_absent(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create a table from ``schema``, including column comments, if it does not exist."""
        if self.has(table):
            return
        name = self.qualified(table)
        filesystem.make_dirs(self.spark, self.path(table))
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION ?",
            [self.path(table)],
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(name)

    @contextmanager
    def temporary_table(self, schema: StructType) -> Iterator[str]:
        """Yield the name of a new, empty table, then drop it and delete its files on exit."""
        table = unique_name("temporary")
        with working_folder(self.spark, self.folder) as folder:
            self.replace_external(table, folder, "parquet", schema)
            try:
                yield table
            finally:
                self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to a table, matching columns by name."""
        df.select(*self.read(table).columns).write.insertInto(self.qualified(table))

    def truncate(self, table: str) -> None:
        """Delete all rows from an unpartitioned table, keeping its definition."""
        empty_df = inline_table(self.spark, [], self.read(table).schema)
        empty_df.write.insertInto(self.qualified(table), overwrite=True)
