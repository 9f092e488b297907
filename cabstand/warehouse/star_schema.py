"""Build and publish the star schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabstand.operators.joins import union_all
from cabstand.plans import dimensions, fact, marts, staging
from cabstand.plans.staging import DEFAULT_YEARS, Years
from cabstand.quality.suite import run_checks
from cabstand.services import Service
from cabstand.session import run_concurrently, map_concurrently
from cabstand.sinks.catalog import Database
from cabstand.sinks.parquet import cluster_for_write
from cabstand.sources.literals import inline_table
from cabstand.sources.lookups import read_lookup
from cabstand.sources.trips import unite
from cabstand.warehouse.descriptions import add_column_comments

# Maps each model to its layer. Only marts are materialized as tables; upstream layers are views.
MODEL_LAYERS = {
    "stg_yellow_trips": "staging",
    "stg_green_trips": "staging",
    "trips_union": "intermediate",
    "fact_trips": "marts",
    "dim_vendor": "marts",
    "dim_zones": "marts",
    "dim_payment_type": "marts",
    "dim_rate_code": "marts",
    "mart_month_revenue": "marts",
    "mart_zones_stats": "marts",
}


@dataclass(frozen=True)
class StarSchema:
    """A star schema with one ``{name}_{layer}`` database per layer, stored under ``folder``."""

    spark: SparkSession
    name: str
    folder: str

    def layer(self, layer: str) -> Database:
        """Return the database for a layer, creating it if it does not exist."""
        return Database.create(
            self.spark, f"{self.name}_{layer}", f"{self.folder}/{layer}"
        )

    def models(self) -> dict[str, DataFrame]:
        """Return all published models, keyed by name."""
        return {
            model: self.spark.table(f"{self.name}_{layer}.{model}")
            for model, layer in MODEL_LAYERS.items()
        }

    def build(
        self,
        raw_tables: Mapping[Service, str],
        lookup_dir: str,
        years: Years = DEFAULT_YEARS,
    ) -> None:
        """Rebuild every model from the raw tables and the two lookups in ``lookup_dir``.

        Raw data is scanned once to build the fact table, which all other trip-derived tables read.
        Every table is fully overwritten, so an interrupted build can be recovered by rerunning it.
        """
        run_concurrently(
            self.spark,
            lambda: self._store_fact(raw_tables, years),
            lambda: self._publish_views(raw_tables, years),
            lambda: self._store_code_dimensions(lookup_dir),
        )
        self._store_summaries()

    def test(self) -> DataFrame:
        """Run all data quality checks on the models and write the report to the audit layer."""
        return self.layer("audit").replace_table(
            "quality_report", run_checks(self.models())
        )

    def inventory(self) -> DataFrame:
        """Return the layer, kind (table or view) and row count of each published model."""
        models_df = inline_table(
            self.spark, MODEL_LAYERS.items(), "model string, layer string"
        )
        rows_df = union_all(
            df.select(lit(name).alias("model")) for name, df in self.models().items()
        )
        return models_df.join(
            rows_df.groupBy("model").count(), "model", "left"
        ).selectExpr(
            "model",
            "layer",
            "IF(layer = 'marts', 'table', 'view') AS kind",
            "coalesce(count, 0) AS row_count",
        )

    def _store_fact(self, raw_tables: Mapping[Service, str], years: Years) -> None:
        raw_df = unite(
            {service: self.spark.table(name) for service, name in raw_tables.items()}
        )
        fact_df = fact.build_clustered_fact(staging.valid_records(raw_df, years))
        self._store("fact_trips", fact_df, fact.FACT_PARTITIONING)

    def _store_summaries(self) -> None:
        marts_db = self.layer("marts")
        trips_df = marts_db.read("fact_trips")
        revenue_df = marts.build_monthly_revenue(trips_df)
        zone_stats_df = marts.build_zone_stats(trips_df, marts_db.read("dim_zones"))
        summaries = {
            "dim_vendor": dimensions.dim_vendor(trips_df),
            "mart_month_revenue": cluster_for_write(
                revenue_df, cluster_by=marts.MONTH_MART_CLUSTERING
            ),
            "mart_zones_stats": cluster_for_write(
                zone_stats_df, cluster_by=marts.ZONE_MART_CLUSTERING
            ),
        }
        map_concurrently(
            self.spark, lambda name: self._store(name, summaries[name]), summaries
        )

    def _publish_views(self, raw_tables: Mapping[Service, str], years: Years) -> None:
        staging_db = self.layer("staging")
        views = {}
        for service, raw_table in raw_tables.items():
            view_name = f"stg_{service.name}_trips"
            staging_db.replace_view(
                view_name, staging.stage_sql(raw_table, service, years)
            )
            views[service] = staging_db.qualified(view_name)
        self.layer("intermediate").replace_view(
            "trips_union", staging.trips_union_sql(views)
        )

    def _store_code_dimensions(self, lookup_dir: str) -> None:
        seeds_db = self.layer("seeds")
        zones_df, payments_df = (
            seeds_db.replace_table(name, read_lookup(self.spark, lookup_dir, name))
            for name in ("zone_lookup", "payment_lookup")
        )
        self._store("dim_zones", dimensions.dim_zones(zones_df))
        self._store("dim_payment_type", dimensions.dim_payment_type(payments_df))
        self._store("dim_rate_code", dimensions.dim_rate_code(self.spark).coalesce(1))

    def _store(
        self, model: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self.layer("marts").replace_table(model, add_column_comments(df), partition_by)
