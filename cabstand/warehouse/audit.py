"""Data quality audits of an existing warehouse, reporting regressions since the previous audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from cabstand.plans.inputs import read_models
from cabstand.quality.suite import run_checks
from cabstand.sinks.parquet import read_loads, write_load
from cabstand.warehouse.build import Origin

_CHECK_KEY = ["model", "column_name", "check_name"]


def audit_warehouse(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Run all data quality checks on ``warehouse_path``, without using its catalog or rebuilding it.

    Return each check's ``failures`` and ``status``, its ``failures_before`` from the previous audit
    (null if there was none), and whether it has ``regressed``. Only this audit's results are
    written, to ``audit/history``.
    """
    origin = Origin.of(spark, warehouse_path)
    history_path = f"{warehouse_path}/audit/history"
    models = read_models(spark, warehouse_path, warehouse_path) | {
        "trips_union": origin.trips_union(spark)
    }
    report_df = run_checks(models)
    history_df = read_loads(spark, history_path, report_df.schema)
    (last_load_id,) = history_df.agg(zeroifnull(F.max("load_id"))).first()
    write_load(report_df, history_path, last_load_id + 1)
    previous_df = history_df.filter(col("load_id") == last_load_id).selectExpr(
        *_CHECK_KEY, "failures AS before"
    )
    return report_df.join(previous_df, _CHECK_KEY, "left").selectExpr(
        *_CHECK_KEY,
        "before AS failures_before",
        "failures",
        "status",
        "(failures > before) IS TRUE AS regressed",
    )
