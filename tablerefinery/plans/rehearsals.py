"""Run a job twice in a scratch warehouse to check its rerun behaviour before scheduling it in production."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablerefinery.plans.quality.monitoring import quality_log_append
from tablerefinery.plans.workbooks.build import silver_snapshot_build
from tablerefinery.sinks.warehouse import Warehouse

# A fixed timestamp keeps the output deterministic for the same input tables.
_FIRST_DAY = datetime(2027, 1, 1, tzinfo=UTC)


def snapshot_rehearsal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver snapshots twice and return the quality snapshot. The second run overwrites the first."""
    warehouse = Warehouse.scratch(spark)
    silver_snapshot_build(spark, data_dir, warehouse)
    return silver_snapshot_build(spark, data_dir, warehouse)


def quality_log_rehearsal(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Log the key checks for two consecutive days and return the log. The second run appends to the first.

    Set a database `prefix` if the catalog already contains a production log.
    """
    warehouse = replace(Warehouse.scratch(spark), prefix=prefix)
    quality_log_append(spark, data_dir, warehouse, _FIRST_DAY)
    return quality_log_append(
        spark, data_dir, warehouse, _FIRST_DAY + timedelta(days=1)
    )
