"""Gold feature table: municipal literacy results with targets, prior-year rates and context factors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lag, when

from tablerefinery.functions.numbers import is_finite
from tablerefinery.plans.silver.context import (
    NETWORK_KEY,
    municipal_stats_wide,
    school_index_rows,
    socio_rows,
)
from tablerefinery.plans.silver.results import select_valid_rates, silver_rows
from tablerefinery.plans.specs import MUNICIPAL
from tablerefinery.sinks.warehouse import Warehouse
from tablerefinery.sources.tables import INDEX_EDITIONS

GOLD_TABLE = "gold.municipal_features"

CONTEXT_FACTORS = (
    "population",
    "density",
    "gdp_per_head",
    "farming_share",
    "socio_level",
    "prior_index",
)


def year_before(column: str) -> Column:
    """Return a column's value for the same municipality and network exactly one year earlier, or null.

    The input must be deduplicated, so each window partition has one row per year regardless of table size.
    """
    window = Window.partitionBy(*NETWORK_KEY).orderBy("ano")
    return when(lag("ano").over(window) + 1 == col("ano"), lag(column).over(window))


def prior_index() -> Column:
    """Return the latest finite school index from an edition before the row's year, to avoid target leakage."""
    prior_values = (
        when((col("ano") > edition) & is_finite(f"vl_{edition}"), col(f"vl_{edition}"))
        for edition in reversed(INDEX_EDITIONS)
    )
    return coalesce(*prior_values)


def join_context(
    silver_df: DataFrame,
    stats: DataFrame,
    socio_levels: DataFrame,
    school_index: DataFrame,
) -> DataFrame:
    """Enrich results with the context tables. Each is unique on its join key, so the joins preserve the row count."""
    return (
        select_valid_rates(silver_df)
        .withColumn("prior_rate", year_before("rate"))
        .join(socio_levels, list(NETWORK_KEY), "left")
        .join(school_index, list(NETWORK_KEY), "left")
        .join(stats, "co_municipio", "left")
        .withColumn("prior_index", prior_index())
        .select(
            *MUNICIPAL.key, "co_uf", "rate", "target", "prior_rate", *CONTEXT_FACTORS
        )
    )


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold rows directly from the raw tables."""
    loaders = (silver_rows, municipal_stats_wide, socio_rows, school_index_rows)
    return join_context(*(loader(spark, data_dir) for loader in loaders))


def gold_municipal_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write literacy results with their targets, prior-year rates and context factors, partitioned by year."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(
        GOLD_TABLE, gold_rows(spark, data_dir), MUNICIPAL.partition_by
    )
