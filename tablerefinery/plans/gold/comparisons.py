"""Rankings, quintile comparisons and correlations of municipal literacy rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, max_by

from tablerefinery.operators.correlation import correlations
from tablerefinery.operators.joins import lookup_join
from tablerefinery.operators.ordered import compute_rank_counts
from tablerefinery.plans.gold.features import CONTEXT_FACTORS, gold_rows, year_before
from tablerefinery.plans.silver.context import NETWORK_KEY, socio_rows
from tablerefinery.plans.silver.results import select_valid_rates, silver_rows
from tablerefinery.plans.specs import MUNICIPAL
from tablerefinery.session import checkpoint


def rank_within_states(silver_df: DataFrame) -> DataFrame:
    """Rank rates within each year, state and network. The highest rate ranks 1; ties share a rank."""
    group_cols = ["ano", "co_uf", "no_tp_rede"]
    results = checkpoint(
        select_valid_rates(silver_df)
        .filter("co_uf IS NOT NULL")
        .select(*MUNICIPAL.key, "co_uf", "rate")
    )
    ranks = compute_rank_counts(results, group_cols, "rate").selectExpr(
        *group_cols, "rate", "peers", "peers - below - tied + 1 AS state_rank"
    )
    return lookup_join(results, ranks, [*group_cols, "rate"]).withColumns(
        {
            "rate_change": col("rate") - year_before("rate"),
            "rank_gain": year_before("state_rank") - col("state_rank"),
        }
    )


def compare_quintiles(silver_df: DataFrame, socio_levels: DataFrame) -> DataFrame:
    """Compute the mean rate per year and socio-economic quintile, and its gap to the top quintile.

    Tied levels fall in the same quintile, so quintiles can differ in size and some may be absent.
    """
    results = (
        select_valid_rates(silver_df)
        .join(socio_levels.filter("socio_level IS NOT NULL"), list(NETWORK_KEY))
        .selectExpr("ano", "rate", "round(socio_level, 6) AS level")
    )
    quintiles = (
        compute_rank_counts(results, ["ano"], "level", expr("sum(rate) AS rate_sum"))
        .groupBy("ano", expr("int(1 + 5 * below DIV peers) AS quintile"))
        .agg(
            expr("sum(tied) AS results"),
            expr("min(level) AS min_level"),
            expr("max(level) AS max_level"),
            expr("sum(rate_sum) / sum(tied) AS mean_rate"),
        )
    )
    top_quintile_rate = max_by("mean_rate", "quintile").over(Window.partitionBy("ano"))
    return quintiles.withColumn("gap_to_top", top_quintile_rate - col("mean_rate"))


def correlate_context(gold_df: DataFrame) -> DataFrame:
    """Correlate each context factor with the rate per year. Factors are rounded so that equal values tie."""
    rounded_df = checkpoint(
        gold_df.selectExpr(
            "ano", "rate", *(f"round({name}, 6) AS {name}" for name in CONTEXT_FACTORS)
        )
    )
    unpivoted_df = rounded_df.unpivot(
        ["ano", "rate"], list(CONTEXT_FACTORS), "factor", "value"
    )
    return correlations(unpivoted_df, ["ano", "factor"], "value", "rate")


def state_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities within their state and network, with year-over-year changes."""
    return rank_within_states(silver_rows(spark, data_dir))


def socio_quintile_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare literacy rates across each year's national socio-economic quintiles."""
    return compare_quintiles(silver_rows(spark, data_dir), socio_rows(spark, data_dir))


def context_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly linear and rank correlations between each context factor and the literacy rate."""
    return correlate_context(gold_rows(spark, data_dir))
