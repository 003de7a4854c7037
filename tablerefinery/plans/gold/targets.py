"""Progress towards the annual and final literacy targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablerefinery.functions.numbers import snap_to_zero
from tablerefinery.plans.silver.context import NETWORK_KEY
from tablerefinery.plans.silver.results import select_valid_rates, silver_rows

FINAL_YEAR = 2030


def compute_target_attainment(silver_df: DataFrame) -> DataFrame:
    """Aggregate result counts, target attainment and shortfalls per year, state and network.

    Shortfalls are rounded so that equal values tie. Ties for the worst shortfall are broken by the
    lowest municipality code.
    """
    sort_key_sql = "struct(-shortfall, co_municipio)"
    return (
        select_valid_rates(silver_df)
        .withColumn(
            "shortfall",
            expr("CASE WHEN rate < target THEN round(target - rate, 6) END"),
        )
        .groupBy("ano", "co_uf", "no_tp_rede")
        .agg(
            expr("count(*) AS results"),
            expr("count(target) AS with_target"),
            expr("count_if(rate >= target) AS met"),
            expr("avg(int(rate >= target)) AS met_share"),
            expr("avg(shortfall) AS mean_shortfall"),
            expr(
                f"min_by(co_municipio, {sort_key_sql}) FILTER (WHERE rate < target) AS worst_municipio"
            ),
        )
    )


def project_trends(silver_df: DataFrame) -> DataFrame:
    """Fit a least-squares trend, in points per year, for each municipality and network with at least two rates.

    `needed_slope` is the annual change required to get from the last rate to the latest known final target.
    """
    trends = (
        select_valid_rates(silver_df)
        .withColumn("from_final_year", expr(f"double(ano) - {FINAL_YEAR}"))
        .groupBy(*NETWORK_KEY)
        .agg(
            expr("count(*) AS years_used"),
            expr("max(ano) AS last_year"),
            expr("max_by(rate, ano) AS last_rate"),
            expr("regr_slope(rate, from_final_year) AS slope"),
            expr(
                "least(greatest(regr_intercept(rate, from_final_year), 0), 100) AS projected_2030"
            ),
            expr(
                "max_by(final_target, ano) FILTER (WHERE final_target IS NOT NULL) AS target_2030"
            ),
        )
        .filter("years_used >= 2")
    )
    years_left_sql = (
        f"CASE WHEN last_year < {FINAL_YEAR} THEN {FINAL_YEAR} - double(last_year) END"
    )
    projections = trends.withColumn(
        "needed_slope", expr(f"(target_2030 - last_rate) / {years_left_sql}")
    )
    metric_cols = (
        "last_rate",
        "slope",
        "projected_2030",
        "target_2030",
        "needed_slope",
    )
    return projections.withColumns(
        {column: snap_to_zero(column) for column in metric_cols}
    )


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report target attainment and the municipality with the largest shortfall per year, state and network."""
    return compute_target_attainment(silver_rows(spark, data_dir))


def target_projection_2030(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project rates to 2030 per municipality and network, with the slope required to meet the final target."""
    return project_trends(silver_rows(spark, data_dir))
