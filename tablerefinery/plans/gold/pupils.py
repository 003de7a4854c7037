"""Statistics computed from the pupil records."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, map_from_arrays, percentile_approx

from tablerefinery.operators.ordered import cumulative_sum
from tablerefinery.operators.raking import rake
from tablerefinery.plans.silver.pupils import (
    LITERACY_RATE,
    MEAN_SCORE,
    aggregate_pupil_totals,
    silver_pupils,
)
from tablerefinery.sources.tables import read_table

SPREAD_PERCENTILES = (10, 50, 90)
SCORE_PERCENTILES = (5, 25, 50, 75, 95)
RAKING_SWEEPS = 20

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# The z-score for a two-sided 95% confidence interval.
_Z = 1.96


def aggregate_by_geo_level(pupils: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up counts and weighted means to four geographic levels.

    `geo_level` identifies the level, since the grouping columns can themselves be null. Pupils are
    aggregated once per municipality; the region join and rollup run on those totals.
    """
    rollup_cols = ["ano", "regiao_id", "co_uf", "co_municipio"]
    sum_cols = (
        "enrolled",
        "assessed_pupils",
        "weight",
        "literate_weight",
        "weighted_score",
    )
    geo_level_sql = """CASE
        WHEN grouping(regiao_id) = 1 THEN 'country'
        WHEN grouping(co_uf) = 1 THEN 'region'
        WHEN grouping(co_municipio) = 1 THEN 'state'
        ELSE 'municipality' END"""
    return (
        aggregate_pupil_totals(pupils, ["ano", "co_uf", "co_municipio"])
        .join(
            states.selectExpr("id AS co_uf", "regiao.id AS regiao_id"), "co_uf", "left"
        )
        .groupingSets(
            [rollup_cols[:depth] for depth in range(1, len(rollup_cols) + 1)],
            *rollup_cols,
        )
        .agg(
            expr(f"{geo_level_sql} AS geo_level"),
            *(expr(f"sum({name}) AS {name}") for name in sum_cols),
        )
        .withColumns({"rate": expr(LITERACY_RATE), "mean_score": expr(MEAN_SCORE)})
        .select(
            "ano",
            "geo_level",
            *rollup_cols[1:],
            "enrolled",
            "assessed_pupils",
            "rate",
            "mean_score",
        )
    )


def compute_school_rates(pupils: DataFrame) -> DataFrame:
    """Compute each school's weighted rate per year, with a 95% Wilson score interval.

    Unequal weights carry less information than the pupil count suggests, so the interval uses
    Kish's effective sample size: the squared sum of the weights over the sum of their squares.
    """
    group_cols = ["ano", "id_escola"]
    squared_weight_sum = expr(
        "sum(if(assessed, vl_peso * vl_peso, 0)) AS squared_weights"
    )
    centre_sql = "(share + pull / 2) / (1 + pull)"
    half_width_sql = "sqrt(pull * share * (1 - share) + pull * pull / 4) / (1 + pull)"
    return (
        aggregate_pupil_totals(
            pupils.dropna(subset=group_cols), group_cols, squared_weight_sum
        )
        .selectExpr(
            "*",
            f"{LITERACY_RATE} AS rate",
            "try_divide(weight * weight, squared_weights) AS effective_pupils",
        )
        .selectExpr(
            "*",
            "rate / 100 AS share",
            f"try_divide({_Z} * {_Z}, effective_pupils) AS pull",
        )
        .selectExpr(
            *group_cols,
            "enrolled",
            "assessed_pupils",
            "effective_pupils",
            "rate",
            f"100 * ({centre_sql} - {half_width_sql}) AS rate_low",
            f"100 * ({centre_sql} + {half_width_sql}) AS rate_high",
        )
    )


def compute_score_percentiles(pupils: DataFrame) -> DataFrame:
    """Compute exact weighted percentiles of assessed pupils' scores per year and municipality.

    A percentile is the lowest score whose cumulative weight reaches that fraction of the group total.
    Weights are summed as decimals, so the result does not depend on summation order. Maximum decimal
    precision supports a total weight of up to 1e33 per group; anything larger fails the job.
    """
    group_cols = ["ano", "co_municipio"]
    order_cols = ["vl_proficiencia", "id_aluno"]
    overflow_error_sql = "raise_error(concat('The weight of record ', record_no, ' is too large to add exactly: ', vl_peso))"
    scores = pupils.filter("assessed AND co_municipio IS NOT NULL").selectExpr(
        *group_cols,
        *order_cols,
        "id_escola",
        f"if(vl_peso < 1e33, CAST(vl_peso AS DECIMAL(38, 4)), {overflow_error_sql}) AS weight",
    )
    percentile_ratios = {
        percent: Fraction(percent, 100).as_integer_ratio()
        for percent in SPREAD_PERCENTILES
    }
    percentile_exprs = (
        expr(
            f"min(if({denominator} * running >= {numerator} * total, vl_proficiencia, NULL)) AS p{percent}"
        )
        for percent, (numerator, denominator) in percentile_ratios.items()
    )
    return (
        cumulative_sum(scores, group_cols, order_cols, "weight")
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS pupils"),
            expr("count(DISTINCT id_escola) AS schools"),
            *percentile_exprs,
        )
    )


def estimate_score_quantiles(pupils: DataFrame) -> DataFrame:
    """Estimate unweighted score quantiles with bounded-size, mergeable sketches. Each is an observed score."""
    group_cols = ("ano", "co_uf", "no_tp_rede")
    probabilities = [percent / 100 for percent in SCORE_PERCENTILES]
    scores_by_percentile = map_from_arrays(lit(list(SCORE_PERCENTILES)), "scores")
    return (
        pupils.filter("assessed")
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS pupils"),
            percentile_approx(
                "vl_proficiencia", probabilities, _QUANTILE_ACCURACY
            ).alias("scores"),
        )
        .select(
            *group_cols, explode(scores_by_percentile).alias("pct", "score"), "pupils"
        )
        .select(*group_cols, "pct", "pupils", "score")
    )


def rake_weights(pupils: DataFrame, sweeps: int = RAKING_SWEEPS) -> DataFrame:
    """Compute a raking factor for each year, state, municipality and network with an assessed pupil."""
    cell_cols = ["ano", "co_uf", "co_municipio", "no_tp_rede"]
    cells = (
        aggregate_pupil_totals(pupils.dropna(subset=cell_cols), cell_cols)
        .filter("assessed_pupils > 0")
        .selectExpr(*cell_cols, "enrolled", "weight AS base_weight")
    )
    return rake(
        cells,
        ["ano", "co_municipio"],
        ["ano", "co_uf", "no_tp_rede"],
        "base_weight",
        "enrolled",
        sweeps,
    )


def literacy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute enrolment, weighted literacy rate and mean score per municipality, state, region and country."""
    return aggregate_by_geo_level(
        silver_pupils(spark, data_dir), read_table(spark, data_dir, "federal_states")
    )


def school_literacy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute school literacy rates with confidence intervals, so small schools are not judged on sampling noise."""
    return compute_school_rates(silver_pupils(spark, data_dir))


def score_spread_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inequality within each municipality with exact weighted percentiles of pupil scores."""
    return compute_score_percentiles(silver_pupils(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of assessed pupils' scores per year, state and network."""
    return estimate_score_quantiles(silver_pupils(spark, data_dir))


def absence_weight_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake assessed pupils' weights to match enrolment totals by municipality and by state and network."""
    return rake_weights(silver_pupils(spark, data_dir))
