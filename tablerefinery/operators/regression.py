"""Small regularised models that are fitted on Spark and score rows with native column expressions."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, least, lit

from tablerefinery.operators.joins import lookup_join
from tablerefinery.session import checkpoint

_RIDGE = 1e-3
_MAX_LOG_ODDS = 7.0


def _double_literal_sql(value: float) -> str:
    return f"double('{float(value)!r}')"


def _feature_terms_sql(feature: str, stats: Row) -> list[str]:
    """Build a feature's SQL terms: its mean-imputed, clipped and standardised value, and a null indicator."""
    terms = []
    if stats.spread:
        imputed = f"coalesce({feature}, {_double_literal_sql(stats.mean)})"
        clipped = f"least(greatest({imputed}, {_double_literal_sql(stats.low)}), {_double_literal_sql(stats.high)})"
        terms.append(
            f"({clipped} - {_double_literal_sql(stats.mean)}) / {_double_literal_sql(stats.spread)}"
        )
    if stats.gaps and stats.mean is not None:
        terms.append(f"double(({feature}) IS NULL)")
    return terms


def fit_linear_predictor(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    weight: str = "1",
) -> Column | None:
    """Fit a ridge model and return its linear predictor as a column, or None if there are no training rows.

    `features`, `label` and `weight` are SQL expressions; features may be null but not infinite.
    The `gaussian` family predicts the label. The `binomial` family takes labels or proportions in [0, 1]
    and predicts their log odds. All parameters, including feature scaling, are fitted on `train_df`.
    """
    stats_exprs = (
        f"""struct(avg({feature}) AS mean, min({feature}) AS low, max({feature}) AS high,
            if(min({feature}) < max({feature}), stddev_pop({feature}), 0) AS spread,
            count_if(({feature}) IS NULL) AS gaps)"""
        for feature in features
    )
    total_weight, label_sum, label_varies, *feature_stats = train_df.selectExpr(
        f"sum({weight})",
        f"sum(({weight}) * ({label}))",
        f"min({label}) < max({label})",
        *stats_exprs,
    ).first()
    if not total_weight:
        return None
    terms = [
        term
        for feature, stats in zip(features, feature_stats)
        for term in _feature_terms_sql(feature, stats)
    ]
    if not terms or not label_varies:
        if family == "gaussian":
            return lit(label_sum / total_weight)
        return lit(math.log((label_sum + 1) / (total_weight - label_sum + 1)))

    assembled_df = train_df.select(
        array_to_vector(expr(f"array({', '.join(terms)})")).alias("features"),
        expr(f"double({label}) AS label"),
        expr(f"double({weight}) AS weight"),
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE
    )
    model = estimator.fit(checkpoint(assembled_df))
    weighted_terms = (
        f"{_double_literal_sql(coef)} * {term}"
        for coef, term in zip(model.coefficients, terms)
    )
    return expr(" + ".join([_double_literal_sql(model.intercept), *weighted_terms]))


def to_probability(log_odds: Column) -> Column:
    """Convert log odds to a probability, clipping them so the result is strictly between 0 and 1."""
    clipped = least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS))
    return 1 / (1 + exp(-clipped))


def add_group_effect(
    df: DataFrame, group_cols: Sequence[str], prior_stddev: float
) -> DataFrame:
    """Adjust `log_odds` by a per-group random effect estimated from `successes` and `trials`.

    The estimate is a single Newton step with prior standard deviation `prior_stddev`. Effects of groups
    with little data shrink towards zero, and unseen or null groups are not adjusted.
    """
    probability = to_probability(col("log_odds"))
    residual_sum = F.sum(col("successes") - col("trials") * probability)
    fisher_info = F.sum(col("trials") * probability * (1 - probability))
    effects = (
        df.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg((residual_sum / (fisher_info + prior_stddev**-2)).alias("_effect"))
    )
    joined_df = lookup_join(df, effects, group_cols, "left")
    return joined_df.withColumn(
        "log_odds", expr("log_odds + coalesce(_effect, 0)")
    ).drop("_effect")
