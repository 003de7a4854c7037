"""Estimate each pupil's literacy probability from their school, network and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tablerefinery.operators.joins import lookup_join, salted_join
from tablerefinery.operators.regression import (
    add_group_effect,
    fit_linear_predictor,
    to_probability,
)
from tablerefinery.plans.models.inputs import PLACE_FEATURES
from tablerefinery.plans.silver.context import (
    NETWORK_KEY,
    municipal_stats_wide,
    socio_rows,
)
from tablerefinery.plans.silver.pupils import silver_pupils
from tablerefinery.session import checkpoint

# Pupils with the same values in these columns form a cell and have identical model inputs.
_CELL_KEY = ("co_uf", "co_municipio", "no_tp_rede", "id_escola")

# Grouping keys for the group effects estimated from historical results, from coarse to fine.
_EFFECT_GROUPS = (("co_uf", "no_tp_rede"), ("co_municipio",), ("id_escola",))
# Prior standard deviation of each group effect, in log odds.
_EFFECT_STDDEV = 0.3


def _with_base_log_odds(
    cells_df: DataFrame, socio_df: DataFrame, stats_df: DataFrame
) -> DataFrame:
    """Add each cell's baseline log odds from a logistic regression on municipal context features only."""
    networks_df = cells_df.select(*NETWORK_KEY).distinct()
    context_df = networks_df.join(socio_df, list(NETWORK_KEY), "left").join(
        stats_df, "co_municipio", "left"
    )
    features_df = checkpoint(salted_join(cells_df, context_df, NETWORK_KEY))
    training_df = features_df.filter("trials > 0")
    predictor = fit_linear_predictor(
        training_df, PLACE_FEATURES, "successes / trials", "binomial", weight="trials"
    )
    return features_df.select(
        *cells_df.columns,
        (lit(0.0) if predictor is None else predictor).alias("log_odds"),
    )


def predict_literacy(
    pupils_df: DataFrame,
    socio_df: DataFrame,
    stats_df: DataFrame,
    prediction_year: int = 2025,
) -> DataFrame:
    """Score every pupil in `prediction_year`, including absentees, with a model trained on earlier years.

    Municipal context features give a baseline probability, which is adjusted by state network,
    municipality and school effects, each shrunk towards zero when data is sparse. Training uses
    per-school counts rather than pupil rows. The probability defaults to 0.5 without training data.
    """
    is_training_row = f"ano < {prediction_year} AND assessed"
    counts_df = pupils_df.groupBy(*_CELL_KEY).agg(
        expr(f"count_if({is_training_row}) AS trials"),
        expr(f"count_if({is_training_row} AND in_alfabetizado = 1) AS successes"),
    )
    cells_df = _with_base_log_odds(checkpoint(counts_df), socio_df, stats_df)
    for group_cols in _EFFECT_GROUPS:
        cells_df = add_group_effect(cells_df, group_cols, _EFFECT_STDDEV)
    probabilities_df = cells_df.select(
        *_CELL_KEY, to_probability(col("log_odds")).alias("probability")
    )
    scoring_df = pupils_df.filter(f"ano = {prediction_year}").selectExpr(
        "id_aluno", *_CELL_KEY, "if(assessed, in_alfabetizado, NULL) AS label"
    )
    return lookup_join(scoring_df, probabilities_df, _CELL_KEY).select(
        "id_aluno", "co_municipio", "id_escola", "label", "probability"
    )


def pupil_literacy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the literacy probability of every 2025 pupil, including those who missed the test."""
    return predict_literacy(
        *(
            loader(spark, data_dir)
            for loader in (silver_pupils, socio_rows, municipal_stats_wide)
        )
    )
