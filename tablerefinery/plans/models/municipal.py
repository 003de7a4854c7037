"""Predict the next result of a municipality's school network from its prior result and context features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from tablerefinery.operators.regression import fit_linear_predictor, to_probability
from tablerefinery.plans.gold.features import gold_rows
from tablerefinery.plans.models.inputs import RESULT_FEATURES
from tablerefinery.plans.silver.context import NETWORK_KEY
from tablerefinery.plans.specs import MUNICIPAL
from tablerefinery.session import checkpoint


def predict_rates(gold_df: DataFrame, prediction_year: int = 2025) -> DataFrame:
    """Predict rates for `prediction_year` with a ridge regression trained on the previous year.

    Falls back to the prior year's rate if there is no training data.
    """
    input_df = checkpoint(gold_df.filter("prior_rate IS NOT NULL"))
    predictor = fit_linear_predictor(
        input_df.filter(f"ano = {prediction_year - 1}"),
        RESULT_FEATURES,
        "rate",
        "gaussian",
    )
    prediction = (
        col("prior_rate")
        if predictor is None
        else least(greatest(predictor, lit(0.0)), lit(100.0))
    )
    scoring_df = input_df.filter(f"ano = {prediction_year}")
    return scoring_df.select(
        *NETWORK_KEY, "prior_rate", "rate", prediction.alias("predicted_rate")
    )


def predict_misses(gold_df: DataFrame) -> DataFrame:
    """Predict the probability that a rate falls below its target with a logistic regression.

    All rows of municipalities whose code ends in 0 or 1 form the holdout set and are scored; the
    model is trained on the rest. The probability defaults to 0.5 if there is no training data.
    """
    labelled_df = checkpoint(
        gold_df.filter("target IS NOT NULL AND prior_rate IS NOT NULL")
    ).selectExpr(
        "*",
        "rate < target AS missed",
        "right(co_municipio, 1) IN ('0', '1') AS held_out",
    )
    features = ("target - prior_rate", *RESULT_FEATURES)
    log_odds = fit_linear_predictor(
        labelled_df.filter("NOT held_out"), features, "int(missed)", "binomial"
    )
    miss_probability = lit(0.5) if log_odds is None else to_probability(log_odds)
    holdout_df = labelled_df.filter("held_out")
    return holdout_df.select(
        *MUNICIPAL.key,
        "prior_rate",
        "target",
        "missed",
        miss_probability.alias("miss_probability"),
    )


def literacy_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each municipal network's 2025 literacy rate from its prior rate and context features."""
    return predict_rates(gold_rows(spark, data_dir))


def target_miss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk that a municipal network misses its yearly target, for early warning."""
    return predict_misses(gold_rows(spark, data_dir))
