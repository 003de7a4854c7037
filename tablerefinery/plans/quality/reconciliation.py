"""Reconcile published rates against the underlying finer-grained data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablerefinery.functions.numbers import snap_to_zero
from tablerefinery.operators.quality import filter_complete_keys
from tablerefinery.plans.silver.pupils import (
    LITERACY_RATE,
    aggregate_pupil_totals,
    silver_pupils,
)
from tablerefinery.plans.silver.results import select_valid_rates, silver_rows
from tablerefinery.plans.specs import MUNICIPAL, STATE
from tablerefinery.sources.tables import read_table


def reconcile_with_pupils(silver_df: DataFrame, pupils_df: DataFrame) -> DataFrame:
    """Compare rates for each year, municipality and network with pupils; `rate_gap` is published minus computed."""
    join_keys = list(MUNICIPAL.key)
    published_df = silver_df.selectExpr(
        *join_keys, "true AS found", "pc_aluno_alfabetizado", "pc_avaliados_lp"
    )
    return (
        aggregate_pupil_totals(pupils_df.dropna(subset=join_keys), join_keys)
        .join(published_df, join_keys, "left")
        .selectExpr(
            *join_keys,
            "enrolled",
            "100 * assessed_pupils / enrolled AS pupil_participation",
            f"{LITERACY_RATE} AS pupil_rate",
            "found IS NOT NULL AS published",
            "pc_aluno_alfabetizado AS published_rate",
            "pc_avaliados_lp AS published_participation",
        )
        .withColumn("rate_gap", snap_to_zero("published_rate - pupil_rate"))
    )


def reconcile_with_states(
    silver_df: DataFrame, state_silver_df: DataFrame
) -> DataFrame:
    """Compare state and municipal rates for each year, state and network present in either input.

    Regardless of weighting, a state's rate must lie `inside` the range of its municipalities' rates.
    """
    join_keys = list(STATE.key)
    state_rates_df = (
        filter_complete_keys(state_silver_df, join_keys)
        .selectExpr(*join_keys, "pc_aluno_alfabetizado AS state_rate")
        .filter("state_rate BETWEEN 0 AND 100")
    )
    municipal_summary_df = (
        select_valid_rates(silver_df)
        .filter("co_uf IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            expr("count(*) AS municipal_rows"),
            expr("min(rate) AS min_rate"),
            expr("max(rate) AS max_rate"),
            expr("avg(rate) AS mean_rate"),
        )
    )
    verdict_expr = """CASE
        WHEN state_rate IS NULL THEN 'no_state_row'
        WHEN municipal_rows = 0 THEN 'no_municipal_rows'
        WHEN state_rate BETWEEN min_rate AND max_rate THEN 'inside'
        ELSE 'outside' END"""
    joined_df = state_rates_df.join(municipal_summary_df, join_keys, "full").fillna(
        0, ["municipal_rows"]
    )
    return joined_df.withColumn("verdict", expr(verdict_expr))


def municipal_rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute municipal literacy and participation rates from pupil records, alongside the published figures."""
    return reconcile_with_pupils(
        silver_rows(spark, data_dir), silver_pupils(spark, data_dir)
    )


def state_rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each state rate is within its municipalities' range, and flag unmatched rows on either side."""
    state_silver_df = STATE.first_rows(
        STATE.typed(read_table(spark, data_dir, "state_results"))
    )
    return reconcile_with_states(silver_rows(spark, data_dir), state_silver_df)
