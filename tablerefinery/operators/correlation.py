"""Exact Pearson and Spearman correlations within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablerefinery.operators.joins import lookup_join, null_safe_join
from tablerefinery.operators.ordered import compute_rank_counts

# The average rank of tied values minus the overall mean rank. Centring avoids subtracting large sums.
_CENTRED_RANK_SQL = "below + (tied - peers) / 2"


def _spearman(pairs: DataFrame, group_by: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute the Spearman correlation per group. Only the `y` ranks are joined back, then summed per distinct `x`."""
    y_ranks = compute_rank_counts(pairs, group_by, y).selectExpr(
        *group_by, y, f"{_CENTRED_RANK_SQL} AS _y"
    )
    y_sums = expr("sum(_y) AS _y_sum"), expr("sum(_y * _y) AS _y_squares")
    return (
        compute_rank_counts(
            lookup_join(pairs, y_ranks, [*group_by, y]), group_by, x, *y_sums
        )
        .withColumn("_x", expr(_CENTRED_RANK_SQL))
        .groupBy(*group_by)
        .agg(
            expr(
                "try_divide(sum(_x * _y_sum), sqrt(sum(tied * _x * _x) * sum(_y_squares))) AS spearman"
            )
        )
    )


def correlations(df: DataFrame, group_by: Sequence[str], x: str, y: str) -> DataFrame:
    """Return the number of non-null `pairs` and their `pearson` and `spearman` correlations per group.

    Tied values get their average rank. Both correlations are null if either column is constant. The
    input is scanned three times. Pass the lower-cardinality column as `y`.
    """
    both_not_null = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    # For a constant column, Spark's `corr` would divide by zero or by floating-point rounding error.
    pearson_sql = f"""CASE WHEN min({x}) < max({x}) AND min({y}) < max({y})
        THEN try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})) END"""
    pearson_df = (
        df.selectExpr(
            *group_by,
            *(f"if({both_not_null}, {column}, NULL) AS {column}" for column in (x, y)),
        )
        .groupBy(*group_by)
        .agg(expr(f"count({x}) AS pairs"), expr(f"{pearson_sql} AS pearson"))
    )
    return null_safe_join(
        pearson_df,
        _spearman(df.filter(both_not_null), group_by, x, y),
        group_by,
        "left",
    )
