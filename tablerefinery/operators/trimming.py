"""Per-group outlier detection by iterative sigma clipping."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablerefinery.operators.joins import choose_join_strategy, lookup_join
from tablerefinery.session import checkpoint


def find_outliers(
    df: DataFrame, group_cols: Sequence[str], value_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Return the rows removed by iterative sigma clipping, with `round_no`, `group_mean` and `group_stddev`.

    Each round removes all rows more than `num_stddevs` sample standard deviations from the mean
    of their group's remaining rows. A group has converged when a round removes nothing.

    A group's remaining rows always form an interval of values, so the input is never rewritten or
    shuffled. Each round is a partial aggregation within the bounds of the unconverged groups, and
    only one row per group is carried to the next round.
    """
    df = checkpoint(df)
    in_bounds_sql = f"{value_col} BETWEEN _low AND _high"
    remaining_df = df.selectExpr(
        "*", "double('-infinity') AS _low", "double('infinity') AS _high"
    )
    bounds_by_round, join_fn = [], None
    for round_no in count(1):
        group_stats = remaining_df.groupBy(*group_cols, "_low", "_high").agg(
            expr(f"avg({value_col}) AS group_mean"),
            expr(f"stddev_samp({value_col}) AS group_stddev"),
            expr(f"min({value_col}) AS _least"),
            expr(f"max({value_col}) AS _greatest"),
        )
        bounds = checkpoint(
            group_stats.selectExpr(
                "*",
                f"{round_no} AS round_no",
                f"greatest(_low, group_mean - {num_stddevs} * group_stddev) AS _next_low",
                f"least(_high, group_mean + {num_stddevs} * group_stddev) AS _next_high",
            ).filter(
                """_least < _greatest AND group_stddev < double('infinity')
                AND (_least < _next_low OR _greatest > _next_high)"""
            )
        )
        bounds_by_round.append(bounds)
        if bounds.isEmpty():
            break
        next_bounds = bounds.selectExpr(
            *group_cols, "_next_low AS _low", "_next_high AS _high"
        )
        # The number of active groups never grows, so the first round's join strategy stays valid.
        join_fn = join_fn or choose_join_strategy(next_bounds)
        remaining_df = join_fn(df, next_bounds, group_cols, "inner").filter(
            in_bounds_sql
        )
    outliers = lookup_join(
        df, reduce(DataFrame.unionByName, bounds_by_round), group_cols
    ).filter(f"{in_bounds_sql} AND {value_col} NOT BETWEEN _next_low AND _next_high")
    return outliers.select(*df.columns, "round_no", "group_mean", "group_stddev")
