"""Iterative proportional fitting (raking) of cell weights to two sets of marginal totals."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tablerefinery.operators.joins import choose_join_strategy
from tablerefinery.session import cached, checkpoint

_SWEEPS_PER_CHECKPOINT = 4
_CELLS_PER_TASK = 100_000


def rake(
    cells: DataFrame,
    fine_cols: Sequence[str],
    coarse_cols: Sequence[str],
    weight_col: str,
    target_col: str,
    sweeps: int,
) -> DataFrame:
    """Add a `factor` column that scales each cell's weight, fitted over `sweeps` iterations (at least one).

    Each sweep scales every fine group, then every coarse group, to its sum of `target_col`. A cell's
    factor is the product of its fine and coarse group factors, and the fine factors can be derived
    from the coarse ones. Only the coarse factors are therefore carried between sweeps, while the
    cells are partitioned by fine group once and that partitioning is reused. Fine groups should
    have few cells; coarse groups can be any size.
    """
    fine_window = Window.partitionBy(*fine_cols)
    fine_factor = F.sum(target_col).over(fine_window) / expr(
        f"sum(_coarse * {weight_col})"
    ).over(fine_window)
    coarse_factor = expr(f"sum({target_col}) / sum(_fine * {weight_col}) AS _coarse")

    cells = checkpoint(cells)
    factors = cells.select(*coarse_cols).distinct().withColumn("_coarse", lit(1.0))
    join_fn = choose_join_strategy(factors)
    num_partitions = max(1, math.ceil(cells.count() / _CELLS_PER_TASK))
    with cached(
        cells.repartition(num_partitions, *fine_cols).sortWithinPartitions(*fine_cols)
    ) as partitioned_cells:
        for sweep in range(1, sweeps + 1):
            if sweep % _SWEEPS_PER_CHECKPOINT == 0:
                factors = checkpoint(factors)
            fitted_cells = (
                join_fn(partitioned_cells, factors, coarse_cols, "inner")
                .withColumn("_fine", fine_factor)
                .drop("_coarse")
            )
            factors = fitted_cells.groupBy(*coarse_cols).agg(coarse_factor)
        raked_cells = join_fn(fitted_cells, factors, coarse_cols, "inner")
        return checkpoint(
            raked_cells.selectExpr(*cells.columns, "_fine * _coarse AS factor")
        )
