"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tablerefinery.operators.ordered import cumulative_sum


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_cols: Sequence[str],
    sampling_interval: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n / sampling_interval) rows from each stratum of n rows, adding n as `stratum_rows`.

    Rows are selected in order of a hash of `id_cols`, so each is equally likely to be sampled and
    the result does not depend on the order or partitioning of the input.
    """
    hashed_df = df.withColumn("_ticket", xxhash64(lit(seed), *id_cols))
    return (
        cumulative_sum(hashed_df, strata_cols, ["_ticket", *id_cols])
        .filter(f"(running - 1) * {sampling_interval} < total")
        .withColumnRenamed("total", "stratum_rows")
        .drop("_ticket", "running")
    )
