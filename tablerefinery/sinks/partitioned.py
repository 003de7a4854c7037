"""Write partitioned Parquet with static or dynamic partition overwrite."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame

from tablerefinery.sinks.storage import Location


class OverwriteMode(StrEnum):
    """The scope of an overwrite, as a value of Spark's `partitionOverwriteMode`."""

    WHOLE_TABLE = "static"
    WRITTEN_PARTITIONS = "dynamic"


def write_partitioned(
    df: DataFrame, location: Location, partition_by: Sequence[str], mode: OverwriteMode
) -> None:
    """Rebalance and write `df`, so files are well sized and large partitions are split across tasks."""
    writer = (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode.value)
    )
    writer.partitionBy(*partition_by).parquet(location.uri)
