"""Stage a job's intermediate results as temporary Parquet tables in the shared work folder."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tablerefinery.session import get_work_folder
from tablerefinery.sinks.storage import Location

Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that eagerly writes a DataFrame to Parquet and reads it back.

    Like a checkpoint, a staged table survives executor loss. Unlike one, it is compressed, has a
    known size and supports column pruning. The tables are deleted when the block succeeds,
    so anything needed afterwards must be written or checkpointed inside it.
    """
    with Location(spark, get_work_folder(spark)).temporary_child() as folder:
        stage_ids = count()

        def stage(df: DataFrame) -> DataFrame:
            location = folder / f"stage-{next(stage_ids)}"
            df.write.parquet(location.uri, compression="zstd")
            return location.read_parquet(df.schema)

        yield stage
